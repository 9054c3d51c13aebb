"""Many strategies in one job.

A strategy is a row of configuration: a universe (NULL = all symbols), a
list of (factor, direction, weight), a top-N, a signal delay, a NAV
method and a date range.  Every step carries ``strategy_id`` as part of
its key, so the per-date windows are partitioned by (strategy, date) and
the NAV windows by strategy — all strategies share each scan and shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.operators.portfolio import backtest_next_day, backtest_same_day, nav_compound, nav_geomean
from alphaloom.operators.scoring import standardize, standardize_dates, with_rank
from alphaloom.schemas import FACTOR_NAMES


def strategy_weights(specs: DataFrame) -> DataFrame:
    """One row per strategy: total ``w_<factor>`` (direction × weight, repeats summed) and
    ``n_<factor>`` (how often the factor is listed) for each of the six factors.

    Factor names match case-insensitively.  The strategy table is
    configuration (a handful of rows), so this is a tiny aggregate.
    """
    terms = strategy_terms(specs)
    aggs = []
    for c in FACTOR_NAMES:
        hit = F.col("factor") == F.lit(c)
        aggs += [F.coalesce(F.sum(F.when(hit, F.col("w"))), F.lit(0.0)).alias(f"w_{c}"),
                 F.count(F.when(hit, 1)).alias(f"n_{c}")]
    return terms.groupBy("strategy_id").agg(*aggs)


def weighted_score(prefix: str = "z_") -> Column:
    """Σ w × z over the factors a strategy lists; NULL if any listed z is NULL.

    Expects the ``w_<factor>`` and ``n_<factor>`` columns of
    :func:`strategy_weights` beside the z-scores; a plain arithmetic
    expression, so it compiles into the surrounding stage.
    """
    total = F.lit(0.0)
    for c in FACTOR_NAMES:
        term = F.when(F.col(f"n_{c}") > 0, F.col(f"w_{c}") * F.col(f"{prefix}{c}")).otherwise(F.lit(0.0))
        total = total + term
    return total


def strategy_terms(specs: DataFrame) -> DataFrame:
    """One row per listed factor of each strategy: ``strategy_id, factor, w = direction × weight``."""
    t = specs.select("strategy_id", F.explode("factors").alias("t"))
    return t.select("strategy_id", F.lower(F.col("t.factor")).alias("factor"),
                    (F.col("t.direction").cast("double") * F.col("t.weight")).alias("w"))


def composite_scores(factors: DataFrame, specs: DataFrame) -> DataFrame:
    """Score of every (strategy, date, symbol) over all symbols (universes ignored).

    Z-scores are taken once per date.  Every factor row meets each strategy's
    list of terms (configuration, broadcast) and is scored on the spot, so
    memory does not grow with the number of strategies or symbols.
    """
    terms = strategy_terms(specs).where(F.col("factor").isin(*FACTOR_NAMES))
    listed = terms.groupBy("strategy_id").agg(
        *[F.sum(F.when(F.col("factor") == c, F.col("w"))).alias(f"w_{c}") for c in FACTOR_NAMES],
        *[F.count(F.when(F.col("factor") == c, 1)).alias(f"n_{c}") for c in FACTOR_NAMES])
    z = standardize_dates(factors, FACTOR_NAMES).crossJoin(F.broadcast(listed))
    missing, products = F.lit(False), []
    for c in FACTOR_NAMES:
        missing = missing | ((F.col(f"n_{c}") > 0) & F.col(f"z_{c}").isNull())
        products.append(F.col(f"w_{c}") * F.col(f"z_{c}"))
    # Terms without a weight count for nothing; a strategy with no other terms has no score.
    total = sum((F.coalesce(p, F.lit(0.0)) for p in products), F.lit(0.0))
    return z.select("strategy_id", "trade_date", "symbol",
                    F.when(~missing & F.coalesce(*products).isNotNull(), total).alias("score"))


def eligible_rows(factors: DataFrame, members: DataFrame, specs: DataFrame) -> DataFrame:
    """Factor rows each strategy may hold: all rows, or its universe's members on the date.

    Every factor row is tagged with the universes it belongs to on its date
    plus a NULL tag meaning "any"; a null-safe equi-join on that tag
    attaches the strategies (broadcast configuration).  Rows outside a
    strategy's date range are dropped before scoring.  The factors travel
    along with the tags, so the panel is not joined with itself.
    """
    spells = members.select("universe", F.col("ts_code").alias("_code"), "in_date", "out_date")
    cond = ((F.col("symbol") == F.col("_code")) & (F.col("in_date") <= F.col("trade_date"))
            & (F.col("out_date").isNull() | (F.col("trade_date") < F.col("out_date"))))
    member_of = factors.join(spells, cond).select(*factors.columns, "universe").distinct()
    tags = factors.withColumn("universe", F.lit(None).cast("string")).unionByName(member_of)
    strat = specs.select("strategy_id", F.col("universe").alias("_u"), "top_n", "start_date", "end_date")
    strat = strat.join(strategy_weights(specs), "strategy_id")
    tagged = tags.join(F.broadcast(strat), tags["universe"].eqNullSafe(strat["_u"]))
    tagged = tagged.where(F.col("trade_date").between(F.col("start_date"), F.col("end_date")))
    return tagged.drop("universe", "_u", "start_date", "end_date")


def strategy_holdings(factors: DataFrame, members: DataFrame, specs: DataFrame) -> DataFrame:
    """Top-N holdings of every strategy on every signal date in its range."""
    elig = eligible_rows(factors, members, specs)
    z = standardize(elig, FACTOR_NAMES, by=("strategy_id", "trade_date"), flat=0.0)
    scored = z.select("strategy_id", "trade_date", "symbol", "top_n", weighted_score().alias("total_score"))
    # Each strategy has its own N, so the cut is a column comparison after ranking.
    ranked = with_rank(scored.where(F.col("total_score").isNotNull()), by=("strategy_id", "trade_date"))
    return ranked.where(F.col("rank") <= F.col("top_n")).select(
        "strategy_id", "trade_date", "symbol", "total_score", F.col("rank").cast("int"))


def strategy_navs(holdings: DataFrame, bars: DataFrame, specs: DataFrame) -> DataFrame:
    """NAV curve of every strategy with its own signal delay and NAV method."""
    cfg = F.broadcast(specs.select("strategy_id", "signal_delay", "nav_method"))
    h = holdings.join(cfg, "strategy_id")
    by = ["strategy_id"]
    next_day = backtest_next_day(h.where(F.col("signal_delay") == 1).select(*by, "trade_date", "symbol"), bars, by)
    same_day = backtest_same_day(h.where(F.col("signal_delay") == 0).select(*by, "trade_date", "symbol"), bars, by)
    series = next_day.unionByName(same_day.select(*by, "trade_date", "port_ret")).join(cfg, "strategy_id")
    compound = nav_compound(series, by).withColumnRenamed("port_nav", "_compound")
    both = nav_geomean(compound, by).withColumnRenamed("port_nav", "_geomean")
    nav = F.when(F.col("nav_method") == "compound", F.col("_compound")).otherwise(F.col("_geomean"))
    return both.select("strategy_id", "trade_date", "port_ret", nav.alias("port_nav"))
