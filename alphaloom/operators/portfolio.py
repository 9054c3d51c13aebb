"""Holdings → portfolio return series and NAV curves.

Heavy work (matching holdings to the return panel) is an equi-join keyed
by (symbol, date); adaptive execution picks a broadcast when the holdings
side turns out small and a sort-merge join otherwise.  What follows is one
row per date (and per portfolio ``by`` key): the running NAV windows are
partitioned by the portfolio key, or run in one task for a single
portfolio, whose series is bounded by the number of trading days.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.operators.factors import simple_return
from alphaloom.operators.windows import running


def trading_calendar(bars: DataFrame) -> DataFrame:
    """Distinct bar dates with ``day_no``, ``prev_date`` and ``next_date``.

    The distinct step aggregates map-side, so only one row per date and
    task is shuffled; the numbering then runs over the small date list.
    """
    dates = bars.select("trade_date").distinct()
    w = Window.orderBy("trade_date")
    return dates.select(
        "trade_date",
        F.row_number().over(w).cast("int").alias("day_no"),
        F.lag("trade_date").over(w).alias("prev_date"),
        F.lead("trade_date").over(w).alias("next_date"),
    )


def dates_from(first: DataFrame, calendar: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every calendar date from each key's ``_first`` date on.

    Expands day numbers with ``sequence`` and maps them back through an
    equi-join on ``day_no``, so no range or nested-loop join is planned.
    The calendar is one row per trading day (about 252 a year), a bounded
    size whatever the data volume, so it is broadcast.
    """
    cal = calendar.select("trade_date", "day_no")
    bounds = cal.select(F.col("trade_date").alias("_first"), "day_no",
                        F.max("day_no").over(Window.partitionBy()).alias("_n_days"))
    starts = first.join(F.broadcast(bounds), "_first")
    expanded = starts.select(*by, F.explode(F.sequence("day_no", "_n_days")).alias("day_no"))
    return expanded.join(F.broadcast(cal), "day_no").select(*by, "trade_date")


def symbol_returns(bars: DataFrame) -> DataFrame:
    """``ret`` = close / previous clean close - 1 per symbol; NULL on the first bar."""
    return bars.select("symbol", "trade_date", simple_return("close").alias("ret"))


def earned_next_day(holdings: DataFrame, returns: DataFrame, calendar: DataFrame,
                    by: Sequence[str] = ()) -> DataFrame:
    """Each holding's return on the next calendar date (``earn_date``).

    A holding with no bar on that date earns 0 and keeps its weight.  The
    calendar is one row per trading day, so it is broadcast.
    """
    cal = F.broadcast(calendar.select("trade_date", F.col("next_date").alias("earn_date")))
    moved = holdings.join(cal, "trade_date").where(F.col("earn_date").isNotNull())
    rets = returns.select("symbol", F.col("trade_date").alias("earn_date"), "ret",
                          F.lit(True).alias("_has_bar"))
    joined = moved.join(rets, ["symbol", "earn_date"], "left")
    earned = F.when(F.col("_has_bar").isNull(), F.lit(0.0)).otherwise(F.col("ret"))
    return joined.select(*by, "trade_date", "earn_date", "symbol", earned.alias("earned"))


def backtest_next_day(holdings: DataFrame, bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Equal-weight next-day backtest: ``trade_date, port_ret`` per later calendar date.

    Rows: a base row on the first holding date (``port_ret`` NULL), then one
    row per later calendar date with the mean earned return of the previous
    date's holdings (NULL when that date held nothing).
    """
    calendar = trading_calendar(bars)
    returns = symbol_returns(bars)
    earned = earned_next_day(holdings, returns, calendar, by)
    per_date = (earned.groupBy(*by, "earn_date")
                .agg(F.avg("earned").alias("port_ret"))
                .withColumnRenamed("earn_date", "trade_date"))
    first = holdings.groupBy(*by).agg(F.min("trade_date").alias("_first"))
    frame = dates_from(first, calendar, by)
    return frame.join(per_date, [*by, "trade_date"], "left").select(*by, "trade_date", "port_ret")


def backtest_same_day(holdings: DataFrame, bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Holdings earn their own bar's return on the signal date (look-ahead alignment).

    One row per holding date; ``port_ret`` is the mean of non-NULL returns.
    """
    returns = symbol_returns(bars)
    joined = holdings.join(returns, ["symbol", "trade_date"], "left")
    return joined.groupBy(*by, "trade_date").agg(F.avg("ret").alias("port_ret"))


def nav_compound(series: DataFrame, by: Sequence[str] = (), ret: str = "port_ret") -> DataFrame:
    """``port_nav`` = running product of ``1 + port_ret``; a NULL return counts as 0."""
    growth = F.lit(1.0) + F.coalesce(F.col(ret), F.lit(0.0))
    return series.withColumn("port_nav", F.product(growth).over(running(*by)))


def nav_geomean(series: DataFrame, by: Sequence[str] = (), ret: str = "port_ret") -> DataFrame:
    """``port_nav`` = exp of the running mean of ``ln(1 + r)`` (returns ≤ -1 skipped).

    NULL until the first usable return.
    """
    r = F.col(ret)
    log_growth = F.when(r > F.lit(-1.0), F.log1p(r))
    return series.withColumn("port_nav", F.exp(F.avg(log_growth).over(running(*by))))


def latest_holdings(holdings: DataFrame) -> DataFrame:
    """Holdings on the greatest date of the whole table (not each symbol's last date).

    The latest date is a one-row aggregate, broadcast into a semi join, so
    no value passes through the driver.
    """
    last = holdings.agg(F.max("trade_date").alias("trade_date"))
    return holdings.join(F.broadcast(last), "trade_date", "left_semi")


def holdings_count(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n_holdings"))


def holdings_turnover(holdings: DataFrame) -> DataFrame:
    """Names added and removed between consecutive rebalance dates.

    Each holding is tagged with the previous and next rebalance dates (a
    broadcast of the small date list), so membership on the neighbouring
    date is an equi-join instead of a self cross join.
    """
    dates = holdings.select("trade_date").distinct()
    w = Window.orderBy("trade_date")
    steps = dates.select("trade_date", F.lag("trade_date").over(w).alias("prev_date"),
                         F.lead("trade_date").over(w).alias("next_date"))
    h = holdings.select("trade_date", "symbol").join(F.broadcast(steps), "trade_date")
    before = holdings.select(F.col("trade_date").alias("prev_date"), "symbol",
                             F.lit(True).alias("held_before"))
    tagged = h.join(before, ["prev_date", "symbol"], "left")
    added = (tagged.where(F.col("prev_date").isNotNull())
             .groupBy("trade_date")
             .agg(F.count(F.lit(1)).alias("n_held"),
                  F.count(F.when(F.col("held_before").isNull(), 1)).alias("n_added")))
    after = holdings.select(F.col("trade_date").alias("next_date"), "symbol",
                            F.lit(True).alias("held_after"))
    # A name held on d but not on the next rebalance date counts as removed there.
    removed = (h.where(F.col("next_date").isNotNull())
               .join(after, ["next_date", "symbol"], "left")
               .groupBy(F.col("next_date").alias("trade_date"))
               .agg(F.count(F.when(F.col("held_after").isNull(), 1)).alias("n_removed")))
    return (added.join(removed, "trade_date", "left")
            .select("trade_date", "n_held", "n_added",
                    F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
                    (F.col("n_added") / F.col("n_held")).alias("turnover")))


def inverse_vol_weights(holdings: DataFrame, bars: DataFrame, lookback: int = 20) -> DataFrame:
    """Inverse-volatility weights of each rebalance date's holdings.

    ``vol`` is the sample deviation of the symbol's returns over its last
    ``lookback`` bars up to and including the rebalance date.  Holdings
    with NULL or zero vol get weight 0; if none has a positive vol, all
    get ``1 / n``.  Weights of a date sum to 1.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    rets = bars.select("symbol", "trade_date", simple_return("close").alias("r"))
    vols = rets.select("symbol", "trade_date",
                       F.stddev_samp("r").over(w.rowsBetween(-(lookback - 1), 0)).alias("vol"))
    j = holdings.select("trade_date", "symbol").join(vols, ["symbol", "trade_date"], "left")
    inv = F.when(F.col("vol") > 0, F.lit(1.0) / F.col("vol")).otherwise(F.lit(0.0))
    d = Window.partitionBy("trade_date")
    total = F.sum("_inv").over(d)
    n = F.count(F.lit(1)).over(d)
    staged = j.withColumn("_inv", inv)
    weight = F.when(total > 0, F.col("_inv") / total).otherwise(F.lit(1.0) / n)
    return staged.select("trade_date", "symbol", "vol", weight.alias("weight"))


def holding_spells(holdings: DataFrame, bars: DataFrame, stop: float = -0.10) -> DataFrame:
    """Every holding with its spell's ``entry_date``, the return since then and whether a stop was reached.

    A spell is a maximal run of consecutive rebalance dates on which a
    symbol is held (gaps and islands over the rebalance-date number).  The
    entry close is the close on the spell's first date.  ``stopped`` holds
    from the first date on which ``run_ret`` is ``stop`` or less (to 9
    decimals, so that a loss of exactly the stop counts) to the spell's end.
    """
    dates = holdings.select("trade_date").distinct()
    numbered = dates.select("trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("k"))
    h = holdings.select("trade_date", "symbol").join(F.broadcast(numbered), "trade_date")
    h = h.join(bars.select("symbol", "trade_date", "close"), ["symbol", "trade_date"])
    ws = Window.partitionBy("symbol").orderBy("k")
    spells = h.withColumn("_island", F.col("k") - F.row_number().over(ws))
    wi = Window.partitionBy("symbol", "_island").orderBy("k")
    staged = spells.select(
        "symbol", "trade_date", "k", "_island",
        F.first("trade_date").over(wi).alias("entry_date"),
        (F.col("close") / F.first("close").over(wi) - F.lit(1.0)).alias("run_ret"))
    reached = F.coalesce(F.round("run_ret", 9) <= F.lit(stop), F.lit(False))
    return staged.select("symbol", "trade_date", "entry_date", "run_ret", F.max(reached).over(wi).alias("stopped"))


def stop_loss_flags(holdings: DataFrame, bars: DataFrame, stop: float = -0.10) -> DataFrame:
    """Holding spells whose loss from entry reaches ``stop``, with the first date it does."""
    hit = holding_spells(holdings, bars, stop).where("stopped")
    first_hit = hit.groupBy("symbol", "entry_date").agg(
        F.min_by(F.struct("trade_date", "run_ret"), "trade_date").alias("_h"))
    return first_hit.select("symbol", "entry_date", F.col("_h.trade_date").alias("stop_date"),
                            F.col("_h.run_ret").alias("stop_ret"))


def backtest_weighted(holdings: DataFrame, bars: DataFrame, **results: Column) -> DataFrame:
    """Next-day backtest of holdings with sizes of their own: ``trade_date`` and ``results`` per calendar date.

    ``results`` are aggregates over the previous date's holdings, with their
    columns and ``earned``, each one's return.  The first holding date and
    dates after one without holdings have nulls.
    """
    carried = [c for c in holdings.columns if c not in ("trade_date", "symbol")]
    calendar = trading_calendar(bars)
    earned = earned_next_day(holdings, symbol_returns(bars), calendar, carried)
    per_date = earned.groupBy(F.col("earn_date").alias("trade_date")).agg(*[c.alias(n) for n, c in results.items()])
    first = holdings.agg(F.min("trade_date").alias("_first"))
    return dates_from(first, calendar).join(per_date, "trade_date", "left")


def risk_managed_series(holdings: DataFrame, bars: DataFrame, stop: float = -0.10, lookback: int = 20) -> DataFrame:
    """Daily return of holdings sized by inverse volatility and left once they reach a stop.

    A stopped holding stays out until its spell ends; its weight is cash that
    earns nothing (``cash``), and the other weights stay as they are.
    """
    sized = inverse_vol_weights(holdings, bars, lookback).select("trade_date", "symbol", "weight")
    spells = holding_spells(holdings, bars, stop).select("trade_date", "symbol", "stopped")
    weight = F.col("weight")
    return backtest_weighted(
        sized.join(spells, ["trade_date", "symbol"]), bars,
        port_ret=F.sum(F.when(F.col("stopped"), 0.0).otherwise(weight * F.coalesce("earned", F.lit(0.0)))),
        cash=F.least(F.sum(F.when(F.col("stopped"), weight).otherwise(0.0)), F.lit(1.0)))
