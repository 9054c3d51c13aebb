"""Measures built from single trades: equal-volume bars, portfolio risk and stored distinct counts.

Running sums over a busy symbol or day go by steps: each hour's (or minute's)
sum is taken first, those few sums give every hour its start, and rows are
only summed inside their own hour.  No task thus holds more than one hour of
one symbol's trades.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DISTINCT_LOG_SIZE = 14  # sketches of at most 16,384 registers: 0.8% standard error


def running_sums(rows: DataFrame, by: Sequence[str], step: Column, order: Sequence[str],
                 keyed: DataFrame | None = None, **values: str) -> DataFrame:
    """Add each new column: the sum of a value over the earlier rows of the same ``by`` keys.

    Rows are ordered by ``order``, which no two rows share; ``step`` cuts that
    order into stretches that a task can hold.  ``keyed`` has one row for each
    ``by`` keys; its other columns are added too, and rows of other keys left out.
    """
    stepped = rows.withColumn("_step", step)
    before = Window.partitionBy(*by).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stepped.groupBy(*by, "_step").agg(*[F.sum(v).alias(f"_sum_{n}") for n, v in values.items()])
              .select(*by, "_step", *[F.coalesce(F.sum(f"_sum_{n}").over(before), F.lit(0)).alias(f"_start_{n}") for n in values]))
    more = [] if keyed is None else [c for c in keyed.columns if c not in by]
    if more:  # met here, by steps, as a busy key's rows would otherwise all go to one task
        starts = starts.join(keyed, [*by])
    inside = Window.partitionBy(*by, "_step").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # Summed before the join, which then finds the rows in the order it needs and doesn't sort them again.
    summed = stepped.withColumns({f"_inside_{n}": F.coalesce(F.sum(v).over(inside), F.lit(0)) for n, v in values.items()})
    return summed.join(starts, [*by, "_step"]).select(
        *rows.columns, *[(F.col(f"_start_{n}") + F.col(f"_inside_{n}")).alias(n) for n in values], *more)


def volume_bars(trades: DataFrame, bars_a_day: int = 50) -> DataFrame:
    """Bars of each symbol that all hold the same number of shares, numbered from 1.

    That number is the symbol's mean daily volume over ``bars_a_day``, rounded
    up to a whole share.  Trades are laid end to end in order of ``trade_ts``
    and ``trade_id``; one that crosses an edge is split, and only the last bar
    may hold less.
    """
    size = (trades.groupBy("symbol", F.to_date("trade_ts").alias("day")).agg(F.sum("size").alias("_day"))
            .groupBy("symbol").agg(F.sum("_day").alias("_total"), F.count(F.lit(1)).alias("_days"))
            .select("symbol", F.expr(f"(_total + {bars_a_day} * _days - 1) div ({bars_a_day} * _days)").alias("_v")))
    laid = running_sums(trades.select("symbol", "trade_ts", "trade_id", "price", "size", "side"), ["symbol"],
                        F.date_trunc("hour", "trade_ts"), ["trade_ts", "trade_id"], size, _from="size")
    last = F.expr("(_from + size - 1) div _v")
    parts = (laid.withColumn("_bar", F.explode(F.sequence(F.expr("_from div _v"), last)))
             .withColumn("_part", F.least(F.col("_from") + F.col("size"), (F.col("_bar") + 1) * F.col("_v"))
                         - F.greatest("_from", F.col("_bar") * F.col("_v"))))
    part = F.col("_part")

    def shares(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, part)), F.lit(0)).cast("long")

    return parts.groupBy("symbol", (F.col("_bar") + 1).alias("bar_no")).agg(
        F.min("trade_ts").alias("start_ts"), F.max("trade_ts").alias("end_ts"), F.min_by("price", "_from").alias("open"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.max_by("price", "_from").alias("close"),
        F.sum(part).cast("long").alias("volume"), (F.sum(F.col("price") * part) / F.sum(part)).alias("vwap"),
        shares("B").alias("buy_volume"), shares("S").alias("sell_volume"))


def held_before(holdings: DataFrame, bar_dates: DataFrame, dates: DataFrame) -> DataFrame:
    """For each of ``dates`` the symbols held on the last bar date before it: trade_date, symbol."""
    day = F.datediff("trade_date", F.lit("1970-01-01"))
    before = Window.orderBy(day).rangeBetween(Window.unboundedPreceding, -1)  # two rows per trading day
    both = (bar_dates.select("trade_date", F.col("trade_date").alias("_bar")).unionByName(
        dates.select("trade_date", F.lit(None).cast("date").alias("_bar"))))
    last = (both.withColumn("_last", F.max("_bar").over(before)).where("_bar IS NULL")
            .select(F.col("trade_date").alias("_date"), "_last"))
    return (holdings.join(F.broadcast(last), F.col("trade_date") == F.col("_last"))
            .select(F.col("_date").alias("trade_date"), "symbol"))


def portfolio_covariance(trades: DataFrame, held: DataFrame) -> DataFrame:
    """Each day's variance of an equally weighted portfolio, from trades that never happen at the same moment.

    ``held`` lists each date's symbols.  A symbol's log returns run from trade
    to trade; two symbols' covariance is the sum of the products of all their
    returns whose intervals overlap.  Summed over all pairs of symbols that
    takes no join: an interval's partners are the ones that start before its
    end, less those that end by its start, so two running sums over the day's
    moments give the total.

    Columns: trade_date, n_held, n_traded (symbols with a return), port_var
    and own_var, the part that comes from symbols paired with themselves.
    """
    n = held.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n_held"))
    prices = (trades.withColumn("trade_date", F.to_date("trade_ts")).join(held, ["trade_date", "symbol"], "left_semi")
              .groupBy("trade_date", "symbol", "trade_ts").agg(F.max_by("price", "trade_id").alias("price")))
    series = Window.partitionBy("trade_date", "symbol").orderBy("trade_ts")
    returns = prices.select("trade_date", "symbol", F.lag("trade_ts").over(series).alias("start"), F.col("trade_ts").alias("end"),
                            F.ln(F.col("price") / F.lag("price").over(series)).alias("r")).where("start IS NOT NULL")
    own = returns.groupBy("trade_date").agg(F.count_distinct("symbol").alias("n_traded"), F.sum(F.col("r") * F.col("r")).alias("_own"))
    moments = returns.select("trade_date", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.col("r").alias("starts"), F.lit(0.0).alias("ends")),
        F.struct(F.col("end").alias("at"), F.lit(0.0).alias("starts"), F.col("r").alias("ends")))).alias("m"))
    moments = moments.groupBy("trade_date", "m.at").agg(F.sum("m.starts").alias("starts"), F.sum("m.ends").alias("ends"))
    sums = running_sums(moments, ["trade_date"], F.date_trunc("minute", "at"), ["at"], started="starts", ended="ends")
    pairs = F.col("ends") * F.col("started") - F.col("starts") * (F.col("ended") + F.col("ends"))
    total = sums.groupBy("trade_date").agg(F.sum(pairs).alias("_all"))
    squared = F.col("n_held") * F.col("n_held")
    return (n.join(own, "trade_date", "left").join(total, "trade_date", "left")
            .select("trade_date", "n_held", F.coalesce("n_traded", F.lit(0)).alias("n_traded"),
                    (F.coalesce("_all", F.lit(0.0)) / squared).alias("port_var"),
                    (F.coalesce("_own", F.lit(0.0)) / squared).alias("own_var")))


def daily_summaries(ticks: DataFrame) -> DataFrame:
    """One summary per date and venue: sketches of its distinct symbols and trades, of bounded size."""
    return ticks.groupBy(F.to_date("trade_ts").alias("trade_date"), "venue").agg(
        F.hll_sketch_agg("ts_code", DISTINCT_LOG_SIZE).alias("symbols"),
        F.hll_sketch_agg("trade_id", DISTINCT_LOG_SIZE).alias("trades"))


def trailing_distinct(summaries: DataFrame, dates: int = 5) -> DataFrame:
    """Distinct symbols and trades of each venue over each feed date and the ones before, ``dates`` in all.

    Summaries are merged, so what occurs on several dates counts once.
    """
    days = summaries.select("trade_date").distinct().select(
        "trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("_no"))  # one row per day
    ends = days.select(F.col("_no").alias("_end"), F.col("trade_date").alias("_date"))
    spread = summaries.join(F.broadcast(days), "trade_date").withColumn(
        "_end", F.explode(F.sequence(F.col("_no"), F.col("_no") + (dates - 1))))
    return (spread.join(F.broadcast(ends), "_end").groupBy(F.col("_date").alias("trade_date"), "venue")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("approx_symbols"),
                 F.hll_sketch_estimate(F.hll_union_agg("trades")).alias("approx_trades")))
