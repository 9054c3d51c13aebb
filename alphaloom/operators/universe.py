"""Index-universe membership applied to the bar panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def universe_panel(bars: DataFrame, members: DataFrame, universe: str) -> DataFrame:
    """Bars of symbols that are members of ``universe`` on the bar's date.

    A member spell covers ``in_date`` (inclusive) to ``out_date`` (exclusive,
    NULL = still a member).  A left-semi join keeps each bar at most once,
    however many spells overlap.  The join is keyed on the symbol; the date
    test is a residual condition on the matched spells.
    """
    spells = members.where(F.col("universe") == F.lit(universe)).select(
        F.col("ts_code").alias("_code"), "in_date", "out_date")
    cond = ((F.col("symbol") == F.col("_code")) & (F.col("in_date") <= F.col("trade_date"))
            & (F.col("out_date").isNull() | (F.col("trade_date") < F.col("out_date"))))
    return bars.join(spells, cond, "left_semi")


def universe_coverage(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Per distinct (universe, member): bar count and first and last bar date (0/NULL if none)."""
    per_symbol = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_bars"), F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"))
    pairs = members.select("universe", F.col("ts_code").alias("symbol")).distinct()
    return (pairs.join(per_symbol, "symbol", "left")
            .select("universe", "symbol", F.coalesce("n_bars", F.lit(0)).cast("bigint").alias("n_bars"),
                    "first_date", "last_date"))
