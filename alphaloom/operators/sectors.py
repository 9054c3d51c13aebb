"""Industry and sector views of factors and holdings.

Reference tables (security master, industry list) are small and keyed by
symbol or industry code; they are joined by key and left to adaptive
execution to broadcast.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.operators.scoring import zscore
from alphaloom.schemas import FACTOR_NAMES

UNCLASSIFIED = "Unclassified"


def with_sector(df: DataFrame, securities: DataFrame, industries: DataFrame) -> DataFrame:
    """Add ``sector``: the symbol's industry's sector, or ``Unclassified`` when unknown."""
    sec = securities.select(F.col("ts_code").alias("symbol"), "industry_code")
    ind = industries.select("industry_code", "sector")
    j = df.join(sec, "symbol", "left").join(ind, "industry_code", "left")
    return j.withColumn("sector", F.coalesce("sector", F.lit(UNCLASSIFIED))).drop("industry_code")


def industry_neutral_zscores(factors: DataFrame, securities: DataFrame,
                             cols: Sequence[str] = FACTOR_NAMES) -> DataFrame:
    """Z-scores of each factor within (date, industry); unknown industries form one NULL group."""
    sec = securities.select(F.col("ts_code").alias("symbol"), "industry_code")
    j = factors.join(sec, "symbol", "left")
    by = ("trade_date", "industry_code")
    return j.select("symbol", "trade_date", "industry_code",
                    *[zscore(c, by, 0.0).alias(f"z_{c}") for c in cols])


def sector_exposure(holdings: DataFrame, securities: DataFrame, industries: DataFrame) -> DataFrame:
    """Share of each sector among each rebalance date's holdings."""
    tagged = with_sector(holdings, securities, industries)
    per = tagged.groupBy("trade_date", "sector").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("trade_date"))
    return per.select("trade_date", "sector", F.col("n").cast("bigint"), (F.col("n") / total).alias("weight"))


def sector_attribution(earned: DataFrame, securities: DataFrame, industries: DataFrame) -> DataFrame:
    """Each day's portfolio return split into sector contributions.

    ``earned`` holds one row per holding with ``earn_date`` and ``earned``
    (see :func:`alphaloom.operators.portfolio.earned_next_day`).  A
    sector's contribution is the sum of its holdings' earned returns over
    the number of all holdings of the previous date.
    """
    tagged = with_sector(earned, securities, industries)
    per = tagged.groupBy("earn_date", "sector").agg(F.count(F.lit(1)).alias("n"),
                                                   F.sum("earned").alias("_sum"))
    total = F.sum("n").over(Window.partitionBy("earn_date"))
    return per.select(F.col("earn_date").alias("trade_date"), "sector", F.col("n").cast("bigint"),
                      (F.col("_sum") / total).alias("contribution"))
