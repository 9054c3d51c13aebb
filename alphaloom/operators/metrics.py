"""Performance metrics of NAV curves.

A NAV curve has one row per date (per portfolio ``by`` key), so every
metric is a window over the curve followed by one grouped aggregate.  With
a ``by`` key many curves — one per strategy or per export file — are
measured in the same job, each in its own partition.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions import fixed_decimals, percent_text, safe_ratio
from alphaloom.operators.windows import running

PERIODS = 252
RISK_FREE = 0.025
_SQRT_P = math.sqrt(PERIODS)


def drawdown_series(nav: DataFrame, by: Sequence[str] = (), nav_col: str = "port_nav") -> DataFrame:
    """Running peak and ``(peak - nav) / peak`` on each date with a NAV."""
    rows = nav.where(F.col(nav_col).isNotNull())
    peak = F.max(nav_col).over(running(*by))
    return (rows.withColumn("peak_nav", peak)
            .withColumn("drawdown", safe_ratio(F.col("peak_nav") - F.col(nav_col), F.col("peak_nav"))))


def sql_metrics(nav: DataFrame, by: Sequence[str] = (), periods: int = PERIODS,
                rf: float = RISK_FREE) -> DataFrame:
    """Arithmetic annual return, volatility, Sharpe, NAV extremes and range drawdown.

    ``range_drawdown`` ignores time order: ``(max - min) / max``.
    """
    r = F.col("port_ret")
    agg = nav.groupBy(*by).agg(
        (F.avg(r) * F.lit(float(periods))).alias("annual_return"),
        (F.stddev_samp(r) * F.lit(math.sqrt(periods))).alias("annual_vol"),
        F.max("port_nav").alias("max_nav"),
        F.min("port_nav").alias("min_nav"),
    )
    return agg.select(
        *by, "annual_return", "annual_vol",
        safe_ratio(F.col("annual_return") - F.lit(rf), F.col("annual_vol")).alias("sharpe"),
        "max_nav", "min_nav",
        safe_ratio(F.col("max_nav") - F.col("min_nav"), F.col("max_nav")).alias("range_drawdown"),
    )


def performance_report(nav: DataFrame, by: Sequence[str] = (), periods: int = PERIODS,
                       rf: float = RISK_FREE, count_intervals: bool = True,
                       vol_when_short: float | None = None) -> DataFrame:
    """Total and annualized return, volatility, Sharpe, max drawdown and period.

    Uses rows with a NAV in date order; no row for fewer than two.  The
    annual return is ``(1 + total)^(periods / k) - 1`` with ``k`` the number
    of intervals (``count_intervals``) or of points.  Volatility is the
    sample deviation of returns × √periods — NULL, or ``vol_when_short``,
    under two returns.  Sharpe is 0 unless volatility is positive.
    """
    dd = drawdown_series(nav, by)
    agg = dd.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min_by("port_nav", "trade_date").alias("_first"),
        F.max_by("port_nav", "trade_date").alias("_last"),
        F.stddev_samp("port_ret").alias("_sd"),
        F.max("drawdown").alias("_mdd"),
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
    ).where(F.col("n_points") >= 2)
    total = safe_ratio(F.col("_last"), F.col("_first")) - F.lit(1.0)
    k = (F.col("n_points") - 1) if count_intervals else F.col("n_points")
    vol = F.col("_sd") * F.lit(math.sqrt(periods))
    if vol_when_short is not None:
        vol = F.coalesce(vol, F.lit(float(vol_when_short)))
    out = agg.select(
        *by,
        total.alias("total_ret"),
        vol.alias("ann_vol"),
        F.coalesce(F.col("_mdd"), F.lit(0.0)).alias("mdd"),
        "start_date", "end_date", F.col("n_points").cast("bigint").alias("n_points"),
        k.alias("_k"),
    )
    ann = F.pow(F.lit(1.0) + F.col("total_ret"), F.lit(float(periods)) / F.col("_k")) - F.lit(1.0)
    out = out.withColumn("ann_ret", ann)
    sharpe = F.when(F.col("ann_vol") > 0, (F.col("ann_ret") - F.lit(rf)) / F.col("ann_vol")).otherwise(F.lit(0.0))
    return out.select(*by, "total_ret", "ann_ret", "ann_vol", sharpe.alias("sharpe"), "mdd",
                      "start_date", "end_date", "n_points")


def metric_labels(metrics: DataFrame, names: Sequence[str] = ("annual_return", "annual_vol", "sharpe",
                                                              "range_drawdown")) -> DataFrame:
    """One row per metric with a 4-decimal ratio text and a 2-decimal percentage text."""
    stacked = F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]))
    rows = metrics.select(stacked)
    return rows.select("metric", "value",
                       fixed_decimals("value", 4).alias("ratio_text"),
                       percent_text("value", 2).alias("pct_text"))


def return_histogram(values: DataFrame, col: str = "port_ret", bins: int = 20) -> DataFrame:
    """Equal-width histogram of the non-NULL values of ``col``.

    Bin ``i`` covers ``[lo + (i-1)w, lo + i w)``; the last bin also holds the
    maximum.  All bins are reported, empty ones with ``n = 0``.  Equal
    minimum and maximum give a single bin.  The bounds are a one-row
    aggregate, broadcast to the values.
    """
    v = values.where(F.col(col).isNotNull()).select(F.col(col).alias("v"))
    stats = v.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"), F.count(F.lit(1)).alias("cnt"))
    stats = stats.where(F.col("cnt") > 0).select(
        "lo0", "hi0", ((F.col("hi0") - F.col("lo0")) / F.lit(float(bins))).alias("w"),
        F.when(F.col("hi0") > F.col("lo0"), F.lit(bins)).otherwise(F.lit(1)).alias("nb"))
    idx = F.when(F.col("nb") == 1, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo0")) / F.col("w")).cast("int") + 1, F.lit(bins)))
    # ``stats`` is one row; joining on a constant key broadcasts it to every task.
    counts = (v.withColumn("_k", F.lit(1))
              .join(F.broadcast(stats.withColumn("_k", F.lit(1))), "_k").select(idx.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    frame = stats.select("*", F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"))
    lo = F.when(F.col("nb") == 1, F.col("lo0")).otherwise(
        F.col("lo0") + (F.col("bin") - 1).cast("double") * F.col("w"))
    hi = F.when((F.col("nb") == 1) | (F.col("bin") == F.col("nb")), F.col("hi0")).otherwise(
        F.col("lo0") + F.col("bin").cast("double") * F.col("w"))
    return (frame.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _compound(ret: Column) -> Column:
    return F.product(F.lit(1.0) + F.coalesce(ret, F.lit(0.0))) - F.lit(1.0)


def yearly_performance(nav: DataFrame) -> DataFrame:
    """Calendar-year compounded return, volatility and within-year drawdown."""
    with_year = nav.withColumn("year", F.year("trade_date").cast("int"))
    dd = drawdown_series(with_year, ["year"])
    base = with_year.groupBy("year").agg(
        _compound(F.col("port_ret")).alias("ret"),
        (F.stddev_samp("port_ret") * F.lit(_SQRT_P)).alias("ann_vol"),
        F.count(F.lit(1)).alias("n_days"),
    )
    mdd = dd.groupBy("year").agg(F.max("drawdown").alias("mdd"))
    return (base.join(mdd, "year", "left")
            .select("year", "ret", "ann_vol", F.coalesce("mdd", F.lit(0.0)).alias("mdd"), "n_days"))


def monthly_returns(nav: DataFrame) -> DataFrame:
    """Compounded return of each calendar month with rows."""
    return (nav.groupBy(F.year("trade_date").cast("int").alias("year"),
                        F.month("trade_date").cast("int").alias("month"))
            .agg(_compound(F.col("port_ret")).alias("ret")))


def rolling_sharpe(nav: DataFrame, window: int = PERIODS, periods: int = PERIODS,
                   rf: float = RISK_FREE) -> DataFrame:
    """Trailing arithmetic Sharpe over this row and the ``window - 1`` before it."""
    w = Window.orderBy("trade_date").rowsBetween(-(window - 1), 0)
    r = F.col("port_ret")
    rows = F.count(F.lit(1)).over(w)
    n_ret = F.count(r).over(w)
    sd = F.stddev_samp(r).over(w)
    value = (F.avg(r).over(w) * F.lit(float(periods)) - F.lit(rf)) / (sd * F.lit(math.sqrt(periods)))
    ok = (rows >= window) & (n_ret >= 2) & (sd > 0)
    return nav.select("trade_date", F.when(ok, value).alias("rolling_sharpe"))
