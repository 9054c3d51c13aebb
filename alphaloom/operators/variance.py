"""Portfolio weights with the least expected variance.

A date's holdings are few and their recent returns fill a small table, so each
date is one small optimization; the dates are spread over the cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.operators.portfolio import symbol_returns, trading_calendar
from alphaloom.shipping import ship_by_value

ship_by_value(__name__)


def shrunk_covariance(returns: np.ndarray, shrinkage: float) -> np.ndarray:
    """Sample covariance of the rows of ``returns``, drawn towards equal variances without covariance."""
    n, dates = returns.shape
    sample = np.atleast_2d(np.cov(returns)) if dates > 1 else np.zeros((n, n))
    return (1 - shrinkage) * sample + shrinkage * np.trace(sample) / n * np.eye(n)


def least_variance(covariance: np.ndarray) -> np.ndarray:
    """Weights, none negative and summing to 1, that minimize ``w' C w`` for a positive definite C.

    Up to a factor the weights minimize ``x' C x / 2 - sum(x)`` over x >= 0.
    Holdings enter one at a time, the one that would lower that most; whoever
    would have to go negative leaves again.
    """
    n = len(covariance)
    scale = np.trace(covariance) / n
    if not scale > 0:
        return np.full(n, 1 / n)
    c = covariance / scale
    x, used = np.zeros(n), np.zeros(n, bool)
    for _ in range(30 * n):
        gain = np.where(used, -np.inf, 1 - c @ x)
        if gain.max() <= 1e-12:
            break
        used[gain.argmax()] = True
        while True:
            goal = np.zeros(n)
            goal[used] = np.linalg.solve(c[np.ix_(used, used)], np.ones(used.sum()))
            low = used & (goal <= 0)
            if not low.any():
                break
            step = (x[low] / (x[low] - goal[low])).min()
            x = x + step * (goal - x)
            used &= x > 1e-15
            x[~used] = 0
        x = goal
    return x / x.sum()


def minimum_variance_weights(holdings: DataFrame, bars: DataFrame, dates: int = 60, shrinkage: float = 0.1) -> DataFrame:
    """``trade_date, symbol, weight, variance`` of every holding; ``variance`` is the whole portfolio's.

    The covariance comes from the returns on the last ``dates`` calendar dates
    up to the holding date (a missing return counts as 0).
    """
    days = F.broadcast(trading_calendar(bars).select("trade_date", "day_no"))  # one row per trading day
    recent = holdings.select("trade_date", "symbol").join(days, "trade_date").select(
        "trade_date", "symbol", F.explode(F.sequence(F.greatest(F.col("day_no") - (dates - 1), F.lit(1)), "day_no")).alias("day_no"))
    returns = symbol_returns(bars).join(days, "trade_date").select("symbol", "day_no", "ret")
    series = (recent.join(returns, ["symbol", "day_no"], "left").groupBy("trade_date", "symbol")
              .agg(F.sort_array(F.collect_list(F.struct("day_no", F.coalesce("ret", F.lit(0.0)).alias("ret")))).alias("_r"))
              .select("trade_date", "symbol", F.transform("_r", lambda r: r["ret"]).alias("returns")))

    def weigh(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("symbol", ignore_index=True)
        covariance = shrunk_covariance(np.stack(held["returns"].to_numpy()), shrinkage)
        weights = least_variance(covariance)
        return held[["trade_date", "symbol"]].assign(weight=weights, variance=float(weights @ covariance @ weights))

    return series.groupBy("trade_date").applyInPandas(
        weigh, "trade_date date, symbol string, weight double, variance double")
