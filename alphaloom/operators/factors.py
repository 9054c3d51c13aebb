"""Per-symbol time-series factors on clean bars.

All factors of one symbol come from windows over the same partitioning
(symbol) and order (date), so Spark evaluates them after a single shuffle
and sort — none if the input is already partitioned by symbol, as clean
bars are.  Offsets count rows, not calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.functions import gain_loss, ratio_change, safe_ratio
from alphaloom.operators.windows import series, trailing
from alphaloom.schemas import FACTOR_NAMES
from alphaloom.shipping import ship_by_value

ship_by_value(__name__)

ROE_PLACEHOLDER = 0.12
EPS_PLACEHOLDER = 0.5


def lagged(col: str, n: int, key: str = "symbol") -> Column:
    """Value ``n`` rows earlier in the symbol's series."""
    return F.lag(col, n).over(series(key))


def momentum(col: str = "close", n: int = 20, key: str = "symbol") -> Column:
    """``(c - c[-n]) / c[-n]``; NULL for the first ``n`` rows or a zero divisor."""
    prev = lagged(col, n, key)
    return safe_ratio(F.col(col) - prev, prev)


def rolling_std(col: str = "close", n: int = 20, key: str = "symbol") -> Column:
    """Sample deviation over the ``n`` rows before this one; NULL with under two rows."""
    return F.stddev_samp(col).over(trailing(n, key))


def simple_return(col: str = "close", key: str = "symbol") -> Column:
    """``c / c[-1] - 1`` across any calendar gap; NULL on the first row."""
    return ratio_change(F.col(col), lagged(col, 1, key))


def forward_return(col: str = "close", h: int = 1, key: str = "symbol") -> Column:
    """``c[+h] / c - 1``: the return earned over the next ``h`` bars; NULL when absent."""
    return ratio_change(F.lead(col, h).over(series(key)), F.col(col))


def with_rsi(df: DataFrame, col: str = "close", n: int = 14, no_loss: float | None = 100.0,
             key: str = "symbol", name: str = "rsi") -> DataFrame:
    """Relative strength index from plain sums over the ``n`` previous rows.

    gain and loss are the up and down parts of ``c - c[-1]`` (0 on the first
    row); their sums over the ``n`` rows before this one are divided by ``n``.
    With no loss the index is ``no_loss`` when there was a gain and NULL when
    the frame was flat.  Pass ``no_loss=None`` for NULL in both cases.
    """
    change = F.col(col) - lagged(col, 1, key)
    gain, loss = gain_loss(change)
    staged = df.withColumns({"_gain": gain, "_loss": loss})
    w = trailing(n, key)
    g = F.sum("_gain").over(w) / F.lit(float(n))
    l_ = F.sum("_loss").over(w) / F.lit(float(n))
    base = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + safe_ratio(g, l_))
    if no_loss is None:
        rsi = base
    else:
        rsi = F.when(l_ == 0, F.when(g > 0, F.lit(float(no_loss)))).otherwise(base)
    return staged.withColumn(name, rsi).drop("_gain", "_loss")


def compute_factors(bars: DataFrame, rsi_no_loss: float | None = 100.0,
                    eps=EPS_PLACEHOLDER, roe=ROE_PLACEHOLDER) -> DataFrame:
    """Clean bars → the six factors, one row per bar (warm-up rows kept).

    ``eps`` and ``roe`` may be numbers (the placeholders) or Columns of
    ``bars`` holding point-in-time fundamentals.
    """
    eps_col = eps if isinstance(eps, Column) else F.lit(float(eps))
    roe_col = roe if isinstance(roe, Column) else F.lit(float(roe))
    with_series = bars.select(
        "symbol", "trade_date", "close",
        momentum("close", 20).alias("ret_1m"),
        rolling_std("close", 20).alias("vol_20"),
        momentum("close", 60).alias("ret_3m"),
        roe_col.alias("roe_ttm"),
        safe_ratio(eps_col, F.col("close")).alias("ep"),
    )
    with_rsi_col = with_rsi(with_series, "close", 14, no_loss=rsi_no_loss)
    return with_rsi_col.select("symbol", "trade_date", *FACTOR_NAMES)


def _wilder_series(pdf, n: int):
    """Wilder's recursion over one symbol's rows (already in date order)."""
    import numpy as np

    gain = pdf["_gain"].to_numpy(dtype="float64")
    loss = pdf["_loss"].to_numpy(dtype="float64")
    out = np.full(len(pdf), np.nan)
    if len(pdf) > n:
        ag = gain[1:n + 1].mean()
        al = loss[1:n + 1].mean()
        k = (n - 1) / n
        for t in range(n, len(pdf)):
            if t > n:
                ag = k * ag + gain[t] / n
                al = k * al + loss[t] / n
            if al > 0:
                out[t] = 100.0 - 100.0 / (1.0 + ag / al)
            elif ag > 0:
                out[t] = 100.0
    return out


def wilder_rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    """RSI with Wilder's recursive smoothing, per symbol.

    Row ``n+1`` is seeded with the mean gain and loss of rows 2..n+1; each
    later row applies ``a_t = ((n-1) a_{t-1} + x_t) / n``.  Rows 1..n are
    NULL; with no loss the index is 100 after a gain and NULL when flat.

    Price changes are computed on Spark; the recursion, which each row
    feeds into the next, runs per symbol in a grouped Pandas function.  A
    group is one symbol's daily history, bounded by the number of trading
    days, and the bars are already partitioned by symbol, so grouping adds
    no extra shuffle of the panel.
    """
    import pandas as pd

    w = series()
    change = F.col("close") - F.lag("close").over(w)
    gain, loss = gain_loss(change)
    staged = bars.select("symbol", "trade_date", gain.alias("_gain"), loss.alias("_loss"))

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date", kind="mergesort").reset_index(drop=True)
        rsi = _wilder_series(pdf, n)
        return pd.DataFrame({"symbol": pdf["symbol"], "trade_date": pdf["trade_date"],
                             "rsi_wilder": rsi})

    out = staged.groupBy("symbol").applyInPandas(
        per_symbol, "symbol string, trade_date date, rsi_wilder double")
    return out.withColumn("rsi_wilder", F.when(~F.isnan("rsi_wilder"), F.col("rsi_wilder")))
