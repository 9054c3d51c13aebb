"""Cross-sectional scoring: z-scores, orientation, composites and top-N.

All per-date statistics are window aggregates partitioned by date, so the
whole step — z-scores of every factor, the composite and the rank — runs
after one shuffle by date.  A date's partition holds one row per listed
symbol, bounded by the size of the market, not by history length.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions import safe_ratio
from alphaloom.schemas import FACTOR_NAMES


@dataclass(frozen=True)
class FactorSpec:
    """One factor in a composite: column name, direction (+1/-1) and weight."""

    name: str
    direction: int = 1
    weight: float = 1.0


# The six factors with their directions: low volatility and low RSI are preferred.
DEFAULT_SPECS: tuple[FactorSpec, ...] = (
    FactorSpec("ret_1m", 1),
    FactorSpec("vol_20", -1),
    FactorSpec("ret_3m", 1),
    FactorSpec("rsi", -1),
    FactorSpec("roe_ttm", 1),
    FactorSpec("ep", 1),
)


def zscore(col: str, by: Sequence[str] = ("trade_date",), flat: float | None = 0.0) -> Column:
    """``(x - mean) / sd`` over the non-NULL values of the group.

    ``sd`` is the sample deviation.  NULL when ``x`` is NULL.  When the
    group's values are all equal (including a single value) the result is
    ``flat``; ``flat=None`` gives NULL there instead, as a plain division
    by a zero or missing deviation would.
    """
    w = Window.partitionBy(*by)
    x = F.col(col)
    mean = F.avg(x).over(w)
    sd = F.stddev_samp(x).over(w)
    plain = safe_ratio(x - mean, sd)
    if flat is None:
        return F.when(x.isNotNull(), plain)
    lo, hi = F.min(x).over(w), F.max(x).over(w)
    return F.when(x.isNull(), F.lit(None)).when(lo == hi, F.lit(float(flat))).otherwise(plain)


def standardize(df: DataFrame, cols: Iterable[str] = FACTOR_NAMES, by: Sequence[str] = ("trade_date",),
                flat: float | None = 0.0, prefix: str = "z_") -> DataFrame:
    """Add ``<prefix><col>`` z-scores of every column within each ``by`` group."""
    return df.withColumns({f"{prefix}{c}": zscore(c, by, flat) for c in cols})


def standardize_dates(df: DataFrame, cols: Sequence[str] = FACTOR_NAMES, flat: float = 0.0, prefix: str = "z_") -> DataFrame:
    """The z-scores of :func:`standardize` by date, for panels of any width.

    Each date's statistics are one small row, summed up map-side and joined
    back, so the panel itself is neither shuffled nor sorted by date.
    """
    stats = df.groupBy(F.col("trade_date").alias("_date")).agg(*[
        f(c).alias(f"_{name}_{c}") for c in cols
        for name, f in (("mean", F.avg), ("sd", F.stddev_samp), ("lo", F.min), ("hi", F.max))])
    z = {f"{prefix}{c}": F.when(F.col(c).isNull(), F.lit(None))
         .when(F.col(f"_lo_{c}") == F.col(f"_hi_{c}"), F.lit(float(flat)))
         .otherwise(safe_ratio(F.col(c) - F.col(f"_mean_{c}"), F.col(f"_sd_{c}"))) for c in cols}
    joined = df.join(F.broadcast(stats), F.col("trade_date") == F.col("_date"))  # one row per date
    return joined.select(*df.columns, *[v.alias(k) for k, v in z.items()])


def composite(specs: Sequence[FactorSpec], prefix: str = "z_", mean: bool = True) -> Column:
    """Signed z-scores combined into one score; NULL if any listed z is NULL.

    ``mean=True`` averages ``direction × z`` over the specs (the equal-weight
    score); ``mean=False`` sums ``direction × weight × z``.
    """
    terms = []
    for s in specs:
        z = F.col(f"{prefix}{s.name}") * F.lit(float(s.direction))
        terms.append(z if mean else z * F.lit(float(s.weight)))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total / F.lit(float(len(specs))) if mean else total


def with_rank(df: DataFrame, score: str = "total_score", by: Sequence[str] = ("trade_date",),
              digits: int | None = 9, name: str = "rank") -> DataFrame:
    """Position by descending score within each group, ties by symbol; NULL scores last."""
    key = F.round(F.col(score), digits) if digits is not None else F.col(score)
    w = Window.partitionBy(*by).orderBy(key.desc_nulls_last(), F.col("symbol").asc())
    return df.withColumn(name, F.row_number().over(w))


def select_top(df: DataFrame, n: int, score: str = "total_score", by: Sequence[str] = ("trade_date",),
               keep_unscored: bool = False, digits: int | None = 9) -> DataFrame:
    """Keep ranks 1..n of each group.

    ``n`` stays a literal so Spark plans a per-group limit that drops rows
    before the final sort.  Unscored rows are dropped first unless
    ``keep_unscored``.
    """
    rows = df if keep_unscored else df.where(F.col(score).isNotNull())
    return with_rank(rows, score, by, digits).where(F.col("rank") <= F.lit(n))


def select_portfolio(factors: DataFrame, n: int = 30, specs: Sequence[FactorSpec] = DEFAULT_SPECS,
                     flat: float | None = 0.0, keep_unscored: bool = False,
                     digits: int | None = 9) -> DataFrame:
    """Factor rows → top-``n`` holdings per date with ``total_score`` and ``rank``."""
    names = [s.name for s in specs]
    z = standardize(factors.select("symbol", "trade_date", *names), names, flat=flat)
    scored = z.select("trade_date", "symbol", composite(specs).alias("total_score"))
    held = select_top(scored, n, keep_unscored=keep_unscored, digits=digits)
    return held.select("trade_date", "symbol", "total_score", F.col("rank").cast("int"))


def cross_section_stats(factors: DataFrame, cols: Sequence[str] = FACTOR_NAMES) -> DataFrame:
    """Per (date, factor): count of non-NULL values, their mean and sample deviation.

    A grouped aggregate with map-side partial aggregation, then one row per
    factor by unpivoting the per-date result.
    """
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__sd")]
    per_date = factors.groupBy("trade_date").agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("factor"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("sd"))
        for c in cols]))
    return per_date.select("trade_date", stacked)
