"""Audits of the cleaning step and of clean bars.

All audits reuse the cleaning rules of :mod:`alphaloom.operators.clean`
through :func:`flag_raw_bars`, which marks every raw row with its fate in
one pass: a single shuffle by symbol and one sort by (date, version).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.operators.clean import parse_raw_bars, version_order
from alphaloom.schemas import PRICE_COLUMNS, RAW_BAR_COLUMNS

# Raw columns in stored order, as named after parse_raw_bars.
_RAW_AS_PARSED = ["raw_ts_code", "raw_trade_date"] + [f"{c}_text" for c in PRICE_COLUMNS] + [
    "extract", "loaded_at"]


def flag_raw_bars(raw: DataFrame) -> DataFrame:
    """Every distinct raw row with its number of ``copies`` and its fate under the cleaning rules.

    Exact repeats are collapsed by a grouped count that aggregates
    map-side, so a hot group of copies never lands in one task; the fate is
    then decided on distinct rows with one shuffle by symbol.  Adds
    ``valid_date``; ``is_kept`` (the version cleaning keeps for its key);
    ``kept_dropped`` (the key's kept version has no close to fill, so
    cleaning drops it) and ``filled`` (the kept close was NULL and filled).
    """
    distinct = raw.groupBy(*RAW_BAR_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    parsed = parse_raw_bars(distinct, keep=("copies",))
    w = Window.partitionBy("symbol").orderBy(F.col("trade_date"), *version_order())
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_date = F.lag("trade_date").over(w)
    valid = F.col("trade_date").isNotNull()
    marked = parsed.withColumn(
        "is_kept", valid & (prev_date.isNull() | (prev_date != F.col("trade_date"))))
    # Within the sort order the kept version leads its date, so the running
    # last kept close is this date's kept close, filled from earlier dates.
    kept_close = F.last(F.when(F.col("is_kept"), F.col("close")), ignorenulls=True).over(run)
    flagged = marked.select("*", valid.alias("valid_date"), kept_close.alias("filled_close"))
    return flagged.select(
        "*",
        (F.col("valid_date") & F.col("filled_close").isNull()).alias("kept_dropped"),
        (F.col("is_kept") & F.col("close").isNull() & F.col("filled_close").isNotNull()).alias("filled"),
    )


def quarantine_bad_bars(raw: DataFrame) -> DataFrame:
    """Every raw row cleaning does not keep, with the reason, raw text unchanged.

    Reasons, in order: ``bad_date``, ``duplicate`` (a copy of the kept
    version), ``superseded`` (another version was kept) and ``no_close``
    (the kept version had no close to fill).  Clean rows plus quarantined
    rows equal the raw rows in number.  Each distinct row is expanded back
    to its copies only at the end.
    """
    flagged = flag_raw_bars(raw)
    n = F.col("copies")
    # Position 1 of a kept version is the kept row itself; later positions are its copies.
    first_reason = (F.when(~F.col("valid_date"), F.lit("bad_date"))
                    .when(~F.col("is_kept"), F.lit("superseded"))
                    .when(F.col("kept_dropped"), F.lit("no_close")))
    other_reason = (F.when(~F.col("valid_date"), F.lit("bad_date"))
                    .when(~F.col("is_kept"), F.lit("superseded"))
                    .otherwise(F.lit("duplicate")))
    reasons = F.array_compact(F.concat(
        F.array(first_reason), F.array_repeat(other_reason, (n - 1).cast("int"))))
    out = flagged.select("*", F.explode(reasons).alias("reason"))
    return out.select(
        F.col("raw_ts_code").alias("ts_code"), F.col("raw_trade_date").alias("trade_date"),
        *[F.col(f"{c}_text").alias(c) for c in PRICE_COLUMNS],
        "extract", "loaded_at", "reason")


REPORT_CHECKS = ["total_rows", "exact_repeats", "bad_date", "bad_close", "superseded", "filled_close",
                 "dropped_leading", "clean_rows"]


def raw_bar_quality_report(raw: DataFrame) -> DataFrame:
    """Counts of each defect class met while cleaning raw bars (one row per check)."""
    flagged = flag_raw_bars(raw)
    n = F.col("copies")
    counts = flagged.agg(
        F.sum(n).alias("total_rows"),
        (F.sum(n) - F.count(F.lit(1))).alias("exact_repeats"),
        F.coalesce(F.sum(F.when(~F.col("valid_date"), n)), F.lit(0)).alias("bad_date"),
        F.coalesce(F.sum(F.when(F.col("valid_date") & F.col("close").isNull(), n)), F.lit(0)).alias("bad_close"),
        F.count(F.when(F.col("valid_date") & ~F.col("is_kept"), 1)).alias("superseded"),
        F.count(F.when(F.col("filled"), 1)).alias("filled_close"),
        F.count(F.when(F.col("is_kept") & F.col("kept_dropped"), 1)).alias("dropped_leading"),
        F.count(F.when(F.col("is_kept") & ~F.col("kept_dropped"), 1)).alias("clean_rows"),
    )
    stacked = F.inline(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("n"))
                                 for c in REPORT_CHECKS]))
    return counts.select(stacked)


def restated_bars(raw: DataFrame) -> DataFrame:
    """Keys delivered in more than one differing version, with first and final close.

    ``first_close`` is the close of the earliest version (earliest
    ``loaded_at``, then smallest extract); ``last_close`` that of the version
    cleaning keeps.  Copies count once.
    """
    parsed = parse_raw_bars(raw.select(*RAW_BAR_COLUMNS).distinct()).where(F.col("trade_date").isNotNull())
    order_cols = ["loaded_at", "extract", "close_text", "open_text", "high_text", "low_text",
                  "vol_text", "amount_text"]
    version = F.struct(*[F.col(c) for c in order_cols])
    agg = parsed.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("close", version).alias("first_close"),
        F.max_by("close", version).alias("last_close"),
    )
    return agg.where(F.col("n_versions") >= 2).select(
        "symbol", "trade_date", F.col("n_versions").cast("bigint"), "first_loaded_at", "last_loaded_at",
        "first_close", "last_close")


def missing_bar_report(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per symbol: calendar days without a bar inside its span, and the longest run of them.

    ``calendar`` carries ``trade_date`` and ``day_no`` (one row per trading
    day, broadcast).  A gap between consecutive bars spans
    ``day_no - previous day_no - 1`` missing days.
    """
    numbered = bars.select("symbol", "trade_date").join(
        F.broadcast(calendar.select("trade_date", "day_no")), "trade_date")
    w = Window.partitionBy("symbol").orderBy("day_no")
    gaps = numbered.withColumn("gap", F.col("day_no") - F.lag("day_no").over(w) - 1)
    agg = gaps.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"),
        (F.max("day_no") - F.min("day_no") + 1 - F.count(F.lit(1))).alias("n_missing"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"))
    return agg.select("symbol", "first_date", "last_date", F.col("n_bars").cast("bigint"),
                      F.col("n_missing").cast("bigint"), F.col("longest_gap").cast("int"))


def ohlc_consistency_check(bars: DataFrame) -> DataFrame:
    """One row per (bar, issue) where prices or volumes contradict each other.

    NULLs take no part in a comparison (``greatest``/``least`` skip them).
    """
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    issues = [
        ("high_below", h < F.greatest(o, c, lo)),
        ("low_above", lo > F.least(o, c, h)),
        ("non_positive_price", (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)),
        ("negative_volume", (F.col("vol") < 0) | (F.col("amount") < 0)),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in issues])
    return (bars.select("symbol", "trade_date", F.explode(F.array_compact(flags)).alias("issue")))
