"""Incremental maintenance of the clean bar table and the factor table.

The clean table alone cannot absorb a restated bar: once a close has been
forward-filled, the table no longer says which closes were delivered and
which were filled.  So the bar store keeps the *kept versions* (one row per
(symbol, date) with the delivered close and the version fields), and the
clean table is derived from it.  A merge only recomputes the symbols that
received new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaloom.operators.clean import forward_fill, parse_raw_bars, version_order, with_sequence
from alphaloom.schemas import CLEAN_BAR_COLUMNS, CLEAN_BARS, FACTOR_NAMES

VERSION_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "vol", "amount",
                   "open_text", "high_text", "low_text", "close_text", "vol_text", "amount_text",
                   "extract", "loaded_at"]
VERSIONS = T.StructType([f for f in CLEAN_BARS.fields if f.name != "row_num"]
                        + [T.StructField(c, T.StringType()) for c in VERSION_COLUMNS if c.endswith("_text") or c == "extract"]
                        + [T.StructField("loaded_at", T.TimestampNTZType())])


def best_versions(parsed: DataFrame) -> DataFrame:
    """The kept version of each (symbol, date) among parsed rows with a valid date."""
    w = Window.partitionBy("symbol", "trade_date").orderBy(*version_order())
    return (parsed.where(F.col("trade_date").isNotNull())
            .withColumn("_rk", F.row_number().over(w)).where("_rk = 1").select(*VERSION_COLUMNS))


def kept_versions(raw: DataFrame) -> DataFrame:
    """Raw bars → the version store: one kept version per (symbol, date), close unfilled."""
    return best_versions(parse_raw_bars(raw))


def finalize(versions: DataFrame) -> DataFrame:
    """Version store → clean bars: forward-fill close, drop leading gaps, number rows."""
    filled = forward_fill(versions.select(*CLEAN_BAR_COLUMNS[:-1])).where(F.col("close").isNotNull())
    return with_sequence(filled).select(*CLEAN_BAR_COLUMNS)


def merge_versions(stored: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Upsert later-loaded raw rows into the version store by (symbol, date).

    A later version replaces the stored one and new keys are inserted; the
    same rules pick the winner, so merging the same rows twice changes
    nothing.
    """
    incoming = parse_raw_bars(new_raw).select(*VERSION_COLUMNS)
    return best_versions(stored.select(*VERSION_COLUMNS).unionByName(incoming))


def factor_changes(stored: DataFrame, fresh: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """What turns ``stored`` factor rows into ``fresh`` ones: symbol, trade_date, change and the new factors.

    ``change`` is ``added``, ``removed`` (the factors are null) or
    ``changed``: a factor differs by more than ``tolerance`` or is null on one
    side only.  Equal rows aren't listed.
    """
    def sides(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.select("symbol", "trade_date", F.lit(True).alias(f"{prefix}is"),
                           *[F.col(c).alias(f"{prefix}{c}") for c in FACTOR_NAMES])

    differs = F.lit(False)
    for c in FACTOR_NAMES:
        old, new = F.col(f"_old_{c}"), F.col(f"_new_{c}")
        differs = differs | (old.isNull() != new.isNull()) | F.coalesce(F.abs(old - new) > tolerance, F.lit(False))
    change = (F.when(F.col("_old_is").isNull(), "added").when(F.col("_new_is").isNull(), "removed")
              .when(differs, "changed"))
    return (sides(stored, "_old_").join(sides(fresh, "_new_"), ["symbol", "trade_date"], "full")
            .select("symbol", "trade_date", change.alias("change"), *[F.col(f"_new_{c}").alias(c) for c in FACTOR_NAMES])
            .where("change IS NOT NULL"))


def refresh_from(versions_since: DataFrame, clean_before: DataFrame) -> DataFrame:
    """Clean bars for the kept versions of recent years, continuing earlier history.

    ``versions_since`` holds every kept version dated in the years being
    rebuilt; ``clean_before`` the stored clean bars of earlier years.  Each
    symbol's fill starts from its last earlier close and its numbering from
    its earlier row count — a per-symbol summary of the older years, so the
    older partitions are read for two columns and never rewritten.
    """
    prior = clean_before.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_offset"), F.max_by("close", "trade_date").alias("_seed_close"),
        F.max("trade_date").alias("_seed_date"))
    seeds = prior.select("symbol", F.col("_seed_date").alias("trade_date"),
                         *[F.lit(None).cast("double").alias(c) for c in ("open", "high", "low")],
                         F.col("_seed_close").alias("close"),
                         *[F.lit(None).cast("double").alias(c) for c in ("vol", "amount")],
                         F.lit(True).alias("_seed"))
    rows = versions_since.select(*CLEAN_BAR_COLUMNS[:-1], F.lit(False).alias("_seed"))
    filled = forward_fill(rows.unionByName(seeds)).where(~F.col("_seed") & F.col("close").isNotNull())
    numbered = with_sequence(filled).join(prior.select("symbol", "_offset"), "symbol", "left")
    return numbered.select(*CLEAN_BAR_COLUMNS[:-1],
                           (F.col("row_num") + F.coalesce("_offset", F.lit(0))).cast("int").alias("row_num"))
