"""Raw vendor bars → clean daily bars, and the audits of that step.

Cleaning rules:

* a row whose ``trade_date`` is not a strict ``yyyyMMdd`` calendar day is dropped;
* prices and volumes are trimmed and parsed; malformed text becomes NULL;
* per (symbol, date) one version is kept: latest ``loaded_at``, then the
  greatest ``extract`` name, then the greatest close text (NULL lowest);
* a NULL close takes the symbol's last earlier close at any distance; rows
  still without a close (a symbol's leading gap) are dropped;
* ``row_num`` numbers each symbol's kept rows from 1 in date order.

The whole step runs on one shuffle by symbol: version choice, fill and
numbering are windows over the same partitioning and sort order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions import parse_compact_date, to_number
from alphaloom.operators.windows import running, series
from alphaloom.schemas import CLEAN_BAR_COLUMNS, PRICE_COLUMNS, RAW_BAR_COLUMNS

def version_order() -> list:
    """Order of versions inside one (symbol, date): the kept version first.

    Latest load, then the greatest extract name, then the greatest close
    text (NULL lowest); the other fields only make the order total.
    """
    return [
        F.col("loaded_at").desc(),
        F.col("extract").desc(),
        F.col("close_text").desc_nulls_last(),
        F.col("open_text").desc_nulls_last(),
        F.col("high_text").desc_nulls_last(),
        F.col("low_text").desc_nulls_last(),
        F.col("vol_text").desc_nulls_last(),
        F.col("amount_text").desc_nulls_last(),
    ]


def parse_raw_bars(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """Typed view of raw bars with the original text kept beside each number.

    Rows with an invalid date are kept here (``trade_date`` NULL) so audits
    can count them; :func:`clean_bars` drops them.  Columns named in
    ``keep`` are carried along unchanged.
    """
    return raw.select(
        F.col("ts_code").alias("symbol"),
        parse_compact_date("trade_date").alias("trade_date"),
        *[to_number(c).alias(c) for c in PRICE_COLUMNS],
        *[F.col(c).alias(f"{c}_text") for c in PRICE_COLUMNS],
        "extract",
        "loaded_at",
        F.col("ts_code").alias("raw_ts_code"),
        F.col("trade_date").alias("raw_trade_date"),
        *keep,
    )


def mark_kept_versions(parsed: DataFrame) -> DataFrame:
    """Flag the kept version of each (symbol, date) among rows with a valid date.

    Uses one window per symbol ordered by date and version, so it shares
    its shuffle and sort with the forward fill that follows.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("trade_date"), *version_order())
    prev_date = F.lag("trade_date").over(w)
    return parsed.withColumn("is_kept", prev_date.isNull() | (prev_date != F.col("trade_date")))


def forward_fill(df: DataFrame, cols=("close",), key: str = "symbol") -> DataFrame:
    """Replace NULLs with the series' last earlier non-NULL value, at any distance."""
    w = running(key)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def with_sequence(df: DataFrame, key: str = "symbol", name: str = "row_num") -> DataFrame:
    """Number each series' rows from 1 in date order."""
    return df.withColumn(name, F.row_number().over(series(key)))


def collapse_copies(raw: DataFrame) -> DataFrame:
    """Exact repeats counted once.

    A grouped distinct aggregates map-side, so a file loaded many times —
    however many rows its copies hold — reaches the shuffle as at most one
    row per distinct bar per task, and no later task receives a hot group
    of copies.
    """
    return raw.select(*RAW_BAR_COLUMNS).distinct()


def clean_bars(raw: DataFrame) -> DataFrame:
    """Raw text bars → one clean typed bar per (symbol, trade_date).

    Exact repeats are collapsed first (see :func:`collapse_copies`); the
    version choice, forward fill and numbering then share one shuffle by
    symbol, whose series are bounded by the number of trading days.
    """
    parsed = parse_raw_bars(collapse_copies(raw)).where(F.col("trade_date").isNotNull())
    kept = mark_kept_versions(parsed).where("is_kept")
    filled = forward_fill(kept).where(F.col("close").isNotNull())
    return with_sequence(filled).select(*CLEAN_BAR_COLUMNS)
