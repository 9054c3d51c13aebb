"""A stored factor table that later bar files keep up to date.

The store holds the bars (their delivered versions and the clean table, see
:mod:`alphaloom.plans.stores`) and the factors, one folder per month.  A file
may bring new dates, late bars or restated ones; each changes the factors of
its symbol from its date on and no others.  So an update recomputes those
rows, on the rows before them that their windows reach, and rewrites only the
months in which a row turned out different.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaloom.operators import incremental
from alphaloom.operators.clean import parse_raw_bars
from alphaloom.operators.factors import compute_factors
from alphaloom.operators.frames import conform, union_bars
from alphaloom.plans.research_sql import FACTORS_CTE
from alphaloom.plans.stores import build_bar_store, read_store, upsert_job
from alphaloom.schemas import FACTOR_NAMES
from alphaloom.sources.stages import materialize, read_stage, scratch_dir, write_stage
from alphaloom.sources.tables import load_table

#: Rows before a bar that its factors depend on.
HISTORY = 60
_COLUMNS = ["symbol", "trade_date", *FACTOR_NAMES]
_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType()),
                        *[T.StructField(c, T.DoubleType()) for c in FACTOR_NAMES], T.StructField("month", T.StringType())])


def _month(date: str = "trade_date"):
    return F.date_format(date, "yyyy-MM")


def _read(spark: SparkSession, path: str) -> DataFrame:
    """Factor rows with their month; rows without a symbol only mark a folder as written."""
    return spark.read.schema(_SCHEMA).parquet(path).where("symbol IS NOT NULL")


def read_factors(spark: SparkSession, store_dir: str) -> DataFrame:
    return _read(spark, f"{store_dir}/factors").select(*_COLUMNS)


def build_factor_store(spark: SparkSession, raw: DataFrame, store_dir: str) -> DataFrame:
    """A new store from raw bars; returns its factors."""
    factors = compute_factors(build_bar_store(spark, raw, store_dir))
    rows = factors.select(*_COLUMNS, _month().alias("month")).unionByName(
        spark.createDataFrame([("0000-00",)], "month string"), allowMissingColumns=True)
    write_stage(rows, f"{store_dir}/factors", ["month"])
    return read_factors(spark, store_dir)


def _with_history(bars: DataFrame, since: DataFrame, first: dt.date) -> DataFrame:
    """Each symbol's bars from its ``_since`` date on and at least ``HISTORY`` rows before (all, if fewer).

    The years before the last one are read only for symbols that traded too
    rarely to have enough rows in it.
    """
    touched = bars.join(since, "symbol").select("symbol", "trade_date", "close", "row_num", "year", "_since")
    recent = touched.where(F.col("year") >= first.year - 1)
    affected = F.min(F.when(F.col("trade_date") >= F.col("_since"), F.col("row_num")))
    short = materialize(recent.groupBy("symbol").agg(affected.alias("_from"), F.min("row_num").alias("_low"))
                        .where(F.col("_low") > F.greatest(F.col("_from") - HISTORY, F.lit(1))).select("symbol"))
    if short.isEmpty():
        return recent
    return union_bars(recent, touched.where(F.col("year") < first.year - 1).join(short, "symbol", "left_semi"))


def update_factors(spark: SparkSession, store_dir: str, new_raw: DataFrame) -> DataFrame:
    """Merge later-loaded raw bars into the store; returns the factor rows that this changed.

    See :func:`alphaloom.operators.incremental.factor_changes` for the
    columns; new dates are ``added`` rows.  The same rows once more change
    nothing, also after an update that was cut off.
    """
    dated = parse_raw_bars(new_raw).where("trade_date IS NOT NULL")
    since = materialize(dated.groupBy("symbol").agg(F.min("trade_date").alias("_since")))
    first = since.agg(F.min("_since")).first()[0]
    changes = f"{scratch_dir(spark, 'factor-update')}/changes"
    if first is None:
        write_stage(incremental.factor_changes(*[read_factors(spark, store_dir).limit(0)] * 2), changes)
        return read_stage(spark, changes)
    upsert_job(spark, store_dir, new_raw)
    reached = F.col("trade_date") >= F.col("_since")
    fresh = compute_factors(_with_history(read_store(spark, store_dir, "clean_bars"), since, first))
    stored = _read(spark, f"{store_dir}/factors").where(F.col("month") >= first.strftime("%Y-%m"))
    write_stage(incremental.factor_changes(stored.join(since, "symbol").where(reached),
                                           fresh.join(since, "symbol").where(reached)), changes)

    changed = read_stage(spark, changes).withColumn("month", _month())
    months = changed.select("month").distinct()  # one row per month
    kept = stored.join(F.broadcast(months), "month", "left_semi").join(changed, ["symbol", "trade_date"], "left_anti")
    rows = conform(union_bars(kept, changed.where("change != 'removed'").drop("change"), months), _SCHEMA)
    staging = scratch_dir(spark, "factor-staging")  # computed from the months that are replaced next
    write_stage(rows, staging)
    (read_stage(spark, staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(f"{store_dir}/factors"))
    return read_stage(spark, changes)


FACTOR_CUTOFF = dt.date(2023, 6, 30)


def incremental_factor_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor rows after 2023-06-30, added to a store that was built on earlier dates only."""
    raw = load_table(spark, data_dir, "raw_bars")
    later = F.try_to_date(F.col("trade_date"), "yyyyMMdd") > F.lit(FACTOR_CUTOFF)
    store = scratch_dir(spark, "factor-store")
    build_factor_store(spark, raw.where(~later), store)
    update_factors(spark, store, raw.where(later))
    return read_factors(spark, store).where(F.col("trade_date") > F.lit(FACTOR_CUTOFF))


INCREMENTAL_FACTOR_UPDATE_SQL = "WITH " + FACTORS_CTE.lstrip() + """
SELECT * FROM factors WHERE trade_date > DATE '2023-06-30'"""

LOADED_BEFORE = dt.datetime(2022, 10, 20)


def restated_factor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor rows that bars loaded from 2022-10-20 on change in a store built before, up to its last date."""
    raw = load_table(spark, data_dir, "raw_bars")
    before = F.col("loaded_at") < F.lit(LOADED_BEFORE)
    store = scratch_dir(spark, "restated-store")
    last = materialize(build_factor_store(spark, raw.where(before), store).agg(F.max("trade_date").alias("_last")))
    changes = update_factors(spark, store, raw.where(~before))
    return changes.join(F.broadcast(last), F.col("trade_date") <= F.col("_last")).drop("_last")


_LOADED_CTE = FACTORS_CTE.lstrip().replace("FROM raw_bars", "FROM raw_bars WHERE loaded_at < TIMESTAMP '2022-10-20'")
_DIFFERS = " OR ".join(f"(s.{c} IS NULL) <> (t.{c} IS NULL) OR coalesce(abs(s.{c} - t.{c}) > 1e-9, false)" for c in FACTOR_NAMES)
RESTATED_FACTOR_CHANGES_SQL = f"""WITH stored AS (WITH {_LOADED_CTE} SELECT * FROM factors),
target AS (WITH {FACTORS_CTE.lstrip()} SELECT * FROM factors),
both_tables AS (
  SELECT coalesce(s.symbol, t.symbol) AS symbol, coalesce(s.trade_date, t.trade_date) AS trade_date,
         CASE WHEN s.symbol IS NULL THEN 'added' WHEN t.symbol IS NULL THEN 'removed' WHEN {_DIFFERS} THEN 'changed' END AS change,
         {", ".join(f"t.{c}" for c in FACTOR_NAMES)}
  FROM stored s FULL JOIN target t ON s.symbol = t.symbol AND s.trade_date = t.trade_date
)
SELECT * FROM both_tables WHERE change IS NOT NULL AND trade_date <= (SELECT max(trade_date) FROM stored)"""
