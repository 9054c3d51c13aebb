"""Parquet stages and the shared work folder.

Intermediate stages are written to the folder the session names in
``spark.checkpoint.dir`` (shared storage on a cluster), which also cuts
lineage: a lost executor re-reads the written stage instead of recomputing
the whole chain.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        checkpoint = spark.sparkContext.getCheckpointDir()
        if checkpoint:
            root = checkpoint.rsplit("/", 1)[0]
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="alphaloom-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder ``<checkpoint dir>/alphaloom/<name>-<unique id>`` for one run."""
    root = _checkpoint_root(spark)
    return f"{root}/alphaloom/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and read it from there.

    Used for an intermediate that several branches of one plan read (clean
    bars feeding the calendar, the returns and the factors): without it,
    each branch would recompute it from the raw scan.  A reliable
    checkpoint also cuts the lineage, so a lost executor re-reads the
    stored stage instead of replaying the chain.
    """
    _checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a stage as Parquet, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write a stage and return its row count, observed during the write."""
    counted = Observation()
    write_stage(df.observe(counted, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return counted.get["rows"]


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_partitioned_by_year(df: DataFrame, path: str, date_col: str = "trade_date") -> None:
    """Store a dated table in one folder per calendar year (``year=YYYY``).

    No shuffle is added: each task sorts its own rows by year and writes at
    most one file per year it holds, so a busy year is spread over many
    tasks instead of landing in one.
    """
    with_year = df.withColumn("year", F.year(date_col))
    with_year.write.mode("overwrite").partitionBy("year").parquet(path)


def read_year_slice(spark: SparkSession, path: str, years: list[int] | None = None) -> DataFrame:
    """Read a year-partitioned table; a year filter prunes folders at planning time."""
    df = spark.read.parquet(path)
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop URI)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
