"""Run SQL over DataFrames registered as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword DataFrame as a temporary view under its name and run ``sql``.

    The result is an ordinary lazy DataFrame, planned by the same optimizer
    as the DataFrame API.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
