"""Batch jobs: tables left behind, equal to the reports, and replaced by a rerun."""

import os

import pytest
from pyspark.sql import functions as F
from alphaloom.plans import jobs, reports, selection_jobs
from tests.helpers import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_are_written_and_replaced(spark, tmp_path, scale):
    folder, out = data_dir(scale), str(tmp_path)
    for _ in range(2):
        assert_same_rows(jobs.select_portfolio(spark, folder, out), reports.HOLDINGS_SQL, folder)
    assert sorted(os.listdir(out)) == ["clean_bars", "factors", "holdings"]
    assert_same_rows(spark.read.parquet(f"{out}/clean_bars"), reports.CLEAN_BARS_SQL, folder)
    assert_same_rows(spark.read.parquet(f"{out}/factors"), reports.FACTORS_SQL, folder)


@pytest.mark.parametrize("name", ["factor_research_corrected", "factor_research_as_coded", "latest_holdings"])
def test_results_match_sql(spark, name):
    folder = data_dir("sf0.001")
    assert_same_rows(getattr(jobs, name)(spark, folder), getattr(reports, f"{name.upper()}_SQL"), folder)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["industry_neutral_portfolio", "real_fundamentals_backtest"])
def test_other_selections_match_sql(spark, tmp_path, name, scale):
    folder, out = data_dir(scale), str(tmp_path)
    assert_same_rows(getattr(selection_jobs, name)(spark, folder, out), getattr(selection_jobs, f"{name.upper()}_SQL"), folder)
    assert sorted(os.listdir(out)) == ["clean_bars", "holdings", "nav"]


def test_one_industry_changes_nothing(spark, tmp_path):
    """With all symbols in one industry the neutral scores are the plain ones."""
    for table in ("raw_bars", "securities"):
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        rows = rows.withColumn("industry_code", F.lit("I01")) if table == "securities" else rows
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    # Symbols without a security record would form an industry of their own.
    known = spark.read.parquet(f"{tmp_path}/securities.parquet").select("ts_code").distinct()
    spark.read.parquet(f"{tmp_path}/raw_bars.parquet").join(known, "ts_code", "left_semi").write.parquet(f"{tmp_path}/known/raw_bars.parquet")
    spark.read.parquet(f"{tmp_path}/securities.parquet").write.parquet(f"{tmp_path}/known/securities.parquet")
    assert_same_rows(selection_jobs.industry_neutral_portfolio(spark, f"{tmp_path}/known"), reports.NAV_CURVE_SQL, f"{tmp_path}/known")
