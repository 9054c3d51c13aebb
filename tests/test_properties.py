"""Laws the results must obey whatever the data."""

import datetime as dt

from pyspark.sql import functions as F

from alphaloom.operators import clean
from alphaloom.plans import factor_reports, reports, tick_reports
from alphaloom.sources.stages import read_year_slice, scratch_dir, write_partitioned_by_year
from alphaloom.sources.tables import load_table
from tests.helpers import data_dir


def test_input_order_does_not_matter(spark):
    raw = load_table(spark, data_dir("odd"), "raw_bars")
    a = clean.clean_bars(raw)
    b = clean.clean_bars(raw.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_chain_laws(spark):
    folder = data_dir("odd")
    counts = {r.stage: r.row_count for r in reports.stage_row_counts(spark, folder).collect()}
    assert counts["clean"] == counts["factors"] and counts["raw"] >= counts["clean"]
    rsi = reports.compute_factors(spark, folder).agg(F.min("rsi"), F.max("rsi")).first()
    assert 0 <= rsi[0] and rsi[1] <= 100
    held = reports.holdings_count(spark, folder).agg(F.max("n_holdings"), F.min("n_holdings")).first()
    assert held[0] <= 30 and held[1] >= 1
    scores = reports.select_portfolio(spark, folder).where(F.col("total_score").isNotNull()).count()
    assert scores > 0


def test_approximate_distinct_within_bound(spark):
    folder = data_dir("sf0.001")
    approx = tick_reports.approx_daily_distinct(spark, folder)
    exact = load_table(spark, folder, "ticks").groupBy(F.to_date("trade_ts").alias("trade_date")).agg(
        F.count_distinct("trade_id").alias("t"), F.count_distinct("ts_code").alias("s"))
    j = approx.join(exact, "trade_date")
    assert j.where((F.abs(F.col("approx_trades") - F.col("t")) > 0.05 * F.col("t"))
                   | (F.abs(F.col("approx_symbols") - F.col("s")) > 0.05 * F.col("s"))).count() == 0


def test_year_partitions_prune(spark):
    folder = data_dir("sf0.001")
    path = f"{scratch_dir(spark, 'test-years')}/bars"
    write_partitioned_by_year(reports.clean_bars(spark, folder), path)
    only = read_year_slice(spark, path, [2021])
    assert only.select(F.year("trade_date")).distinct().collect() == [(2021,)]
    assert "PartitionFilters: [isnotnull(year" in only._jdf.queryExecution().executedPlan().toString()


def test_wilder_rsi_bounds(spark):
    out = factor_reports.wilder_rsi(spark, data_dir("odd"))
    lo, hi = out.agg(F.min("rsi_wilder"), F.max("rsi_wilder")).first()
    assert 0 <= lo and hi <= 100
