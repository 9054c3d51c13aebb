"""Batch jobs that leave their tables behind.

Each job writes its result, and what belongs beside it, to a fresh folder in
the session's shared work folder, logs the row counts observed during the
writes, and returns the table read back from storage.  Every write replaces
earlier output, so a rerun after a failure gives the same files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.config import AS_CODED, CORRECTED
from alphaloom.operators import learning, quality
from alphaloom.operators import ticks as tick_ops
from alphaloom.operators.clean import clean_bars as cleaned
from alphaloom.operators.frames import short_list
from alphaloom.plans import chain, learning_reports, nav_exports, reports, strategy_reports
from alphaloom.sources.csv_io import write_report_csv
from alphaloom.sources.stages import read_stage, scratch_dir, write_counted
from alphaloom.sources.tables import load_table

log = logging.getLogger(__name__)


def stored(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table, log its row count and read it back."""
    log.info("%s: %d rows", name, write_counted(rows, f"{folder}/{name}"))
    return read_stage(rows.sparkSession, f"{folder}/{name}")


def clean_bars(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Clean typed daily bars from the vendor's raw text bars."""
    return stored(cleaned(load_table(spark, data_dir, "raw_bars")), folder or scratch_dir(spark, "clean"), "clean_bars")


def compute_factors(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The six per-symbol factors, from the clean bars written beside them."""
    folder = folder or scratch_dir(spark, "factors")
    return stored(chain.factors_for(clean_bars(spark, data_dir, folder)), folder, "factors")


def select_portfolio(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The best 30 symbols of every date."""
    folder = folder or scratch_dir(spark, "portfolio")
    factors = compute_factors(spark, data_dir, folder)
    return stored(chain.holdings_for(factors, CORRECTED.with_top_n(reports.TOP_N)), folder, "holdings")


def _research(spark: SparkSession, data_dir: str, cfg, name: str) -> DataFrame:
    run = chain.run_research(spark, load_table(spark, data_dir, "raw_bars"), scratch_dir(spark, name), cfg)
    log.info("%s: rows %s; %s; %s", name, run.row_counts, run.metrics.first(), run.report.first())
    return run.nav


def factor_research_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain with next-day returns and compounded NAV; returns the NAV curve."""
    return _research(spark, data_dir, CORRECTED.with_top_n(reports.TOP_N), "research-corrected")


def factor_research_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain with same-day returns and geometric-mean NAV; returns the NAV curve."""
    return _research(spark, data_dir, AS_CODED.with_top_n(reports.TOP_N), "research-as-coded")


def latest_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings of the last rebalance date as one headed CSV file; the first ten are logged."""
    folder = scratch_dir(spark, "latest-holdings")
    holdings = select_portfolio(spark, data_dir, folder)
    write_report_csv(reports.port_ops.latest_holdings(holdings), f"{folder}/latest_holdings", ["rank"])
    latest = spark.read.schema(holdings.schema).option("header", "true").csv(f"{folder}/latest_holdings")
    for row in short_list(latest).collect():
        log.info("%s", row)
    return latest.orderBy("rank")


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trades, each by its first delivery; invalid prints are set aside in a folder of their own."""
    path = f"{scratch_dir(spark, 'ticks')}/trades"
    judged = tick_ops.judged_trades(load_table(spark, data_dir, "ticks"))
    log.info("trades: %d rows", write_counted(judged, path, ["valid"]))
    return spark.read.schema(judged.schema).parquet(path).where("valid").select(*tick_ops.TICK_COLUMNS)


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars that cleaning sets aside, with the reason, beside the clean table."""
    folder = scratch_dir(spark, "quarantine")
    clean_bars(spark, data_dir, folder)
    return stored(quality.quarantine_bad_bars(load_table(spark, data_dir, "raw_bars")), folder, "quarantine")


def raw_bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each defect met while cleaning, beside the clean table."""
    folder = scratch_dir(spark, "quality")
    clean_bars(spark, data_dir, folder)
    return stored(quality.raw_bar_quality_report(load_table(spark, data_dir, "raw_bars")), folder, "quality_report")


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of every exported NAV curve."""
    return stored(nav_exports.dashboard_metrics(spark, data_dir), scratch_dir(spark, "dashboard"), "metrics")


def strategy_sweep_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """NAV curves of all configured strategies, one folder per strategy."""
    written = strategy_reports.run_strategy_sweep(spark, data_dir, f"{scratch_dir(spark, 'sweep')}/nav")
    return written.select(F.col("strategy_id").cast("long"), "trade_date", "port_ret", "port_nav")


def learned_factor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted factor weights; their mean rank correlation with returns after the training dates is logged."""
    panel, model = learning_reports.fitted_panel(spark, data_dir)
    scores = learning.out_of_sample_ic(panel, model, learning_reports.TRAIN_CUT)
    log.info("out-of-sample rank correlation: %s", scores.agg(F.avg("ic")).first()[0])
    return stored(learning.coefficient_table(model, spark=spark), scratch_dir(spark, "weights"), "weights")
