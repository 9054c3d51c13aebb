"""The research chain: raw bars → clean bars → factors → holdings → NAV.

``run_research`` is the batch job: it writes every stage (Parquet for the stages, one CSV
file each for the NAV curve and the latest holdings), reads each written
stage back before the next one so lineage stays short and a lost executor
only recomputes its own stage, and returns the row counts and metrics.
Every write replaces earlier output, so a rerun after a stop gives the
same result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from alphaloom.config import CORRECTED, ResearchConfig
from alphaloom.operators.clean import clean_bars
from alphaloom.operators.factors import compute_factors
from alphaloom.operators.metrics import performance_report, sql_metrics
from alphaloom.operators.portfolio import (
    backtest_next_day,
    backtest_same_day,
    latest_holdings,
    nav_compound,
    nav_geomean,
)
from alphaloom.operators.scoring import select_portfolio
from alphaloom.schemas import NAV_CURVE
from alphaloom.sources.csv_io import write_report_csv
from alphaloom.sources.stages import read_stage, write_counted, write_stage


def factors_for(bars: DataFrame, cfg: ResearchConfig = CORRECTED) -> DataFrame:
    return compute_factors(bars, rsi_no_loss=cfg.rsi_no_loss)


def holdings_for(factors: DataFrame, cfg: ResearchConfig = CORRECTED) -> DataFrame:
    return select_portfolio(factors, n=cfg.top_n, flat=cfg.flat, keep_unscored=cfg.keep_unscored,
                            digits=cfg.rank_digits)


def with_nav(series: DataFrame, method: str, by=()) -> DataFrame:
    if method == "compound":
        return nav_compound(series, by)
    if method == "geomean":
        return nav_geomean(series, by)
    raise ValueError(f"unknown NAV method {method!r}")


def nav_for(holdings: DataFrame, bars: DataFrame, cfg: ResearchConfig = CORRECTED) -> DataFrame:
    """Portfolio return series and NAV for the configured alignment and NAV method."""
    if cfg.signal_delay == 1:
        series = backtest_next_day(holdings, bars)
    elif cfg.signal_delay == 0:
        series = backtest_same_day(holdings, bars)
    else:
        raise ValueError("signal_delay must be 0 or 1")
    return with_nav(series, cfg.nav_method).select("trade_date", "port_ret", "port_nav")


@dataclass
class ChainFrames:
    clean: DataFrame
    factors: DataFrame
    holdings: DataFrame
    nav: DataFrame


@dataclass
class ResearchRun:
    out_dir: str
    row_counts: dict
    nav: DataFrame
    latest: DataFrame
    metrics: DataFrame
    report: DataFrame


def run_research(spark: SparkSession, raw: DataFrame, out_dir: str,
                 cfg: ResearchConfig = CORRECTED) -> ResearchRun:
    """Batch job: write every stage under ``out_dir`` and report row counts.

    Layout: ``clean_bars/``, ``factors/``, ``holdings/`` (Parquet),
    ``nav_curve/`` and ``latest_holdings/`` (one headed CSV file each).
    ``metrics/`` and ``report/`` (one row each).  Row counts are observed
    while each stage is written.
    """
    out = out_dir.rstrip("/")
    raw_rows = Observation()
    counts = {"clean": write_counted(clean_bars(raw.observe(raw_rows, F.count(F.lit(1)).alias("rows"))), f"{out}/clean_bars")}
    counts = {"raw": raw_rows.get["rows"]} | counts
    clean = read_stage(spark, f"{out}/clean_bars")
    counts["factors"] = write_counted(factors_for(clean, cfg), f"{out}/factors")
    counts["holdings"] = write_counted(holdings_for(read_stage(spark, f"{out}/factors"), cfg), f"{out}/holdings")
    holdings = read_stage(spark, f"{out}/holdings")

    nav_rows = Observation()
    write_report_csv(nav_for(holdings, clean, cfg).observe(nav_rows, F.count(F.lit(1)).alias("rows")),
                     f"{out}/nav_curve", ["trade_date"])
    counts["nav"] = nav_rows.get["rows"]
    nav = spark.read.schema(NAV_CURVE).option("header", "true").csv(f"{out}/nav_curve")
    write_report_csv(latest_holdings(holdings), f"{out}/latest_holdings", ["rank"])
    latest = spark.read.schema(holdings.schema).option("header", "true").csv(f"{out}/latest_holdings")
    write_stage(sql_metrics(nav), f"{out}/metrics")
    write_stage(performance_report(nav), f"{out}/report")
    return ResearchRun(out, counts, nav, latest, read_stage(spark, f"{out}/metrics"), read_stage(spark, f"{out}/report"))


def stage_row_counts(raw: DataFrame, cfg: ResearchConfig = CORRECTED, materialize=None) -> DataFrame:
    """Row count of every stage as one union of counts (no driver round trip).

    ``materialize`` (for example :func:`alphaloom.sources.stages.materialize`)
    computes clean bars and holdings once instead of once per count.
    """
    keep = materialize or (lambda df: df)
    clean = keep(clean_bars(raw))
    holdings = keep(holdings_for(factors_for(clean, cfg), cfg))
    frames = ChainFrames(clean, factors_for(clean, cfg), holdings, nav_for(holdings, clean, cfg))
    parts = [
        raw.agg(F.lit("raw").alias("stage"), F.count(F.lit(1)).alias("row_count")),
        frames.clean.agg(F.lit("clean").alias("stage"), F.count(F.lit(1)).alias("row_count")),
        frames.factors.agg(F.lit("factors").alias("stage"), F.count(F.lit(1)).alias("row_count")),
        frames.holdings.agg(F.lit("holdings").alias("stage"), F.count(F.lit(1)).alias("row_count")),
        frames.nav.agg(F.lit("nav").alias("stage"), F.count(F.lit(1)).alias("row_count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", F.col("row_count").cast("bigint"))
