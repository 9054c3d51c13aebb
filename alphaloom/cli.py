"""Command-line entry point for the batch research job.

    python -m alphaloom research --tables DIR --out DIR [--top-n 30] [--preset corrected|as_coded]

Reads ``raw_bars`` from the tables folder, writes every stage under the
output folder (clean bars, factors and holdings as Parquet; the NAV curve
and latest holdings as single CSV files), and prints each stage's row
count, the metrics row and the performance report.  The Spark session is
taken from the environment (``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from alphaloom.config import AS_CODED, CORRECTED
from alphaloom.plans.chain import run_research
from alphaloom.sources.tables import load_table

PRESETS = {"corrected": CORRECTED, "as_coded": AS_CODED}


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="alphaloom")
    sub = parser.add_subparsers(dest="command", required=True)
    research = sub.add_parser("research", help="run the research chain and write every stage")
    research.add_argument("--tables", required=True, help="folder holding raw_bars.parquet")
    research.add_argument("--out", required=True, help="output folder for the stages")
    research.add_argument("--top-n", type=int, default=30, help="holdings per date")
    research.add_argument("--preset", choices=sorted(PRESETS), default="corrected")
    return parser.parse_args(argv)


def main(argv=None) -> dict:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("alphaloom-research").getOrCreate()
    cfg = PRESETS[args.preset].with_top_n(args.top_n)
    run = run_research(spark, load_table(spark, args.tables, "raw_bars"), args.out, cfg)
    summary = {
        "row_counts": run.row_counts,
        "metrics": [r.asDict() for r in run.metrics.collect()],
        "report": [{k: str(v) for k, v in r.asDict().items()} for r in run.report.collect()],
    }
    print(json.dumps(summary, default=str))
    return summary
