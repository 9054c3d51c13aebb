"""The batch entry point writes every stage and reports consistent counts."""

import os

from alphaloom.cli import main
from alphaloom.sources.stages import scratch_dir
from tests.helpers import data_dir


def test_research_job_writes_every_stage(spark):
    out = scratch_dir(spark, "test-cli")
    summary = main(["research", "--tables", data_dir("sf0.001"), "--out", out, "--top-n", "5"])
    counts = summary["row_counts"]
    assert counts["clean"] == counts["factors"] and counts["raw"] >= counts["clean"]
    assert counts["holdings"] <= 5 * counts["nav"]
    base = out.removeprefix("file:")
    for stage in ("clean_bars", "factors", "holdings", "nav_curve", "latest_holdings"):
        assert os.path.exists(os.path.join(base, stage, "_SUCCESS"))
    assert len([f for f in os.listdir(os.path.join(base, "nav_curve")) if f.endswith(".csv")]) == 1
    assert len(summary["metrics"]) == 1
