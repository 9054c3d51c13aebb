"""Physical plan shapes: shuffles stay few, no Python in the core chain, filters reach the scan."""

import re

from alphaloom.plans import reports, strategy_reports, tick_reports
from tests.helpers import data_dir

EXCHANGE = re.compile(r"Exchange (hashpartitioning|SinglePartition|rangepartitioning|RoundRobinPartitioning)")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_bars_and_factors_share_the_symbol_shuffle(spark):
    folder = data_dir("sf0.001")
    # One shuffle collapses copies (after map-side partial aggregation), one
    # by symbol serves version choice, fill, numbering and all factors.
    clean_plan = _plan(reports.clean_bars(spark, folder))
    assert len(EXCHANGE.findall(clean_plan)) == 2
    plan = _plan(reports.compute_factors(spark, folder))
    assert len(EXCHANGE.findall(plan)) == 2
    assert "Python" not in plan and "Pandas" not in plan


def test_holdings_take_one_more_shuffle_and_a_group_limit(spark):
    plan = _plan(reports.select_portfolio(spark, data_dir("sf0.001")))
    assert len(EXCHANGE.findall(plan)) == 3
    assert "WindowGroupLimit" in plan


def test_tick_bars_aggregate_map_side(spark):
    plan = _plan(tick_reports.ticks_to_minute_bars(spark, data_dir("sf0.001")))
    assert len(EXCHANGE.findall(plan)) == 2
    assert "partial_" in plan


def test_projection_reaches_the_scan(spark):
    df = tick_reports.tick_trade_imbalance(spark, data_dir("sf0.001"))
    formatted = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    read = re.search(r"ReadSchema: (struct<[^\n]*>)", formatted).group(1)
    # Only the columns the report uses are read (venue is never needed).
    assert "venue" not in read and "side" in read


def test_composite_scores_hold_no_whole_date_in_a_task(spark):
    plan = _plan(strategy_reports.weighted_composite_score(spark, data_dir("sf0.001")))
    # Only the statistics are grouped by date; rows are neither sorted by date nor grouped by strategy.
    assert not re.search(r"Window \[[^\n]*\], \[trade_date#\d+\]\n", plan)
    assert not re.search(r"Aggregate\(keys=\[strategy_id#\d+L?, trade_date", plan)
