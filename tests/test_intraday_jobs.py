"""Equal-volume bars, portfolio risk and stored distinct counts against SQL. Made-up trades where a test builds them."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from alphaloom.operators import intraday
from alphaloom.plans import intraday_jobs as jobs
from tests.helpers import assert_same_rows, data_dir, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["volume_clock_bars", "portfolio_intraday_risk"])
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert assert_same_rows(getattr(jobs, name)(spark, folder), getattr(jobs, f"{name.upper()}_SQL"), folder, tol=1e-7) > 0


def test_one_trade_fills_several_bars(spark):
    at = dt.datetime(2023, 12, 4, 10)
    rows = [("a", at, 1, 10.0, 3, "B"), ("a", at, 2, 11.0, 9, "S"), ("a", at + dt.timedelta(days=1), 3, 12.0, 1, None)]
    trades = spark.createDataFrame(rows, "symbol string, trade_ts timestamp_ntz, trade_id long, price double, size long, side string")
    got = sorted(map(tuple, intraday.volume_bars(trades, bars_a_day=2).select("bar_no", "volume", "open", "close", "buy_volume", "sell_volume").collect()))
    assert got == [(1, 4, 10.0, 11.0, 3, 1), (2, 4, 11.0, 11.0, 0, 4), (3, 4, 11.0, 11.0, 0, 4), (4, 1, 12.0, 12.0, 0, 0)]


def test_volume_bars_sort_each_trade_once(spark):
    at = dt.datetime(2023, 12, 4, 10)
    rows = [("a", at, 2, 11.0, 2, "S"), ("a", at, 1, 10.0, 2, None), (None, at, 3, 9.0, 5, "B")]
    trades = spark.createDataFrame(rows, "symbol string, trade_ts timestamp_ntz, trade_id long, price double, size long, side string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # joins as for tables too large to broadcast
    try:
        bars = intraday.volume_bars(trades, bars_a_day=1)
        plan = bars._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in bars.collect()] == [("a", 1, at, at, 10.0, 11.0, 10.0, 11.0, 4, 10.5, 0, 2)]  # no symbol, no bar
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortAggregate" not in plan
    trades_only = plan[:plan.index("Window [sum(size")]  # what is done with the trades after their running sums
    assert "Sort [" not in trades_only and trades_only.count("Exchange") == 1


def test_volume_clock_bars_clean_the_trades_once(spark, tmp_path):
    bars = jobs.volume_clock_bars(spark, data_dir("sf0.001"), str(tmp_path))
    plan = bars._jdf.queryExecution().executedPlan().toString()
    assert "recv_ts" not in plan  # deliveries were compared before; the bars read the stored trades
    assert spark.read.parquet(f"{tmp_path}/trades").agg(F.sum("size")).first() == bars.agg(F.sum("volume")).first()


def test_portfolio_variance_is_small_but_exact(spark):
    """Two stocks that move against each other at different moments cancel out."""
    at = dt.datetime(2023, 12, 4, 10)
    rows = [(s, at + dt.timedelta(seconds=10 * i + k), i, p if s == "a" else 1 / p) for k, s in enumerate("ab")
            for i, p in enumerate([1.0, 1.1, 1.1, 1.3])]
    trades = spark.createDataFrame(rows + [("x", at, 9, 5.0)], "symbol string, trade_ts timestamp_ntz, trade_id long, price double")
    held = spark.createDataFrame([(at.date(), s) for s in "abc"], "trade_date date, symbol string")
    day, = intraday.portfolio_covariance(trades, held).collect()
    assert (day["n_held"], day["n_traded"]) == (3, 2) and day["own_var"] > 0
    import math
    r = [math.log(1.1), 0.0, math.log(1.3 / 1.1)]
    cross = sum(x * -y for i, x in enumerate(r) for j, y in enumerate(r) if 10 * i < 10 * j + 11 and 10 * j + 1 < 10 * i + 10)
    assert day["port_var"] == pytest.approx((2 * sum(x * x for x in r) + 2 * cross) / 9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_counts_from_stored_summaries(spark, tmp_path, scale):
    path = str(tmp_path / "daily")
    ticks = spark.read.parquet(f"{data_dir(scale)}/ticks.parquet")
    last = ticks.agg(F.max(F.to_date("trade_ts"))).first()[0]
    jobs.add_summaries(ticks.where(F.to_date("trade_ts") < last), path)
    earlier = {f for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    jobs.add_summaries(ticks.where(F.to_date("trade_ts") == last), path)
    assert earlier < {f for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    exact = duckdb_frame("""WITH days AS (SELECT d, row_number() OVER (ORDER BY d) AS k FROM (SELECT DISTINCT CAST(trade_ts AS DATE) AS d FROM ticks))
        SELECT e.d, t.venue, count(DISTINCT ts_code) AS s, count(DISTINCT trade_id) AS n
        FROM ticks t JOIN days a ON a.d = CAST(t.trade_ts AS DATE) JOIN days e ON a.k BETWEEN e.k - 4 AND e.k GROUP BY 1, 2""", data_dir(scale))
    got = {(r[0], r[1]): r[2:] for r in intraday.trailing_distinct(spark.read.parquet(path)).collect()}
    assert len(got) == len(exact)
    for d, venue, symbols, trades in exact.itertuples(index=False):
        assert got[d.date(), venue] == (pytest.approx(symbols, rel=.05), pytest.approx(trades, rel=.05))
