"""Which dates every strategy is scored on when its trading capacity is worked out. All tables are made up here."""

import datetime as dt

import pyarrow.parquet as pq

from alphaloom.operators import strategies
from alphaloom.plans import strategy_reports as reports
from alphaloom.schemas import RAW_BARS, TICKS
from tests.helpers import assert_same_rows

SPECS = ("strategy_id long, name string, universe string, factors array<struct<factor: string, direction: int, weight: double>>, "
         "top_n int, signal_delay int, nav_method string, start_date date, end_date date")


def _tables(spark, folder: str) -> None:
    loaded, first, last = dt.datetime(2024, 1, 9), dt.date(2024, 1, 1), dt.date(2024, 1, 31)
    bars = [(s, f"2024010{day}", *["10"] * 3, close, "100", "1", "a.csv", loaded)
            for day in (2, 3, 4, 5) for s, close in (("a", "10"), ("b", "20"), (None, "5"), ("c", None))]
    trades = [(i, s, at, at + dt.timedelta(seconds=1), price, 100, "B", "X", None) for i, (s, at, price) in enumerate([
        ("a", dt.datetime(2024, 1, 3, 10), 10.0), ("b", dt.datetime(2024, 1, 3, 11), None),
        ("b", dt.datetime(2024, 1, 4, 10), None), ("z", dt.datetime(2024, 1, 5, 10), 7.0), ("a", dt.datetime(2024, 1, 8, 10), 10.0)])]
    specs = [(1, "all", None, [("ep", 1, 1.0)], 2, 1, "compound", first, last), (2, "some", "u", [("EP", -1, 1.0)], 5, 1, "compound", first, last)]
    members = [("u", "a", first, None), ("u", "a", first, last), ("u", "b", dt.date(2024, 1, 5), None)]
    for name, rows, schema in (("raw_bars", bars + bars[:3], RAW_BARS), ("ticks", trades + trades[:1], TICKS), ("strategy_specs", specs, SPECS),
                               ("universe_members", members, "universe string, ts_code string, in_date date, out_date date")):
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{folder}/{name}.parquet")


def test_only_dates_with_valid_trades_are_scored(spark, tmp_path, monkeypatch):
    scored = []

    def holdings(factors, members, specs, choose=strategies.strategy_holdings):
        scored.extend(r[0].day for r in factors.select("trade_date").distinct().collect())
        return choose(factors, members, specs)

    monkeypatch.setattr(strategies, "strategy_holdings", holdings)
    _tables(spark, str(tmp_path))
    got = reports.strategy_capacity(spark, str(tmp_path))
    assert sorted(scored) == [3, 5]
    held = {(r.strategy_id, r.trade_date.day, r.symbol): (r.weight, r.traded_value) for r in got.collect()}
    assert held == {(1, 3, None): (0.5, None), (1, 3, "a"): (0.5, 1000.0), (2, 3, "a"): (1.0, 1000.0),
                    (1, 5, None): (0.5, None), (1, 5, "a"): (0.5, None), (2, 5, "a"): (0.5, None), (2, 5, "b"): (0.5, None)}
    assert assert_same_rows(got, reports.STRATEGY_CAPACITY_SQL, str(tmp_path)) == 7
