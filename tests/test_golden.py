"""Small hand-built cases with worked answers, including awkward rows."""

import datetime as dt
import math

import pytest

from alphaloom.config import AS_CODED, CORRECTED
from alphaloom.functions import parse_compact_date, to_number
from alphaloom.operators import clean, factors, metrics, portfolio, scoring
from alphaloom.schemas import RAW_BARS

D0 = dt.date(2021, 1, 4)


def _day(i):
    return D0 + dt.timedelta(days=i)


def _raw_rows(symbol, closes, start=0, extract="e1", loaded=dt.datetime(2021, 6, 1)):
    return [(symbol, _day(start + i).strftime("%Y%m%d"), "1", "1", "1", c, "100", "10", extract, loaded)
            for i, c in enumerate(closes)]


def test_parsing_rules(spark):
    rows = [("20210230",), ("2021-01-04",), ("20210104",), ("2021010",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_compact_date("t")).collect()]
    assert got == [None, None, dt.date(2021, 1, 4), None]
    nums = [(" 12.5",), ("n/a",), ("NaN",), ("",), (None,), ("Infinity",), ("1.5d",), ("-3e2",)]
    got = [r[0] for r in spark.createDataFrame(nums, "t string").select(to_number("t")).collect()]
    assert got == [12.5, None, None, None, None, None, None, -300.0]


def test_fill_and_drop(spark):
    # A: NULL, 10, NULL, NULL, 12 -> 10, 10, 10, 12 numbered 1..4; B never has a close.
    rows = _raw_rows("A", [None, "10", "n/a", "", "12"]) + _raw_rows("B", [None, None])
    out = clean.clean_bars(spark.createDataFrame(rows, RAW_BARS)).orderBy("symbol", "trade_date").collect()
    assert [(r.symbol, r.close, r.row_num) for r in out] == [
        ("A", 10.0, 1), ("A", 10.0, 2), ("A", 10.0, 3), ("A", 12.0, 4)]


def test_version_choice_and_repeats(spark):
    late = dt.datetime(2021, 7, 1)
    rows = (_raw_rows("A", ["10"]) + _raw_rows("A", ["10"])            # exact repeat
            + _raw_rows("A", ["11"], extract="e1_fix", loaded=late)     # restated later
            + _raw_rows("A", [None], extract="e0", loaded=late)         # same load, smaller extract
            + _raw_rows("A", ["9"], start=1))
    out = clean.clean_bars(spark.createDataFrame(rows, RAW_BARS)).orderBy("trade_date").collect()
    assert [r.close for r in out] == [11.0, 9.0]


def test_series_factors_short_windows(spark):
    closes = [10, 11, 9, 12, 12, 15, 14]
    bars = spark.createDataFrame([("A", _day(i), float(c)) for i, c in enumerate(closes)],
                                 "symbol string, trade_date date, close double")
    staged = bars.select("symbol", "trade_date", "close",
                         factors.momentum("close", 2).alias("mom"),
                         factors.rolling_std("close", 3).alias("vol"))
    coded = factors.with_rsi(staged, "close", 3, no_loss=None, name="rsi_coded")
    fixed = factors.with_rsi(coded, "close", 3, no_loss=100.0, name="rsi_fixed")
    got = fixed.orderBy("trade_date").collect()
    expect = [
        (None, None, None, None), (None, None, None, None), (-0.1, 0.707107, None, 100.0),
        (0.090909, 1.0, 33.333333, 33.333333), (0.333333, 1.527525, 66.666667, 66.666667),
        (0.25, 1.732051, 60.0, 60.0), (0.166667, 1.732051, None, 100.0)]
    for r, e in zip(got, expect):
        for v, x in zip((r.mom, r.vol, r.rsi_coded, r.rsi_fixed), e):
            assert (v is None and x is None) or abs(v - x) < 1e-6


def test_zscore_flat_factor_and_ties(spark):
    rows = [("A", D0, 1.0, 30.0, 0.12), ("B", D0, 2.0, 10.0, 0.12), ("C", D0, 3.0, 20.0, 0.12)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, f1 double, f2 double, f3 double")
    specs = [scoring.FactorSpec("f1", 1), scoring.FactorSpec("f2", -1), scoring.FactorSpec("f3", 1)]
    fixed = scoring.select_portfolio(df, 3, specs, flat=0.0).orderBy("symbol").collect()
    assert [r["rank"] for r in fixed] == [3, 1, 2]
    assert [round(r.total_score, 6) for r in fixed] == [-0.666667, 0.333333, 0.333333]
    coded = scoring.select_portfolio(df, 3, specs, flat=None, keep_unscored=True, digits=None)
    assert [(r.symbol, r.total_score, r["rank"]) for r in coded.orderBy("rank").collect()] == [
        ("A", None, 1), ("B", None, 2), ("C", None, 3)]


def test_nav_methods_and_metrics(spark):
    rets = [None, 0.10, -0.20, 0.25, 0.20]
    series = spark.createDataFrame([(_day(i), r) for i, r in enumerate(rets)], "trade_date date, port_ret double")
    comp = [r.port_nav for r in portfolio.nav_compound(series).orderBy("trade_date").collect()]
    geo = [r.port_nav for r in portfolio.nav_geomean(series).orderBy("trade_date").collect()]
    assert [round(x, 6) for x in comp] == [1.0, 1.1, 0.88, 1.1, 1.32]
    assert geo[0] is None and [round(x, 6) for x in geo[1:]] == [1.1, 0.938083, 1.03228, 1.071873]
    nav = portfolio.nav_compound(series)
    m = metrics.sql_metrics(nav).first()
    assert abs(m.annual_return - 22.05) < 1e-9 and abs(m.annual_vol - 3.199609) < 1e-6
    assert abs(m.sharpe - 6.883653) < 1e-6 and abs(m.range_drawdown - 0.333333) < 1e-6
    rep = metrics.performance_report(nav).first()
    assert abs(rep.total_ret - 0.32) < 1e-9 and abs(rep.mdd - 0.2) < 1e-9 and rep.n_points == 5


def test_next_day_alignment(spark):
    # A closes 10, 20, 10; B closes 10, 11 and has no bar on d3. Both held on d2.
    bars = spark.createDataFrame(
        [("A", _day(0), 10.0), ("A", _day(1), 20.0), ("A", _day(2), 10.0), ("B", _day(0), 10.0), ("B", _day(1), 11.0)],
        "symbol string, trade_date date, close double")
    held = spark.createDataFrame([(_day(1), "A"), (_day(1), "B")], "trade_date date, symbol string")
    same = portfolio.backtest_same_day(held, bars).collect()
    assert [(r.trade_date, round(r.port_ret, 6)) for r in same] == [(_day(1), 0.55)]
    nxt = {r.trade_date: r.port_ret for r in portfolio.backtest_next_day(held, bars).collect()}
    assert nxt == {_day(1): None, _day(2): pytest.approx(-0.25)}


def test_wilder_rsi_matches_recursion(spark):
    closes = [10, 11, 12, 11, 10, 10, 13, 14, 13, 12, 12, 15, 16, 15, 14, 15, 17, 16, 16, 18, 17]
    bars = spark.createDataFrame([("A", _day(i), float(c)) for i, c in enumerate(closes)],
                                 "symbol string, trade_date date, close double")
    got = [r.rsi_wilder for r in factors.wilder_rsi(bars, 14).orderBy("trade_date").collect()]
    d = [closes[i] - closes[i - 1] for i in range(1, len(closes))]
    ag = sum(max(x, 0) for x in d[:14]) / 14
    al = sum(max(-x, 0) for x in d[:14]) / 14
    expect = [None] * 14 + [100 - 100 / (1 + ag / al)]
    for x in d[14:]:
        ag, al = (13 * ag + max(x, 0)) / 14, (13 * al + max(-x, 0)) / 14
        expect.append(100 - 100 / (1 + ag / al))
    assert got[:14] == [None] * 14
    assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got[14:], expect[14:]))


def test_presets_differ_where_designed():
    assert CORRECTED.signal_delay == 1 and AS_CODED.signal_delay == 0
    assert CORRECTED.nav_method == "compound" and AS_CODED.nav_method == "geomean"
