"""Learned, risk-managed and least-variance backtests against SQL, numpy and small worked examples."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest

from alphaloom.operators import portfolio, regression, variance
from alphaloom.plans import holdings_reports, reports, risk_jobs, strategy_reports
from tests.helpers import assert_same_rows, data_dir, duckdb_frame


def nav_of(held: pd.DataFrame, folder: str) -> pd.DataFrame:
    """NAV of holdings (trade_date, symbol, weight), one date after another."""
    bars = duckdb_frame(reports.CLEAN_BARS_SQL, folder)
    closes = bars.pivot(index="trade_date", columns="symbol", values="close")
    returns = closes.ffill().pct_change(fill_method=None).where(closes.notna(), 0.0)
    rows, nav, before = [], 1.0, None
    for date in closes.index[closes.index >= pd.Timestamp(held["trade_date"].min())]:
        earned = None
        if before is not None and (now := held[pd.to_datetime(held["trade_date"]) == before]).size:
            earned = float((returns.loc[date, now["symbol"]].to_numpy() * now["weight"].to_numpy()).sum())
            nav *= 1 + earned
        rows.append((date, earned, nav))
        before = date
    return pd.DataFrame(rows, columns=["trade_date", "port_ret", "port_nav"])


def assert_same_nav(got: pd.DataFrame, want: pd.DataFrame) -> None:
    got = got.sort_values("trade_date", ignore_index=True)
    assert pd.to_datetime(got["trade_date"]).tolist() == want["trade_date"].tolist()
    for c in ("port_ret", "port_nav"):
        np.testing.assert_allclose(got[c].astype(float), want[c].astype(float), rtol=1e-8, atol=1e-10)


def test_fits_without_unique_coefficients(spark):
    rng = np.random.default_rng(3)
    a, b, c, e = rng.normal(size=(4, 50))
    sets = {"plain": (a, b, c), "collinear": (a, b, a - 2 * b), "constant": (a, b, np.full(50, .1)), "few": (a[:3], b[:3], c[:3])}
    rows = [(k, *map(float, r)) for k, v in sets.items() for r in zip(*v, (1 + a - 3 * b + e)[:len(v[0])])]
    rows += [("plain", None, 1.0, 1.0, 1.0), ("still", 1.0, 2.0, 0.0, 7.0), ("still", 0.0, 2.5, 4.0, 7.0),
             ("still", 3.0, 1.0, 4.0, 7.0), ("still", 1.0, 1.0, 1.0, 7.0), ("still", 9.0, 8.0, 1.0, 7.0)]
    frame = spark.createDataFrame(rows, "k string, a double, b double, c double, y double")
    sums = regression.cross_products(["a", "b", "c"], "y")
    fits = {r["k"]: r["f"] for r in frame.groupBy("k").agg(*[s.alias(n) for n, s in sums.items()])
            .select("k", regression.least_squares(list(sums), 3).alias("f")).collect()}
    y, x = 1 + a - 3 * b + e, np.column_stack([np.ones(50), a, b, c])
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    np.testing.assert_allclose([fits["plain"]["intercept"], *fits["plain"]["slopes"]], want, rtol=1e-9)
    assert fits["plain"]["r2"] == pytest.approx(1 - ((y - x @ want) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    for k in ("collinear", "constant", "few"):
        assert tuple(fits[k]) == (None, None, None), k
    assert fits["still"]["r2"] is None and fits["still"]["intercept"] == pytest.approx(7)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_factor_loadings_equal_numpy(spark, tmp_path, scale):
    folder = data_dir(scale)
    got = {r["strategy_id"]: r for r in risk_jobs.strategy_factor_loadings(spark, folder, str(tmp_path)).collect()}
    navs = duckdb_frame(strategy_reports.STRATEGY_SWEEP_NAV_SQL, folder)
    sorts = duckdb_frame(holdings_reports.SIZE_VALUE_PORTFOLIOS_SQL, folder)
    calendar = duckdb_frame(reports.TRADING_CALENDAR_SQL, folder)
    index = duckdb_frame("SELECT trade_date, close / lag(close) OVER (ORDER BY trade_date) - 1 AS mkt "
                         "FROM index_levels WHERE index_code = 'XALL'", folder)
    earned = calendar[["trade_date", "prev_date"]].merge(sorts, left_on="prev_date", right_on="trade_date", suffixes=("", "_"))
    rows = navs.merge(earned[["trade_date", "smb", "hml"]], "left", "trade_date").merge(index, "left", "trade_date")
    assert set(got) == set(rows["strategy_id"])
    for k, r in rows.groupby("strategy_id"):
        r = r.dropna(subset=["port_ret", "mkt", "smb", "hml"])
        x, y = np.column_stack([np.ones(len(r)), r[["mkt", "smb", "hml"]]]), r["port_ret"].to_numpy()
        fit = np.linalg.lstsq(x, y, rcond=None)[0]
        assert got[k]["n"] == len(r) > 20
        r2 = 1 - ((y - x @ fit) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        np.testing.assert_allclose(tuple(got[k])[2:], [fit[0] * 252, *fit[1:], r2], rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_risk_managed_backtest_matches_sql(spark, tmp_path, scale):
    folder = data_dir(scale)
    got = risk_jobs.risk_managed_backtest(spark, folder, str(tmp_path))
    assert assert_same_rows(got, risk_jobs.RISK_MANAGED_BACKTEST_SQL, folder) > 0
    assert got.where("cash < 0 OR cash > 1").count() == 0 and got.where("cash > 0").count() > 0


def test_a_loss_of_exactly_the_stop_counts(spark):
    days = [dt.date(2022, 1, d) for d in range(3, 8)]
    bars = spark.createDataFrame([("a", d, c) for d, c in zip(days, [10.0, 9.0, 12.0, 12.0, 6.0])]
                                 + [("b", d, 1.0 + i) for i, d in enumerate(days)], "symbol string, trade_date date, close double")
    held = spark.createDataFrame([("a", d) for d in days[:3] + days[4:]] + [("b", d) for d in days], "symbol string, trade_date date")
    stops = {(r["symbol"], r["trade_date"]): r["stopped"] for r in portfolio.holding_spells(held, bars).collect()}
    assert [stops["a", d] for d in days[:3] + days[4:]] == [False, True, True, False]
    assert not any(stops["b", d] for d in days)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_minimum_variance_backtest(spark, tmp_path, scale):
    folder, out = data_dir(scale), str(tmp_path)
    got = risk_jobs.minimum_variance_backtest(spark, folder, out).toPandas().sort_values("trade_date", ignore_index=True)
    weights = spark.read.parquet(f"{out}/weights").toPandas()
    assert (weights["weight"] >= 0).all()
    np.testing.assert_allclose(weights.groupby("trade_date")["weight"].sum(), 1, rtol=1e-12)
    assert_same_nav(got, nav_of(weights, folder))
    risk = weights.groupby("trade_date")["variance"].first()
    np.testing.assert_allclose(got["exp_vol"][1:].to_numpy(), np.sqrt(252 * risk.reindex(got["trade_date"][:-1]).to_numpy()))


def test_no_weights_have_less_variance():
    rng = np.random.default_rng(8)
    for n in (1, 2, 5, 7):
        for _ in range(20):
            returns = rng.normal(size=(n, 9)) * rng.uniform(.1, 3, (n, 1)) + rng.normal(size=9)
            c = variance.shrunk_covariance(returns, 0.1)
            w = variance.least_variance(c)
            best = np.inf
            for used in itertools.chain.from_iterable(itertools.combinations(range(n), k) for k in range(1, n + 1)):
                x = np.linalg.solve(c[np.ix_(used, used)], np.ones(len(used)))
                if (x >= 0).all():  # the optimum without bounds among these holdings
                    best = min(best, 1 / x.sum())
            assert w.min() >= 0 and w.sum() == pytest.approx(1) and w @ c @ w == pytest.approx(best, rel=1e-9)
            assert w @ c @ w <= c.mean() * (1 + 1e-12)
    assert variance.least_variance(np.zeros((4, 4))).tolist() == [.25] * 4
