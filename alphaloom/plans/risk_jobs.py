"""Backtests with risk control: stops, position sizes and least-variance weights.

Each job writes its holdings, weights and NAV curve beside the clean bars they come from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.operators import learning, strategies
from alphaloom.operators.fundamentals import size_value_portfolios
from alphaloom.operators.metrics import PERIODS
from alphaloom.operators.portfolio import (backtest_next_day, backtest_weighted, nav_compound, risk_managed_series,
                                           trading_calendar)
from alphaloom.operators.research import factor_loadings
from alphaloom.operators.scoring import select_top
from alphaloom.operators.variance import minimum_variance_weights
from alphaloom.plans.chain import factors_for
from alphaloom.plans.jobs import clean_bars, select_portfolio, stored
from alphaloom.plans.reports import TOP_N
from alphaloom.plans.research_sql import NAV_CTE
from alphaloom.sources.stages import read_stage, scratch_dir
from alphaloom.sources.tables import load_table

WALK_FORWARD_SINCE = dt.date(2021, 1, 1)


def walk_forward_backtest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """NAV of the stocks that factor weights pick when they are relearned every month from past data only."""
    folder = folder or scratch_dir(spark, "walk-forward")
    clean = clean_bars(spark, data_dir, folder)
    features = stored(learning.signed_zscores(factors_for(clean)), folder, "features")
    weights = stored(learning.monthly_weights(features, clean, WALK_FORWARD_SINCE), folder, "weights")
    held = stored(select_top(learning.fitted_scores(features, weights), TOP_N), folder, "holdings")
    return stored(nav_compound(backtest_next_day(held, clean)), folder, "nav")


def strategy_factor_loadings(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """What moves every configured strategy: its market, size and value loadings and the return they leave over."""
    folder = folder or scratch_dir(spark, "loadings")
    clean = clean_bars(spark, data_dir, folder)
    specs = load_table(spark, data_dir, "strategy_specs")
    held = stored(strategies.strategy_holdings(factors_for(clean), load_table(spark, data_dir, "universe_members"), specs),
                  folder, "holdings")
    navs = strategies.strategy_navs(held, clean, specs)
    sorts = size_value_portfolios(clean, load_table(spark, data_dir, "fundamentals"))
    return stored(factor_loadings(navs, load_table(spark, data_dir, "index_levels"), sorts, trading_calendar(clean)),
                  folder, "loadings")


def risk_managed_backtest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """NAV of the selected stocks sized by inverse volatility, each left when it has lost 10% since it was bought."""
    folder = folder or scratch_dir(spark, "risk-managed")
    held = select_portfolio(spark, data_dir, folder)
    series = nav_compound(risk_managed_series(held, read_stage(spark, f"{folder}/clean_bars")))
    return stored(series.select("trade_date", "port_ret", "port_nav", "cash"), folder, "nav")


RISK_MANAGED_BACKTEST_SQL = "WITH " + NAV_CTE.lstrip() + """,
vols AS (
  SELECT symbol, trade_date, stddev_samp(ret) OVER (
           PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol
  FROM symbol_returns
),
inverse AS (
  SELECT h.trade_date, h.symbol, CASE WHEN v.vol > 0 THEN 1.0 / v.vol ELSE 0.0 END AS inv
  FROM holdings h LEFT JOIN vols v USING (symbol, trade_date)
),
sized AS (
  SELECT trade_date, symbol,
         CASE WHEN sum(inv) OVER d > 0 THEN inv / sum(inv) OVER d ELSE 1.0 / count(*) OVER d END AS weight
  FROM inverse WINDOW d AS (PARTITION BY trade_date)
),
rebalances AS (
  SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS k FROM (SELECT DISTINCT trade_date FROM holdings)
),
islands AS (
  SELECT h.symbol, h.trade_date, r.k, b.close,
         r.k - row_number() OVER (PARTITION BY h.symbol ORDER BY r.k) AS island
  FROM holdings h JOIN rebalances r USING (trade_date) JOIN clean_bars b USING (symbol, trade_date)
),
losses AS (
  SELECT *, round(close / first_value(close) OVER (PARTITION BY symbol, island ORDER BY k) - 1, 9) <= -0.10 AS hit
  FROM islands
),
stops AS (
  SELECT symbol, trade_date, bool_or(hit) OVER (PARTITION BY symbol, island ORDER BY k) AS stopped FROM losses
),
managed AS (
  SELECT e.trade_date, sum(CASE WHEN s.stopped THEN 0.0 ELSE z.weight * e.earned END) AS port_ret,
         sum(CASE WHEN s.stopped THEN z.weight ELSE 0.0 END) AS cash
  FROM earned e
  JOIN calendar c ON c.next_date = e.trade_date
  JOIN sized z ON z.symbol = e.symbol AND z.trade_date = c.trade_date
  JOIN stops s ON s.symbol = e.symbol AND s.trade_date = c.trade_date
  GROUP BY e.trade_date
)
SELECT n.trade_date, m.port_ret,
       product(1.0 + coalesce(m.port_ret, 0.0)) OVER (
         ORDER BY n.trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS port_nav,
       m.cash
FROM nav_curve n LEFT JOIN managed m USING (trade_date)"""


def minimum_variance_backtest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """NAV of the selected stocks at the weights with the least expected variance, with that risk a year."""
    folder = folder or scratch_dir(spark, "minimum-variance")
    held = select_portfolio(spark, data_dir, folder)
    clean = read_stage(spark, f"{folder}/clean_bars")
    weights = stored(minimum_variance_weights(held, clean), folder, "weights")
    series = nav_compound(backtest_weighted(
        weights, clean, port_ret=F.sum(F.col("weight") * F.coalesce("earned", F.lit(0.0))),
        exp_vol=F.sqrt(F.max("variance") * PERIODS)))
    return stored(series.select("trade_date", "port_ret", "port_nav", "exp_vol"), folder, "nav")
