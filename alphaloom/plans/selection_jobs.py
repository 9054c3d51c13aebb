"""Backtests of the research chain with other ways to score the stocks.

Each job writes its holdings and NAV curve beside the clean bars they come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alphaloom.config import CORRECTED
from alphaloom.operators.fundamentals import fundamental_factors
from alphaloom.operators.portfolio import backtest_next_day, nav_compound
from alphaloom.operators.scoring import DEFAULT_SPECS, composite, select_portfolio, select_top
from alphaloom.operators.sectors import industry_neutral_zscores
from alphaloom.plans.chain import factors_for
from alphaloom.plans.holdings_reports import FUNDAMENTAL_FACTORS, INDUSTRY_FACTORS_CTE, INDUSTRY_ZSCORES, PIT_CTE
from alphaloom.plans.jobs import clean_bars, stored
from alphaloom.plans.reports import TOP_N
from alphaloom.plans.research_sql import FACTORS_CTE, NAV_OF_HOLDINGS_CTE, holdings_cte
from alphaloom.sources.stages import scratch_dir
from alphaloom.sources.tables import load_table


def _backtest(holdings: DataFrame, clean: DataFrame, folder: str) -> DataFrame:
    held = stored(holdings, folder, "holdings")
    return stored(nav_compound(backtest_next_day(held, clean)), folder, "nav")


def industry_neutral_portfolio(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """NAV of the stocks that score best against their own industry, so that no industry is bet on as a whole."""
    folder = folder or scratch_dir(spark, "industry-neutral")
    clean = clean_bars(spark, data_dir, folder)
    scores = industry_neutral_zscores(factors_for(clean, CORRECTED), load_table(spark, data_dir, "securities"))
    held = select_top(scores.select("trade_date", "symbol", composite(DEFAULT_SPECS).alias("total_score")), TOP_N)
    return _backtest(held, clean, folder)


INDUSTRY_NEUTRAL_PORTFOLIO_SQL = ("WITH " + INDUSTRY_FACTORS_CTE.lstrip() + holdings_cte(zscores=INDUSTRY_ZSCORES)
                                  + NAV_OF_HOLDINGS_CTE + "\nSELECT * FROM nav_curve")


def real_fundamentals_backtest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """NAV of the stocks chosen on return on equity and earnings yield as announced by each date."""
    folder = folder or scratch_dir(spark, "real-fundamentals")
    clean = clean_bars(spark, data_dir, folder)
    announced = fundamental_factors(clean, load_table(spark, data_dir, "fundamentals"))
    factors = factors_for(clean, CORRECTED).drop("roe_ttm", "ep").join(
        announced.select("symbol", "trade_date", "roe_ttm", "ep"), ["symbol", "trade_date"], "left")
    return _backtest(select_portfolio(factors, TOP_N), clean, folder)


REAL_FUNDAMENTALS_BACKTEST_SQL = ("WITH " + FACTORS_CTE.lstrip() + PIT_CTE + f""",
known AS ({FUNDAMENTAL_FACTORS}),
announced AS (
  SELECT f.* EXCLUDE (roe_ttm, ep), k.roe_ttm, k.ep FROM factors f LEFT JOIN known k USING (symbol, trade_date)
)""" + holdings_cte(factors="announced") + NAV_OF_HOLDINGS_CTE + "\nSELECT * FROM nav_curve")
