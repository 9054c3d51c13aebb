"""Reports joining holdings to fundamentals, sectors and position sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alphaloom.operators import fundamentals as fund_ops
from alphaloom.operators import portfolio as port_ops
from alphaloom.operators import sectors as sector_ops
from alphaloom.plans import reports
from alphaloom.plans.chain import factors_for, holdings_for
from alphaloom.config import CORRECTED
from alphaloom.plans.research_sql import CLEAN_BARS_CTE, FACTORS_CTE, HOLDINGS_CTE, NAV_CTE
from alphaloom.sources.stages import materialize
from alphaloom.sources.tables import load_table


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fundamentals")


def _chain(spark: SparkSession, data_dir: str):
    clean = reports._clean_once(spark, data_dir)
    holdings = materialize(holdings_for(factors_for(clean, CORRECTED), CORRECTED.with_top_n(reports.TOP_N)))
    return clean, holdings


PIT_CTE = """,
pit AS (
  SELECT b.symbol, b.trade_date, k.end_date, k.ann_date, k.eps_ttm, k.roe_ttm, k.bps, k.shares_out
  FROM clean_bars b
  LEFT JOIN LATERAL (
    SELECT * FROM fundamentals f
    WHERE f.ts_code = b.symbol AND f.ann_date <= b.trade_date
    ORDER BY f.end_date DESC, f.ann_date DESC, f.eps_ttm DESC NULLS LAST, f.roe_ttm DESC NULLS LAST,
             f.bps DESC, f.shares_out DESC
    LIMIT 1
  ) k ON TRUE
)"""


def point_in_time_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean bar with the fundamentals publicly known on its date."""
    return fund_ops.point_in_time(reports._clean(spark, data_dir), _reports(spark, data_dir))


POINT_IN_TIME_FUNDAMENTALS_SQL = "WITH " + CLEAN_BARS_CTE.lstrip() + PIT_CTE + "\nSELECT * FROM pit"


def fundamental_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known ROE, earnings yield, book-to-price and log market cap for every clean bar."""
    return fund_ops.fundamental_factors(reports._clean(spark, data_dir), _reports(spark, data_dir))


FUNDAMENTAL_FACTORS = """
SELECT p.symbol, p.trade_date, p.roe_ttm,
       CASE WHEN b.close <> 0 THEN p.eps_ttm / b.close END AS ep,
       CASE WHEN b.close <> 0 THEN p.bps / b.close END AS bp,
       CASE WHEN b.close * p.shares_out > 0 THEN ln(b.close * p.shares_out) END AS log_mcap
FROM pit p JOIN clean_bars b USING (symbol, trade_date)"""
FUNDAMENTAL_FACTORS_SQL = "WITH " + CLEAN_BARS_CTE.lstrip() + PIT_CTE + FUNDAMENTAL_FACTORS


def restated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fundamentals reports restated after first announcement."""
    return fund_ops.restated_reports(_reports(spark, data_dir))


RESTATED_REPORTS_SQL = """WITH d AS (SELECT DISTINCT * FROM fundamentals)
SELECT ts_code AS symbol, end_date, CAST(count(DISTINCT ann_date) AS BIGINT) AS n_versions,
       min(ann_date) AS first_ann_date, max(ann_date) AS last_ann_date,
       first(eps_ttm ORDER BY ann_date) AS first_eps, first(eps_ttm ORDER BY ann_date DESC) AS last_eps,
       first(roe_ttm ORDER BY ann_date) AS first_roe, first(roe_ttm ORDER BY ann_date DESC) AS last_roe
FROM d GROUP BY ts_code, end_date HAVING count(DISTINCT ann_date) >= 2"""


def size_value_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily size (SMB) and value (HML) factor returns from 2×3 sorts."""
    return fund_ops.size_value_portfolios(reports._clean(spark, data_dir), _reports(spark, data_dir))


SIZE_VALUE_PORTFOLIOS_SQL = "WITH " + CLEAN_BARS_CTE.lstrip() + PIT_CTE + """,
r AS (
  SELECT b.symbol, b.trade_date, b.close * p.shares_out AS cap,
         CASE WHEN b.close <> 0 THEN p.bps / b.close END AS bm,
         CASE WHEN b.close <> 0 THEN lead(b.close) OVER (PARTITION BY b.symbol ORDER BY b.trade_date) / b.close - 1 END AS fwd
  FROM clean_bars b JOIN pit p USING (symbol, trade_date)
),
c AS (
  SELECT trade_date, cap, fwd,
         ntile(2) OVER (PARTITION BY trade_date ORDER BY cap, symbol) AS s,
         ntile(3) OVER (PARTITION BY trade_date ORDER BY bm, symbol) AS v
  FROM r WHERE cap > 0 AND bm > 0 AND fwd IS NOT NULL
),
cells AS (
  SELECT trade_date, count(*) AS n,
""" + ",\n".join(
    f"    CASE WHEN sum(CASE WHEN s = {s} AND v = {v} THEN cap END) <> 0 THEN "
    f"sum(CASE WHEN s = {s} AND v = {v} THEN cap * fwd END) / sum(CASE WHEN s = {s} AND v = {v} THEN cap END) END AS c{s}{v}"
    for s in (1, 2) for v in (1, 2, 3)) + """
  FROM c GROUP BY trade_date
)
SELECT trade_date, CAST(n AS BIGINT) AS n,
       (c11 + c12 + c13) / 3.0 - (c21 + c22 + c23) / 3.0 AS smb,
       (c13 + c23) / 2.0 - (c11 + c21) / 2.0 AS hml
FROM cells"""


def industry_neutral_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor z-scores within industry and date."""
    return sector_ops.industry_neutral_zscores(reports._factors(spark, data_dir),
                                               load_table(spark, data_dir, "securities"))


def _zn(col: str) -> str:
    d = "OVER (PARTITION BY trade_date, industry_code)"
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN min({col}) {d} = max({col}) {d} THEN 0.0 "
            f"ELSE ({col} - avg({col}) {d}) / stddev_samp({col}) {d} END AS z_{col}")


_INDUSTRY_CTE = """,
j AS (SELECT f.*, s.industry_code FROM factors f LEFT JOIN securities s ON s.ts_code = f.symbol)"""
INDUSTRY_ZSCORES = """
SELECT symbol, trade_date, industry_code, """ + ", ".join(
    _zn(c) for c in ("ret_1m", "vol_20", "ret_3m", "rsi", "roe_ttm", "ep")) + "\nFROM j"
INDUSTRY_FACTORS_CTE = FACTORS_CTE + _INDUSTRY_CTE
INDUSTRY_NEUTRAL_ZSCORE_SQL = "WITH " + INDUSTRY_FACTORS_CTE.lstrip() + INDUSTRY_ZSCORES

_SECTOR_CTE = """,
sector_of AS (
  SELECT s.ts_code, i.sector FROM securities s LEFT JOIN industries i ON i.industry_code = s.industry_code
)"""


def sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sector among each rebalance date's holdings."""
    _, holdings = _chain(spark, data_dir)
    return sector_ops.sector_exposure(holdings, load_table(spark, data_dir, "securities"),
                                      load_table(spark, data_dir, "industries"))


SECTOR_EXPOSURE_SQL = "WITH " + HOLDINGS_CTE.lstrip() + _SECTOR_CTE + """,
t AS (SELECT h.trade_date, coalesce(so.sector, 'Unclassified') AS sector
      FROM holdings h LEFT JOIN sector_of so ON so.ts_code = h.symbol),
g AS (SELECT trade_date, sector, count(*) AS n FROM t GROUP BY 1, 2)
SELECT trade_date, sector, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY trade_date) AS weight FROM g"""


def sector_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's portfolio return split into sector contributions."""
    clean, holdings = _chain(spark, data_dir)
    earned = port_ops.earned_next_day(holdings, port_ops.symbol_returns(clean),
                                      port_ops.trading_calendar(clean))
    return sector_ops.sector_attribution(earned, load_table(spark, data_dir, "securities"),
                                         load_table(spark, data_dir, "industries"))


SECTOR_ATTRIBUTION_SQL = "WITH " + NAV_CTE.lstrip() + _SECTOR_CTE + """,
t AS (SELECT e.trade_date, coalesce(so.sector, 'Unclassified') AS sector, e.earned
      FROM earned e LEFT JOIN sector_of so ON so.ts_code = e.symbol),
g AS (SELECT trade_date, sector, count(*) AS n, sum(earned) AS s FROM t GROUP BY 1, 2)
SELECT trade_date, sector, CAST(n AS BIGINT) AS n, s / sum(n) OVER (PARTITION BY trade_date) AS contribution
FROM g"""


def position_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-volatility weights of each rebalance date's holdings."""
    clean, holdings = _chain(spark, data_dir)
    return port_ops.inverse_vol_weights(holdings, clean, 20)


POSITION_WEIGHTS_SQL = "WITH " + NAV_CTE.lstrip() + """,
v AS (
  SELECT symbol, trade_date,
         stddev_samp(ret) OVER (PARTITION BY symbol ORDER BY trade_date
                                ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol
  FROM symbol_returns
),
j AS (
  SELECT h.trade_date, h.symbol, v.vol, CASE WHEN v.vol > 0 THEN 1.0 / v.vol ELSE 0.0 END AS inv
  FROM holdings h LEFT JOIN v USING (symbol, trade_date)
)
SELECT trade_date, symbol, vol,
       CASE WHEN sum(inv) OVER d > 0 THEN inv / sum(inv) OVER d ELSE 1.0 / count(*) OVER d END AS weight
FROM j WINDOW d AS (PARTITION BY trade_date)"""


def stop_loss_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding spells whose loss from entry reaches -10%."""
    clean, holdings = _chain(spark, data_dir)
    return port_ops.stop_loss_flags(holdings, clean, -0.10)


STOP_LOSS_FLAGS_SQL = "WITH " + HOLDINGS_CTE.lstrip() + """,
k AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS k FROM (SELECT DISTINCT trade_date FROM holdings)),
h AS (
  SELECT h.symbol, h.trade_date, k.k, b.close,
         k.k - row_number() OVER (PARTITION BY h.symbol ORDER BY k.k) AS island
  FROM holdings h JOIN k USING (trade_date) JOIN clean_bars b USING (symbol, trade_date)
),
s AS (
  SELECT symbol, trade_date, island,
         first_value(trade_date) OVER (PARTITION BY symbol, island ORDER BY k) AS entry_date,
         close / first_value(close) OVER (PARTITION BY symbol, island ORDER BY k) - 1 AS run_ret
  FROM h
)
SELECT symbol, entry_date, min(trade_date) AS stop_date, arg_min(run_ret, trade_date) AS stop_ret
FROM s WHERE round(run_ret, 9) <= -0.10 GROUP BY symbol, entry_date"""
