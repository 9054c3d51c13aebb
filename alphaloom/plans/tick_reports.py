"""Reports on the trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alphaloom.operators import ticks as tick_ops
from alphaloom.plans import reports
from alphaloom.plans.research_sql import CLEAN_BARS_CTE
from alphaloom.sources.tables import load_table


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ticks")


def _clean(spark: SparkSession, data_dir: str, fields=tick_ops.ALL_FIELDS) -> DataFrame:
    return tick_ops.clean_ticks(_ticks(spark, data_dir), fields)


_PRICES = ("trade_ts", "price", "size")


CLEAN_TICKS_CTE = """
first_delivery AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY recv_ts) AS delivery
  FROM ticks
),
clean_ticks AS (
  SELECT trade_id, ts_code AS symbol, trade_ts, recv_ts, price, size, side, venue, cond
  FROM first_delivery WHERE delivery = 1 AND price IS NOT NULL AND NOT isnan(price) AND price > 0 AND size > 0
)"""


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid trade, first delivery kept."""
    return _clean(spark, data_dir)


CLEAN_TICKS_SQL = "WITH " + CLEAN_TICKS_CTE.lstrip() + "\nSELECT * FROM clean_ticks"


def ticks_to_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV bars per symbol from clean trades."""
    return tick_ops.minute_bars(_clean(spark, data_dir, _PRICES))


_OHLC_SQL = """first(price ORDER BY trade_ts, trade_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY trade_ts DESC, trade_id DESC) AS close"""

TICKS_TO_MINUTE_BARS_SQL = "WITH " + CLEAN_TICKS_CTE.lstrip() + f"""
SELECT symbol, CAST(date_trunc('minute', trade_ts) AS TIMESTAMP) AS minute,
       {_OHLC_SQL},
       CAST(sum(size) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS n_trades,
       sum(price * size) / sum(size) AS vwap
FROM clean_ticks GROUP BY 1, 2"""


def ticks_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars from clean trades, in the clean bar layout."""
    return tick_ops.daily_bars(_clean(spark, data_dir, _PRICES))


TICK_DAILY_BARS_CTE = CLEAN_TICKS_CTE + f""",
tick_daily AS (
  SELECT symbol, CAST(trade_ts AS DATE) AS trade_date, {_OHLC_SQL},
         CAST(sum(size) AS DOUBLE) AS vol, sum(price * size) / 1000.0 AS amount,
         CAST(count(*) AS BIGINT) AS n_trades
  FROM clean_ticks GROUP BY 1, 2
),
tick_bars AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS INTEGER) AS row_num
  FROM tick_daily
)"""

TICKS_TO_DAILY_BARS_SQL = "WITH " + TICK_DAILY_BARS_CTE.lstrip() + "\nSELECT * FROM tick_bars"


def intraday_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily VWAP overall and in the continuous session, with the auction share of volume."""
    return tick_ops.intraday_vwap(_clean(spark, data_dir, _PRICES + ("cond",)))


INTRADAY_VWAP_SQL = "WITH " + CLEAN_TICKS_CTE.lstrip() + """
SELECT symbol, CAST(trade_ts AS DATE) AS trade_date,
       sum(price * size) / sum(size) AS vwap_all,
       sum(CASE WHEN cond IS NULL THEN price * size END) / sum(CASE WHEN cond IS NULL THEN size END) AS vwap_continuous,
       CAST(coalesce(sum(CASE WHEN cond IN ('O', 'C') THEN size END), 0) AS DOUBLE) / sum(size) AS auction_share
FROM clean_ticks GROUP BY 1, 2"""


def intraday_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily realized volatility from one-minute closes of the continuous session."""
    return tick_ops.realized_volatility(_clean(spark, data_dir, _PRICES + ("cond",)))


INTRADAY_REALIZED_VOLATILITY_SQL = "WITH " + CLEAN_TICKS_CTE.lstrip() + """,
m AS (
  SELECT symbol, CAST(trade_ts AS DATE) AS trade_date, date_trunc('minute', trade_ts) AS minute,
         first(price ORDER BY trade_ts DESC, trade_id DESC) AS close
  FROM clean_ticks WHERE cond IS NULL GROUP BY 1, 2, 3
),
r AS (
  SELECT symbol, trade_date, ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY minute)) AS r
  FROM m
)
SELECT symbol, trade_date, CAST(count(r) AS BIGINT) AS n_returns,
       CASE WHEN count(r) > 0 THEN sqrt(sum(r * r)) END AS rv
FROM r GROUP BY 1, 2"""


def tick_trade_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily buy-versus-sell volume imbalance per symbol."""
    return tick_ops.trade_imbalance(_clean(spark, data_dir, _PRICES + ("side",)))


TICK_TRADE_IMBALANCE_SQL = "WITH " + CLEAN_TICKS_CTE.lstrip() + """,
a AS (
  SELECT symbol, CAST(trade_ts AS DATE) AS trade_date,
         CAST(coalesce(sum(CASE WHEN side = 'B' THEN size END), 0) AS BIGINT) AS buy_size,
         CAST(coalesce(sum(CASE WHEN side = 'S' THEN size END), 0) AS BIGINT) AS sell_size,
         CAST(count(CASE WHEN side IS NULL THEN 1 END) AS BIGINT) AS n_unsigned
  FROM clean_ticks GROUP BY 1, 2
)
SELECT *, CASE WHEN buy_size + sell_size <> 0
               THEN CAST(buy_size - sell_size AS DOUBLE) / (buy_size + sell_size) END AS imbalance
FROM a"""


def most_traded_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten symbols by traded value on each day."""
    return tick_ops.most_traded(_clean(spark, data_dir, _PRICES), 10)


MOST_TRADED_SYMBOLS_SQL = "WITH " + CLEAN_TICKS_CTE.lstrip() + """,
v AS (
  SELECT CAST(trade_ts AS DATE) AS trade_date, symbol, sum(price * size) AS value,
         CAST(count(*) AS BIGINT) AS n_trades
  FROM clean_ticks GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY value DESC, symbol) AS rank FROM v)
SELECT trade_date, CAST(rank AS INTEGER) AS rank, symbol, value, n_trades FROM r WHERE rank <= 10"""


def approx_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily raw row count with approximate distinct trades and symbols."""
    return tick_ops.approx_daily_distinct(_ticks(spark, data_dir))


def bar_tick_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-built daily bars against vendor bars on the days the trades cover."""
    return tick_ops.reconcile_bars(tick_ops.daily_bars(_clean(spark, data_dir, _PRICES)), reports._clean(spark, data_dir))


BAR_TICK_RECONCILIATION_SQL = "WITH " + CLEAN_BARS_CTE.lstrip() + "," + TICK_DAILY_BARS_CTE + """,
days AS (SELECT DISTINCT trade_date FROM tick_bars),
v AS (SELECT * FROM clean_bars WHERE trade_date IN (SELECT trade_date FROM days))
SELECT coalesce(v.symbol, t.symbol) AS symbol, coalesce(v.trade_date, t.trade_date) AS trade_date,
       CASE WHEN v.symbol IS NOT NULL AND t.symbol IS NOT NULL THEN 'both'
            WHEN v.symbol IS NOT NULL THEN 'vendor_only' ELSE 'ticks_only' END AS status,
       v.close AS vendor_close, t.close AS tick_close,
       CASE WHEN v.close <> 0 THEN t.close / v.close - 1 END AS close_diff,
       v.vol AS vendor_vol, t.vol AS tick_vol,
       CASE WHEN v.vol <> 0 THEN t.vol / v.vol END AS vol_ratio
FROM v FULL OUTER JOIN tick_bars t ON t.symbol = v.symbol AND t.trade_date = v.trade_date"""
