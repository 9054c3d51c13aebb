"""Jobs on the trade feed that go beyond daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.operators import intraday
from alphaloom.operators.ticks import clean_ticks
from alphaloom.plans.jobs import select_portfolio, stored
from alphaloom.plans.research_sql import HOLDINGS_CTE
from alphaloom.plans.tick_reports import CLEAN_TICKS_CTE
from alphaloom.sources.stages import read_stage, scratch_dir
from alphaloom.sources.tables import load_table


def volume_clock_bars(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bars of equal traded volume, about fifty a day for each symbol, so that busy and quiet hours weigh the same."""
    trades = clean_ticks(load_table(spark, data_dir, "ticks"), ("trade_ts", "price", "size", "side"))
    # Read three times below; choosing the first deliveries sorts all trades, so that is done once.
    return intraday.volume_bars(stored(trades, folder or scratch_dir(spark, "volume-bars"), "trades"))


VOLUME_CLOCK_BARS_SQL = "WITH " + CLEAN_TICKS_CTE.lstrip() + """,
sizes AS (
  SELECT symbol, CAST(ceil(sum(size) / (50.0 * count(DISTINCT CAST(trade_ts AS DATE)))) AS BIGINT) AS v
  FROM clean_ticks GROUP BY symbol
),
laid AS (
  SELECT t.*, s.v, CAST(sum(size) OVER (PARTITION BY symbol ORDER BY trade_ts, trade_id) AS BIGINT) AS until
  FROM clean_ticks t JOIN sizes s USING (symbol)
),
pieces AS (SELECT *, unnest(generate_series((until - size) // v, (until - 1) // v)) AS b FROM laid),
parts AS (SELECT *, least(until, (b + 1) * v) - greatest(until - size, b * v) AS part FROM pieces)
SELECT symbol, CAST(b + 1 AS BIGINT) AS bar_no, min(trade_ts) AS start_ts, max(trade_ts) AS end_ts,
       first(price ORDER BY trade_ts, trade_id) AS open, max(price) AS high, min(price) AS low,
       first(price ORDER BY trade_ts DESC, trade_id DESC) AS close,
       CAST(sum(part) AS BIGINT) AS volume, sum(price * part) / sum(part) AS vwap,
       CAST(coalesce(sum(part) FILTER (side = 'B'), 0) AS BIGINT) AS buy_volume,
       CAST(coalesce(sum(part) FILTER (side = 'S'), 0) AS BIGINT) AS sell_volume
FROM parts GROUP BY symbol, b"""


def portfolio_intraday_risk(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each trading day's variance of the portfolio chosen the day before, from its stocks' single trades."""
    folder = folder or scratch_dir(spark, "intraday-risk")
    holdings = select_portfolio(spark, data_dir, folder)
    bar_dates = read_stage(spark, f"{folder}/clean_bars").select("trade_date").distinct()
    trades = clean_ticks(load_table(spark, data_dir, "ticks"), ("trade_ts", "price", "cond")).where("cond IS NULL")
    dates = trades.select(F.to_date("trade_ts").alias("trade_date")).distinct()
    held = stored(intraday.held_before(holdings, bar_dates, dates), folder, "held")
    return stored(intraday.portfolio_covariance(trades, held), folder, "risk")


PORTFOLIO_INTRADAY_RISK_SQL = "WITH " + HOLDINGS_CTE.lstrip() + "," + CLEAN_TICKS_CTE + """,
continuous AS (SELECT *, CAST(trade_ts AS DATE) AS d FROM clean_ticks WHERE cond IS NULL),
days AS (
  SELECT d, (SELECT max(trade_date) FROM clean_bars b WHERE b.trade_date < d) AS before FROM (SELECT DISTINCT d FROM continuous)
),
held AS (SELECT d, symbol FROM days JOIN holdings ON trade_date = before),
prices AS (SELECT d, symbol, trade_ts, arg_max(price, trade_id) AS price FROM continuous JOIN held USING (d, symbol) GROUP BY ALL),
steps AS (
  SELECT d, symbol, lag(trade_ts) OVER w AS s, trade_ts AS e, ln(price / lag(price) OVER w) AS r
  FROM prices WINDOW w AS (PARTITION BY d, symbol ORDER BY trade_ts)
),
pairs AS (
  SELECT a.d, sum(a.r * b.r) AS every, sum(a.r * b.r) FILTER (a.symbol = b.symbol) AS own, count(DISTINCT a.symbol) AS n
  FROM steps a JOIN steps b ON a.d = b.d AND a.s < b.e AND b.s < a.e GROUP BY a.d
),
sizes AS (SELECT d, count(*) AS n FROM held GROUP BY d)
SELECT d AS trade_date, sizes.n AS n_held, coalesce(pairs.n, 0) AS n_traded,
       coalesce(every, 0) / (sizes.n * sizes.n) AS port_var, coalesce(own, 0) / (sizes.n * sizes.n) AS own_var
FROM sizes LEFT JOIN pairs USING (d)"""


def add_summaries(ticks: DataFrame, path: str) -> None:
    """Store the summaries of the dates in ``ticks``, one folder a date; those of other dates stay as they are."""
    (intraday.daily_summaries(ticks).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trade_date").parquet(path))


def approx_trailing_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct symbols and trades of each venue over five feed dates, from summaries stored by the day."""
    path = f"{scratch_dir(spark, 'trade-summaries')}/daily"
    add_summaries(load_table(spark, data_dir, "ticks").select("trade_ts", "venue", "ts_code", "trade_id"), path)
    return intraday.trailing_distinct(read_stage(spark, path))
