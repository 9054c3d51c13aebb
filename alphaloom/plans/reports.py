"""Reports of the research chain over the input tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame;
``data_dir`` holds the tables as ``<name>.parquet``.  The ``*_SQL``
constants state the same results in SQL over the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.config import AS_CODED, CORRECTED
from alphaloom.operators import clean as clean_ops
from alphaloom.operators import metrics as metric_ops
from alphaloom.operators import portfolio as port_ops
from alphaloom.operators import scoring as score_ops
from alphaloom.plans import chain
from alphaloom.plans.research_sql import (
    CLEAN_BARS_CTE,
    FACTORS_CTE,
    HOLDINGS_CTE,
    NAV_CTE,
    PERFORMANCE_CTE,
    PERFORMANCE_SELECT,
    RETURNS_CTE,
    factors_cte,
    holdings_cte,
)
from alphaloom.sources.stages import materialize, scratch_dir
from alphaloom.sources.tables import load_table

TOP_N = 30


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_bars")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.clean_bars(_raw(spark, data_dir))


def _factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.factors_for(_clean(spark, data_dir), CORRECTED)


def _holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.holdings_for(_factors(spark, data_dir), CORRECTED.with_top_n(TOP_N))


def _clean_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars computed once for plans that read them in several branches."""
    return materialize(_clean(spark, data_dir))


def _nav(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = CORRECTED.with_top_n(TOP_N)
    clean = _clean_once(spark, data_dir)
    holdings = materialize(chain.holdings_for(chain.factors_for(clean, cfg), cfg))
    return chain.nav_for(holdings, clean, cfg)


# --- stages ---------------------------------------------------------------

def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean typed daily bars from the vendor's raw text bars."""
    return _clean(spark, data_dir)


CLEAN_BARS_SQL = "WITH " + CLEAN_BARS_CTE.lstrip() + "\nSELECT * FROM clean_bars"


def compute_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six per-symbol factors on clean bars."""
    return _factors(spark, data_dir)


FACTORS_SQL = "WITH " + FACTORS_CTE.lstrip() + "\nSELECT * FROM factors"


def select_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-30 holdings per date by the equal-weight composite of z-scores."""
    return _holdings(spark, data_dir)


HOLDINGS_SQL = "WITH " + HOLDINGS_CTE.lstrip() + "\nSELECT * FROM holdings"


def backtest_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day, equal-weight backtest of the holdings into a compounded NAV curve."""
    return _nav(spark, data_dir)


NAV_CURVE_SQL = "WITH " + NAV_CTE.lstrip() + "\nSELECT * FROM nav_curve"


def backtest_sql_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arithmetic annual return, volatility, Sharpe, NAV extremes and range drawdown."""
    return metric_ops.sql_metrics(_nav(spark, data_dir))


BACKTEST_METRICS_SQL = "WITH " + NAV_CTE.lstrip() + """,
m AS (
  SELECT avg(port_ret) * 252 AS annual_return, stddev_samp(port_ret) * sqrt(252) AS annual_vol,
         max(port_nav) AS max_nav, min(port_nav) AS min_nav
  FROM nav_curve
)
SELECT annual_return, annual_vol,
       CASE WHEN annual_vol <> 0 THEN (annual_return - 0.025) / annual_vol END AS sharpe,
       max_nav, min_nav,
       CASE WHEN max_nav <> 0 THEN (max_nav - min_nav) / max_nav END AS range_drawdown
FROM m"""


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard metrics of the backtest's NAV curve."""
    return metric_ops.performance_report(_nav(spark, data_dir))


PERFORMANCE_REPORT_SQL = "WITH " + NAV_CTE.lstrip() + PERFORMANCE_CTE + PERFORMANCE_SELECT


def latest_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings on the last rebalance date, in rank order."""
    return port_ops.latest_holdings(_holdings(spark, data_dir)).orderBy("rank")


LATEST_HOLDINGS_SQL = "WITH " + HOLDINGS_CTE.lstrip() + """
SELECT * FROM holdings WHERE trade_date = (SELECT max(trade_date) FROM holdings) ORDER BY rank"""


FACTOR_RESEARCH_CORRECTED_SQL = NAV_CURVE_SQL


FACTOR_RESEARCH_AS_CODED_SQL = "WITH " + CLEAN_BARS_CTE.lstrip() + factors_cte("NULL") + \
    holdings_cte(30, False) + RETURNS_CTE + """,
port AS (
  SELECT h.trade_date, avg(r.ret) AS port_ret
  FROM holdings h LEFT JOIN symbol_returns r ON r.symbol = h.symbol AND r.trade_date = h.trade_date
  GROUP BY h.trade_date
)
SELECT trade_date, port_ret,
       exp(avg(CASE WHEN port_ret > -1 THEN ln(1 + port_ret) END) OVER (
         ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS port_nav
FROM port"""


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each stage: raw, clean, factors, holdings, nav."""
    return chain.stage_row_counts(_raw(spark, data_dir), CORRECTED.with_top_n(TOP_N), materialize)


STAGE_ROW_COUNTS_SQL = "WITH " + NAV_CTE.lstrip() + """
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM raw_bars
UNION ALL SELECT 'clean', count(*) FROM clean_bars
UNION ALL SELECT 'factors', count(*) FROM factors
UNION ALL SELECT 'holdings', count(*) FROM holdings
UNION ALL SELECT 'nav', count(*) FROM nav_curve"""


# --- reports on holdings --------------------------------------------------

def holdings_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of symbols held on each rebalance date."""
    return port_ops.holdings_count(_holdings(spark, data_dir))


HOLDINGS_COUNT_SQL = "WITH " + HOLDINGS_CTE.lstrip() + """
SELECT trade_date, CAST(count(*) AS BIGINT) AS n_holdings FROM holdings GROUP BY trade_date"""


def holdings_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names added and removed between consecutive rebalance dates."""
    return port_ops.holdings_turnover(_holdings(spark, data_dir))


HOLDINGS_TURNOVER_SQL = "WITH " + HOLDINGS_CTE.lstrip() + """,
dates AS (
  SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS prev_date
  FROM (SELECT DISTINCT trade_date FROM holdings)
),
counts AS (
  SELECT d.trade_date,
         (SELECT count(*) FROM holdings h WHERE h.trade_date = d.trade_date) AS n_held,
         (SELECT count(*) FROM holdings h WHERE h.trade_date = d.trade_date
            AND h.symbol NOT IN (SELECT symbol FROM holdings p WHERE p.trade_date = d.prev_date)) AS n_added,
         (SELECT count(*) FROM holdings p WHERE p.trade_date = d.prev_date
            AND p.symbol NOT IN (SELECT symbol FROM holdings h WHERE h.trade_date = d.trade_date)) AS n_removed
  FROM dates d WHERE d.prev_date IS NOT NULL
)
SELECT trade_date, n_held, n_added, n_removed, n_added / n_held AS turnover FROM counts"""


def cross_section_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date count, mean and sample deviation of each factor."""
    return score_ops.cross_section_stats(_factors(spark, data_dir))


CROSS_SECTION_STATS_SQL = "WITH " + FACTORS_CTE.lstrip() + "\n" + "\nUNION ALL\n".join(
    f"SELECT trade_date, '{c}' AS factor, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS sd "
    f"FROM factors GROUP BY trade_date"
    for c in ("ret_1m", "vol_20", "ret_3m", "rsi", "roe_ttm", "ep"))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days of the clean bars with previous and next trading date."""
    return port_ops.trading_calendar(_clean(spark, data_dir))


TRADING_CALENDAR_SQL = "WITH " + CLEAN_BARS_CTE.lstrip() + RETURNS_CTE + "\nSELECT * FROM calendar"


# --- reports on the NAV curve ---------------------------------------------

def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak and drawdown of the NAV curve."""
    return metric_ops.drawdown_series(_nav(spark, data_dir)).select(
        "trade_date", "port_nav", "peak_nav", "drawdown")


DRAWDOWN_SERIES_SQL = "WITH " + NAV_CTE.lstrip() + PERFORMANCE_CTE + """
SELECT trade_date, port_nav, peak AS peak_nav, (peak - port_nav) / peak AS drawdown FROM nav_points"""


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of the daily portfolio returns."""
    return metric_ops.return_histogram(_nav(spark, data_dir), "port_ret", 20)


RETURN_HISTOGRAM_SQL = "WITH " + NAV_CTE.lstrip() + """,
v AS (SELECT port_ret AS v FROM nav_curve WHERE port_ret IS NOT NULL),
s AS (SELECT min(v) AS lo0, max(v) AS hi0, (max(v) - min(v)) / 20.0 AS w,
             CASE WHEN max(v) > min(v) THEN 20 ELSE 1 END AS nb, count(*) AS cnt FROM v),
b AS (SELECT CASE WHEN nb = 1 THEN 1 ELSE least(CAST(floor((v - lo0) / w) AS INTEGER) + 1, 20) END AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo0, hi0, w, nb FROM s, range(1, 21) t(i) WHERE s.cnt > 0 AND i <= nb)
SELECT bins.bin,
       CASE WHEN nb = 1 THEN lo0 ELSE lo0 + (bins.bin - 1) * w END AS lo,
       CASE WHEN nb = 1 OR bins.bin = nb THEN hi0 ELSE lo0 + bins.bin * w END AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM bins LEFT JOIN c ON c.bin = bins.bin"""


def metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest metrics as 4-decimal ratio and 2-decimal percentage text."""
    return metric_ops.metric_labels(metric_ops.sql_metrics(_nav(spark, data_dir)))


METRIC_LABELS_SQL = "WITH " + NAV_CTE.lstrip() + """,
m AS (
  SELECT avg(port_ret) * 252 AS annual_return, stddev_samp(port_ret) * sqrt(252) AS annual_vol,
         max(port_nav) AS max_nav, min(port_nav) AS min_nav
  FROM nav_curve
),
v AS (
  SELECT 'annual_return' AS metric, annual_return AS value FROM m
  UNION ALL SELECT 'annual_vol', annual_vol FROM m
  UNION ALL SELECT 'sharpe', CASE WHEN annual_vol <> 0 THEN (annual_return - 0.025) / annual_vol END FROM m
  UNION ALL SELECT 'range_drawdown', CASE WHEN max_nav <> 0 THEN (max_nav - min_nav) / max_nav END FROM m
)
SELECT metric, value,
       printf('%.4f', round(CAST(printf('%.14e', value) AS DECIMAL(38, 18)), 4)) AS ratio_text,
       printf('%.2f', round(CAST(printf('%.14e', value) AS DECIMAL(38, 18)) * 100, 2)) || '%' AS pct_text
FROM v"""


def report_period_slice(spark: SparkSession, data_dir: str,
                        start: dt.date = dt.date(2021, 1, 1), end: dt.date = dt.date(2022, 12, 31)) -> DataFrame:
    """Dashboard metrics of the backtest restricted to a date range (history kept for warm-up)."""
    nav = _nav(spark, data_dir).where(F.col("trade_date").between(F.lit(start), F.lit(end)))
    return metric_ops.performance_report(nav)


REPORT_PERIOD_SLICE_SQL = ("WITH " + NAV_CTE.lstrip() + PERFORMANCE_CTE.replace(
    "FROM nav_curve WHERE port_nav IS NOT NULL",
    "FROM nav_curve WHERE port_nav IS NOT NULL AND trade_date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'")
    + PERFORMANCE_SELECT)


def lookahead_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day (look-ahead) against next-day portfolio returns on each date."""
    clean = _clean_once(spark, data_dir)
    holdings = materialize(chain.holdings_for(chain.factors_for(clean, CORRECTED), CORRECTED.with_top_n(TOP_N)))
    nxt = port_ops.backtest_next_day(holdings, clean).withColumnRenamed("port_ret", "next_day_ret")
    same = port_ops.backtest_same_day(holdings, clean).withColumnRenamed("port_ret", "same_day_ret")
    joined = nxt.join(same, "trade_date", "left")
    return joined.select("trade_date", "same_day_ret", "next_day_ret",
                         (F.col("same_day_ret") - F.col("next_day_ret")).alias("gap"))


LOOKAHEAD_GAP_SQL = "WITH " + NAV_CTE.lstrip() + """,
same AS (
  SELECT h.trade_date, avg(r.ret) AS same_day_ret
  FROM holdings h LEFT JOIN symbol_returns r ON r.symbol = h.symbol AND r.trade_date = h.trade_date
  GROUP BY h.trade_date
)
SELECT n.trade_date, s.same_day_ret, n.port_ret AS next_day_ret, s.same_day_ret - n.port_ret AS gap
FROM nav_curve n LEFT JOIN same s ON s.trade_date = n.trade_date"""


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year return, volatility and drawdown of the NAV curve."""
    return metric_ops.yearly_performance(_nav(spark, data_dir))


YEARLY_PERFORMANCE_SQL = "WITH " + NAV_CTE.lstrip() + """,
y AS (
  SELECT *, CAST(year(trade_date) AS INTEGER) AS year,
         max(port_nav) OVER (PARTITION BY year(trade_date) ORDER BY trade_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM nav_curve
)
SELECT year, product(1 + coalesce(port_ret, 0)) - 1 AS ret, stddev_samp(port_ret) * sqrt(252) AS ann_vol,
       coalesce(max((peak - port_nav) / peak), 0.0) AS mdd, CAST(count(*) AS BIGINT) AS n_days
FROM y GROUP BY year"""


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded portfolio return of each calendar month."""
    return metric_ops.monthly_returns(_nav(spark, data_dir))


MONTHLY_RETURNS_SQL = "WITH " + NAV_CTE.lstrip() + """
SELECT CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
       product(1 + coalesce(port_ret, 0)) - 1 AS ret
FROM nav_curve GROUP BY 1, 2"""


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-year arithmetic Sharpe ratio on each date."""
    return metric_ops.rolling_sharpe(_nav(spark, data_dir))


ROLLING_SHARPE_SQL = "WITH " + NAV_CTE.lstrip() + """,
w AS (
  SELECT trade_date, count(*) OVER f AS n_rows, count(port_ret) OVER f AS n_ret,
         avg(port_ret) OVER f AS mean_r, stddev_samp(port_ret) OVER f AS sd
  FROM nav_curve
  WINDOW f AS (ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
)
SELECT trade_date,
       CASE WHEN n_rows >= 252 AND n_ret >= 2 AND sd > 0
            THEN (mean_r * 252 - 0.025) / (sd * sqrt(252)) END AS rolling_sharpe
FROM w"""
