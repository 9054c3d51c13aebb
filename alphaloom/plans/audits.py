"""Data-quality reports on the vendor bars and the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alphaloom.operators import clean as clean_ops
from alphaloom.operators import portfolio as port_ops
from alphaloom.operators import quality
from alphaloom.operators import universe as universe_ops
from alphaloom.plans.research_sql import CLEAN_BARS_CTE, PARSED_BARS_CTE, RETURNS_CTE
from alphaloom.sources.tables import load_table

UNIVERSE = "XL300"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_bars")


def raw_bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each defect class met while cleaning raw bars."""
    return quality.raw_bar_quality_report(_raw(spark, data_dir))


_FATE_CTE = """,
fate AS (
  SELECT v.*,
         (trade_date IS NOT NULL) AS valid_date,
         max(CASE WHEN version_rank = 1 AND close IS NOT NULL THEN 1 ELSE 0 END) OVER (
           PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS has_close
  FROM bar_versions v
)"""

RAW_BAR_QUALITY_REPORT_SQL = "WITH " + PARSED_BARS_CTE.lstrip() + _FATE_CTE + """,
distinct_versions AS (
  SELECT row_number() OVER (PARTITION BY ts_code, d ORDER BY loaded_at DESC, extract DESC,
           close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
           vol DESC NULLS LAST, amount DESC NULLS LAST) AS rk
  FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
                              THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS d
        FROM raw_bars) WHERE d IS NOT NULL
),
counts AS (
  SELECT (SELECT count(*) FROM raw_bars) AS total_rows,
         (SELECT count(*) FROM raw_bars) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_bars)) AS exact_repeats,
         (SELECT count(*) FROM parsed_bars WHERE trade_date IS NULL) AS bad_date,
         (SELECT count(*) FROM parsed_bars WHERE trade_date IS NOT NULL AND close IS NULL) AS bad_close,
         (SELECT count(*) FROM distinct_versions WHERE rk > 1) AS superseded,
         (SELECT count(*) FROM fate WHERE version_rank = 1 AND close IS NULL AND has_close = 1) AS filled_close,
         (SELECT count(*) FROM fate WHERE version_rank = 1 AND has_close = 0) AS dropped_leading,
         (SELECT count(*) FROM fate WHERE version_rank = 1 AND has_close = 1) AS clean_rows
)
SELECT 'total_rows' AS "check", CAST(total_rows AS BIGINT) AS n FROM counts
UNION ALL SELECT 'exact_repeats', exact_repeats FROM counts
UNION ALL SELECT 'bad_date', bad_date FROM counts
UNION ALL SELECT 'bad_close', bad_close FROM counts
UNION ALL SELECT 'superseded', superseded FROM counts
UNION ALL SELECT 'filled_close', filled_close FROM counts
UNION ALL SELECT 'dropped_leading', dropped_leading FROM counts
UNION ALL SELECT 'clean_rows', clean_rows FROM counts"""


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows cleaning sets aside, with the reason."""
    return quality.quarantine_bad_bars(_raw(spark, data_dir))


QUARANTINE_BAD_BARS_SQL = """WITH parsed AS (
  SELECT r.*,
         CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
              THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS d
  FROM raw_bars r
),
""" + PARSED_BARS_CTE.lstrip() + _FATE_CTE + """,
kept AS (
  SELECT symbol AS k_code, trade_date AS k_date, open_text, high_text, low_text, close_text, vol_text,
         amount_text, extract AS k_extract, loaded_at AS k_loaded, has_close
  FROM fate WHERE version_rank = 1
),
numbered AS (
  SELECT p.*, row_number() OVER (PARTITION BY ts_code, d, trade_date, open, high, low, close, vol, amount,
                                              extract, loaded_at) AS copy_no
  FROM parsed p
)
SELECT n.ts_code, n.trade_date, n.open, n.high, n.low, n.close, n.vol, n.amount, n.extract, n.loaded_at,
       CASE WHEN n.d IS NULL THEN 'bad_date'
            WHEN n.open IS NOT DISTINCT FROM k.open_text AND n.high IS NOT DISTINCT FROM k.high_text
             AND n.low IS NOT DISTINCT FROM k.low_text AND n.close IS NOT DISTINCT FROM k.close_text
             AND n.vol IS NOT DISTINCT FROM k.vol_text AND n.amount IS NOT DISTINCT FROM k.amount_text
             AND n.extract = k.k_extract AND n.loaded_at = k.k_loaded
            THEN CASE WHEN n.copy_no > 1 THEN 'duplicate' WHEN k.has_close = 0 THEN 'no_close' END
            ELSE 'superseded' END AS reason
FROM numbered n LEFT JOIN kept k ON k.k_code = n.ts_code AND k.k_date = n.d
WHERE n.d IS NULL OR reason IS NOT NULL"""


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars delivered in several differing versions, with first and final close."""
    return quality.restated_bars(_raw(spark, data_dir))


RESTATED_BARS_SQL = """WITH d AS (SELECT DISTINCT * FROM raw_bars),
p AS (
  SELECT ts_code AS symbol,
         CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
              THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date,
         CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(trim(close) AS DOUBLE)) THEN TRY_CAST(trim(close) AS DOUBLE) END AS c,
         close, open, high, low, vol, amount, extract, loaded_at
  FROM d
),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, trade_date ORDER BY loaded_at, extract, close NULLS FIRST,
                       open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, vol NULLS FIRST, amount NULLS FIRST) AS first_rk,
    row_number() OVER (PARTITION BY symbol, trade_date ORDER BY loaded_at DESC, extract DESC, close DESC NULLS LAST,
                       open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, vol DESC NULLS LAST,
                       amount DESC NULLS LAST) AS last_rk
  FROM p WHERE trade_date IS NOT NULL
)
SELECT symbol, trade_date, CAST(count(*) AS BIGINT) AS n_versions, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       max(CASE WHEN first_rk = 1 THEN c END) AS first_close,
       max(CASE WHEN last_rk = 1 THEN c END) AS last_close
FROM o GROUP BY symbol, trade_date HAVING count(*) >= 2"""


def missing_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: trading days without a bar inside its span and its longest gap."""
    bars = clean_ops.clean_bars(_raw(spark, data_dir))
    return quality.missing_bar_report(bars, port_ops.trading_calendar(bars))


MISSING_BAR_REPORT_SQL = "WITH " + CLEAN_BARS_CTE.lstrip() + RETURNS_CTE + """,
g AS (
  SELECT b.symbol, b.trade_date, c.day_no,
         c.day_no - lag(c.day_no) OVER (PARTITION BY b.symbol ORDER BY c.day_no) - 1 AS gap
  FROM clean_bars b JOIN calendar c ON c.trade_date = b.trade_date
)
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, CAST(count(*) AS BIGINT) AS n_bars,
       CAST(max(day_no) - min(day_no) + 1 - count(*) AS BIGINT) AS n_missing,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM g GROUP BY symbol"""


def ohlc_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars whose prices or volumes contradict each other, one row per issue."""
    return quality.ohlc_consistency_check(clean_ops.clean_bars(_raw(spark, data_dir)))


OHLC_CONSISTENCY_CHECK_SQL = "WITH " + CLEAN_BARS_CTE.lstrip() + """
SELECT symbol, trade_date, 'high_below' AS issue FROM clean_bars WHERE high < greatest(open, close, low)
UNION ALL SELECT symbol, trade_date, 'low_above' FROM clean_bars WHERE low > least(open, close, high)
UNION ALL SELECT symbol, trade_date, 'non_positive_price' FROM clean_bars
  WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION ALL SELECT symbol, trade_date, 'negative_volume' FROM clean_bars WHERE vol < 0 OR amount < 0"""


def universe_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars of the XL300 members on each date."""
    bars = clean_ops.clean_bars(_raw(spark, data_dir))
    return universe_ops.universe_panel(bars, load_table(spark, data_dir, "universe_members"), UNIVERSE)


UNIVERSE_PANEL_SQL = "WITH " + CLEAN_BARS_CTE.lstrip() + """
SELECT * FROM clean_bars b WHERE EXISTS (
  SELECT 1 FROM universe_members m
  WHERE m.universe = 'XL300' AND m.ts_code = b.symbol AND m.in_date <= b.trade_date
    AND (m.out_date IS NULL OR b.trade_date < m.out_date))"""


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each universe member: bar count and first and last bar date."""
    bars = clean_ops.clean_bars(_raw(spark, data_dir))
    return universe_ops.universe_coverage(bars, load_table(spark, data_dir, "universe_members"))


UNIVERSE_COVERAGE_SQL = "WITH " + CLEAN_BARS_CTE.lstrip() + """,
s AS (SELECT symbol, count(*) AS n, min(trade_date) AS f, max(trade_date) AS l FROM clean_bars GROUP BY symbol)
SELECT m.universe, m.ts_code AS symbol, CAST(coalesce(s.n, 0) AS BIGINT) AS n_bars, s.f AS first_date,
       s.l AS last_date
FROM (SELECT DISTINCT universe, ts_code FROM universe_members) m LEFT JOIN s ON s.symbol = m.ts_code"""
