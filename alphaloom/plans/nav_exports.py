"""Exported NAV curve files read back for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alphaloom.operators import metrics as metric_ops
from alphaloom.sources.csv_io import parse_nav_lines
from alphaloom.sources.tables import load_table


def read_nav_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant read of every exported NAV file, rows in date order within each run."""
    return parse_nav_lines(load_table(spark, data_dir, "nav_exports")).orderBy("run_id", "trade_date")


_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

NAV_ROWS_CTE = f"""
f AS (
  SELECT run_id, string_split(line, ',') AS parts FROM nav_exports WHERE line_no > 1
),
t AS (
  SELECT run_id, len(parts) AS n, trim(parts[1]) AS d, trim(parts[2]) AS r, trim(parts[3]) AS v FROM f
),
nav_rows AS (
  SELECT run_id,
         CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS trade_date,
         CASE WHEN regexp_full_match(r, {_DEC}) AND isfinite(TRY_CAST(r AS DOUBLE)) THEN TRY_CAST(r AS DOUBLE) END AS port_ret,
         CASE WHEN regexp_full_match(v, {_DEC}) AND isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END AS port_nav,
         r AS r_text, n
  FROM t
),
nav_kept AS (
  SELECT run_id, trade_date, port_ret, port_nav FROM nav_rows
  WHERE n >= 3 AND port_nav IS NOT NULL AND trade_date IS NOT NULL AND (r_text = '' OR port_ret IS NOT NULL)
)"""

READ_NAV_EXPORTS_SQL = "WITH " + NAV_ROWS_CTE.lstrip() + "\nSELECT * FROM nav_kept ORDER BY run_id, trade_date"


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's metrics for every exported NAV file (annualized over points)."""
    nav = parse_nav_lines(load_table(spark, data_dir, "nav_exports"))
    return metric_ops.performance_report(nav, by=["run_id"], count_intervals=False, vol_when_short=0.0)


DASHBOARD_METRICS_SQL = "WITH " + NAV_ROWS_CTE.lstrip() + """,
p AS (
  SELECT *, max(port_nav) OVER (PARTITION BY run_id ORDER BY trade_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM nav_kept
),
a AS (
  SELECT run_id, count(*) AS n, arg_min(port_nav, trade_date) AS first_nav, arg_max(port_nav, trade_date) AS last_nav,
         coalesce(stddev_samp(port_ret) * sqrt(252), 0.0) AS ann_vol,
         coalesce(max(CASE WHEN peak <> 0 THEN (peak - port_nav) / peak END), 0.0) AS mdd,
         min(trade_date) AS start_date, max(trade_date) AS end_date
  FROM p GROUP BY run_id
)
SELECT run_id, last_nav / first_nav - 1 AS total_ret, pow(last_nav / first_nav, 252.0 / n) - 1 AS ann_ret, ann_vol,
       CASE WHEN ann_vol > 0 THEN (pow(last_nav / first_nav, 252.0 / n) - 1 - 0.025) / ann_vol ELSE 0.0 END AS sharpe,
       mdd, start_date, end_date, CAST(n AS BIGINT) AS n_points
FROM a WHERE n >= 2"""
