"""Every configured strategy backtested in one job, and its leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alphaloom.operators import metrics as metric_ops
from alphaloom.operators import strategies as strat_ops
from alphaloom.operators.ticks import clean_ticks, daily_bars
from alphaloom.plans import reports
from alphaloom.plans.research_sql import FACTORS_CTE, RETURNS_CTE
from alphaloom.plans.tick_reports import TICK_DAILY_BARS_CTE
from alphaloom.sources.sql import query
from alphaloom.sources.stages import materialize, read_stage, write_stage
from alphaloom.sources.tables import load_table

_NAMES = ("ret_1m", "vol_20", "ret_3m", "rsi", "roe_ttm", "ep")


def weighted_composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted composite of signed z-scores for every strategy, symbol and date."""
    return strat_ops.composite_scores(reports._factors(spark, data_dir),
                                      load_table(spark, data_dir, "strategy_specs"))


def _z(col: str, part: str) -> str:
    d = f"OVER (PARTITION BY {part})"
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN min({col}) {d} = max({col}) {d} THEN 0.0 "
            f"ELSE ({col} - avg({col}) {d}) / stddev_samp({col}) {d} END AS z_{col}")


_TERMS_CTE = """,
terms AS (
  SELECT strategy_id, lower(t.f.factor) AS factor, CAST(t.f.direction AS DOUBLE) * t.f.weight AS w
  FROM (SELECT strategy_id, unnest(factors) AS f FROM strategy_specs) t
)"""


def _z_long(source: str, part: str, keys: str) -> str:
    zs = ", ".join(_z(c, part) for c in _NAMES)
    unions = " UNION ALL ".join(f"SELECT {keys}, '{c}' AS factor, z_{c} AS z FROM zw" for c in _NAMES)
    return f""",
zw AS (SELECT {keys}, {zs} FROM {source}),
zl AS ({unions})"""


WEIGHTED_COMPOSITE_SCORE_SQL = "WITH " + FACTORS_CTE.lstrip() + _TERMS_CTE + _z_long(
    "factors", "trade_date", "trade_date, symbol") + """
SELECT t.strategy_id, zl.trade_date, zl.symbol,
       CASE WHEN count(CASE WHEN zl.z IS NULL THEN 1 END) = 0 THEN sum(t.w * zl.z) END AS score
FROM zl JOIN terms t ON t.factor = zl.factor
GROUP BY t.strategy_id, zl.trade_date, zl.symbol"""


def strategy_sweep_frames(spark: SparkSession, data_dir: str):
    clean = reports._clean_once(spark, data_dir)
    factors = reports.chain.factors_for(clean)
    specs = load_table(spark, data_dir, "strategy_specs")
    members = load_table(spark, data_dir, "universe_members")
    holdings = materialize(strat_ops.strategy_holdings(factors, members, specs))
    return strat_ops.strategy_navs(holdings, clean, specs), specs


def strategy_sweep_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """NAV curve of every configured strategy, computed in one job."""
    nav, _ = strategy_sweep_frames(spark, data_dir)
    return nav


def run_strategy_sweep(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Batch job: write all strategies' NAV curves partitioned by ``strategy_id``, return them read back."""
    nav, _ = strategy_sweep_frames(spark, data_dir)
    write_stage(nav, out_dir, partition_by=["strategy_id"])
    return read_stage(spark, out_dir)


_SWEEP_CTE = FACTORS_CTE + RETURNS_CTE + _TERMS_CTE + """,
members_on AS (
  SELECT DISTINCT f.symbol, f.trade_date, m.universe
  FROM factors f JOIN universe_members m
    ON m.ts_code = f.symbol AND m.in_date <= f.trade_date AND (m.out_date IS NULL OR f.trade_date < m.out_date)
),
elig AS (
  SELECT s.strategy_id, f.* FROM strategy_specs s JOIN factors f ON f.trade_date BETWEEN s.start_date AND s.end_date
  WHERE s.universe IS NULL
  UNION ALL
  SELECT s.strategy_id, f.* FROM strategy_specs s
  JOIN members_on mo ON mo.universe = s.universe
  JOIN factors f ON f.symbol = mo.symbol AND f.trade_date = mo.trade_date
  WHERE f.trade_date BETWEEN s.start_date AND s.end_date
)""" + _z_long("elig", "strategy_id, trade_date", "strategy_id, trade_date, symbol") + """,
scores AS (
  SELECT zl.strategy_id, zl.trade_date, zl.symbol,
         CASE WHEN count(CASE WHEN zl.z IS NULL THEN 1 END) = 0 THEN sum(t.w * zl.z) END AS score
  FROM zl JOIN terms t ON t.factor = zl.factor AND t.strategy_id = zl.strategy_id
  GROUP BY zl.strategy_id, zl.trade_date, zl.symbol
),
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.strategy_id, s.trade_date
                                 ORDER BY round(score, 9) DESC, symbol) AS rk
  FROM scores s WHERE score IS NOT NULL
),
held AS (
  SELECT r.strategy_id, r.trade_date, r.symbol, sp.signal_delay
  FROM ranked r JOIN strategy_specs sp USING (strategy_id) WHERE r.rk <= sp.top_n
),
earned AS (
  SELECT h.strategy_id, c.next_date AS trade_date, CASE WHEN r.symbol IS NULL THEN 0.0 ELSE r.ret END AS earned
  FROM held h JOIN calendar c ON c.trade_date = h.trade_date
  LEFT JOIN symbol_returns r ON r.symbol = h.symbol AND r.trade_date = c.next_date
  WHERE h.signal_delay = 1 AND c.next_date IS NOT NULL
),
p1 AS (SELECT strategy_id, trade_date, avg(earned) AS port_ret FROM earned GROUP BY 1, 2),
first_held AS (SELECT strategy_id, min(trade_date) AS first FROM held WHERE signal_delay = 1 GROUP BY 1),
s1 AS (
  SELECT fh.strategy_id, c.trade_date, p1.port_ret
  FROM first_held fh JOIN calendar c ON c.trade_date >= fh.first
  LEFT JOIN p1 ON p1.strategy_id = fh.strategy_id AND p1.trade_date = c.trade_date
),
s0 AS (
  SELECT h.strategy_id, h.trade_date, avg(r.ret) AS port_ret
  FROM held h LEFT JOIN symbol_returns r ON r.symbol = h.symbol AND r.trade_date = h.trade_date
  WHERE h.signal_delay = 0 GROUP BY 1, 2
),
series AS (SELECT * FROM s1 UNION ALL SELECT * FROM s0),
nav_curve AS (
  SELECT s.strategy_id, s.trade_date, s.port_ret,
         CASE WHEN sp.nav_method = 'compound' THEN product(1 + coalesce(s.port_ret, 0)) OVER w
              ELSE exp(avg(CASE WHEN s.port_ret > -1 THEN ln(1 + s.port_ret) END) OVER w) END AS port_nav
  FROM series s JOIN strategy_specs sp USING (strategy_id)
  WINDOW w AS (PARTITION BY s.strategy_id ORDER BY s.trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

STRATEGY_SWEEP_NAV_SQL = "WITH " + _SWEEP_CTE.lstrip() + "\nSELECT * FROM nav_curve"


def strategy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All strategies ranked by Sharpe ratio with their dashboard metrics."""
    nav, specs = strategy_sweep_frames(spark, data_dir)
    perf = metric_ops.performance_report(nav, by=["strategy_id"])
    # Sharpe ratios equal to 9 decimals count as ties (summation order can
    # move the last bits of mathematically equal curves).
    w = Window.orderBy(F.round("sharpe", 9).desc(), F.col("strategy_id"))
    ranked = perf.join(F.broadcast(specs.select("strategy_id", "name")), "strategy_id")
    return ranked.select("strategy_id", "name", "total_ret", "ann_ret", "ann_vol", "sharpe", "mdd", "n_points",
                         F.row_number().over(w).cast("int").alias("rank"))


STRATEGY_LEADERBOARD_SQL = "WITH " + _SWEEP_CTE.lstrip() + """,
pts AS (
  SELECT *, max(port_nav) OVER (PARTITION BY strategy_id ORDER BY trade_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM nav_curve WHERE port_nav IS NOT NULL
),
a AS (
  SELECT strategy_id, count(*) AS n, arg_min(port_nav, trade_date) AS f, arg_max(port_nav, trade_date) AS l,
         stddev_samp(port_ret) * sqrt(252) AS ann_vol,
         coalesce(max(CASE WHEN peak <> 0 THEN (peak - port_nav) / peak END), 0.0) AS mdd
  FROM pts GROUP BY strategy_id
),
m AS (
  SELECT strategy_id, l / f - 1 AS total_ret, pow(l / f, 252.0 / (n - 1)) - 1 AS ann_ret, ann_vol, mdd, n
  FROM a WHERE n >= 2
),
s AS (
  SELECT *, CASE WHEN ann_vol > 0 THEN (ann_ret - 0.025) / ann_vol ELSE 0.0 END AS sharpe FROM m
)
SELECT s.strategy_id, sp.name, total_ret, ann_ret, ann_vol, sharpe, mdd, CAST(n AS BIGINT) AS n_points,
       CAST(row_number() OVER (ORDER BY round(sharpe, 9) DESC, s.strategy_id) AS INTEGER) AS rank
FROM s JOIN strategy_specs sp USING (strategy_id)"""


PORTFOLIO_SIZE = 10_000_000

# The same statement runs over the stages in Spark and over the input tables in the check below.
_CAPACITY_SELECT = f"""
SELECT h.strategy_id, h.trade_date, h.symbol, 1.0D / h.held AS weight, b.amount * 1000 AS traded_value,
       CASE WHEN b.amount > 0 THEN {PORTFOLIO_SIZE} / (h.held * b.amount * 1000) END AS share
FROM (SELECT *, count(*) OVER (PARTITION BY strategy_id, trade_date) AS held FROM strategy_holdings) h
LEFT JOIN tick_bars b ON b.symbol = h.symbol AND b.trade_date = h.trade_date"""


def strategy_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of a day's trading in each holding every strategy would need at a portfolio of 10 million."""
    trades = clean_ticks(load_table(spark, data_dir, "ticks"), ("trade_ts", "price", "size"))
    tick_bars = materialize(daily_bars(trades).select("symbol", "trade_date", "amount"))
    # Each date is scored on its own, so dates without trades are left out before every strategy gets its rows.
    traded = F.broadcast(tick_bars.select("trade_date").distinct())  # one row per day
    factors = materialize(reports._factors(spark, data_dir).join(traded, "trade_date", "left_semi"))
    holdings = strat_ops.strategy_holdings(factors, load_table(spark, data_dir, "universe_members"),
                                           load_table(spark, data_dir, "strategy_specs"))
    return query(spark, _CAPACITY_SELECT, strategy_holdings=holdings, tick_bars=tick_bars)


STRATEGY_CAPACITY_SQL = ("WITH " + _SWEEP_CTE.lstrip() + "," + TICK_DAILY_BARS_CTE.lstrip() + """,
strategy_holdings AS (
  SELECT strategy_id, trade_date, symbol FROM held WHERE trade_date IN (SELECT trade_date FROM tick_bars)
)"""
                         + _CAPACITY_SELECT.replace("1.0D", "1.0::DOUBLE"))
