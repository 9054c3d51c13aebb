"""Factor-validity and market reports on the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alphaloom.operators import factors as factor_ops
from alphaloom.operators import research
from alphaloom.operators.portfolio import trading_calendar
from alphaloom.plans import reports
from alphaloom.plans.research_sql import CLEAN_BARS_CTE, FACTORS_CTE, NAV_CTE
from alphaloom.sources.tables import load_table

_FACTORS = ("ret_1m", "vol_20", "ret_3m", "rsi", "roe_ttm", "ep")


def _long_sql(fwd_cols: str = "fwd_1") -> str:
    """Factors in long form joined to forward returns (SQL fragment)."""
    unions = "\n  UNION ALL ".join(
        f"SELECT f.symbol, f.trade_date, '{c}' AS factor, f.{c} AS value, {fwd_cols} FROM factors f "
        f"LEFT JOIN fwd USING (symbol, trade_date)" for c in _FACTORS)
    return f""",
long AS (
  {unions}
)"""


_FWD_CTE = """,
fwd AS (
  SELECT symbol, trade_date,
         CASE WHEN close <> 0 THEN lead(close, 1) OVER w / close - 1 END AS fwd_1,
         CASE WHEN close <> 0 THEN lead(close, 5) OVER w / close - 1 END AS fwd_5,
         CASE WHEN close <> 0 THEN lead(close, 20) OVER w / close - 1 END AS fwd_20
  FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)"""


def _ic_sql(ret: str, by: str) -> str:
    return f"""
ranked_{ret} AS (
  SELECT {by},
         CAST(2 * rank() OVER (PARTITION BY {by} ORDER BY value)
              + count(*) OVER (PARTITION BY {by}, value) - 1 AS HUGEINT) AS rx,
         CAST(2 * rank() OVER (PARTITION BY {by} ORDER BY {ret})
              + count(*) OVER (PARTITION BY {by}, {ret}) - 1 AS HUGEINT) AS ry
  FROM long WHERE value IS NOT NULL AND {ret} IS NOT NULL
),
sums_{ret} AS (
  SELECT {by}, CAST(count(*) AS HUGEINT) AS n, sum(rx) AS sx, sum(ry) AS sy, sum(rx * rx) AS sxx,
         sum(ry * ry) AS syy, sum(rx * ry) AS sxy
  FROM ranked_{ret} GROUP BY {by}
),
ic_{ret} AS (
  SELECT {by}, n,
         CASE WHEN n >= 3 AND n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0
              THEN CAST(n * sxy - sx * sy AS DOUBLE)
                   / sqrt(CAST(n * sxx - sx * sx AS DOUBLE) * CAST(n * syy - sy * sy AS DOUBLE)) END AS ic
  FROM sums_{ret}
)"""


def factor_quantile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean next-bar return of each factor's quintiles on each date."""
    bars = reports._clean_once(spark, data_dir)
    from alphaloom.plans.chain import factors_for
    return research.quantile_returns(factors_for(bars), bars, 5)


FACTOR_QUANTILE_RETURNS_SQL = "WITH " + FACTORS_CTE.lstrip() + _FWD_CTE + _long_sql() + """,
b AS (
  SELECT trade_date, factor, fwd_1,
         ntile(5) OVER (PARTITION BY trade_date, factor ORDER BY value, symbol) AS bucket
  FROM long WHERE value IS NOT NULL AND fwd_1 IS NOT NULL
)
SELECT trade_date, factor, CAST(bucket AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS n, avg(fwd_1) AS mean_fwd
FROM b GROUP BY trade_date, factor, bucket"""


def factor_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rank information coefficient of each factor against the next-bar return."""
    bars = reports._clean_once(spark, data_dir)
    from alphaloom.plans.chain import factors_for
    return research.factor_ic(factors_for(bars), bars)


_IC_FRAME = """,
frame AS (SELECT DISTINCT trade_date, factor FROM long)"""

FACTOR_IC_SQL = "WITH " + FACTORS_CTE.lstrip() + _FWD_CTE + _long_sql() + "," + _ic_sql(
    "fwd_1", "trade_date, factor") + _IC_FRAME + """
SELECT f.trade_date, f.factor, CAST(coalesce(i.n, 0) AS BIGINT) AS n, i.ic
FROM frame f LEFT JOIN ic_fwd_1 i USING (trade_date, factor)"""


def factor_ic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, dispersion, information ratio and hit rate of each factor's daily rank IC."""
    return research.ic_summary(factor_ic(spark, data_dir))


FACTOR_IC_SUMMARY_SQL = "WITH " + FACTORS_CTE.lstrip() + _FWD_CTE + _long_sql() + "," + _ic_sql(
    "fwd_1", "trade_date, factor") + _IC_FRAME + """,
ic AS (SELECT f.trade_date, f.factor, i.ic FROM frame f LEFT JOIN ic_fwd_1 i USING (trade_date, factor))
SELECT factor, CAST(count(ic) AS BIGINT) AS n_dates, avg(ic) AS mean_ic, stddev_samp(ic) AS sd_ic,
       CASE WHEN stddev_samp(ic) <> 0 THEN avg(ic) / stddev_samp(ic) END AS ir,
       CASE WHEN count(ic) > 0 THEN CAST(count(CASE WHEN ic > 0 THEN 1 END) AS DOUBLE) / count(ic) END AS hit_rate
FROM ic GROUP BY factor"""


def factor_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rank IC of each factor at 1, 5 and 20 bar horizons."""
    bars = reports._clean_once(spark, data_dir)
    from alphaloom.plans.chain import factors_for
    return research.factor_decay(factors_for(bars), bars, (1, 5, 20))


FACTOR_DECAY_SQL = "WITH " + FACTORS_CTE.lstrip() + _FWD_CTE + _long_sql("fwd_1, fwd_5, fwd_20") + "," + \
    _ic_sql("fwd_1", "trade_date, factor") + "," + _ic_sql("fwd_5", "trade_date, factor") + "," + \
    _ic_sql("fwd_20", "trade_date, factor") + """,
grid AS (SELECT f.factor, h.horizon FROM (SELECT DISTINCT factor FROM long) f,
         (VALUES (1), (5), (20)) h(horizon)),
per AS (
  SELECT factor, 1 AS horizon, count(ic) AS n_dates, avg(ic) AS mean_ic FROM ic_fwd_1 GROUP BY factor
  UNION ALL SELECT factor, 5, count(ic), avg(ic) FROM ic_fwd_5 GROUP BY factor
  UNION ALL SELECT factor, 20, count(ic), avg(ic) FROM ic_fwd_20 GROUP BY factor
)
SELECT g.factor, CAST(g.horizon AS INTEGER) AS horizon, CAST(coalesce(p.n_dates, 0) AS BIGINT) AS n_dates,
       p.mean_ic
FROM grid g LEFT JOIN per p USING (factor, horizon)"""


def factor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date Pearson correlation between each pair of factors."""
    return research.factor_correlation(reports._factors(spark, data_dir))


def _pair_sql(a: str, b: str) -> str:
    x = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN {a} END"
    y = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN {b} END"
    return (f"SELECT trade_date, '{a}' AS factor_a, '{b}' AS factor_b, CAST(count({x}) AS BIGINT) AS n, "
            f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) "
            f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END AS corr "
            f"FROM factors GROUP BY trade_date")


_SORTED = sorted(_FACTORS)
FACTOR_CORRELATION_SQL = "WITH " + FACTORS_CTE.lstrip() + "\n" + "\nUNION ALL\n".join(
    _pair_sql(a, b) for i, a in enumerate(_SORTED) for b in _SORTED[i + 1:])


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-bar RSI with Wilder's recursive smoothing per symbol."""
    return factor_ops.wilder_rsi(reports._clean(spark, data_dir), 14)


def symbol_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's own total return, volatility, Sharpe and max drawdown."""
    return research.symbol_return_stats(reports._clean(spark, data_dir))


SYMBOL_RETURN_STATS_SQL = "WITH " + CLEAN_BARS_CTE.lstrip() + """,
s AS (
  SELECT symbol, trade_date, close,
         CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r,
         max(close) OVER (PARTITION BY symbol ORDER BY trade_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, arg_max(close, trade_date) / arg_min(close, trade_date) - 1 AS total_ret,
       stddev_samp(r) * sqrt(252) AS ann_vol,
       CASE WHEN stddev_samp(r) > 0 THEN (avg(r) * 252 - 0.025) / (stddev_samp(r) * sqrt(252)) END AS sharpe,
       max(CASE WHEN peak <> 0 THEN (peak - close) / peak END) AS mdd, CAST(count(*) AS BIGINT) AS n_bars
FROM s GROUP BY symbol"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly beta, alpha and correlation of each stock against the broad index."""
    return research.market_beta(reports._clean(spark, data_dir), load_table(spark, data_dir, "index_levels"))


MARKET_BETA_SQL = "WITH " + CLEAN_BARS_CTE.lstrip() + """,
r AS (
  SELECT symbol, trade_date,
         CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r
  FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
m AS (
  SELECT trade_date, CASE WHEN lag(close) OVER (ORDER BY trade_date) <> 0
                          THEN close / lag(close) OVER (ORDER BY trade_date) - 1 END AS m
  FROM index_levels WHERE index_code = 'XALL'
),
p AS (SELECT r.symbol, CAST(year(r.trade_date) AS INTEGER) AS year, r.r, m.m
      FROM r JOIN m USING (trade_date) WHERE r.r IS NOT NULL AND m.m IS NOT NULL),
a AS (
  SELECT symbol, year, count(*) AS n, covar_samp(r, m) AS cov,
         CASE WHEN min(m) < max(m) THEN var_samp(m) END AS vm, CASE WHEN min(r) < max(r) THEN var_samp(r) END AS vr,
         avg(r) AS mr, avg(m) AS mm
  FROM p GROUP BY symbol, year
)
SELECT symbol, year, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 20 AND vm > 0 AND vr > 0 THEN cov / vm END AS beta,
       CASE WHEN n >= 20 AND vm > 0 AND vr > 0 THEN (mr - cov / vm * mm) * 252 END AS alpha,
       CASE WHEN n >= 20 AND vm > 0 AND vr > 0 THEN cov / sqrt(vm * vr) END AS corr
FROM a"""


def excess_return_vs_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily excess return and relative NAV of the backtest against XL300."""
    return research.excess_vs_index(reports._nav(spark, data_dir), load_table(spark, data_dir, "index_levels"),
                                    "XL300")


EXCESS_RETURN_VS_INDEX_SQL = "WITH " + NAV_CTE.lstrip() + """,
idx AS (
  SELECT trade_date, close AS idx_close,
         CASE WHEN lag(close) OVER (ORDER BY trade_date) <> 0
              THEN close / lag(close) OVER (ORDER BY trade_date) - 1 END AS index_ret
  FROM index_levels WHERE index_code = 'XL300'
),
j AS (SELECT n.*, i.idx_close, i.index_ret FROM nav_curve n LEFT JOIN idx i USING (trade_date)),
base AS (SELECT idx_close AS b FROM j ORDER BY trade_date LIMIT 1)
SELECT trade_date, port_ret, index_ret, port_ret - index_ret AS excess_ret,
       CASE WHEN (SELECT b FROM base) <> 0 AND idx_close / (SELECT b FROM base) <> 0
            THEN port_nav / (idx_close / (SELECT b FROM base)) END AS relative_nav
FROM j"""


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5/50/95% cross-sectional quantiles of daily stock returns per date."""
    return research.approx_return_quantiles(reports._clean(spark, data_dir))


def factor_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How little each factor's ranking changes from day to day: the steadier, the less a portfolio on it trades."""
    bars = reports._clean_once(spark, data_dir)
    return research.factor_turnover(reports.chain.factors_for(bars), trading_calendar(bars))


FACTOR_TURNOVER_SQL = "WITH " + FACTORS_CTE.lstrip() + """,
days AS (SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS before FROM (SELECT DISTINCT trade_date FROM factors)),
long AS (UNPIVOT (SELECT symbol, trade_date, ret_1m, vol_20, ret_3m, rsi, roe_ttm, ep FROM factors)
         ON ret_1m, vol_20, ret_3m, rsi, roe_ttm, ep INTO NAME factor VALUE x),
pairs AS (
  SELECT a.trade_date, a.factor, round(a.x, 9) AS x, round(b.x, 9) AS y
  FROM long a JOIN days d USING (trade_date) JOIN long b ON b.symbol = a.symbol AND b.factor = a.factor AND b.trade_date = d.before
),
ranks AS (
  SELECT trade_date, factor,
         rank() OVER (PARTITION BY trade_date, factor ORDER BY x) + (count(*) OVER (PARTITION BY trade_date, factor, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY trade_date, factor ORDER BY y) + (count(*) OVER (PARTITION BY trade_date, factor, y) - 1) / 2.0 AS ry
  FROM pairs
),
moves AS (
  SELECT trade_date, factor, count(*) AS n,
         CASE WHEN count(*) >= 3 AND min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END AS autocorr
  FROM ranks GROUP BY 1, 2
)
SELECT d.trade_date, f.factor, coalesce(m.n, 0) AS n, m.autocorr
FROM days d CROSS JOIN (SELECT unnest(['ret_1m', 'vol_20', 'ret_3m', 'rsi', 'roe_ttm', 'ep']) AS factor) f
LEFT JOIN moves m ON m.trade_date = d.trade_date AND m.factor = f.factor
WHERE d.before IS NOT NULL"""
