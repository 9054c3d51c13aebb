"""SQL statements of the research chain, for checking the Spark jobs.

They follow the same rules as the DataFrame code and run over the input
tables registered as views under their own names (``raw_bars``, …).  The
fragments are common table expressions that later statements build on.
"""

_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _num(col: str) -> str:
    t = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({t}, {_DECIMAL}) AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({col}, '%Y%m%d') AS DATE) END")


# Raw bars parsed, with the original text kept for version ordering.
PARSED_BARS_CTE = f"""
parsed_bars AS (
  SELECT ts_code AS symbol, {_date('trade_date')} AS trade_date,
         {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low,
         {_num('close')} AS close, {_num('vol')} AS vol, {_num('amount')} AS amount,
         open AS open_text, high AS high_text, low AS low_text, close AS close_text,
         vol AS vol_text, amount AS amount_text, extract, loaded_at
  FROM raw_bars
),
bar_versions AS (
  SELECT *, row_number() OVER (
           PARTITION BY symbol, trade_date
           ORDER BY loaded_at DESC, extract DESC, close_text DESC NULLS LAST,
                    open_text DESC NULLS LAST, high_text DESC NULLS LAST, low_text DESC NULLS LAST,
                    vol_text DESC NULLS LAST, amount_text DESC NULLS LAST) AS version_rank
  FROM parsed_bars WHERE trade_date IS NOT NULL
)"""

CLEAN_BARS_CTE = PARSED_BARS_CTE + """,
filled_bars AS (
  SELECT symbol, trade_date, open, high, low,
         last_value(close IGNORE NULLS) OVER (
           PARTITION BY symbol ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
         vol, amount
  FROM bar_versions WHERE version_rank = 1
),
clean_bars AS (
  SELECT symbol, trade_date, open, high, low, close, vol, amount,
         CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS INTEGER) AS row_num
  FROM filled_bars WHERE close IS NOT NULL
)"""


def factors_cte(no_loss: str = "100.0") -> str:
    """Factor CTE; ``no_loss`` is the RSI value when the frame had gains but no loss."""
    return """,
factor_base AS (
  SELECT symbol, trade_date, close,
         lag(close, 20) OVER w AS c20,
         lag(close, 60) OVER w AS c60,
         stddev_samp(close) OVER (PARTITION BY symbol ORDER BY trade_date
                                  ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS vol_20,
         coalesce(close - lag(close) OVER w, 0.0) AS d
  FROM clean_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
factor_sums AS (
  SELECT *,
         sum(greatest(d, 0.0)) OVER f / 14.0 AS g,
         sum(greatest(-d, 0.0)) OVER f / 14.0 AS l
  FROM factor_base
  WINDOW f AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
),
factors AS (
  SELECT symbol, trade_date,
         CASE WHEN c20 <> 0 THEN (close - c20) / c20 END AS ret_1m,
         vol_20,
         CASE WHEN c60 <> 0 THEN (close - c60) / c60 END AS ret_3m,
         CASE WHEN l = 0 THEN CASE WHEN g > 0 THEN %s END
              ELSE 100.0 - 100.0 / (1.0 + g / l) END AS rsi,
         CAST(0.12 AS DOUBLE) AS roe_ttm,
         CASE WHEN close <> 0 THEN 0.5 / close END AS ep
  FROM factor_sums
)""" % no_loss


FACTORS_CTE = CLEAN_BARS_CTE + factors_cte("100.0")

_SIGNS = {"ret_1m": "+", "vol_20": "-", "ret_3m": "+", "rsi": "-", "roe_ttm": "+", "ep": "+"}


def _z(col: str, flat: bool) -> str:
    d = "OVER (PARTITION BY trade_date)"
    plain = (f"CASE WHEN stddev_samp({col}) {d} <> 0 "
             f"THEN ({col} - avg({col}) {d}) / stddev_samp({col}) {d} END")
    if not flat:
        return plain
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN min({col}) {d} = max({col}) {d} THEN 0.0 "
            f"ELSE ({col} - avg({col}) {d}) / stddev_samp({col}) {d} END")


def holdings_cte(n: int = 30, flat: bool = True, zscores: str | None = None, factors: str = "factors") -> str:
    """Scores, ranks and holdings of a table of factors, or of z-scores selected otherwise."""
    zs = ",\n         ".join(f"{_z(c, flat)} AS z_{c}" for c in _SIGNS)
    total = " ".join(f"{s} z_{c}" for c, s in _SIGNS.items()).lstrip("+ ")
    if flat:
        ranked = f"""ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trade_date
                               ORDER BY round(total_score, 9) DESC, symbol) AS rank
  FROM scores WHERE total_score IS NOT NULL
)"""
    else:
        ranked = """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trade_date
                               ORDER BY total_score DESC NULLS LAST, symbol) AS rank
  FROM scores
)"""
    zscores = zscores or f"""
  SELECT symbol, trade_date,
         {zs}
  FROM {factors}
"""
    return f""",
zscores AS ({zscores}),
scores AS (
  SELECT trade_date, symbol, ({total}) / 6.0 AS total_score FROM zscores
),
{ranked},
holdings AS (
  SELECT trade_date, symbol, total_score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= {n}
)"""


HOLDINGS_CTE = FACTORS_CTE + holdings_cte(30, True)

# Symbol returns and the trading calendar.
RETURNS_CTE = """,
symbol_returns AS (
  SELECT symbol, trade_date,
         CASE WHEN lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) <> 0
              THEN close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 END AS ret
  FROM clean_bars
),
calendar AS (
  SELECT trade_date,
         CAST(row_number() OVER (ORDER BY trade_date) AS INTEGER) AS day_no,
         lag(trade_date) OVER (ORDER BY trade_date) AS prev_date,
         lead(trade_date) OVER (ORDER BY trade_date) AS next_date
  FROM (SELECT DISTINCT trade_date FROM clean_bars)
)"""

# Next-day returns and compounded NAV of the table named holdings.
NAV_OF_HOLDINGS_CTE = RETURNS_CTE + """,
earned AS (
  SELECT c.next_date AS trade_date, h.symbol,
         CASE WHEN r.symbol IS NULL THEN 0.0 ELSE r.ret END AS earned
  FROM holdings h
  JOIN calendar c ON c.trade_date = h.trade_date
  LEFT JOIN symbol_returns r ON r.symbol = h.symbol AND r.trade_date = c.next_date
  WHERE c.next_date IS NOT NULL
),
port AS (SELECT trade_date, avg(earned) AS port_ret FROM earned GROUP BY trade_date),
nav_curve AS (
  SELECT c.trade_date, p.port_ret,
         product(1.0 + coalesce(p.port_ret, 0.0)) OVER (
           ORDER BY c.trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS port_nav
  FROM calendar c LEFT JOIN port p ON p.trade_date = c.trade_date
  WHERE c.trade_date >= (SELECT min(trade_date) FROM holdings)
)"""

NAV_CTE = HOLDINGS_CTE + NAV_OF_HOLDINGS_CTE

PERFORMANCE_CTE = """,
nav_points AS (
  SELECT trade_date, port_ret, port_nav,
         max(port_nav) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM nav_curve WHERE port_nav IS NOT NULL
),
perf AS (
  SELECT count(*) AS n, arg_min(port_nav, trade_date) AS first_nav, arg_max(port_nav, trade_date) AS last_nav,
         stddev_samp(port_ret) * sqrt(252) AS ann_vol,
         coalesce(max(CASE WHEN peak <> 0 THEN (peak - port_nav) / peak END), 0.0) AS mdd,
         min(trade_date) AS start_date, max(trade_date) AS end_date
  FROM nav_points
)"""

PERFORMANCE_SELECT = """
SELECT last_nav / first_nav - 1 AS total_ret,
       pow(last_nav / first_nav, 252.0 / (n - 1)) - 1 AS ann_ret,
       ann_vol,
       CASE WHEN ann_vol > 0 THEN (pow(last_nav / first_nav, 252.0 / (n - 1)) - 1 - 0.025) / ann_vol
            ELSE 0.0 END AS sharpe,
       mdd, start_date, end_date, CAST(n AS BIGINT) AS n_points
FROM perf WHERE n >= 2"""
