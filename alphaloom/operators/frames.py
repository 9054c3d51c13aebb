"""General DataFrame helpers used around the research chain."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaloom.operators.portfolio import earned_next_day, symbol_returns, trading_calendar
from alphaloom.operators.windows import series


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the schema's columns in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def between_dates(df: DataFrame, start: dt.date | None, end: dt.date | None, col: str = "trade_date") -> DataFrame:
    """Rows dated from ``start`` to ``end``, both included; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return df.where(cond)


def drop_missing(df: DataFrame, cols: Sequence[str] = ("close",)) -> DataFrame:
    """Rows where every column in ``cols`` is present."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def in_universe(df: DataFrame, universe: DataFrame, key: str = "symbol", universe_key: str = "ts_code") -> DataFrame:
    """Rows whose symbol is listed in ``universe`` (a list of codes; copies are harmless).

    A left-semi join: each row is kept at most once.  The list is distinct
    codes, which adaptive execution broadcasts when it is small.
    """
    codes = universe.select(F.col(universe_key).alias(key)).distinct()
    return df.join(codes, key, "left_semi")


def union_bars(*frames: DataFrame) -> DataFrame:
    """Stack bar tables by column name, keeping repeats; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def latest_date(df: DataFrame, col: str = "trade_date") -> DataFrame:
    """One-row table with the greatest date of the whole table."""
    return df.agg(F.max(col).alias(col))


def change(col: str = "close", n: int = 1, key: str = "symbol") -> Column:
    """``c - c[-n]`` within the series; NULL for the first ``n`` rows."""
    return F.col(col) - F.lag(col, n).over(series(key))


def attach_returns(holdings: DataFrame, bars: DataFrame, delay: int = 1, by: Iterable[str] = ()) -> DataFrame:
    """Each holding with the return it earns.

    ``delay=0``: its own bar's return on the signal date (an inner match;
    that close already fed the signal).  ``delay=1``: the return of the next
    trading date, dated then (``earn_date``); a holding with no bar that
    date earns 0.
    """
    by = list(by)
    if delay == 0:
        rets = symbol_returns(bars)
        return holdings.join(rets, ["symbol", "trade_date"]).select(*by, "trade_date", "symbol", "ret")
    if delay == 1:
        return earned_next_day(holdings, symbol_returns(bars), trading_calendar(bars), by)
    raise ValueError("delay must be 0 or 1")


def short_list(holdings: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` holdings of the latest date, in rank order."""
    last = latest_date(holdings)
    return holdings.join(F.broadcast(last), "trade_date", "left_semi").orderBy("rank").limit(n)
