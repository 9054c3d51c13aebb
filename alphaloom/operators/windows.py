"""Window specifications shared by the operators."""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def series(key: str = "symbol", order: str = "trade_date") -> WindowSpec:
    """One symbol's rows in date order (offsets count rows, not days)."""
    return Window.partitionBy(key).orderBy(order)


def trailing(n: int, key: str = "symbol", order: str = "trade_date", include_current: bool = False) -> WindowSpec:
    """The ``n`` rows before this one (and this one when ``include_current``)."""
    end = 0 if include_current else -1
    start = -(n - 1) if include_current else -n
    return series(key, order).rowsBetween(start, end)


def running(*by: str, order: str = "trade_date") -> WindowSpec:
    """From the first row of the partition to this one."""
    spec = Window.partitionBy(*by) if by else Window
    return spec.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def cross_section(*by: str) -> WindowSpec:
    """All rows of one date (or one date and group)."""
    return Window.partitionBy(*(by or ("trade_date",)))
