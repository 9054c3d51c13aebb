"""Tolerant parsing of vendor text into typed values.

Vendor files are dirty: prices arrive as ``n/a``, ``NaN``, empty strings or
with stray spaces, and dates arrive in the wrong layout or as impossible
days.  These helpers turn such text into SQL NULL instead of raising, which
keeps ANSI mode on for everything else.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_MAX_DOUBLE = float(sys.float_info.max)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(value) -> Column:
    """``value`` when it is a finite double, else NULL (drops NaN and ±inf)."""
    v = _col(value)
    return F.when(F.abs(v) <= F.lit(_MAX_DOUBLE), v)


def to_number(text) -> Column:
    """Numeric text → double; NULL for empty, malformed, NaN or infinite text.

    The text is trimmed first.  Only plain decimal notation is accepted, so
    tokens such as ``n/a``, ``NaN``, ``Infinity`` or ``1.5d`` become NULL.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), finite(t.try_cast("double")))


def parse_compact_date(text, fmt: str = "yyyyMMdd") -> Column:
    """Strict ``yyyyMMdd`` text → date; NULL for any other layout or an impossible day."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, fmt))


def parse_iso_date(text) -> Column:
    """Strict ``yyyy-MM-dd`` text → date; NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
