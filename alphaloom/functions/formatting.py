"""Human-readable metric labels computed on Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _decimal_15(value: Column) -> Column:
    # The double as printed with 15 significant digits, as an exact decimal,
    # so that rounding half away from zero acts on the printed value.
    return F.format_string("%.14e", value).cast("decimal(38,18)")


def fixed_decimals(value, digits: int) -> Column:
    """Text of ``value`` rounded half away from zero to ``digits`` places, no grouping."""
    v = _col(value)
    rounded = F.round(_decimal_15(v), digits)
    text = F.format_number(rounded, digits)
    return F.when(v.isNotNull(), F.regexp_replace(text, ",", ""))


def percent_text(value, digits: int = 2) -> Column:
    """``value × 100`` with ``digits`` places and a trailing ``%``."""
    v = _col(value)
    scaled = _decimal_15(v) * F.lit(100)
    text = F.regexp_replace(F.format_number(F.round(scaled, digits), digits), ",", "")
    return F.when(v.isNotNull(), F.concat(text, F.lit("%")))
