"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from alphaloom.functions.parsing import (
    DECIMAL_PATTERN,
    parse_compact_date,
    parse_iso_date,
    to_number,
    finite,
)
from alphaloom.functions.arithmetic import gain_loss, ratio_change, safe_ratio
from alphaloom.functions.formatting import fixed_decimals, percent_text

__all__ = [
    "DECIMAL_PATTERN",
    "parse_compact_date",
    "parse_iso_date",
    "to_number",
    "finite",
    "gain_loss",
    "ratio_change",
    "safe_ratio",
    "fixed_decimals",
    "percent_text",
]
