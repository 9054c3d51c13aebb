"""Guarded arithmetic: zero divisors give NULL instead of an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator``; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(_col(numerator), _col(denominator))


def ratio_change(new, old) -> Column:
    """Relative change ``new / old - 1``; NULL when ``old`` is NULL or 0."""
    return safe_ratio(_col(new), _col(old)) - F.lit(1.0)


def gain_loss(change) -> tuple[Column, Column]:
    """Split a price change into its non-negative up and down parts.

    A NULL change (a series' first row) counts as no move: both parts are 0.
    """
    d = F.coalesce(_col(change), F.lit(0.0))
    return F.greatest(d, F.lit(0.0)), F.greatest(-d, F.lit(0.0))
