"""Least squares from sums of cross-products.

Everything that a linear fit needs is a handful of sums over the rows.  Sums
are aggregated across the cluster, add up over groups and over time, and leave
one small system of equations per fit, however many rows went in.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from alphaloom.shipping import ship_by_value

ship_by_value(__name__)

#: Features whose correlation matrix has a smaller eigenvalue count as collinear.
SMALLEST_EIGENVALUE = 1e-10


def cross_products(features: Sequence[str], label: str) -> dict[str, Column]:
    """Named sums over the rows in which the label and all features are present."""
    terms = [F.lit(1.0), *[F.col(c).cast("double") for c in features], F.col(label).cast("double")]
    whole = F.lit(True)
    for c in (*features, label):
        whole = whole & F.col(c).isNotNull()
    return {f"_s{i}_{j}": F.coalesce(F.sum(F.when(whole, terms[i] * terms[j])), F.lit(0.0))
            for i in range(len(terms)) for j in range(i, len(terms))}


def _solved(sums: np.ndarray, k: int) -> tuple[float | None, list[float] | None, float | None]:
    m = np.zeros((k + 2, k + 2))
    m[np.triu_indices(k + 2)] = sums
    m = np.triu(m) + np.triu(m, 1).T
    n = m[0, 0]
    if n <= k:
        return None, None, None
    means = m[0, 1:] / n
    centred = m[1:, 1:] - n * np.outer(means, means)
    spread, total = np.diag(centred), np.diag(m)[1:]
    varies = spread > 1e-13 * total
    if not varies[:k].all():
        return None, None, None
    scale = np.sqrt(spread[:k])
    correlation = centred[:k, :k] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < SMALLEST_EIGENVALUE:
        return None, None, None
    slopes = np.linalg.solve(correlation, centred[:k, k] / scale) / scale
    explained = min(1.0, max(0.0, float(slopes @ centred[:k, k] / spread[k]))) if varies[k] else None
    return float(means[k] - slopes @ means[:k]), slopes.tolist(), explained


def least_squares(sums: Sequence[str], k: int) -> Column:
    """The fit of a label on ``k`` features and an intercept, from the columns of :func:`cross_products`.

    A struct of ``intercept``, ``slopes`` and ``r2``, the explained share of
    the label's variance.  All are null when the coefficients aren't unique:
    too few rows, a constant feature or collinear ones.  ``r2`` is also null
    when the label is constant.
    """

    @F.pandas_udf("intercept double, slopes array<double>, r2 double")
    def fit(rows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_solved(np.asarray(row, dtype=float), k) for row in rows],
                            columns=["intercept", "slopes", "r2"], dtype=object)

    return fit(F.array(*sums))
