"""Running totals over groups too large for one task.

Rows are ordered by a uniform 64-bit hash.  Its highest bits cut each group
into buckets; the buckets' sums are few and give each bucket its start, and
a window inside each bucket adds the rest.  A group that holds most of the
table is thus spread over as many tasks as any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def running_total(rows: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``group``.

    ``order`` starts with a column that holds a uniform 64-bit hash; ``group``
    is never null.
    """
    bucketed = rows.withColumn("_bucket", F.shiftright(order[0], 64 - BUCKET_BITS))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (bucketed.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum"))
              .select(group, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    inside = (Window.partitionBy(group, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (bucketed.join(starts, [group, "_bucket"])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_bucket", "_start"))
