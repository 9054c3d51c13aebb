"""A bit set of bounded size for testing keys inside a scan.

Keys are hashed to ``2**log2_slots`` slots, 64 of which share a row, so the
set never has more than ``2**log2_slots / 64`` rows however many keys go in:
it can always be broadcast, and the scanned rows need no shuffle.  A test can
say yes for a key outside the set (two keys in one slot), never no for one
inside; callers follow up with an exact comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 4 million slots: at most 65,536 rows of 16 bytes.
LOG2_SLOTS = 22


def _slot(key: Column, log2_slots: int) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit((1 << log2_slots) - 1))


def bit_set(keys: DataFrame, key: Column, log2_slots: int = LOG2_SLOTS) -> DataFrame:
    """The slots that ``key`` takes over all rows of ``keys``: columns word, bits."""
    slot = _slot(key, log2_slots)
    return (keys.select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
            .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))


def with_member(rows: DataFrame, key: Column, slots: DataFrame, name: str,
                log2_slots: int = LOG2_SLOTS) -> DataFrame:
    """Add the boolean ``name``: whether the slot of ``key`` is taken in ``slots``."""
    slot = _slot(key, log2_slots)
    held = slots.select(F.col("word").alias(f"_{name}_word"), F.col("bits").alias(f"_{name}_bits"))
    joined = rows.join(F.broadcast(held), F.shiftright(slot, 6) == F.col(f"_{name}_word"), "left")
    bit = F.getbit(F.col(f"_{name}_bits"), slot.bitwiseAND(F.lit(63)).cast("int"))
    return (joined.withColumn(name, F.coalesce(bit == 1, F.lit(False)))
            .drop(f"_{name}_word", f"_{name}_bits"))
