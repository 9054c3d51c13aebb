"""Shards along a Hilbert curve through the documents' metadata.

Each metadata column is quantised to a few bits that keep its order, the
cells of the resulting grid are visited along a Hilbert curve, and the curve
is cut into runs of equal row counts.  Neighbouring cells of the curve are
neighbours in every dimension, so a shard spans a narrow range of each column
and a reader with filters on any of them skips most shards by their minimum
and maximum values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.llm.offsets import running_total
from alphaloom.llm.text import whole_text
from alphaloom.shipping import ship_by_value
from alphaloom.sources.stages import materialize

N_SHARDS = 24
BITS = 4

ship_by_value(__name__)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (one column per dimension, ``bits`` bits each)."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    # Undo the curve's reflections and axis swaps from the coarsest level down.
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            flip = (x[d] >> level) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    parity = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= parity
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((x[d] >> level) & 1)
    return index


def _grid_step(rows: DataFrame, column: str, bits: int) -> DataFrame:
    """Value -> step for a column with few distinct values: steps hold near-equal row counts, in value order."""
    counts = rows.groupBy(column).count()
    below = Window.orderBy(F.col(column).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    share = F.coalesce(F.sum("count").over(below), F.lit(0)) / F.sum("count").over(Window.partitionBy())
    return counts.select(F.col(column).alias("_value"), F.floor(share * (1 << bits)).cast("int").alias("_step"))


def hilbert_shards(docs: DataFrame, n_shards: int = N_SHARDS, *, id_col: str = "doc_id", text_col: str = "text",
                   categories: tuple[str, ...] = ("source", "lang"), bits: int = BITS) -> DataFrame:
    """One row per document: id, size, text_crc32, curve, shard, slot, then the ``categories``.

    ``size`` is the text's UTF-8 length plus 8; it is the third dimension, on
    a logarithmic scale.  Row counts of shards differ by one at most, also
    when one category or text holds most rows; ``slot`` numbers a shard's rows
    from 0 along the curve.  Null categories come first; null and empty texts
    have size 8; with fewer documents than shards some shards stay empty.
    """
    text = whole_text(text_col)
    names = [f"_c{i}" for i in range(len(categories))]
    rows = materialize(docs.select(
        F.col(id_col).alias("_id"), (F.octet_length(text) + 8).cast("long").alias("_size"),
        F.crc32(text.cast("binary")).alias("_crc"), F.xxhash64(F.lit(29), id_col).alias("_order"),
        *[F.col(c).cast("string").alias(n) for c, n in zip(categories, names)]))
    total = rows.count()
    placed = rows
    for name in names:
        steps = _grid_step(rows, name, bits)
        placed = (placed.join(steps, placed[name].eqNullSafe(steps["_value"]), "left")
                  .withColumnRenamed("_step", f"{name}_step").drop("_value"))
    scale = F.least(F.lit((1 << bits) - 1), F.greatest(F.lit(0), F.floor(F.log2("_size")) - 3)).cast("int")

    @F.pandas_udf("long")
    def curve(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cells.to_numpy(), bits))

    placed = placed.withColumn("_curve", curve(F.struct(*[f"{n}_step" for n in names], scale.alias("_scale"))))
    placed = running_total(placed.withColumn("_one", F.lit(1)), "_curve", ["_order", "_id", "_crc"], "_one", "_inside")
    before = Window.orderBy("_curve").rowsBetween(Window.unboundedPreceding, -1)
    cells = (placed.groupBy("_curve").count()  # at most 2 ** (bits * dimensions) rows
             .select("_curve", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_cell_start")))
    rank = F.col("_cell_start") + F.col("_inside")
    ranked = placed.join(cells, "_curve").withColumn("_rank", rank)
    shard = F.expr(f"_rank * {n_shards} div {max(total, 1)}")
    first = F.expr(f"(_shard * {max(total, 1)} + {n_shards - 1}) div {n_shards}")
    return ranked.withColumn("_shard", shard).select(
        F.col("_id").alias(id_col), F.col("_size").alias("size"), F.col("_crc").alias("text_crc32"),
        F.col("_curve").alias("curve"), F.col("_shard").cast("int").alias("shard"),
        (F.col("_rank") - first).cast("long").alias("slot"),
        *[F.col(n).alias(c) for c, n in zip(categories, names)])


def shard_ranges(shards: DataFrame, columns: tuple[str, ...] = ("source", "lang", "size")) -> DataFrame:
    """The manifest that a reader prunes shards with: rows, and each column's smallest and largest value."""
    return shards.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[f(c).alias(f"{n}_{c}") for c in columns for n, f in (("min", F.min), ("max", F.max))])


def sharded_documents(docs: DataFrame, n_shards: int = N_SHARDS, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents with columns shard and slot; of rows that repeat an id each keeps its own place."""
    copy = F.row_number().over(Window.partitionBy(id_col, "_size", "_crc").orderBy(F.lit(1)))
    text = whole_text(options.get("text_col", "text"))
    places = hilbert_shards(docs, n_shards, id_col=id_col, **options).select(
        F.col(id_col), F.col("size").alias("_size"), F.col("text_crc32").alias("_crc"), "shard", "slot")
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(*kept, (F.octet_length(text) + 8).cast("long").alias("_size"), F.crc32(text.cast("binary")).alias("_crc"))
    keys = [id_col, "_size", "_crc", "_copy"]
    return rows.withColumn("_copy", copy).join(places.withColumn("_copy", copy), keys).select(*kept, "shard", "slot")
