"""Exact duplicates found by progressively finer keys.

Texts are compared by length first, then by a hash of their first
characters, and only texts that still share both with another text are read
in full and hashed.  The keys that more than one text shares are passed from
one step to the next as a bit set of bounded size (``slots``), so texts are
never shuffled: each step is one scan plus an aggregate of small keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.slots import LOG2_SLOTS, bit_set, with_member
from alphaloom.llm.text import whole_text
from alphaloom.sources.stages import materialize

PREFIX_CHARS = 256


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                     digest_all: bool = False, log2_slots: int = LOG2_SLOTS) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays (``keep_id``).  A null
    text equals an empty one.  ``text_sha256`` is null for texts that were
    told apart without a full read, unless ``digest_all`` asks for every
    digest.  Rows that repeat id and text both stay in the result with equal
    values and count in ``group_size``.  Other columns are ignored; an empty
    table gives no rows.
    """
    text = whole_text("_text")
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    length = F.octet_length(text)
    prefix = F.struct(length, F.xxhash64(F.substring(text, 1, PREFIX_CHARS)))
    steps: list[str] = []
    for name, key in (("_by_length", length), ("_by_prefix", prefix)):
        left = rows.where(" AND ".join(steps)) if steps else rows
        shared = left.groupBy(key.alias("_key")).count().where("count > 1")
        rows = with_member(rows, key, bit_set(shared, F.col("_key"), log2_slots), name, log2_slots)
        steps.append(name)
    shared_so_far = F.expr(" AND ".join(steps))
    wanted = F.lit(True) if digest_all else shared_so_far
    digests = materialize(rows.select(
        "_id", shared_so_far.alias("_shared"), F.when(wanted, F.sha2(text, 256)).alias("_digest")))
    groups = (digests.where("_shared").groupBy("_digest")
              .agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_size")).where("_size > 1")
              .withColumnRenamed("_digest", "_group"))
    keep = F.coalesce("_keep", "_id")
    return digests.join(groups, F.col("_digest") == F.col("_group"), "left").select(
        F.col("_id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("_id") == keep).alias("kept"), F.col("_digest").alias("text_sha256"))


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row left of each group of equal texts, columns unchanged."""
    gone = (exact_duplicates(docs, id_col, text_col).where("NOT kept")
            .select(F.col(id_col).alias("_gone")).distinct())
    return docs.join(gone, docs[id_col] == F.col("_gone"), "left_anti")
