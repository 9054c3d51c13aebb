"""A trie of conversations, built by cutting them at half depth again and again.

A trie that is 2h turns high consists of an upper trie, h turns high, and the
forest below it, whose trees start where the cut prefixes end.  Both are cut
in the same way until single turns are left.  Every pass handles all parts of
one height together, over all conversations at once, so the number of passes
grows with the logarithm of the longest conversation:

* going down, each cut names its prefix by a digest of the upper part's own
  start and of the turns in between; equal prefixes get equal names in
  whatever task they are cut, without being compared;
* going up, the totals of every tree of height h are grafted onto the nodes
  that stand h turns above its root, which gives totals over height 2h.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.shipping import ship_by_value
from alphaloom.sources.stages import materialize

ROOT = bytes(32)
#: Conversation ids that are close together are hashed as one piece of text.
ID_BLOCK_BITS = 10

ship_by_value(__name__)


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def named_prefixes(turns: DataFrame, conversations: DataFrame | None = None, *, id_col: str = "conv_id",
                   turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation and prefix: conv_id, depth, node, chars, ends, above_1, above_2, above_4, ...

    ``node`` names the prefix of ``depth`` turns (0: the empty one), ``chars``
    is the length of its last text, ``ends`` says whether the conversation has
    no further turn and ``above_h`` names the prefix that is h turns shorter.
    ``conversations`` may list ids that have no turns.  Turns stand in order
    of turn number (missing first), role and text; null roles and texts count
    as empty, repeated rows are turns of their own, and rows without an id are
    left out.  One conversation's turns are sorted in one task, which spills.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("_turn").asc_nulls_first(), "_role", "_text")
    numbered = (turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("_turn"), role.alias("_role"),
                             text.alias("_text"))
                .where("conv_id IS NOT NULL")
                .select("conv_id", F.row_number().over(order).alias("depth"),
                        _digest(F.encode(F.length("_role").cast("string"), "UTF-8"), F.encode(F.lit(":"), "UTF-8"),
                                F.encode("_role", "UTF-8"), F.encode("_text", "UTF-8")).alias("_block"),
                        F.length("_text").cast("long").alias("chars")))
    ids = turns.select(F.col(id_col).alias("conv_id"))
    if conversations is not None:
        ids = ids.union(conversations.select(id_col))
    starts = ids.where("conv_id IS NOT NULL").distinct().select(
        "conv_id", F.lit(0).alias("depth"), F.lit(ROOT).alias("_block"), F.lit(0).cast("long").alias("chars"))
    rows = materialize(numbered.unionByName(starts))
    deepest = rows.agg(F.max("depth")).first()[0] or 0
    heights = [1 << k for k in range(deepest.bit_length())]

    path = Window.partitionBy("conv_id").orderBy("depth")
    depth = F.col("depth")
    for h in heights:  # digests of all aligned runs of 2h turns, from those of h turns
        whole = (depth > 0) & (depth % (2 * h) == 0)
        rows = rows.withColumn("_block", F.when(whole, _digest(F.lag("_block", h).over(path), F.col("_block")))
                               .otherwise(F.col("_block")))
    rows = rows.withColumn("node", F.when(depth == 0, F.lit(ROOT)))
    for h in reversed(heights):  # cut all parts of height 2h in the middle
        cut = depth % (2 * h) == h
        rows = rows.withColumn("node", F.when(cut, _digest(F.lag("node", h).over(path), F.col("_block")))
                               .otherwise(F.col("node")))
    return materialize(rows.select(
        "conv_id", "depth", "node", "chars", F.lead("depth").over(path).isNull().alias("ends"),
        *[F.lag("node", h).over(path).alias(f"above_{h}") for h in heights or [1]]))


def trie_nodes(prefixes: DataFrame) -> DataFrame:
    """One row per node of the trie over :func:`named_prefixes`, the root included.

    Columns: node; conv_id, the smallest id of the conversations that start
    with it; depth; parent_conv_id, the parent's conv_id; n_convs, how many
    start with it; n_children; and, over the node and all below it, n_leaves
    and saved_tokens: the characters that sharing each text among its
    conversations saves.  No conversations give no rows.
    """
    above = [c for c in prefixes.columns if c.startswith("above_")]
    nodes = prefixes.groupBy("node", "depth", "chars", *above).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    nodes = materialize(nodes)
    children = nodes.groupBy(F.col("above_1").alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    parents = nodes.select(F.col("node").alias("_up"), F.col("conv_id").alias("parent_conv_id"))
    totals = (nodes.join(children, F.col("node") == F.col("_at"), "left")
              .join(parents, F.col("above_1") == F.col("_up"), "left")
              .select("node", "conv_id", "depth", "parent_conv_id", "n_convs",
                      F.coalesce("_n", F.lit(0)).alias("n_children"), F.col("_n").isNull().cast("long").alias("n_leaves"),
                      ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"), *above))
    for height in above:
        totals = materialize(totals)
        grafts = totals.where(F.col(height).isNotNull()).groupBy(F.col(height).alias("_at")).agg(
            F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved"))
        totals = (totals.join(grafts, F.col("node") == F.col("_at"), "left")
                  .withColumns({"n_leaves": F.col("n_leaves") + F.coalesce("_leaves", F.lit(0)),
                                "saved_tokens": F.col("saved_tokens") + F.coalesce("_saved", F.lit(0))})
                  .drop("_at", "_leaves", "_saved"))
    return totals.drop(*above)


def ends_digests(prefixes: DataFrame) -> DataFrame:
    """For each node at which conversations end: node, and the SHA-256 of their ids (``ends_sha256``).

    The ids are written in decimal, in ascending order, with commas between.
    Blocks of neighbouring ids are written out first, so that the task that
    hashes a node reads one row per block, one after another, however many
    conversations end there.  Ids must be integers.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = (prefixes.where("ends").groupBy("node", F.shiftright("conv_id", ID_BLOCK_BITS).alias("_block"))
              .agg(ids.alias("_ids")))

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for frame in frames:
            done = []
            for name, text in zip(frame["node"], frame["_ids"]):
                if name != node:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256(text.encode())
                else:
                    digest.update(f",{text}".encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if digest:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    return (blocks.repartition("node").sortWithinPartitions("node", "_block").select("node", "_ids")
            .mapInPandas(hashed, "node binary, ends_sha256 string"))
