"""Mixing sources to target weights.

The mix is a number of equal blocks of words.  Sainte-Lague apportionment
gives each block to the source with the highest quotient target / (2k + 1),
where k counts the blocks it has; as that rule never takes a block back when
the number of blocks grows, the quotas of one output shard are the difference
of two apportionments.  Each source's documents stand in a seeded random
order that starts over at its end, and its quota takes blocks from there.
"""

from __future__ import annotations

import heapq
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.llm.offsets import running_total
from alphaloom.llm.text import whole_text, word_count
from alphaloom.sources.stages import materialize

BLOCK_WORDS = 64
MAX_REPEATS = 3
N_SHARDS = 16


def capped_targets(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the total size by weight; what exceeds a source's limit is shared again among the others."""
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * level > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else weights[i] * level
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def sainte_lague(targets: list[float], blocks: int, limits: list[int]) -> list[int]:
    """Blocks of each source when ``blocks`` are given out by highest quotient; ties go to the earlier source."""
    total = sum(targets)
    if not total:
        return [0] * len(targets)
    # All quotients above a common level are taken at once; the remaining few one by one.
    level = max(0.0, blocks - len(targets) / 2) / total
    seats = [min(limit, int(t * level + 0.5)) for t, limit in zip(targets, limits)]
    heap = [(-t / (2 * k + 1), i) for i, (t, k) in enumerate(zip(targets, seats)) if k < limits[i] and t > 0]
    heapq.heapify(heap)
    for _ in range(blocks - sum(seats)):
        if not heap:
            break
        _, i = heapq.heappop(heap)
        seats[i] += 1
        if seats[i] < limits[i]:
            heapq.heappush(heap, (-targets[i] / (2 * seats[i] + 1), i))
    return seats


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), *, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", block_words: int = BLOCK_WORDS,
        max_repeats: int = MAX_REPEATS, n_shards: int = N_SHARDS, seed: int = 17) -> DataFrame:
    """One row per document: id, source, size, source_size, target, taken, shards.

    ``weights`` repeat over the sources in code-point order, a null source
    last.  ``taken`` counts the words that the mix takes of the document,
    repeats included, at most ``max_repeats`` times its size; ``shards`` names
    the output shard of each copy.  Empty and null texts have size 0 and are
    never taken; repeated rows are documents of their own; an empty table
    gives no rows.  The driver handles one row per source, never documents.
    """
    text = whole_text("_text")
    key = F.struct(F.col("_source").isNull().alias("none"), F.coalesce("_source", F.lit("")).alias("name"))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(source_col).cast("string").alias("_source"),
                       F.col(text_col).alias("_text"))
    sized = materialize(rows.select(
        "_id", "_source", key.alias("_key"), word_count(text).alias("_size"),
        F.xxhash64(F.lit(seed), "_id", F.length(text)).alias("_order")))
    sources = sorted((r for r in sized.groupBy("_key").agg(F.sum("_size").alias("size")).collect()),
                     key=lambda r: (r["_key"]["none"], r["_key"]["name"]))
    sizes = [r["size"] for r in sources]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_repeats)
    limits = [ceil(max_repeats * s / block_words) for s in sizes]
    blocks = round(sum(sizes) / block_words)
    # Word positions at which each shard's blocks of a source start and end.
    cuts = [sainte_lague(targets, blocks * j // n_shards, limits) for j in range(n_shards + 1)]
    plan = docs.sparkSession.createDataFrame(
        [(r["_key"]["none"], r["_key"]["name"], s, t, [min(c[i] * block_words, max_repeats * s) for c in cuts])
         for i, (r, s, t) in enumerate(zip(sources, sizes, targets))],
        "none boolean, name string, source_size long, target double, cuts array<long>")
    plan = plan.select(F.struct("none", "name").alias("_key"), "source_size", "target", "cuts")
    placed = running_total(sized, "_key", ["_order", "_id", "_size"], "_size", "_offset").join(plan, "_key")
    end = F.element_at("cuts", -1)
    size = F.greatest("source_size", F.lit(1))
    taken = (F.floor(end / size) * F.col("_size")
             + F.greatest(F.lit(0), F.least(F.col("_size"), F.pmod(end, size) - F.col("_offset"))))
    placed = placed.withColumn("taken", taken.cast("long")).withColumn(
        "_copies", F.when(F.col("taken") > 0, F.ceil(F.col("taken") / F.col("_size"))).otherwise(0).cast("int"))
    shard = F.expr("""transform(slice(sequence(0, _copies), 1, _copies),
                      p -> size(filter(cuts, c -> c <= _offset + p * source_size)) - 1)""")
    return placed.select(F.col("_id").alias(id_col), F.col("_source").alias(source_col),
                         F.col("_size").alias("size"), "source_size", "target", "taken", shard.alias("shards"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix as whole documents: a row per copy, columns unchanged.

    Where a source's share ends inside a document, that copy is taken if at
    least half of it belongs to the share, so each source comes within half a
    document of its words in the mix.  Documents without words take no part
    and are left out; repeated rows each have their own share.
    """
    same = Window.partitionBy("_id", "_size")
    takes = (mix(docs, id_col=id_col, text_col=text_col, **options)
             .select(F.col(id_col).alias("_id"), F.col("size").alias("_size"),
                     F.round(F.col("taken") / F.greatest("size", F.lit(1))).alias("_copies"))
             .withColumn("_nth", F.row_number().over(same.orderBy("_copies"))).where("_copies > 0"))
    rows = docs.select("*", F.col(id_col).alias("_id"), word_count(whole_text(text_col)).alias("_size"))
    numbered = rows.withColumn("_nth", F.row_number().over(same.orderBy(F.lit(1))))
    return (numbered.join(takes, ["_id", "_size", "_nth"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns))
