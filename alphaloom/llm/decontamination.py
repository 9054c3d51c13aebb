"""Benchmark passages inside training documents, found by spaced seeds.

A spaced seed hashes some of the words in a short window and ignores the
others, so a passage in which words were replaced still shares seeds with the
original.  Documents' seeds are tested against a bit set of the benchmark's
inside the scan; the few that remain are joined to their passages, laid over
them, and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.slots import bit_set, with_member
from alphaloom.llm.text import ascii_lower, whole_text, word_array

#: Word positions that count, in windows of eight words.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 5, 7))
SPAN = 8
#: Longer benchmark texts are compared in passages of this many words, one from every STEP-th word on, so that an
#: excerpt from anywhere lies within two words of a passage.
PASSAGE_WORDS, STEP = 50, 5
MIN_SIMILARITY = 0.8


def _seeds(words: Column, at: Column) -> list[Column]:
    return [F.xxhash64(F.lit(m), *[F.get(words, at + o) for o in mask]) for m, mask in enumerate(MASKS)]


def _windows(words: Column) -> Column:
    """First positions of the windows; none in texts shorter than a window."""
    count = F.greatest(F.size(words) - F.lit(SPAN - 1), F.lit(0))
    return F.slice(F.sequence(F.lit(0), count), F.lit(1), count)


def benchmark_passages(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Benchmark texts as passages: item, passage (an array of up to PASSAGE_WORDS words)."""
    words = benchmark.select(F.col(item_col).alias("_item"),
                             word_array(ascii_lower(whole_text(text_col))).alias("_words"))
    last = F.greatest(F.size("_words") - PASSAGE_WORDS, F.lit(0))
    starts = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(STEP)), F.array(last)))
    return (words.withColumn("_start", F.explode(starts))
            .select("_item", F.slice("_words", F.col("_start") + 1, PASSAGE_WORDS).alias("_passage")).distinct())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text",
                    min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document and benchmark item of which it holds a passage: id, item, similarity, first_word.

    ``similarity`` is the share of a passage's words that stand at the same
    places in the document, ``min_similarity`` or more; of several passages
    the most similar counts.  Words are compared without regard to A-Z case.
    Benchmark texts under eight words, null ones too, are too short to tell a
    leak from chance and match nothing; so do null and empty documents.
    Repeated rows of either table change nothing.
    """
    passages = benchmark_passages(benchmark, item_col, item_text_col)
    keys = (passages.withColumn("_offset", F.explode(_windows(F.col("_passage"))))
            .select("_item", "_passage", "_offset",
                    F.explode(F.array(*_seeds(F.col("_passage"), F.col("_offset")))).alias("_seed")))
    # Two independent tests leave about one in 100,000 of the seeds that the benchmark lacks.
    first, second = F.col("_seed"), F.xxhash64(F.lit("second"), "_seed")
    held = [bit_set(keys, key) for key in (first, second)]
    rows = docs.select(F.col(id_col).alias("_id"), word_array(ascii_lower(whole_text(text_col))).alias("_words"))
    rows = rows.withColumn("_at", F.explode(_windows(F.col("_words"))))
    found = rows.withColumn("_seed", F.explode(F.array(*_seeds(F.col("_words"), F.col("_at")))))
    for name, key, slots in zip(("_one", "_two"), (first, second), held):
        found = with_member(found, key, slots, name).where(name)
    around = F.greatest(F.col("_at") - (PASSAGE_WORDS - 1), F.lit(0))
    near = found.select("_id", F.col("_seed").alias("_hit"), "_at", around.alias("_from"),
                        F.slice("_words", around + 1, 2 * PASSAGE_WORDS).alias("_near"))
    laid = near.join(keys, F.col("_hit") == F.col("_seed")).withColumn("_begin", F.col("_at") - F.col("_offset"))
    same = F.size(F.filter(F.transform("_passage", lambda w, k: w == F.get("_near", F.col("_begin") - F.col("_from") + k)),
                           lambda equal: equal))
    return (laid.withColumn("_similarity", same / F.size("_passage")).where(F.col("_similarity") >= min_similarity)
            .groupBy("_id", "_item").agg(F.max(F.struct("_similarity", -F.col("_begin"))).alias("_best"))
            .select(F.col("_id").alias(id_col), F.col("_item").alias(item_col),
                    F.col("_best._similarity").alias("similarity"),
                    F.greatest(-F.col("_best.col2"), F.lit(0)).alias("first_word")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark passage, columns unchanged."""
    leaked = benchmark_leaks(docs, benchmark, id_col=id_col, **options).select(F.col(id_col).alias("_leaked")).distinct()
    return docs.join(leaked, docs[id_col] == F.col("_leaked"), "left_anti")
