"""The corpus operators applied to the tables of one folder.

Every function takes the session and the folder that holds ``documents``,
``benchmark``, ``labels`` and ``conversations`` as Parquet and returns the
operator's result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.llm import (byte_bpe, chat, decontamination, exact_dedup, licenses, lines, mixing,
                           prefix_trie, sharding, simhash, toxicity)
from alphaloom.sources.tables import load_table


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix weighted 5:2:1 over the sources takes."""
    return mixing.mix(load_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts, with every text's digest."""
    return exact_dedup.exact_duplicates(load_table(spark, data_dir, "documents"), digest_all=True)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 shards of equal row counts along a Hilbert curve through source, language and size."""
    shards = sharding.hilbert_shards(load_table(spark, data_dir, "documents"), 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontamination.benchmark_leaks(load_table(spark, data_dir, "documents"),
                                           load_table(spark, data_dir, "benchmark"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits at most."""
    return simhash.simhash_groups(load_table(spark, data_dir, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of what can be read back from its formatted text and loss mask."""
    formatted = chat.format_chats(conversations).withColumn("_turns", chat.read_turns(F.col("formatted")))
    learned = chat.learned_text(F.col("segments"))
    every = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumn("_learned", learned).select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


#: Labels that stand for an exact phrase wherever it occurs.
PHRASE_LABELS = ("mit", "apache-2", "cc-by-nc")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document: exact phrases and, by their labels, near matches and other notices."""
    found = licenses.license_notices(load_table(spark, data_dir, "documents"))
    exact = F.filter("notices", lambda n: (n["edits"] == 0) & n["label"].isin(*PHRASE_LABELS))
    first = F.transform("_exact", lambda n: n["first_word"])
    # A notice counts less the more edits it takes; without one the score is 0.
    closeness = F.transform("notices", lambda n: 1 / (1 + n["edits"]))

    def joined(notices: str):
        labels = F.transform(notices, lambda n: n["label"])
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.withColumn("_exact", exact).select(
        "doc_id", "n_words", F.size("_exact").cast("long").alias("n_base"), F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"), joined("_exact").alias("base_labels"), joined("notices").alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"), "notices")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: a quarter of all ids."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    labels = load_table(spark, data_dir, "labels").where(~held_out())
    scores = toxicity.toxicity_scores(load_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat an equal or near line of an earlier one."""
    return lines.repeated_lines(load_table(spark, data_dir, "documents"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the conversations' prefix trie, each with a digest of the conversations that end there."""
    prefixes = prefix_trie.named_prefixes(turns, conversations)
    ends = prefix_trie.ends_digests(prefixes).withColumnRenamed("node", "_end")
    return prefix_trie.trie_nodes(prefixes).join(ends, F.col("node") == F.col("_end"), "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def token_ids(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.

    The vocabulary is the multilingual one in the folder that the environment
    variable ``TOKENIZER_DIR`` names, unless a path is given.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = byte_bpe.ByteVocabulary.read(path)
    encoded = byte_bpe.encode_documents(load_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    ids = F.col("ids")
    return encoded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                          F.sha2(vocabulary.packed(ids), 256).alias("ids_sha256"),
                          F.sha2(vocabulary.decode(ids), 256).alias("decoded_sha256"))
