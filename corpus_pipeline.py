"""Preparation of a training corpus: a list of stages, each a Spark job over all documents that are left.

A stage takes the session, the documents and the folder with the other tables
and returns documents; its result is written as Parquet and read back as the
next stage's input, so a lost executor never costs more than one stage.  An
empty table passes every stage as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alphaloom.llm import decontamination, mixing, sharding, simhash, toxicity
from alphaloom.llm.queries import held_out
from alphaloom.sources.stages import materialize, scratch_dir
from alphaloom.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity models don't reject.

    Null and empty texts have nothing against them and stay; so do repeated
    rows, each judged by its text.
    """
    labels = load_table(spark, data_dir, "labels").where(~held_out())
    model = toxicity.fit_toxicity(docs, labels)
    return docs.where(model.score(docs["text"]) < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each SimHash group: the one with the smallest id.

    Texts without words, null ones too, form a group of their own.  Of rows
    that repeat an id and its text one stays.  Of an id with several texts all
    rows go if one of them belongs to an earlier document's group.
    """
    groups = materialize(simhash.simhash_groups(docs).select("doc_id", "component_id"))
    rest = groups.where("doc_id != component_id").select("doc_id")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(rest, "doc_id", "left_anti").select(*docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; null texts have none, and repeated rows go or stay together."""
    return decontamination.without_leaks(docs, load_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources mixed 5:2:1; a document taken several times becomes several rows.

    Documents stay whole; those without words, null texts too, leave here.
    """
    return mixing.mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every row's shard and place in it along the Hilbert curve, with its text; copies have places of their own."""
    return sharding.sharded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = load_table(spark, data_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.mode("overwrite").parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
