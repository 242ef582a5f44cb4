"""From raw documents to training shards, one written table per stage.

Each stage takes (spark, docs, data_folder), works on all rows that the stage before kept, and returns the
columns of ``documents``; the last one writes the shards and returns where each sequence is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from txnrisk.llm.decontamination import without_benchmark
from txnrisk.llm.near_duplicates import near_duplicate_groups
from txnrisk.llm.quality_rules import judge_quality
from txnrisk.llm.source_mixing import mix_documents
from txnrisk.llm.storage import keyed_rows, small_side, stored
from txnrisk.llm.training_shards import shard_documents
from txnrisk.sources.tables import read_table

#: Least share of common five-word shingles, in percent, at which one of two documents is dropped. One changed
#: word alters five shingles, so this is lower than a share of equal words would be.
DUPLICATE_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the rows that the quality rules reject."""
    keyed = keyed_rows(docs)
    judged = judge_quality(keyed.select(F.col("key").alias("doc_id"), "doc.text", "doc.lang", "doc.source"))
    rejected = stored(judged.where(~F.col("kept")).select(F.col("doc_id").alias("key")), "rejected-rows")
    return keyed.join(small_side(rejected), "key", "left_anti").select("doc.*")


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id; null ids come last."""
    keyed = keyed_rows(docs)
    groups = near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "doc.text"), DUPLICATE_PERCENT)
    ids = keyed.select("key", F.col("doc.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key")
    kept = groups.select(F.col("doc_id").alias("key"), "component_id").join(ids, "key").groupBy("component_id").agg(first)
    return keyed.join(small_side(stored(kept.select("key"), "kept-rows")), "key", "left_semi").select("doc.*")


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and select documents so that every source has its share of the words."""
    return mix_documents(docs)


def token_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the sequences of all documents in training order."""
    return shard_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("token_shards", token_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
