"""Prepare a document table for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes what the stage before kept and returns the same columns; the last adds each
document's shard. Every stage is written as Parquet before the next one reads it, so a stopped run
loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm.extendible_hashing import shard_documents
from credence.llm.jaccard_join import similar_groups
from credence.llm.jobs import KEEP_SCORE
from credence.llm.line_crf import train_line_model, with_quality
from credence.llm.spaced_seeds import leaked_passages
from credence.llm.steps import broadcast_if_small, written
from credence.llm.temperature_mixing import mix_sources
from credence.sources.tables import read_table

MAX_REPEATS = 1.5


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model, fitted on the folder's labels, does not reject."""
    model = train_line_model(docs, read_table(spark, sf_dir, "labels"))
    return with_quality(docs, model, "__quality").where(F.col("__quality") >= KEEP_SCORE).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each group of near-equal texts.

    Rows that share an id are told apart by their text: of equal rows one is kept, and a row stays if only
    another with its id is surplus. A NULL id comes after all others. Rows are named by a hash of id and
    text, so no second copy of the texts is written.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    groups = similar_groups(keyed.select(F.col("__key").alias("doc_id"), "text")).where("n_shingles > 0")
    linked = groups.groupBy(F.col("doc_id").alias("__key"), "component_id").agg(F.count("*").alias("copies"))
    linked = written(linked.where("copies > 1 OR __key <> component_id"), "linked_texts")
    members = linked.select("__key", "component_id").unionByName(
        linked.select(F.col("component_id").alias("__key"), "component_id")).distinct()
    rows = keyed.select("__key", "doc_id", F.monotonically_increasing_id().alias("__row"))
    members = rows.join(broadcast_if_small(written(members, "similar_texts")), "__key")
    members = written(members, "similar_documents")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "__row", "__key")).alias("first"))
    surplus = members.join(first, "component_id").where("__key <> first.__key").select("__key").distinct()
    kept = keyed.join(broadcast_if_small(written(surplus, "surplus_texts")), "__key", "left_anti")
    repeated = broadcast_if_small(written(linked.where("copies > 1").select("__key"), "repeated_rows"))
    once = kept.join(repeated, "__key", "left_semi").dropDuplicates(["__key"])
    return kept.join(repeated, "__key", "left_anti").unionByName(once).select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no item of the folder's benchmark; rows are judged by their own text, whatever
    their ids."""
    keyed = docs.withColumn("__key", F.xxhash64("text"))
    leaks = leaked_passages(keyed.select(F.col("__key").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaks = written(leaks.select(F.col("doc_id").alias("__key")).distinct(), "leaked_texts")
    return keyed.join(broadcast_if_small(leaks), "__key", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, and those of small sources up to half as often again."""
    return mix_sources(docs, max_repeats=MAX_REPEATS).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard of bounded size that each belongs to."""
    return shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_leaked),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
