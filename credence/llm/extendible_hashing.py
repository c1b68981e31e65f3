"""Shards of bounded size by extendible hashing.

Documents are spread by the leading bits of a hash. All begin in one shard; a shard over the byte
limit splits on the next bit, and only that one does, until every shard fits. The directory maps
hash prefixes to shards, so a document's shard is found from its id alone, and adding documents
splits the shards that outgrow the limit without moving the others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.steps import broadcast_if_small, written
from credence.session import fresh_folder

SHARD_BYTES = 64 << 20
EXTRA_BITS = 4
MAX_BITS = 62


@dataclass(frozen=True)
class Level:
    """Rows (prefix, shard) of the directory for prefixes of ``bits`` bits; ``shard`` is NULL where
    a prefix is too large for one shard and the next level divides it."""

    bits: int
    entries: DataFrame


def _hash(doc_id: str = "doc_id") -> Column:
    return F.xxhash64(doc_id)


def _prefix(hashed: Column, bits: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - bits) if bits else F.lit(0).cast("bigint")


def row_bytes(docs: DataFrame) -> Column:
    """Bytes of a row's text columns, and eight for each other column."""
    size = F.lit(0).cast("bigint")
    for name, kind in docs.dtypes:
        column = F.col(f"`{name}`")
        size = size + (F.coalesce(F.octet_length(column), F.lit(0)) if kind == "string" else F.lit(8))
    return size


def build_directory(sizes: DataFrame, limit: int = SHARD_BYTES) -> list[Level]:
    """The directory for rows (doc_id, n_bytes).

    Sizes are summed once by prefixes a few bits longer than shards of even size would need, and
    rolled up to every shorter prefix. Each prefix belongs to the shortest one above it that fits.
    Where even the longest does not fit, its rows alone are summed again by longer prefixes. Rows
    that share a doc_id cannot be parted: a shard of one doc_id may exceed the limit.
    """
    levels: list[Level] = []
    known = 0
    while True:
        total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
        bits = min(MAX_BITS, known + max(0, math.ceil(math.log2(max(total, 1) / limit))) + EXTRA_BITS)
        leaves = written(sizes.groupBy(_prefix(_hash(), bits).alias("leaf")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.min("doc_id").alias("one"), F.max("doc_id").alias("other")),
            "shard_leaves")
        above = leaves.select("leaf", "n_bytes", F.explode(F.sequence(F.lit(known), F.lit(bits))).alias("depth"))
        above = above.withColumn("prefix", F.expr(f"shiftrightunsigned(leaf, {bits} - depth)"))
        fitting = above.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("all")).where(F.col("all") <= limit)
        depths = above.join(fitting, ["depth", "prefix"]).groupBy("leaf").agg(F.min("depth").alias("depth"))
        single = F.coalesce(F.col("one") == F.col("other"), F.lit(True)) | F.lit(bits == MAX_BITS)
        depth = F.coalesce("depth", F.when(single, F.lit(bits)))
        entries = leaves.join(depths, "leaf", "left").select("leaf", depth.alias("depth"))
        name = F.expr(f"CASE WHEN depth = 0 THEN '' ELSE "
                      f"lpad(bin(shiftrightunsigned(leaf, {bits} - depth)), depth, '0') END")
        entries = written(entries.select(F.col("leaf").alias("prefix"),
                                         F.when(F.col("depth").isNotNull(), name).alias("shard")), "shard_directory")
        levels.append(Level(bits, entries))
        large = entries.where("shard IS NULL").select("prefix")
        if large.isEmpty():
            return levels
        sizes = sizes.withColumn("prefix", _prefix(_hash(), bits)).join(large, "prefix", "left_semi").drop("prefix")
        known = bits


def with_shard(docs: DataFrame, levels: list[Level], name: str = "shard") -> DataFrame:
    """Add each document's shard, named by the hash bits that its documents share ('' for all)."""
    found = docs.drop(name)
    shard = F.lit(None).cast("string")
    for i, level in enumerate(levels):
        entries = broadcast_if_small(level.entries.select(
            F.col("prefix").alias(f"__prefix{i}"), F.col("shard").alias(f"__shard{i}")))
        found = found.withColumn(f"__prefix{i}", _prefix(_hash(), level.bits)).join(entries, f"__prefix{i}", "left")
        shard = F.coalesce(shard, F.col(f"__shard{i}"))
    added = [f"__{kind}{i}" for i in range(len(levels)) for kind in ("prefix", "shard")]
    return found.withColumn(name, shard).drop(*added)


def shard_documents(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with the column ``shard``; every shard has at most ``limit`` bytes (``row_bytes``).

    A document over the limit gets a shard of its own. A NULL doc_id is an id like any other, a NULL
    text has no bytes, and a column named ``shard`` is replaced.
    """
    sizes = docs.drop("shard")
    sizes = written(sizes.select("doc_id", row_bytes(sizes).alias("n_bytes")), "document_sizes")
    return with_shard(docs, build_directory(sizes, limit))


def write_shards(sharded: DataFrame, path: str | None = None) -> str:
    """Write one folder of Parquet for each shard and return the path; a shard is one file."""
    path = path or fresh_folder(sharded.sparkSession, "shards")
    sharded.withColumn("shard", F.concat(F.lit("s"), "shard")).repartition("shard").write.partitionBy(
        "shard").parquet(path)
    return path


def read_shards(docs: DataFrame, path: str) -> DataFrame:
    """Read back what ``write_shards`` wrote from rows of the schema of ``docs``."""
    schema = docs.drop("shard").schema.add("shard", "string")
    return docs.sparkSession.read.schema(schema).parquet(path).withColumn("shard", F.substring("shard", 2, MAX_BITS))
