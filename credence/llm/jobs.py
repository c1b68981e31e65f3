"""One function per job over the tables ``documents``, ``labels``, ``benchmark`` and ``pages`` of a folder.

Each reads whole tables, applies one operator with its default parameters and returns a row for
every document unless it says otherwise. Where a model is learned from labels, a quarter of the
documents is held out of the learning (``held_out``), so its quality can be measured on them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm import decision_list, line_crf, text_likelihood
from credence.llm.extendible_hashing import read_shards, row_bytes, shard_documents, write_shards
from credence.llm.jaccard_join import similar_groups
from credence.llm.language import train_language_model, with_language
from credence.llm.ranked_search import best_documents
from credence.llm.spaced_seeds import leaked_passages
from credence.llm.steps import fold
from credence.llm.temperature_mixing import mix_sources
from credence.llm.token_files import read_token_files, write_token_files
from credence.llm.warc import read_archives, write_archives
from credence.sources.tables import read_table

KEEP_SCORE = 0.7
MAX_REPEATS = 2.0
TOKENIZER = "word_bpe_49k.json"


def held_out() -> Column:
    """Whether a document's labels are kept from the models, to measure them."""
    return fold("doc_id", 4) == 2


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by the line model: doc_id, held_out, score and predicted (0 or 1)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = line_crf.train_line_model(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = line_crf.with_quality(docs, model, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document: doc_id, held_out, lang_pred and score."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out()))
    return with_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and describe them from the files: doc_id, start, n_tokens
    and ids_crc32. ``tokenizer`` defaults to a file in the folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return read_token_files(write_token_files(read_table(spark, folder, "documents"), tokenizer))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the learned rules keep it."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out())
    rules = decision_list.learn_rules(decision_list.labelled_sample(docs, labels))
    return decision_list.apply_rules(docs, rules)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with near-equal text: doc_id, n_shingles and component_id."""
    return similar_groups(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is; a tenth of the documents is held out of the learning."""
    learned = fold("doc_id", 10) != 0
    found = text_likelihood.text_likelihoods(read_table(spark, folder, "documents"), learned)
    return found.select("doc_id", (~learned).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shards of bounded size and list them from the files: doc_id, shard and
    n_bytes."""
    docs = read_table(spark, folder, "documents")
    written = read_shards(docs, write_shards(shard_documents(docs)))
    return written.select("doc_id", "shard", row_bytes(docs).alias("n_bytes"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item: a row for each such pair of doc_id and item_id."""
    return leaked_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of every document when no source may repeat more than twice as often as another:
    doc_id, source, pass_number, block_order and doc_order."""
    mixed = mix_sources(read_table(spark, folder, "documents"), max_repeats=MAX_REPEATS)
    return mixed.select("doc_id", "source", "pass_number", "block_order", "doc_order")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item: item_id, rank, doc_id and score."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list their records from the files: page_id, payload_bytes,
    payload_digest, record_type and refers_to."""
    records = read_archives(write_archives(read_table(spark, folder, "pages")), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
