"""Every corpus preparation operator, and the pipeline, on empty tables and on odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from credence.llm.chat import format_conversations, read_back, text_parts
from credence.llm.decision_list import apply_rules, labelled_sample, learn_rules
from credence.llm.extendible_hashing import shard_documents
from credence.llm.jaccard_join import similar_groups
from credence.llm.language import train_language_model, with_language
from credence.llm.line_crf import train_line_model, with_quality
from credence.llm.spaced_seeds import leaked_passages
from credence.llm.steps import written
from credence.llm.temperature_mixing import mix_sources
from credence.llm.text_likelihood import text_likelihoods
from credence.llm.token_files import read_token_files, write_token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
# Names that the operators give to columns of their own.
CLASHING = ["tokens", "seed", "shard", "prefix", "block", "passes", "bucket", "tile", "set_key", "n_words", "n_tokens",
            "bad", "quality", "score", "lang_pred", "component_id", "item_id", "pass_number", "times", "word", "n"]
LONG = " ".join(f"long{i % 7919}" for i in range(200_000))
TEXTS = [None, "", " \n", "one", "the green house by the river\n" * 3, "the green house by the river\n" * 3, LONG]


def odd_documents(spark):
    """Odd texts, each row twice, beside a row of NULLs."""
    rows = [(i, t, "en" if i % 2 else None, "s" if i % 3 else None, len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(2 * rows + [(None,) * 5], SCHEMA)


def clashing(docs):
    return docs.withColumns({name: F.lit("x") for name in CLASHING})


def _tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _labels(spark):
    return spark.createDataFrame([(4, 1), (5, 0), (None, 1), (6, None)], "doc_id long, quality int")


def _benchmark(spark):
    return spark.createDataFrame([(1, " ".join(f"long{i}" for i in range(40))), (None, "x"), (2, None)],
                                 "item_id long, text string")


def _rules(docs):
    return apply_rules(docs, learn_rules(labelled_sample(docs, _labels(docs.sparkSession))))


PER_ROW = {
    "quality": lambda docs: with_quality(docs, train_line_model(docs, _labels(docs.sparkSession))),
    "language": lambda docs: with_language(docs, train_language_model(docs)),
    "token files": lambda docs: read_token_files(write_token_files(docs, _tokenizer())),
    "rules": _rules,
    "similar": similar_groups,
    "likelihood": lambda docs: text_likelihoods(docs, F.lit(True)),
    "shards": shard_documents,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_every_row_gets_one_result(spark, name):
    docs = clashing(odd_documents(spark))
    found = PER_ROW[name](docs).select("doc_id").collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in docs.select("doc_id").collect())
    assert PER_ROW[name](docs.limit(0)).collect() == []


def test_leaks_and_mixture_of_odd_rows(spark):
    docs = clashing(odd_documents(spark))
    leaks = leaked_passages(docs, _benchmark(spark).withColumns({"doc_id": F.lit(1), "tokens": F.lit("x")}))
    assert [(r.doc_id, r.item_id) for r in leaks.collect()] == [(6, 1)]
    assert leaked_passages(docs.limit(0), _benchmark(spark)).collect() == []
    assert leaked_passages(docs, _benchmark(spark).limit(0)).collect() == []
    mixed = mix_sources(docs, max_repeats=2.0)
    assert mixed.select("doc_id").distinct().count() == len(TEXTS) + 1
    assert mix_sources(docs.limit(0), max_repeats=2.0).collect() == []


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good texts 0-79, junk 80-119, near copies 120-124 of text 0, and text 125 with a benchmark item."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(3000)]

    def prose():
        return "\n".join(" ".join(rng.choices(words, k=12)) + "." for _ in range(10))

    good = [prose() for _ in range(80)]
    junk = [prose().upper().replace(" ", "## ") for _ in range(40)]
    item = " ".join(rng.choices(words, k=30))
    texts = good + junk + [good[0] + f" more{i}" for i in range(5)] + [prose() + "\n" + item + ".\n" + prose()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None, "large" if i % 5 else "small", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows + [(None, good[1] + prose(), None, None, None)], SCHEMA).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 80), 0) for i in range(120)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_keeps_clean_documents_only(spark, corpus):
    kept = corpus_pipeline.run(spark, corpus)
    assert {r.doc_id for r in kept.select("doc_id").distinct().collect()} == {None, *range(80)}
    assert kept.where("shard IS NULL").isEmpty()


def test_near_duplicates_are_told_apart_by_row(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(5, first), (5, first), (3, first + " more"), (5, second), (8, second + " more"), (None, second)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [rows[2], rows[3]]


def test_one_of_equal_rows_stays_but_all_empty_ones(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text, "x")] * 3 + [(6, "other", "x")] * 2 + [(7, "", "x")] * 2 + [(None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[3], *rows[5:]], key=str)


def test_filters_of_the_pipeline_write_no_copy_of_the_texts(spark, corpus, monkeypatch):
    columns = set()

    def noted(df, purpose):
        columns.update(df.columns)
        return written(df, purpose)

    monkeypatch.setattr(corpus_pipeline, "written", noted)
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.drop_leaked):
        assert stage(spark, docs, corpus).count() < docs.count()
    assert columns and "text" not in columns


def test_leaks_are_judged_by_row(spark, corpus):
    item = spark.read.parquet(f"{corpus}/benchmark.parquet").first().text
    rows = [(None, f"so {item} on"), (None, "clean"), (4, "clean too"), (4, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_leaked(spark, docs, corpus)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[1:3], key=str)


def test_conversations_of_odd_rows(spark):
    turns = "conv_id long, turn long, role string, text string, place string, body int"
    rows = [(1, 0, "user", "a", "", 0)] * 2 + [(None, 0, "assistant", LONG, "", 0), (2, None, None, None, "", 0)]
    messages = spark.createDataFrame(rows, turns).withColumn("parts", text_parts("text"))
    found = {r.conv_id: r for r in read_back(format_conversations(messages)).collect()}
    assert {i: (r.n_turns, r.loss_chars) for i, r in found.items()} == {1: (2, 0), None: (1, len(LONG)), 2: (1, 0)}
    assert read_back(format_conversations(messages.limit(0))).collect() == []


def test_pipeline_stages_keep_columns_on_empty_tables(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, corpus)
        assert found.columns[:5] == docs.columns and found.collect() == [], name
