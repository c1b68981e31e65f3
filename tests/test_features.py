"""Text features compared with SQL restatements and with the stock ML stages."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from credence import jobs
from credence.plans import features, training
from tests.conftest import assert_same_rows

CASES = [
    (jobs.tokenize_content, features.TOKENIZE_CONTENT_SQL),
    (jobs.hashed_term_counts, features.HASHED_TERM_COUNTS_SQL),
    (jobs.document_frequencies, features.DOCUMENT_FREQUENCIES_SQL),
    (jobs.tfidf_vectors, features.TFIDF_VECTORS_SQL),
    (jobs.index_labels, features.INDEX_LABELS_SQL),
    (jobs.strip_non_ascii, features.STRIP_NON_ASCII_SQL),
    (jobs.export_clean_predictions, features.EXPORT_CLEAN_PREDICTIONS_SQL),
    (jobs.assign_folds, training.ASSIGN_FOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("text,expected", [
    ("A  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]), ("", [""]), ("  ", []),
    ("Hi, There!\n\nX", ["hi,", "there!", "", "x"]), ("a b", ["a b"]), (None, None)])
def test_tokens_cases(spark, text, expected):
    df = spark.createDataFrame([(text,)], "content string")
    assert df.select(features.tokens(F.col("content")).alias("w")).first().w == expected


def test_tokens_equal_the_tokenizer_stage(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/articles.parquet").filter("content IS NOT NULL")
    both = Tokenizer(inputCol="content", outputCol="stage").transform(docs).withColumn(
        "expr", features.tokens(F.col("content")))
    assert both.filter(~F.expr("stage <=> expr")).count() == 0


def test_bucket_examples(spark):
    docs = spark.createDataFrame(
        [(i, t) for i, t in enumerate(["", "a", "b", "c", "the", "news", "café"])],
        "pred_id bigint, content string")
    got = {r.pred_id: r.bucket for r in features.hashed_term_counts(docs).collect()}
    assert [got[i] for i in range(7)] == [3372, 6467, 4165, 3768, 6017, 2433, 8061]


def test_idf_example(spark):
    fit = spark.createDataFrame([(1, "a b"), (2, "a"), (3, "a c c")], "pred_id bigint, content string")
    applied = spark.createDataFrame([(9, "a c c")], "pred_id bigint, content string")
    weights = sorted(round(r.weight, 6) for r in features.tfidf_vectors(fit, applied).collect())
    assert weights == [0.0, 1.386294]
    idf = {round(r.idf, 6) for r in features.document_frequencies(fit).collect()}
    assert idf == {0.0, 0.693147}


def test_document_frequencies_equal_the_idf_stage(spark, sf01):
    docs = features.documents(spark.read.parquet(f"{sf01}/predictions.parquet"))
    model = features.fit_idf(features.term_vectors(docs))
    table = {r.bucket: (r.df, r.idf) for r in features.document_frequencies(docs).collect()}
    stage_df = model.docFreq
    stage_idf = model.idf.toArray()
    for bucket, (df, weight) in table.items():
        assert stage_df[bucket] == df
        assert abs(stage_idf[bucket] - weight) < 1e-12
    assert sum(1 for d in stage_df if d > 0) == len(table)


def test_strip_non_ascii_cases(spark):
    from credence.functions.text import strip_non_ascii, strip_non_ascii_tokens
    df = spark.createDataFrame([("café\U0001F600\t", ["é", "café", None])], "t string, w array<string>")
    row = df.select(strip_non_ascii(F.col("t")).alias("t"),
                    strip_non_ascii_tokens(F.col("w")).alias("w")).first()
    assert row.t == "caf\t" and row.w == ["", "caf", None]


def test_ascii_clean_up_is_idempotent(spark, odd):
    once = jobs.strip_non_ascii(spark, odd)
    twice = features.strip_corpus_text(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    exported = jobs.export_clean_predictions(spark, odd)
    from credence.functions.text import strip_non_ascii, strip_non_ascii_tokens
    again = exported.select("pred_id", *[strip_non_ascii(F.col(c)).alias(c)
                                          for c in ("title", "type", "content")],
                            strip_non_ascii_tokens(F.col("words")).alias("words"))
    assert exported.exceptAll(again).count() == 0


def test_line_terminators_outside_ascii_are_not_white_space(spark):
    from credence.functions.text import is_blank
    from credence.plans.features import tokens
    texts = ["a \x85", "a \u2028", "a \u2029", " \x85", " ", "a \n"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.select("i", tokens(rows.t).alias("words"), is_blank(rows.t).alias("blank")).orderBy("i").collect()
    assert [r.words for r in got] == [["a", "\x85"], ["a", "\u2028"], ["a", "\u2029"], ["", "\x85"], [], ["a"]]
    assert [r.blank for r in got] == [False, False, False, False, True, False]
