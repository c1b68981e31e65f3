"""Scores for new and changed articles: which are due, exactly-once appends and reruns."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from credence import jobs
from credence.plans import model as M
from credence.plans import rescoring, training
from credence.sources.tables import CORPUS_SCHEMA, PREDICTIONS_SCHEMA, read_table
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def model(spark, sf01):
    return M.fit_pipeline(training.split_rows(jobs.prepared_articles(spark, sf01), "train"), M.GridPoint(10, 0.1, 0.0))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_due_articles_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    due = rescoring.articles_to_score(read_table(spark, folder, "articles"), read_table(spark, folder, "predictions"))
    assert_same_rows(due.select("id", "reason"), folder, rescoring.ARTICLES_TO_SCORE_SQL)


def test_reruns_score_only_what_changed(spark, sf01, model, tmp_path):
    corpus, predictions = read_table(spark, sf01, "articles"), read_table(spark, sf01, "predictions")
    store = str(tmp_path / "scores")
    first = rescoring.score_changed_articles(corpus, predictions, model, store).collect()
    assert {r.reason for r in first} == {"new", "changed"} and len({r.id for r in first}) == len(first)
    assert all(r.prediction == (r.probability > 0.5) for r in first)
    assert rescoring.score_changed_articles(corpus.union(corpus), predictions, model, store).collect() == []
    assert rescoring.added_scores(spark, store).count() == len(first)
    edited = corpus.where(F.col("id") == first[0].id).withColumns(
        {"content": F.lit("An edited text."), "updated_at": F.lit("2019-01-01 00:00:00")})
    again = rescoring.score_changed_articles(corpus.union(edited), predictions, model, store).collect()
    assert {(r.id, r.reason) for r in again} == {(first[0].id, "changed")}


def test_unfinished_runs_leave_no_scores(spark, model, tmp_path):
    # Made-up rows: one new article, and a folder left behind by a run that stopped before its commit.
    corpus = spark.createDataFrame([("1", None, "satire", None, "Some text.", *[None] * 3, "Title", *[None] * 7)], CORPUS_SCHEMA)
    stored, store = spark.createDataFrame([], PREDICTIONS_SCHEMA), str(tmp_path / "scores")
    left = rescoring.score_changed_articles(corpus, stored, model, str(tmp_path / "other"))
    data, = os.listdir(tmp_path / "other" / "data" / "batch=00000000")
    shutil.copytree(tmp_path / "other" / "data" / "batch=00000000" / data, tmp_path / "scores" / "data" / "batch=00000000" / "attempt=0")
    assert left.count() == 1 and rescoring.added_scores(spark, store).count() == 0
    assert rescoring.score_changed_articles(corpus, stored, model, store).count() == 1
    assert rescoring.added_scores(spark, store).select("article_id", "type", "label").collect() == [("1", "fake", 1.0)]


def test_dropping_vectors_keeps_the_tokens(spark, model):
    rows = model.transform(spark.createDataFrame([("a b",)], "content string"))
    assert set(M.drop_vectors(rows).columns) == {"content", "__text", "words", "prediction"}
