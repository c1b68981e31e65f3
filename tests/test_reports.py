"""Reports on model runs and trained models, and jobs that resume, against small written-out answers."""

from __future__ import annotations

import argparse
import glob
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from credence import jobs
from credence.__main__ import parameter
from credence.functions.timestamps import utc_month
from credence.plans import features, metrics, model as M, training
from credence.sources.tables import CORPUS_SCHEMA, FACT_CHECKS_SCHEMA, PREDICTIONS_SCHEMA, read_table
from tests.conftest import assert_same_rows

ARTICLES = "id string, title string, type string, content string, split string"


def prediction(pred_id, run, article, label, guess, probability, day=1):
    return (pred_id, run, article, "t", "fake" if label else "reliable", "c", label, guess, probability,
            datetime(2017, 1, day))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_precision_and_recall_at_every_threshold(spark):
    scores = [(1, 0.1, 0.0), (2, 0.4, 0.0), (3, 0.4, 1.0), (4, 0.8, 1.0), (4, 0.8, 1.0), (5, None, 1.0),
              (6, float("nan"), 1.0)]
    stored = spark.createDataFrame([prediction(i, 7, "a", y, 0.0, p) for i, p, y in scores]
                                   + [prediction(9, 8, "a", 0.0, 0.0, 0.5)], PREDICTIONS_SCHEMA)
    assert rows(metrics.precision_recall_by_run(stored)) == [
        (7, 0.1, 4, 2, 0.5, 1.0), (7, 0.4, 3, 2, 2 / 3, 1.0), (7, 0.8, 1, 1, 1.0, 0.5),
        (8, 0.5, 1, 0, 0.0, None)]


def test_runs_are_compared_by_the_latest_score_of_each_article(spark):
    stored = spark.createDataFrame([
        prediction(1, 3, "a", 1.0, 0.0, 0.1), prediction(2, 3, "b", 1.0, 1.0, 0.9),
        prediction(3, 3, "c", 0.0, 0.0, 0.1), prediction(4, 3, "d", 0.0, None, None),
        prediction(5, 5, "a", 1.0, 0.0, 0.1), prediction(6, 5, "a", 1.0, 1.0, 0.9, day=2),
        prediction(7, 5, "b", 1.0, 0.0, 0.1), prediction(7, 5, "b", 1.0, 0.0, 0.1),
        prediction(8, 5, "c", 0.0, 0.0, 0.1), prediction(9, 5, "d", 0.0, 0.0, 0.1),
        prediction(10, 6, "z", 0.0, 0.0, 0.1), prediction(11, 4, "a", 0.0, None, None)], PREDICTIONS_SCHEMA)
    assert rows(metrics.compare_model_runs(stored)) == [(5, 3, 3, 1, 1, 1, 0), (6, 5, 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_run_reports_agree_with_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.precision_recall_by_run(spark, folder), folder, metrics.PRECISION_RECALL_BY_RUN_SQL)
    assert_same_rows(jobs.compare_model_runs(spark, folder), folder, metrics.COMPARE_MODEL_RUNS_SQL)


def test_quality_per_group_counts_ties_half(spark):
    scored = spark.createDataFrame([("a", 1.0, 1.0, 0.9), ("a", 0.0, 1.0, 0.9), ("a", 0.0, 0.0, 0.2),
                                    ("b", 1.0, 0.0, 0.3)],
                                   "part string, label double, prediction double, probability double")
    assert rows(metrics.quality_by_group(scored, "part")) == [
        ("a", 3, 1, 0.75, 2 / 3), ("b", 1, 1, None, 0.0)]


def test_only_the_last_fact_check_counts(spark):
    day = [datetime(2017, 1, d) for d in (1, 2)]
    checks = spark.createDataFrame([
        (1, 1, day[0], "fake"), (2, 1, day[1], "reliable"), (3, 2, day[0], "fake"), (4, 2, day[0], None),
        (5, 3, day[1], "unsure"), (6, 4, day[0], "reliable"), (7, 4, day[0], "fake"), (8, 9, day[0], "fake"),
    ], FACT_CHECKS_SCHEMA)
    items = spark.createDataFrame([(i,) for i in range(1, 6)], "item_id bigint")
    assert rows(M.checked_submissions(items, checks)) == [(1, "reliable"), (4, "fake")]


def test_months_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 2017-02-01 00:30 and 1969-12-31 23:59 in UTC.
        times = spark.createDataFrame([(1485909000,), (-60,), (None,)], "s bigint")
        assert [r[0] for r in times.select(utc_month(F.timestamp_seconds("s"))).collect()] == [
            "2017-02", "1969-12", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_word_weights_follow_the_model(spark):
    train = [("1", "t", "fake", "moon hoax the", "train"), ("2", "t", "fake", "hoax  the", "train"),
             ("3", "t", "reliable", "moon senate the the", "train"), ("4", "t", "fake", "other", "val")]
    splits = spark.createDataFrame(train, ARTICLES)
    found = {r.word: r for r in training.explain_model_words(splits).collect()}
    assert {w: r.n_articles for w, r in found.items()} == {"moon": 2, "hoax": 2, "the": 3, "senate": 1, "": 1}
    assert found["the"].weight == 0 and found["hoax"].weight > 0 > found["senate"].weight
    texts = spark.createDataFrame([(i, w) for i, w in enumerate(found) if w], "pred_id bigint, content string")
    buckets = {r.pred_id: r.bucket for r in features.hashed_term_counts(texts).collect()}
    assert all(buckets[i] == found[w].bucket for i, w in enumerate(found) if w)
    one_class = training.explain_model_words(splits.where("type = 'fake'"))
    assert {r.weight for r in one_class.collect()} == {None}


def test_evaluation_covers_every_written_split(spark, sf01):
    got = {r.split: r for r in jobs.evaluate_from_splits(spark, sf01).collect()}
    counts = jobs.split_class_counts(spark, sf01).groupBy("split").agg(F.sum("n").alias("n")).collect()
    assert {s: r.n for s, r in got.items()} == {r.split: r.n for r in counts}
    assert got["train"].auc > 0.9
    only_fake = spark.createDataFrame([("1", "t", "fake", "a", "train")], ARTICLES)
    assert rows(training.evaluate_splits(only_fake)) == [("train", 1, 1, None, None)]


def test_live_accuracy_counts_checked_submissions(spark, sf01):
    got = jobs.live_accuracy_by_month(spark, sf01).collect()
    checked = M.checked_submissions(read_table(spark, sf01, "new_articles"),
                                    read_table(spark, sf01, "fact_checks"))
    assert sum(r.n for r in got) == checked.select("item_id").distinct().count() > 0
    assert all(0 <= r.accuracy <= 1 and r.n_fake <= r.n for r in got)


def test_registered_stream_resumes(spark, tmp_path):
    def deliver(part, types):
        articles = [tuple(t if c == "type" else None for c in CORPUS_SCHEMA.names) for t in types]
        spark.createDataFrame(articles, CORPUS_SCHEMA).write.parquet(str(tmp_path / "articles.parquet" / part))

    deliver("part=1", ["fake", "satire", "reliable"])
    assert rows(jobs.stream_label_counts(spark, str(tmp_path))) == [("fake", 2), ("reliable", 1)]
    deliver("part=2", ["reliable"])
    assert rows(jobs.stream_label_counts(spark, str(tmp_path))) == [("fake", 2), ("reliable", 2)]
    assert rows(jobs.stream_label_counts(spark, str(tmp_path))) == [("fake", 2), ("reliable", 2)]
    # Each micro-batch adds one offset file: the third call found nothing new.
    assert len(glob.glob(f"{jobs._stream_folder(spark, str(tmp_path), 'label-counts')}/checkpoint/offsets/[0-9]*")) == 2


def test_parameters_from_the_command_line():
    assert [parameter(x) for x in ("term=a = b", "pages=2", "ids=[1, 2]", "term=", "term=null")] == [
        ("term", "a = b"), ("pages", 2), ("ids", [1, 2]), ("term", ""), ("term", None)]
    with pytest.raises(argparse.ArgumentTypeError):
        parameter("term")
