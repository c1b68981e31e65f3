"""Preparation jobs: each compared with its SQL restatement, plus hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from credence import jobs
from credence.plans import prepare
from tests.conftest import assert_same_rows

CASES = [
    (jobs.exclude_uncertain_labels, prepare.EXCLUDE_UNCERTAIN_LABELS_SQL),
    (jobs.collapse_fake_labels, prepare.COLLAPSE_FAKE_LABELS_SQL),
    (jobs.split_by_fake_label, prepare.SPLIT_BY_FAKE_LABEL_SQL),
    (jobs.balance_classes, prepare.BALANCE_CLASSES_SQL),
    (jobs.deduplicate_articles, prepare.DEDUPLICATE_ARTICLES_SQL),
    (jobs.drop_incomplete_articles, prepare.DROP_INCOMPLETE_ARTICLES_SQL),
    (jobs.keep_binary_labels, prepare.KEEP_BINARY_LABELS_SQL),
    (jobs.assign_splits, prepare.ASSIGN_SPLITS_SQL),
    (jobs.sample_rows, prepare.SAMPLE_ROWS_SQL),
    (jobs.shuffle_rows, prepare.SHUFFLE_ROWS_SQL),
    (jobs.preview_rows, prepare.PREVIEW_ROWS_SQL),
    (jobs.prepare_splits, prepare.PREPARE_SPLITS_SQL),
    (jobs.split_class_counts, prepare.SPLIT_CLASS_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id string, title string, type string, content string")


def test_hand_made_preparation_cases(spark):
    rows = [
        ("1", "A", "reliable", "alpha"), ("2", "B", "satire", "beta"),
        ("3", "C", "political", "c"), ("4", "D", "unreliable", "d"), ("5", "E", None, "e"),
        ("6", "F", "unknown", "f"), ("7", None, "reliable", "g"), ("8", "H", "reliable", None),
        ("9", "A", "rumor", "alpha"), ("10", "A", "reliable", "gamma"), ("11", "K", "other", "k"),
        ("12", "L", "unknown", "l"), ("13", "L", "reliable", "l"), ("14", "M", "Satire", "m"),
    ]
    df = _rows(spark, rows)
    staged = prepare.collapse_fake_labels(prepare.exclude_uncertain_labels(df))
    staged = prepare.balance_classes(staged, fraction=1.0)
    deduplicated = prepare.deduplicate_articles(staged)
    complete = prepare.drop_incomplete_articles(deduplicated)
    assert sorted(r.id for r in complete.collect()) == ["1", "10", "11", "14", "2"]
    binary = prepare.keep_binary_labels(complete)
    assert sorted((r.id, r.type) for r in binary.collect()) == [
        ("1", "reliable"), ("10", "reliable"), ("2", "fake")]


def test_numeric_id_order_beats_text_order(spark):
    df = _rows(spark, [("10", "t", "fake", "c"), ("9", "t", "reliable", "c")])
    kept = prepare.deduplicate_articles(df).collect()
    assert [(r.id, r.type) for r in kept] == [("9", "reliable")]


def test_null_keys_group_together_and_dedup_is_idempotent(spark):
    df = _rows(spark, [("1", None, "fake", None), ("2", None, "reliable", None),
                       ("3", None, "fake", "x")])
    once = prepare.deduplicate_articles(df)
    assert sorted(r.id for r in once.collect()) == ["1", "3"]
    twice = prepare.deduplicate_articles(once)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_splits_are_disjoint_complete_and_stable_under_repartitioning(spark, sf01):
    prepared = jobs.prepare_splits(spark, sf01)
    again = prepare.prepare_splits(
        spark.read.parquet(f"{sf01}/articles.parquet").repartition(7, "domain"))
    a = sorted(tuple(r) for r in prepared.collect())
    b = sorted(tuple(r) for r in again.select(*prepared.columns).collect())
    assert a == b
    assert prepared.groupBy("title", "content").count().filter("count > 1").count() == 0
    assert {r.split for r in prepared.select("split").distinct().collect()} <= {"train", "val", "test"}


def test_shuffle_positions_are_a_permutation(spark, odd):
    shuffled = jobs.shuffle_rows(spark, odd)
    n = shuffled.count()
    positions = shuffled.agg(F.min("position"), F.max("position"),
                             F.countDistinct("position")).first()
    assert tuple(positions) == (1, n, n)


def test_sample_fractions_nest(spark, sf01):
    small = {r.id for r in jobs.sample_rows(spark, sf01, 0.05).collect()}
    large = {r.id for r in jobs.sample_rows(spark, sf01, 0.2).collect()}
    assert small <= large


def test_single_filter_balance_equals_sample_and_union(spark, sf01):
    from credence.functions.random import BALANCE, uniform
    articles = prepare.collapse_fake_labels(prepare.exclude_uncertain_labels(
        prepare.select_articles(spark.read.parquet(f"{sf01}/articles.parquet"))))
    sides = prepare.split_by_fake_label(articles)
    fake = sides.filter("side = 'fake'").filter(uniform(BALANCE) < 0.5).drop("side")
    other = sides.filter("side = 'other'").drop("side")
    unioned = prepare.union_articles(fake, other)
    single = prepare.balance_classes(articles)
    assert sorted(tuple(r) for r in unioned.collect()) == sorted(tuple(r) for r in single.collect())
