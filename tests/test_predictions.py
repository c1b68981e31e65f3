"""Metrics and explorer jobs over stored predictions, compared with their SQL restatements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from credence import jobs
from credence.plans import explore, metrics
from tests.conftest import assert_same_rows

CASES = [
    (jobs.roc_auc_by_run, metrics.ROC_AUC_BY_RUN_SQL),
    (jobs.accuracy_by_run, metrics.ACCURACY_BY_RUN_SQL),
    (jobs.confusion_by_run, metrics.CONFUSION_BY_RUN_SQL),
    (jobs.repeated_prediction_rows, metrics.REPEATED_PREDICTION_ROWS_SQL),
    (jobs.calibration_by_run, metrics.CALIBRATION_BY_RUN_SQL),
    (jobs.domain_error_rates, metrics.DOMAIN_ERROR_RATES_SQL),
    (jobs.search_all, explore.SEARCH_ALL_SQL),
    (jobs.search_title, explore.SEARCH_TITLE_SQL),
    (jobs.filter_outcome, explore.FILTER_OUTCOME_SQL),
    (jobs.decode_prediction, explore.DECODE_PREDICTION_SQL),
    (jobs.add_snippet, explore.ADD_SNIPPET_SQL),
    (jobs.sort_results, explore.SORT_RESULTS_SQL),
    (jobs.first_pages, explore.FIRST_PAGES_SQL),
    (jobs.count_matches, explore.COUNT_MATCHES_SQL),
    (jobs.explore_predictions, explore.EXPLORE_PREDICTIONS_SQL),
    (jobs.article_detail, explore.ARTICLE_DETAIL_SQL),
    (jobs.saved_search_counts, explore.SAVED_SEARCH_COUNTS_SQL),
    (jobs.saved_search_listings, explore.SAVED_SEARCH_LISTINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_binned_auc_close_to_exact(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {r.run_id: r for r in jobs.roc_auc_by_run(spark, folder).collect()}
    binned = {r.run_id: r for r in jobs.roc_auc_binned(spark, folder).collect()}
    assert exact.keys() == binned.keys()
    for run, e in exact.items():
        b = binned[run]
        assert (b.n_pos, b.n_neg) == (e.n_pos, e.n_neg)
        assert (b.auc is None) == (e.auc is None)
        if e.auc is not None:
            assert abs(b.auc - e.auc) <= 0.01


def _explorer_rows(spark):
    return spark.createDataFrame(
        [(1, 101, "a1", "Zebra vote", "reliable", "Council meets", 0.0, 0.0, 0.1),
         (2, 101, "a2", "apple cure", "fake", "Miracle café", 1.0, 1.0, 0.4),
         (3, 101, "a3", "Moon base", "fake", "secret ZEBRA", 1.0, 0.0, 0.4),
         (4, 101, "a4", "Rates", "reliable", "up 5%", 0.0, 1.0, 0.8)],
        "pred_id bigint, run_id bigint, article_id string, title string, type string, "
        "content string, label double, prediction double, probability double")


@pytest.mark.parametrize("term,scope,expected", [
    ("zebra", "all", [1, 3]), ("zebra", "title", [1]), ("fake", "all", [2, 3]),
    ("1", "all", [2, 4]), (".0", "all", []), ("vote reliable", "all", [1]), ("%", "all", [4]),
    ("", "all", [1, 2, 3, 4]), (None, "title", [1, 2, 3, 4])])
def test_search_cases(spark, term, scope, expected):
    df = _explorer_rows(spark)
    got = explore.search_all(df, term) if scope == "all" else explore.search_title(df, term)
    assert sorted(r.pred_id for r in got.collect()) == expected


def test_outcomes_partition_and_sorting(spark):
    df = _explorer_rows(spark)
    incorrect = sorted(r.pred_id for r in explore.filter_outcome(df, "incorrect").collect())
    correct = sorted(r.pred_id for r in explore.filter_outcome(df, "correct").collect())
    assert incorrect == [3, 4] and correct == [1, 2]
    ordered = explore.sort_results(df, "title").orderBy("position").collect()
    assert [r.pred_id for r in ordered] == [3, 4, 1, 2]
    listing = explore.explore_predictions(df, term="", sort_key="title",
                                          direction="descending").orderBy("position").collect()
    assert [r.pred_id for r in listing] == [2, 1, 4, 3]


def test_small_auc_example(spark):
    df = spark.createDataFrame(
        [(i, 7, 0.0 if i < 2 else 1.0, p) for i, p in enumerate([0.1, 0.4, 0.4, 0.8])],
        "pred_id bigint, run_id bigint, label double, probability double")
    row = metrics.roc_auc_by_run(df).first()
    assert (row.n_pos, row.n_neg, row.auc) == (2, 2, 0.875)


def test_pages_are_prefixes(spark, sf01):
    one = jobs.first_pages(spark, sf01, pages=1).orderBy("position").collect()
    two = jobs.first_pages(spark, sf01, pages=2).orderBy("position").collect()
    assert [tuple(r) for r in two[:len(one)]] == [tuple(r) for r in one]


def test_snippet_counts_code_points(spark):
    from credence.functions.text import snippet
    df = spark.createDataFrame([("x" * 200,), ("x" * 201,), ("\U0001F600" * 200,), (None,)],
                               "t string")
    got = [r.s for r in df.select(snippet(F.col("t")).alias("s")).collect()]
    assert got == ["x" * 200, "x" * 200 + "...", "\U0001F600" * 200, None]


def test_article_detail_of_chosen_ids(spark, sf01):
    predictions = spark.read.parquet(f"{sf01}/predictions.parquet")
    repeated = [r.pred_id for r in predictions.groupBy("pred_id").count()
                .filter("count > 1").limit(2).collect()]
    single = [r.pred_id for r in predictions.groupBy("pred_id").count()
              .filter("count = 1").limit(2).collect()]
    absent = [-1]
    rows = explore.article_detail_for_ids(predictions, repeated + single + absent).collect()
    assert sorted(r.pred_id for r in rows) == sorted(repeated + single)
    assert all(r.predicted_type in ("fake", "reliable") for r in rows)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_correct_and_incorrect_partition_the_table(spark, request, which):
    folder = request.getfixturevalue(which)
    everything = jobs.filter_outcome(spark, folder, "all")
    correct = jobs.filter_outcome(spark, folder, "correct")
    incorrect = jobs.filter_outcome(spark, folder, "incorrect")
    assert correct.count() + incorrect.count() == everything.count()
    assert correct.unionAll(incorrect).exceptAll(everything).count() == 0
    assert correct.select("pred_id").intersect(incorrect.select("pred_id")).count() == 0


def test_binned_auc_stays_close_for_clustered_tied_and_rare_scores(spark):
    from credence.plans.metrics import roc_auc_binned, roc_auc_by_run
    rows = [(1, 0.5001, 0.0)] * 50 + [(1, 0.5008, 1.0)] * 50
    rows += [(2, 0.1 + i / 1e7, 0.0) for i in range(3000)] + [(2, 0.1 + 1234.5 / 1e7, 1.0), (2, 0.9, 1.0)]
    rows += [(3, (i % 3) / 4, float(i % 5 == 0)) for i in range(600)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "pred_id long, run_id long, probability double, label double")
    exact = {r.run_id: r.auc for r in roc_auc_by_run(df).collect()}
    binned = {r.run_id: r.auc for r in roc_auc_binned(df).collect()}
    assert exact[1] == 1.0
    assert all(abs(exact[run] - binned[run]) <= 0.01 for run in exact)
