"""Model jobs: scores follow the fitted weights, reload exactly, and fit to the optimum."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from credence import jobs
from credence.plans import model as M
from credence.plans import training


@pytest.fixture(scope="module")
def prepared(spark, sf01):
    rows = jobs.prepared_articles(spark, sf01).persist()
    yield rows
    rows.unpersist()


@pytest.fixture(scope="module")
def fitted(prepared):
    return M.fit_pipeline(training.split_rows(prepared, "train"), M.GridPoint(10, 0.1, 0.0))


def test_probability_is_the_sigmoid_of_the_margin(spark, prepared, fitted):
    rows = training.split_rows(prepared, "val")
    out = fitted.transform(rows).select("features", "probability").collect()
    lr = fitted.stages[-1]
    w, b = lr.coefficients.toArray(), lr.intercept
    for r in out:
        margin = float(r.features.toArray() @ w + b)
        assert abs(r.probability[1] - 1.0 / (1.0 + math.exp(-margin))) < 1e-9


def test_saved_model_scores_the_same_after_reload(spark, prepared, fitted, tmp_path):
    path = str(tmp_path / "model")
    M.save_model(fitted, path)
    rows = training.split_rows(prepared, "val")
    before = {r.id: r.probability for r in M.scored(fitted, rows).collect()}
    after = {r.id: r.probability for r in M.scored(M.load_model(path), rows).collect()}
    assert before == after


def test_classification_is_stable_and_handles_missing_text(spark, fitted):
    # Made-up submissions for the test, including NULL, empty and repeated content.
    subs = spark.createDataFrame(
        [(1, "Council meets today"), (2, None), (3, ""), (4, "Council meets today")],
        "item_id bigint, content string")
    a = {r.item_id: r for r in M.classify(fitted, subs).collect()}
    b = {r.item_id: r for r in M.classify(fitted, subs.repartition(3)).collect()}
    assert a == b
    assert a[1].probability == a[4].probability and a[2].probability == a[3].probability
    for r in a.values():
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
        assert r.predicted_type == ("fake" if r.prediction == 1.0 else "reliable")


def _objective(x, y, w, b, reg, alpha):
    std = x.std(axis=0, ddof=1)
    margin = x @ w + b
    loss = np.mean(np.logaddexp(0.0, margin) - y * margin)
    scaled = w * std
    return loss + reg * (alpha * np.abs(scaled).sum() + (1 - alpha) / 2 * (scaled ** 2).sum())


def test_fitted_weights_reach_the_minimum(spark, prepared, sf01):
    point = M.GridPoint(100, 0.1, 0.0)
    train = training.split_rows(prepared, "train")
    model = M.fit_pipeline(train, point)
    tight = M.fit_pipeline(train, M.GridPoint(1000, 0.1, 0.0))
    data = model.transform(train).select("features", "label").collect()
    x = np.array([r.features.toArray() for r in data])
    y = np.array([r.label for r in data])
    found = _objective(x, y, model.stages[-1].coefficients.toArray(), model.stages[-1].intercept,
                       0.1, 0.0)
    best = _objective(x, y, tight.stages[-1].coefficients.toArray(), tight.stages[-1].intercept,
                      0.1, 0.0)
    assert found <= best * (1 + 1e-4)
    table = jobs.fit_classifier(spark, sf01)
    assert table.count() == 10001


def test_grid_scores_cover_every_point_and_pick_the_best(spark, prepared):
    grid = [M.GridPoint(10, 0.0, 0.0), M.GridPoint(10, 0.0, 0.5), M.GridPoint(10, 0.1, 0.0)]
    result = training.tune(prepared, fraction=1.0, grid=grid)
    scores = dict(result.grid)
    assert len(scores) == 3
    assert scores[grid[0]] == scores[grid[1]]
    assert result.best_mean_auc == max(scores.values())
    assert all(0.0 <= v <= 1.0 for v in scores.values())


def test_folds_are_fixed_by_id(spark, prepared):
    folds = training.assign_folds(prepared)
    again = training.assign_folds(prepared.repartition(5))
    assert sorted(tuple(r) for r in folds.collect()) == sorted(tuple(r) for r in again.collect())
    assert {r.fold for r in folds.select("fold").distinct().collect()} == {0, 1, 2}
    assert folds.filter(F.col("fold").isNull()).count() == 0


def test_reusing_a_converged_run_equals_fitting_each_budget(spark, prepared):
    rows = training.split_rows(prepared, "train")
    counts = M.featurise(M.with_folds(rows)).select("tf", "label", "fold")
    weights = M.features.idf().fit(counts.filter("fold != 0"))
    train = weights.transform(counts.filter("fold != 0")).cache()
    test = weights.transform(counts.filter("fold = 0")).cache()
    budgets = [10, 50, 100]
    shared = M._fit_runs(train, test, 0.3, 0.0, budgets)
    separate = {b: M._fit_runs(train, test, 0.3, 0.0, [b])[b] for b in budgets}
    assert shared == separate


def test_roc_auc_of_scored_rows(spark, prepared, fitted):
    out = M.scored(fitted, training.split_rows(prepared, "val"))
    auc = M.roc_auc(out)
    assert auc is not None and 0.0 <= auc <= 1.0
    fixed = spark.createDataFrame([(0.0, 0.1), (0.0, 0.4), (1.0, 0.4), (1.0, 0.8)],
                                  "label double, probability double")
    assert M.roc_auc(fixed) == 0.875
    assert M.roc_auc(fixed.filter("label = 1.0")) is None


def test_full_grid_on_all_training_rows_beats_the_quality_floor(spark, data_root):
    import os
    prepared = jobs.prepared_articles(spark, os.path.join(data_root, "sf0.1")).persist()
    assert training.split_rows(prepared, "train").count() >= 2000
    result = training.tune(prepared, fraction=1.0)
    assert len(result.grid) == 27
    test = training.score_rows(result.model, training.split_rows(prepared, "test"))
    assert M.roc_auc(test) >= 0.78
    val = training.fit_text_model(prepared, os.path.join(spark.conf.get("credence.workspace"),
                                                         "fixed-model"))
    assert M.roc_auc(val) >= 0.78
    prepared.unpersist()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_repeated_submissions_match_sql(spark, request, which):
    from tests.conftest import assert_same_rows
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.repeated_submissions(spark, folder), folder, M.REPEATED_SUBMISSIONS_SQL)


def test_tuning_a_tiny_sample_scores_only_usable_folds(spark):
    # Made-up articles for the test: three rows, so some folds cannot be scored.
    rows = spark.createDataFrame(
        [("1", "a", "fake", "moon base secret", 1.0), ("2", "b", "reliable", "council meets", 0.0),
         ("3", "c", "fake", "miracle cure", 1.0)],
        "id string, title string, type string, content string, label double")
    result = M.cross_validate(rows, [M.GridPoint(10, 0.1, 0.0), M.GridPoint(50, 0.1, 0.0)])
    assert len(result.grid) == 2
    assert all(auc is None or 0.0 <= auc <= 1.0 for _, auc in result.grid)
    assert result.model is not None
    with pytest.raises(ValueError):
        M.cross_validate(rows.limit(0), [M.GridPoint(10, 0.1, 0.0)])


def test_idf_is_fitted_on_exactly_the_training_rows(spark, prepared, fitted):
    idf_model = fitted.stages[-2]
    assert idf_model.numDocs == training.split_rows(prepared, "train").count()


def test_a_second_save_becomes_the_current_model(spark, prepared, fitted, tmp_path):
    root = str(tmp_path / "models")
    other = M.fit_pipeline(training.split_rows(prepared, "train"), M.GridPoint(10, 0.3, 0.0))
    M.save_model(fitted, root)
    M.save_model(other, root)
    loaded = M.load_model(root)
    assert loaded.stages[-1].getRegParam() == 0.3
