"""Tuning: what it records, and folds that cannot be scored. Labels are made up where a test says so."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from credence import jobs
from credence.plans import model as M
from credence.plans import training
from credence.sources import versioned


@pytest.fixture(scope="module")
def prepared(spark, sf01):
    rows = jobs.prepared_articles(spark, sf01).persist()
    yield rows
    rows.unpersist()


def test_reports_hold_every_grid_point_and_both_figures(spark, prepared, tmp_path):
    grid = [M.GridPoint(10, 0.1, 0.0), M.GridPoint(10, 0.3, 0.0)]
    rows = training.train_and_evaluate(prepared, str(tmp_path / "model"), str(tmp_path / "report"), fraction=1.0, grid=grid)
    summary = versioned.read_current(spark, str(tmp_path / "report" / "summary")).collect()
    points = versioned.read_current(spark, str(tmp_path / "report" / "grid")).collect()
    assert [(p.max_iter, p.reg_param, p.elastic_net_param) for p in points] == [(10, 0.1, 0.0), (10, 0.3, 0.0)]
    assert len(summary) == 1 and summary[0].mean_auc == max(p.mean_auc for p in points)
    assert summary[0].test_roc_auc == pytest.approx(M.roc_auc(rows))
    assert summary[0].test_accuracy == pytest.approx(M.accuracy(rows))
    assert not rows.is_cached


def test_the_default_grid_has_all_27_points(spark):
    grid = M.full_grid()
    assert len({(p.max_iter, p.reg_param, p.elastic_net_param) for p in grid}) == 27
    result = M.TuningResult([(p, 0.5) for p in grid], grid[0], 0.5, None)
    assert M.grid_table(spark, result).count() == 27


def test_mean_auc_leaves_out_folds_that_lack_a_class(prepared):
    train = training.split_rows(prepared, "train")
    one_class = M.with_folds(train).withColumn("label", F.when(F.col("fold") == 0, 0.0).otherwise(F.col("label"))).drop("fold")
    point = M.GridPoint(10, 0.1, 0.0)
    expected = []
    for fold in (1, 2):
        rows = M.with_folds(one_class)
        fitted = M.fit_pipeline(rows.where(F.col("fold") != fold).drop("fold"), point)
        expected.append(M.roc_auc(M.scored(fitted, rows.where(F.col("fold") == fold))))
    assert M.cross_validate(one_class, [point]).best_mean_auc == pytest.approx(sum(expected) / 2, abs=0.02)
