"""Corpus CSV round trip, prediction appends and keyed upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from credence import jobs
from credence.sources import prediction_store
from credence.sources.tables import read_table
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_publish_appends_twice(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.publish_predictions(spark, folder), folder,
                     prediction_store.PUBLISH_PREDICTIONS_SQL)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_upsert_keeps_one_row_per_key(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.upsert_predictions(spark, folder), folder,
                     prediction_store.UPSERT_PREDICTIONS_SQL)


def test_upsert_replaces_by_key(spark, tmp_path):
    schema = prediction_store.PREDICTIONS_SCHEMA
    import datetime as dt
    t0, t1 = dt.datetime(2017, 1, 1), dt.datetime(2017, 2, 1)
    old = spark.createDataFrame([(1, 101, "a", "t", "fake", "c", 1.0, 1.0, 0.9, t0),
                                 (2, 101, "b", "t", "fake", "c", 1.0, 0.0, 0.2, t0)], schema)
    new = spark.createDataFrame([(1, 102, "a", "t", "fake", "c", 1.0, 0.0, 0.4, t1)], schema)
    root = str(tmp_path / "store")
    prediction_store.upsert_predictions(spark, old, root)
    out = {r.pred_id: r.run_id for r in prediction_store.upsert_predictions(spark, new, root).collect()}
    assert out == {1: 102, 2: 101}


def test_uncommitted_attempts_are_ignored_and_batches_written_once(spark, tmp_path):
    from credence.sources import batches
    root = str(tmp_path / "out")
    df = spark.range(3).toDF("x")
    batches.write_attempt(df, root, "000000000001", "failed")
    assert batches.read_committed(spark, root, df.schema).count() == 0
    assert batches.write_batch(df, root, "000000000001")
    assert not batches.write_batch(df, root, "000000000001")
    assert batches.write_batch(df.limit(1), root, "000000000002")
    assert batches.read_committed(spark, root, df.schema).count() == 4
    assert batches.latest_committed(spark, root, df.schema).count() == 1


def test_new_versions_replace_old_ones_for_readers(spark, tmp_path):
    from credence.sources import versioned
    root = str(tmp_path / "table")
    versioned.write_version(spark.range(2).toDF("x"), root)
    versioned.write_version(spark.range(5).toDF("x"), root)
    assert versioned.read_current(spark, root).count() == 5
    assert sorted(p.name for p in (tmp_path / "table").iterdir()) == ["v=1", "v=2"]


def test_command_line_writes_a_job_result(spark, sf01, tmp_path):
    from credence.__main__ import available_jobs, main
    assert "split_class_counts" in available_jobs() and "prepared_articles" in available_jobs()
    out = str(tmp_path / "counts")
    main(["raw_label_profile", sf01, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["type", "n", "outcome"]
    assert written.agg({"n": "sum"}).first()[0] == spark.read.parquet(
        f"{sf01}/articles.parquet").count()


def test_upsert_of_few_rows_leaves_most_files_alone(spark, sf01, tmp_path):
    predictions, root = read_table(spark, sf01, "predictions"), str(tmp_path / "store")
    before = prediction_store.upsert_predictions(spark, predictions, root, n_buckets=16)
    files = set(before.inputFiles())
    ids = [row.pred_id for row in before.orderBy("pred_id").limit(2).collect()]
    edited = before.where(F.col("pred_id").isin(ids)).withColumn("title", F.lit("An edited title"))
    after = prediction_store.upsert_predictions(spark, edited, root)
    assert len(files) >= 16 and len(files - set(after.inputFiles())) <= 2
    assert after.count() == before.count() == predictions.select("pred_id").distinct().count()
    found = prediction_store.read_keyed_predictions(spark, root, ids)
    assert {(r.pred_id, r.title) for r in found.collect()} == {(i, "An edited title") for i in ids}
    assert len(found.inputFiles()) <= 2
    assert prediction_store.upsert_predictions(spark, edited.limit(0), root).count() == after.count()
