"""Streaming jobs: input arrives in several files with restarts in between; the final result
equals the batch job, with nothing counted or emitted twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from credence import jobs
from credence.plans import model as M, prepare, training
from credence.plans.explore import SEARCH_ALERTS_SQL
from credence.sources.tables import SCHEMAS
from credence.streaming import jobs as streams
from credence.streaming.runner import table_stream
from tests.conftest import assert_same_rows


def _staged_run(spark, tmp_path, folder, name, chunks, run):
    """Deliver a table in ``chunks`` parts, running (and so restarting) the job after each."""
    rows = spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet").collect()
    source = tmp_path / "source"
    size = -(-len(rows) // chunks)
    result = None
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        spark.createDataFrame(part, SCHEMAS[name]).coalesce(1).write.parquet(
            str(source / f"{name}.parquet" / f"part={i}"))
        stream = table_stream(spark, str(source), name, SCHEMAS[name], files_per_batch=1)
        result = run(stream)
    return result


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_label_counts_survive_restarts(spark, tmp_path, request, which):
    folder = request.getfixturevalue(which)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    got = _staged_run(spark, tmp_path, folder, "articles", 3,
                      lambda s: streams.label_counts(s, out, ckpt))
    expected = (prepare.collapse_fake_labels(spark.read.parquet(f"{folder}/articles.parquet"))
                .groupBy("type").agg(F.count(F.lit(1)).alias("n")))
    assert _rows(got) == _rows(expected)


@pytest.mark.parametrize("digest_state", [False, True])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_deduplication_survives_restarts(spark, tmp_path, request, which, digest_state):
    folder = request.getfixturevalue(which)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    got = _staged_run(spark, tmp_path, folder, "articles", 3,
                      lambda s: streams.deduplicate_articles(s, out, ckpt, digest_state))
    expected = spark.read.parquet(f"{folder}/articles.parquet").select("title", "content").distinct()
    assert _rows(got) == _rows(expected)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_search_alerts_survive_restarts(spark, tmp_path, request, which):
    folder = request.getfixturevalue(which)
    searches = spark.read.schema(SCHEMAS["saved_searches"]).parquet(f"{folder}/saved_searches.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    got = _staged_run(spark, tmp_path, folder, "predictions", 3,
                      lambda s: streams.search_alerts(s, searches, out, ckpt))
    assert_same_rows(got, folder, SEARCH_ALERTS_SQL)


def test_classification_stream_equals_batch(spark, tmp_path, sf01):
    prepared = jobs.prepared_articles(spark, sf01)
    fitted = M.fit_pipeline(training.split_rows(prepared, "train"), M.GridPoint(10, 0.1, 0.0))
    path = str(tmp_path / "model")
    M.save_model(fitted, path)
    model = M.load_model(path)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    got = _staged_run(spark, tmp_path, sf01, "new_articles", 3,
                      lambda s: streams.classify_new_articles(s, model, out, ckpt))
    batch = M.classify(model, spark.read.parquet(f"{sf01}/new_articles.parquet")
                       .dropDuplicates(["item_id"]))
    assert _rows(got) == _rows(batch)
    assert got.count() == got.select("item_id").distinct().count()


def test_a_continuous_query_picks_up_new_files(spark, tmp_path, sf01):
    from credence.streaming.runner import batch_writer, read_batches, start
    from credence.streaming.jobs import PAIRS_SCHEMA
    rows = spark.read.parquet(f"{sf01}/articles.parquet").collect()
    source = tmp_path / "source"
    spark.createDataFrame(rows[:300], SCHEMAS["articles"]).write.parquet(
        str(source / "articles.parquet" / "part=0"))
    stream = table_stream(spark, str(source), "articles", SCHEMAS["articles"])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    query = start(stream.select("title", "content").dropDuplicates(["title", "content"]),
                  batch_writer(out), ckpt, every="1 second")
    try:
        query.processAllAvailable()
        spark.createDataFrame(rows[300:], SCHEMAS["articles"]).write.parquet(
            str(source / "articles.parquet" / "part=1"))
        query.processAllAvailable()
    finally:
        query.stop()
    got = read_batches(spark, out, PAIRS_SCHEMA)
    expected = spark.read.parquet(f"{sf01}/articles.parquet").select("title", "content").distinct()
    assert _rows(got) == _rows(expected)
