"""The search index: equal results from fewer files."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from credence.functions.trigrams import text_slices, trigrams_by_row
from credence.plans import explore, search_index
from credence.sources.tables import PREDICTIONS_SCHEMA, read_table
from tests.conftest import normalise


@pytest.fixture(scope="module")
def indexed(spark, odd, tmp_path_factory):
    """Two batches of predictions in small files, and all of them as one table."""
    root, rows = str(tmp_path_factory.mktemp("search") / "index"), read_table(spark, odd, "predictions")
    search_index.add_to_index(rows.where("run_id < 103"), root, rows_per_file=10)
    search_index.add_to_index(rows.where("run_id >= 103"), root, rows_per_file=10)
    return root, rows


def test_saved_terms_find_the_same_rows(spark, indexed, odd):
    root, rows = indexed
    searches = read_table(spark, odd, "saved_searches").select(F.lower("term"), "scope").distinct().collect()
    searches = sorted(searches, key=lambda search: (len((search[0] or "").encode()), str(search)))
    searches = searches[:8] + searches[8::6]
    rows = rows.cache()
    assert any(len((term or "").encode()) < 3 for term, _ in searches)
    for term, scope in searches:
        found = search_index.search(spark, root, term, scope).collect()
        assert normalise(found) == normalise(rows.where(explore.matches(term, scope)).collect()), term
    rows.unpersist()


def test_rare_terms_read_few_files(spark, indexed):
    root, rows = indexed
    everything = len(search_index.search(spark, root, "").inputFiles())
    phrase = rows.where("length(content) > 900").agg(F.max(F.substring("content", 300, 500))).first()[0]
    names = search_index.files_with(spark, root, phrase)
    assert 1 <= len(names) < everything / 4
    scan = search_index.search(spark, root, phrase)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in scan and names[0] in scan
    assert search_index.files_with(spark, root, "\x01\x02\x03") == []
    assert search_index.search(spark, root, "\x01\x02\x03").collect() == []


def test_frequent_terms_and_empty_batches(spark, indexed, tmp_path, monkeypatch):
    root, rows = indexed
    monkeypatch.setattr(search_index, "MAX_NAMED_FILES", 2)
    assert search_index.files_with(spark, root, "reliable") is None
    assert search_index.search(spark, root, "reliable").count() == rows.where(explore.matches("reliable")).count()
    search_index.add_to_index(spark.createDataFrame([], PREDICTIONS_SCHEMA), str(tmp_path / "empty"))
    assert search_index.search(spark, str(tmp_path / "empty"), "any").collect() == []
    assert search_index.search(spark, str(tmp_path / "none"), "any").collect() == []


def test_trigrams_of_long_columns_take_bounded_memory():
    texts = pa.array([None, "", *(f"{i} né " * 3000 for i in range(1000)), None])
    rows, codes = [], []
    tracemalloc.start()
    for first, part in text_slices(texts[1:]):
        found = trigrams_by_row(part)
        rows.append(np.unique(found[0]) + first)
        codes.append(np.unique(found[1]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * texts.nbytes
    assert np.concatenate(rows).tolist() == list(range(1, 1001))
    assert np.array_equal(np.unique(np.concatenate(codes)), np.unique(trigrams_by_row(texts)[1]))
