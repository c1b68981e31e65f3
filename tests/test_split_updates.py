"""Split updates: only what a feed changes, equal to preparing everything again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from credence.plans import split_updates
from credence.plans.prepare import prepare_splits
from credence.sources.tables import CORPUS_COLUMNS, CORPUS_SCHEMA, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _differences(before, after):
    """The changes between two prepared tables, by plain Python."""
    was, now = ({(r.title, r.content): (r.id, r.type, r.split) for r in df.collect()} for df in (before, after))
    changes = []
    for pair in was.keys() | now.keys():
        if was.get(pair) != now.get(pair):
            id_, type_, split = now.get(pair) or was[pair]
            change = "added" if pair not in was else "removed" if pair not in now else "replaced"
            changes.append((change, id_, pair[0], type_, pair[1], split))
    return sorted(changes)


def _articles(spark, *rows):
    """Made-up articles from (id, type, title, content, updated_at)."""
    short = spark.createDataFrame(rows, "id string, type string, title string, content string, updated_at string")
    return short.select(*(F.col(c) if c in short.columns else F.lit(None).cast("string").alias(c) for c in CORPUS_COLUMNS))


def test_empty_tables_change_nothing(spark, tmp_path):
    corpus = spark.createDataFrame([], CORPUS_SCHEMA)
    delivered = corpus.select(F.lit(1).cast("long").alias("file_id"), F.lit(1).alias("row_no"), "*")
    assert split_updates.split_changes(corpus, delivered, str(tmp_path)).collect() == []


def _made_up_delivery(spark):
    """A made-up corpus and delivery with missing texts, repeated rows, odd times and a text that many share."""
    old, new = "2017-01-01 00:00:00", "2018-01-01 00:00:00"
    corpus = _articles(spark, *((str(i), "reliable", "Page", "not found", old) for i in range(20, 60)),
                       ("1", "reliable", "A", "text", old), ("1", "reliable", "B", "text", new), ("1", "reliable", "B", "text", new),
                       ("2", "reliable", "A", "text", "yesterday"), ("3", "reliable", "B", "text", None), ("3", "reliable", "B", "text", None),
                       ("4", "reliable", None, "text", old), ("5", "reliable", "", "", old), ("6", "reliable", "", "", old),
                       ("7", None, "C", "text", old), ("8", "reliable", "C", "text", old), ("9", "reliable", "D", None, old),
                       (None, "reliable", "E", "text", old))
    delivered = _articles(spark, ("1", "reliable", "A", "text", new), ("1", "reliable", "A", "text", new), ("4", "reliable", "F", "text", "2018/01/01 00:00"),
                          ("5", "reliable", None, "", new), ("7", "reliable", "C", "text", new), ("9", "reliable", "D", None, "tomorrow"),
                          ("20", "reliable", "Page", "found", new), ("21", "reliable", "Page", "older", "2016-01-01 00:00:00"),
                          ("70", "reliable", "Page", "not found", None)).select(
        F.monotonically_increasing_id().alias("file_id"), F.lit(1).alias("row_no"), "*")
    return corpus, delivered


def test_the_corpus_is_read_twice(spark, tmp_path):
    """Once to find the articles that a delivery can affect, once for their text."""
    corpus, delivered = _made_up_delivery(spark)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    split_updates.split_changes(corpus.mapInPandas(counted, corpus.schema), delivered, str(tmp_path))
    assert read.value == 2 * corpus.count()
