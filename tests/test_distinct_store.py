"""The growing store of distinct articles: equal to a full run, and only new or replacing rows are added."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from credence import jobs
from credence.plans import distinct_store, prepare
from credence.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_several_feeds_equal_a_full_run(spark, request, which, tmp_path):
    articles = prepare.select_articles(read_table(spark, request.getfixturevalue(which), "articles"))
    root = str(tmp_path / "store")
    for part in (2, 0, 1, 0):  # the last one repeats a feed
        distinct_store.add_articles(articles.where(F.crc32("id") % 3 == part), root)
    assert _rows(distinct_store.distinct_articles(spark, root)) == _rows(prepare.deduplicate_articles(articles))


def test_feeds_add_only_new_and_replacing_rows(spark, tmp_path):
    # Made-up articles: id, title, type, content.
    feeds = [[("10", "A", "fake", "x"), ("11", None, "fake", None), ("12", "", None, "")],
             [("9", "A", "fake", "x"), ("13", None, "fake", None), ("12", "", "fake", ""), ("14", "A", "fake", None)],
             [("009", "A", "fake", "x"), ("9", "A", "bias", "x")], []]
    root, sizes, everything = str(tmp_path / "store"), [], []
    for feed in feeds:
        distinct_store.add_articles(spark.createDataFrame(feed, "id string, title string, type string, content string"), root)
        sizes.append(spark.read.parquet(f"{root}/data").count())
        everything += feed
    assert sizes == [3, 5, 6, 6]
    full = prepare.deduplicate_articles(spark.createDataFrame(everything, "id string, title string, type string, content string"))
    assert _rows(distinct_store.distinct_articles(spark, root)) == _rows(full.select(*prepare.ARTICLE_COLUMNS))


def test_job_adds_deliveries_to_the_corpus(spark, sf01):
    both = prepare.select_articles(read_table(spark, sf01, "articles")).union(
        prepare.select_articles(jobs.feed.ingest_feed_files(read_table(spark, sf01, "feed_files"))))
    assert _rows(jobs.deduplicate_with_feed(spark, sf01)) == _rows(prepare.deduplicate_articles(both))
