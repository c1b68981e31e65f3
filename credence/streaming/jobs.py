"""Streaming versions of the incremental jobs.

Each function takes the stream of a table, an output folder and a checkpoint folder, processes
what is available and returns. Calling it again with the same folders resumes: nothing is
counted, emitted or appended twice, and nothing is lost.

- ``label_counts``: running rows per collapsed label; the counts are operator state, and each
  micro-batch writes the complete table of counts; the latest committed one is the result.
- ``deduplicate_articles``: each distinct (title, content) emitted once; the seen pairs are
  operator state (NULL equals NULL, exact comparison).
- ``ingest_feed_files``: each micro-batch of delivered files goes through the batch ingestion
  (``credence.plans.feed.ingest_into``) as its own committed batch; repeated deliveries that
  arrive later add nothing.
- ``classify_new_articles``: each distinct ``item_id`` scored once with a saved model; late
  submissions are scored too, since no watermark drops anything.
- ``search_alerts``: each article announced once to each saved search that it newly matches.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence.functions.labels import collapse_label
from credence.functions.text import pair_digest
from credence.plans import explore, feed
from credence.plans import model as M
from credence.sources import batches
from credence.streaming.runner import (batch_name, batch_writer, read_batches, run_available,
                                       use_rocksdb_state)

LABEL_COUNTS_SCHEMA = T.StructType([T.StructField("type", T.StringType()),
                                    T.StructField("n", T.LongType())])
PAIRS_SCHEMA = T.StructType([T.StructField("title", T.StringType()),
                             T.StructField("content", T.StringType())])
CLASSIFIED_SCHEMA = T.StructType([T.StructField("item_id", T.LongType()),
                                  T.StructField("probability", T.DoubleType()),
                                  T.StructField("prediction", T.DoubleType()),
                                  T.StructField("predicted_type", T.StringType())])

ALERTS_SCHEMA = T.StructType([T.StructField("search_id", T.LongType()),
                              T.StructField("article_id", T.StringType())])


def label_counts(articles: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Rows per collapsed label over everything streamed so far."""
    use_rocksdb_state(articles.sparkSession)
    counts = (articles.select(collapse_label(F.col("type")).alias("type"))
              .groupBy("type").agg(F.count(F.lit(1)).alias("n")))

    run_available(counts, batch_writer(output), checkpoint, output_mode="complete")
    return batches.latest_committed(articles.sparkSession, output, LABEL_COUNTS_SCHEMA)


def deduplicate_articles(articles: DataFrame, output: str, checkpoint: str,
                         digest_state: bool = False) -> DataFrame:
    """Each distinct (title, content) pair once, across restarts.

    By default the seen pairs are kept in state as they are, so comparison is exact and the
    state holds every distinct text. With ``digest_state`` the state holds a 32-byte SHA-256
    per pair instead, which bounds state by the number of distinct articles rather than their
    size; two different pairs would be merged only on a SHA-256 collision.
    """
    use_rocksdb_state(articles.sparkSession)
    pairs = articles.select("title", "content")
    if digest_state:
        pairs = (pairs.withColumn("__pair", pair_digest(F.col("title"), F.col("content")))
                 .dropDuplicates(["__pair"]).drop("__pair"))
    else:
        pairs = pairs.dropDuplicates(["title", "content"])
    run_available(pairs, batch_writer(output), checkpoint)
    return read_batches(articles.sparkSession, output, PAIRS_SCHEMA)


def ingest_feed_files(deliveries: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Valid feed rows of every delivered file, each once, across restarts."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        feed.ingest_into(batch, store, batch_name(batch_id))

    run_available(deliveries, ingest, checkpoint)
    return feed.counted_rows(deliveries.sparkSession, store)


def classify_new_articles(submissions: DataFrame, model: PipelineModel, output: str,
                          checkpoint: str) -> DataFrame:
    """Each distinct submission scored once with ``model``, across restarts."""
    use_rocksdb_state(submissions.sparkSession)
    distinct = submissions.dropDuplicates(["item_id"])
    write = batch_writer(output)

    def score(batch: DataFrame, batch_id: int) -> None:
        write(M.classify(model, batch), batch_id)

    run_available(distinct, score, checkpoint)
    return read_batches(submissions.sparkSession, output, CLASSIFIED_SCHEMA)


def search_alerts(predictions: DataFrame, searches: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """search_id and article_id of every article scored after a saved search that it matches, each pair once.

    A micro-batch's matches are compared with the alerts committed before it, so neither repeated rows, later
    runs that score an article again nor restarts announce it twice. Predictions may arrive in any order.
    """
    def announce(batch: DataFrame, batch_id: int) -> None:
        if batches.is_committed(batch.sparkSession, output, batch_name(batch_id)):
            return
        earlier = read_batches(batch.sparkSession, output, ALERTS_SCHEMA)
        alerts = explore.search_alerts(batch, searches).join(earlier, ["search_id", "article_id"], "left_anti")
        batches.write_batch(alerts, output, batch_name(batch_id))

    run_available(predictions, announce, checkpoint)
    return read_batches(predictions.sparkSession, output, ALERTS_SCHEMA)


# --- Final results of the streams stated in SQL for DuckDB, over ``articles``. ---

LABEL_COUNTS_SQL = """
SELECT CASE WHEN type IN ('bias', 'clickbait', 'conspiracy', 'fake', 'hate', 'junksci', 'rumor',
                          'satire') THEN 'fake' ELSE type END AS type,
       count(*) AS n
FROM articles GROUP BY 1"""

DEDUPLICATE_ARTICLES_SQL = "SELECT DISTINCT title, content FROM articles"
