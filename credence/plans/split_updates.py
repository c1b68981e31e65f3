"""Keeping written splits up to date with newly delivered and revised articles.

Preparing the whole corpus again for every delivery would shuffle all of its text. Only articles that
share a title and content with a revised one, before or after its revision, can change their place in the
splits. ``split_changes`` finds those by hashes, prepares just them with and without the delivery, and
compares. ``apply_changes`` then brings the written splits from the one state to the other.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.functions.text import pair_digest
from credence.plans.feed import merge_feed_into_corpus
from credence.plans.prepare import ARTICLE_COLUMNS, DEDUP_KEYS, prepare_splits
from credence.plans.profile import latest_article_versions
from credence.sources import versioned
from credence.sources.splits import read_splits, write_splits

ADDED, REMOVED, REPLACED = "added", "removed", "replaced"
_VERSION_COLUMNS = (*ARTICLE_COLUMNS, "updated_at")


def resolved_splits(corpus: DataFrame) -> DataFrame:
    """``prepare_splits`` of the newest version of each article."""
    return prepare_splits(latest_article_versions(corpus))


def _pairs(versions: DataFrame) -> DataFrame:
    """The id and a hash of the title and content of each row that has both; others never reach a split."""
    complete = F.col("title").isNotNull() & F.col("content").isNotNull()
    return versions.where(complete).select("id", F.xxhash64(*DEDUP_KEYS).alias("pair"))


def _affected_ids(corpus: DataFrame, feed_rows: DataFrame, work: str) -> DataFrame:
    """Ids of the articles that the feed carries (``delivered`` is true) and of their rivals: all others that
    may share their title and content with one of them, before or after its revision.

    Some rivals may share nothing, where only an older version does or hashes collide. They are the same before
    and after, so they make no difference.
    """
    delivered = feed_rows.select("id", F.lit(True).alias("delivered")).distinct()
    pairs = _pairs(corpus).persist(StorageLevel.DISK_ONLY)
    try:
        revised = pairs.join(delivered, "id", "left_semi").union(_pairs(feed_rows)).select("pair").distinct()
        revised = versioned.write_version(revised, f"{work}/pairs")
        rivals = pairs.join(revised, "pair", "left_semi").select("id", F.lit(False).alias("delivered"))
        ids = delivered.union(rivals).groupBy("id").agg(F.max("delivered").alias("delivered"))
        return versioned.write_version(ids, f"{work}/ids")
    finally:
        pairs.unpersist()


def _affected_articles(corpus: DataFrame, feed_rows: DataFrame, work: str) -> DataFrame:
    """Newest corpus version of each article that the feed can affect, with ``delivered`` and its time as text.

    The corpus is read twice: for the hashes that tell the ids, and for the text of those ids alone. Hashes and
    ids are written first, so that Spark knows their size and can broadcast them instead of shuffling the corpus.
    """
    affected = corpus.join(_affected_ids(corpus, feed_rows, work), "id")
    latest = latest_article_versions(affected, [F.col("updated_at").alias("time"), F.col("delivered")])
    return latest.select(*ARTICLE_COLUMNS, F.col("time").alias("updated_at"), "delivered")


def split_changes(corpus: DataFrame, valid_feed_rows: DataFrame, work: str) -> DataFrame:
    """What a feed changes in the splits: one row for each title and content that differs.

    ``change`` is ``added``, ``removed`` or ``replaced`` (another id, type or split); the other columns are
    those of the splits afterwards, or before for removed rows. Intermediate tables and the result are
    written under the folder ``work``. A feed that the corpus already holds gives no rows.
    """
    feed_rows = versioned.write_version(valid_feed_rows.select("file_id", "row_no", *_VERSION_COLUMNS), f"{work}/feed_rows")
    before = versioned.write_version(_affected_articles(corpus, feed_rows, work), f"{work}/affected")
    revised = merge_feed_into_corpus(before.where("delivered"), feed_rows, _VERSION_COLUMNS)
    after = revised.unionByName(before.where("NOT delivered").select(*_VERSION_COLUMNS))
    was, now = (prepare_splits(articles).select(*DEDUP_KEYS, F.struct("id", "type", "split").alias(name))
                for name, articles in (("was", before), ("now", after)))
    differing = was.join(now, list(DEDUP_KEYS), "full_outer").where(~F.col("was").eqNullSafe(F.col("now")))
    change = F.when(F.col("was").isNull(), ADDED).when(F.col("now").isNull(), REMOVED).otherwise(REPLACED)
    row = F.coalesce("now", "was")
    return versioned.write_version(differing.select(
        change.alias("change"), row["id"].alias("id"), "title", row["type"].alias("type"), "content",
        row["split"].alias("split")), f"{work}/changes")


def apply_changes(changes: DataFrame, root: str) -> None:
    """Write the splits at ``root`` as a new version with the ``changes`` of ``split_changes`` applied.

    Applying them a second time changes nothing. Changed rows are found by digests, which Spark can broadcast
    where they are few, so the splits' text need not be shuffled.
    """
    splits = read_splits(changes.sparkSession, root)
    digest = pair_digest(F.col("title"), F.col("content")).alias("digest")
    kept = splits.select("*", digest).join(changes.select(digest), "digest", "left_anti").drop("digest")
    write_splits(kept.unionByName(changes.where(F.col("change") != REMOVED).drop("change")), root)
