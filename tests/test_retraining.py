"""Retraining with fact checks: which rows are learned and tested, and the models that are kept."""

from __future__ import annotations

from datetime import datetime

from credence import jobs
from credence.plans import model as M, training
from credence.sources.tables import FACT_CHECKS_SCHEMA, NEW_ARTICLES_SCHEMA
from tests.conftest import duckdb_rows

SIZES_SQL = """
WITH items AS (SELECT DISTINCT item_id, submitted_at, coalesce(content, '') AS content FROM new_articles),
early AS (SELECT * FROM fact_checks WHERE checked_at < TIMESTAMP '2017-10-01'
          QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY checked_at DESC, check_id DESC) = 1),
final AS (SELECT * FROM fact_checks
          QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY checked_at DESC, check_id DESC) = 1),
learned AS (SELECT content FROM items JOIN early USING (item_id) WHERE verdict IN ('fake', 'reliable'))
SELECT (SELECT count(*) FROM learned),
       (SELECT count(*) FROM items JOIN final USING (item_id) WHERE verdict IN ('fake', 'reliable')
        AND submitted_at >= TIMESTAMP '2017-10-01' AND content NOT IN (SELECT content FROM learned))"""


def test_rows_match_sql_and_the_present_model_stays(spark, sf01):
    path = jobs.model_path(spark, sf01)
    had_model = M.has_model(spark, path)
    rows = {r.model: r for r in jobs.retrain_with_verdicts(spark, sf01).collect()}
    (added, tested), = duckdb_rows(sf01, SIZES_SQL)
    n_base = jobs.prepared_articles(spark, sf01).where("split = 'train'").count()
    assert (rows["base"].n_train, rows["extended"].n_train) == (n_base, n_base + added)
    assert rows["base"].n_test == rows["extended"].n_test == tested > 0
    assert all(0 <= r.accuracy <= 1 and 0 <= r.auc <= 1 for r in rows.values())
    assert M.has_model(spark, path) == had_model and M.has_model(spark, jobs.model_path(spark, sf01, "with-verdicts"))


# Made-up articles, submissions and checks.
BEFORE, AFTER = datetime(2017, 9, 1), datetime(2017, 11, 1)


def _compare(spark, folder, prepared, items, checks):
    prepared = spark.createDataFrame(prepared, "id string, title string, type string, content string, split string")
    rows = training.retrain_with_verdicts(
        prepared, spark.createDataFrame(items, NEW_ARTICLES_SCHEMA), spark.createDataFrame(checks, FACT_CHECKS_SCHEMA),
        "2017-10-01 00:00:00", f"{folder}/model", f"{folder}/work")
    return {r.model: tuple(r)[1:] for r in rows.collect()}


def test_verdicts_count_by_time(spark, tmp_path):
    items = [(1, BEFORE, None, None, "lies"), (1, BEFORE, None, None, "lies"), (2, AFTER, None, None, "lies"),
             (3, AFTER, None, None, "facts again"), (4, AFTER, None, None, None), (5, BEFORE, None, None, "open")]
    checks = [(1, 1, BEFORE, "reliable"), (2, 1, BEFORE, "fake"), (3, 1, AFTER, "reliable"), (4, 2, AFTER, "fake"),
              (5, 3, AFTER, "reliable"), (6, 4, AFTER, "fake"), (7, 5, BEFORE, "unsure"), (8, 99, BEFORE, "fake")]
    # Item 1 is learned as fake; item 2 repeats its text, so only items 3 and 4 are tested. The corpus alone
    # has one class and gives no model.
    got = _compare(spark, str(tmp_path), [("1", "t", "reliable", "facts", "train")], items, checks)
    assert got["base"] == (1, 2, None, None)
    assert got["extended"][:2] == (2, 2) and got["extended"][3] is not None


def test_empty_tables_give_sizes_only(spark, tmp_path):
    assert _compare(spark, str(tmp_path), [], [], []) == {name: (0, 0, None, None) for name in ("base", "extended")}
