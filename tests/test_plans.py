"""Physical plans: the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from credence import jobs
from credence.plans import prepare
from credence.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def nodes(text: str, name: str) -> int:
    """How many operators called ``name`` the formatted plan lists."""
    return len(re.findall(rf"^\(\d+\) {name}\b", text, flags=re.MULTILINE))


def test_preparation_scans_once_and_prunes_columns(spark, sf01):
    text = plan(prepare.prepare_splits(read_table(spark, sf01, "articles")))
    assert nodes(text, "Scan parquet") == 1
    assert "ReadSchema: struct<id:string,type:string,content:string,title:string>" in text
    assert "PushedFilters: [IsNotNull(type), Not(In(type, [political,unreliable]))" in text
    assert nodes(text, "Exchange") == 1


def test_text_exports_stay_in_the_jvm(spark, sf01):
    for df in (jobs.export_clean_predictions(spark, sf01), jobs.strip_non_ascii(spark, sf01),
               jobs.tokenize_content(spark, sf01)):
        text = plan(df)
        assert "EvalPython" not in text


def test_one_explorer_request_is_a_top_k(spark, sf01):
    text = plan(jobs.explore_predictions(spark, sf01, term="the", sort_key="title",
                                         direction="descending", pages=2))
    assert "TakeOrderedAndProject" in text


def test_saved_listings_limit_each_request_before_the_shuffle(spark, sf01):
    text = plan(jobs.saved_search_listings(spark, sf01))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "BroadcastExchange" in text
    assert "CartesianProduct" not in text


def test_metrics_read_no_text(spark, sf01):
    for df in (jobs.roc_auc_binned(spark, sf01), jobs.accuracy_by_run(spark, sf01),
               jobs.confusion_by_run(spark, sf01), jobs.calibration_by_run(spark, sf01)):
        text = plan(df)
        assert "content" not in text.split("ReadSchema")[1].split("\n")[0]


def test_domain_lookup_reads_three_corpus_columns(spark, sf01):
    text = plan(jobs.domain_error_rates(spark, sf01))
    assert "ReadSchema: struct<id:string,domain:string,updated_at:string>" in text


def test_feed_bodies_are_split_once_per_summary(spark, sf01):
    text = plan(jobs.feed_file_summary(spark, sf01))
    assert nodes(text, "ArrowEvalPython") == 1


def test_keyed_winners_combine_map_side(spark, sf01):
    text = plan(jobs.latest_article_versions(spark, sf01))
    assert nodes(text, "SortAggregate") + nodes(text, "HashAggregate") == 2
    assert "__key_hash" in text


def test_positions_shuffle_the_rows_once(spark, sf01):
    # The rows are shuffled before the checkpoint; what follows moves one row for each partition.
    text = plan(jobs.sort_results(spark, sf01))
    assert nodes(text, "Scan ExistingRDD") == 2 and nodes(text, "SortMergeJoin") == 0
    assert nodes(text, "Exchange") == 2 and nodes(text, "HashAggregate") == 2 and nodes(text, "BroadcastHashJoin") == 1


def test_binned_auc_sketches_each_class(spark, sf01):
    text = plan(jobs.roc_auc_binned(spark, sf01))
    assert "partial_kll_sketch_agg_double" in text and "percentile" not in text
