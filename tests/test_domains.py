"""Domain ratings: counts and labels against SQL, the model's part against single scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from credence import jobs
from credence.plans import domains, model as M, training
from credence.plans.profile import latest_article_versions
from credence.sources.tables import read_table
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def model(spark, sf01):
    return M.fit_pipeline(training.split_rows(jobs.prepared_articles(spark, sf01), "train"), M.GridPoint(10, 0.1, 0.0))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_labels_match_sql_and_scores_cover_all_articles(spark, request, which, model):
    folder = request.getfixturevalue(which)
    corpus = read_table(spark, folder, "articles")
    rated = domains.rate_domains(corpus, model).cache()
    assert_same_rows(rated.select("domain", "n_articles", "n_labelled", "labelled_fake_share"), folder, domains.DOMAIN_LABELS_SQL)
    scores = M.scored(model, latest_article_versions(corpus).where("content IS NOT NULL"))
    expected = scores.agg(F.sum("probability"), F.sum("prediction")).first()
    got = rated.agg(F.sum(F.col("mean_probability") * F.col("n_articles")),
                    F.sum(F.col("predicted_fake_share") * F.col("n_articles"))).first()
    assert tuple(got) == pytest.approx(tuple(expected))


def test_repeated_rows_and_host_case_change_nothing(spark, sf01, model):
    corpus = read_table(spark, sf01, "articles")
    shouted = corpus.union(corpus).withColumn("domain", F.concat(F.lit("WWW."), F.upper(F.regexp_replace("domain", "^(?i)www[.]", ""))))
    once, twice = (sorted(map(str, domains.rate_domains(c, model).select("domain", "n_articles", "n_labelled").collect()))
                   for c in (corpus, shouted))
    assert once == twice
