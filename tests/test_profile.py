"""Corpus profiles compared with their SQL restatements, plus the approximate distinct bound."""

from __future__ import annotations

import pytest

from credence import jobs
from credence.plans import profile
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (jobs.raw_label_profile, profile.RAW_LABEL_PROFILE_SQL),
    (jobs.labelled_article_counts, profile.LABELLED_ARTICLE_COUNTS_SQL),
    (jobs.domain_label_counts, profile.DOMAIN_LABEL_COUNTS_SQL),
    (jobs.duplicate_label_conflicts, profile.DUPLICATE_LABEL_CONFLICTS_SQL),
    (jobs.corpus_null_profile, profile.CORPUS_NULL_PROFILE_SQL),
    (jobs.latest_article_versions, profile.LATEST_ARTICLE_VERSIONS_SQL),
    (jobs.label_share_by_month, profile.LABEL_SHARE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_distinct_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(duckdb_rows(folder, """
        SELECT CASE WHEN type IN ('bias','clickbait','conspiracy','fake','hate','junksci','rumor',
                                  'satire') THEN 'fake' ELSE type END AS t,
               count(DISTINCT (coalesce(title, chr(0)) || chr(1) || coalesce(content, chr(0))
                               || chr(1) || (title IS NULL)::INT || (content IS NULL)::INT))
        FROM articles GROUP BY 1"""))
    rows = jobs.approx_distinct_articles(spark, folder).collect()
    assert {r.type for r in rows} == set(exact)
    for r in rows:
        assert r.distinct_estimate <= r.n_rows
        assert abs(r.distinct_estimate - exact[r.type]) <= 0.05 * exact[r.type]


def test_time_layouts(spark):
    from pyspark.sql import functions as F
    from credence.functions.timestamps import parse_corpus_time
    values = ["2017-03-01 10:00:00.5", "2017-03-01T10:00:00Z", "2017/03/01 10:00",
              "2017-02-30 10:00:00", "yesterday", None, "2017-03-01 10:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.ts for r in df.select(parse_corpus_time(F.col("t")).alias("ts")).collect()]
    assert got[0].microsecond == 500000
    assert got[1] == got[2] == got[6]
    assert got[3] is None and got[4] is None and got[5] is None
