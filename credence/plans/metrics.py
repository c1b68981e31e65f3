"""Quality of stored model runs: ROC AUC (exact and binned), accuracy, confusion counts.

Stored predictions may hold the same scored row more than once (a repeated append); such rows
are identical, so they are collapsed on ``pred_id`` before anything is counted.

The exact AUC is the rank-sum statistic with half credit for ties, computed from the count of
positives and negatives at each distinct score. It needs, for each score, the negatives below
it in the same run: a running sum. ``credence.operators.ordering.running_sums`` computes it over
range partitions, so a run with billions of distinct scores is never sorted in one task. The
binned AUC compares quantile sketches of the two classes instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.functions.labels import decode_prediction
from credence.functions.text import normalise_domain
from credence.functions.timestamps import parse_corpus_time
from credence.operators.keyed import keep_first, nulls_first, nulls_last
from credence.operators.ordering import running_sums

SKETCH_SIZE = 4000
STEPS = 1000


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """One row per ``pred_id``; repeated appends are copies of the same row."""
    return predictions.dropDuplicates(["pred_id"])


def _score_groups(predictions: DataFrame, score: Column) -> DataFrame:
    return (distinct_predictions(predictions)
            .filter(F.col("probability").isNotNull())
            .select("run_id", score.alias("score"), "label")
            .groupBy("run_id", "score")
            .agg(F.sum((F.col("label") == 1.0).cast("long")).alias("pos"),
                 F.sum((F.col("label") == 0.0).cast("long")).alias("neg")))


def _auc_from_groups(groups: DataFrame, runs: DataFrame) -> DataFrame:
    """groups: run_id, score, pos, neg, neg_below -> run_id, n_pos, n_neg, auc."""
    per_run = groups.groupBy("run_id").agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("wins"))
    result = runs.join(per_run, "run_id", "left").select(
        "run_id",
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        F.col("wins"))
    valid = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    auc = F.when(valid, F.col("wins") / (F.col("n_pos") * F.col("n_neg")).cast("double"))
    return result.select("run_id", "n_pos", "n_neg", auc.alias("auc"))


def _runs(predictions: DataFrame) -> DataFrame:
    return predictions.select("run_id").distinct()


def roc_auc_by_run(predictions: DataFrame) -> DataFrame:
    """Exact ROC AUC per run (ties count one half); NULL when a run lacks either class."""
    groups = _score_groups(predictions, F.col("probability"))
    groups = running_sums(groups, {"neg_below": F.col("neg")}, [F.col("score")],
                          partition=["run_id"], inclusive=False)
    return _auc_from_groups(groups, _runs(predictions))


def roc_auc_binned(predictions: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """ROC AUC per run from a quantile sketch of the scores of each class, off by less than 0.01.

    Sketches are combined map-side and have a fixed size, so no task sorts or groups a run's scores. The
    AUC is that of ``STEPS`` quantiles of each class, ties counting one half.
    """
    rows = distinct_predictions(predictions.select("pred_id", "run_id", "label", "probability")).where(
        "probability IS NOT NULL")
    per_run = rows.groupBy("run_id").agg(
        F.count_if(F.col("label") == 1.0).alias("n_pos"), F.count_if(F.col("label") == 0.0).alias("n_neg"),
        *(F.kll_sketch_agg_double(F.when(F.col("label") == value, F.col("probability")), sketch_size).alias(name)
          for value, name in ((1.0, "pos"), (0.0, "neg"))))
    both = per_run.where("n_pos > 0 AND n_neg > 0")
    steps = F.array(*(F.lit((i + 0.5) / STEPS) for i in range(STEPS)))
    # The fake rows' quantiles come first.
    scores = F.concat(*(F.kll_sketch_get_quantile_double(name, steps) for name in ("pos", "neg")))
    points = both.select("run_id", F.posexplode(scores).alias("place", "score"))
    groups = points.groupBy("run_id", "score").agg(
        F.count_if(F.col("place") < STEPS).alias("pos"), F.count_if(F.col("place") >= STEPS).alias("neg"))
    # At most ``2 * STEPS`` rows per run, so each window partition is bounded.
    below = Window.partitionBy("run_id").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    auc = F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)) / float(STEPS ** 2)
    counts = _runs(predictions).join(per_run.select("run_id", "n_pos", "n_neg"), "run_id", "left").na.fill(0)
    return counts.join(groups.groupBy("run_id").agg(auc.alias("auc")), "run_id", "left")


def quality_by_group(scored: DataFrame, key: str) -> DataFrame:
    """Rows, fake rows, exact ROC AUC (NULL without both classes) and accuracy per ``key``.

    ``scored`` holds ``label`` and ``prediction`` (1.0 for fake) and ``probability`` of fake.
    """
    groups = scored.groupBy(key, F.col("probability").alias("score")).agg(
        F.sum((F.col("label") == 1.0).cast("long")).alias("pos"),
        F.sum((F.col("label") == 0.0).cast("long")).alias("neg"),
        F.sum((F.col("label") == F.col("prediction")).cast("long")).alias("right"))
    groups = running_sums(groups, {"neg_below": F.col("neg")}, [F.col("score")], partition=[key],
                          inclusive=False)
    n_fake, n_reliable = F.sum("pos"), F.sum("neg")
    wins = F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0))
    return groups.groupBy(key).agg(
        (n_fake + n_reliable).alias("n"), n_fake.alias("n_fake"),
        F.when((n_fake > 0) & (n_reliable > 0), wins / (n_fake.cast("double") * n_reliable)).alias("auc"),
        (F.sum("right") / (n_fake + n_reliable)).alias("accuracy"))


def precision_recall_by_run(predictions: DataFrame) -> DataFrame:
    """Precision and recall of each run when rows scored at least ``threshold`` count as fake,
    for every distinct score as threshold. Recall is NULL in a run without fake rows."""
    scores = _score_groups(predictions.filter(~F.isnan("probability")), F.col("probability"))
    falling = [F.col("score").desc()]
    flagged = running_sums(scores, {"n_flagged": F.col("pos") + F.col("neg"), "n_hits": F.col("pos")},
                           falling, partition=["run_id"])
    fake = flagged.groupBy("run_id").agg(F.sum("pos").alias("n_fake"))
    return flagged.join(fake, "run_id").select(
        "run_id", F.col("score").alias("threshold"), "n_flagged", "n_hits",
        (F.col("n_hits") / F.col("n_flagged")).alias("precision"),
        F.when(F.col("n_fake") > 0, F.col("n_hits") / F.col("n_fake")).alias("recall"))


def compare_model_runs(predictions: DataFrame) -> DataFrame:
    """Per run and the run before it: the articles both scored, and how many of them the newer
    run gets right where the older was wrong (``n_fixed``) or the reverse (``n_broken``).

    An article scored several times in a run counts by its latest row, then the largest pred_id.
    """
    scored = predictions.filter(F.col("prediction").isNotNull()).select(
        "run_id", "article_id", "pred_id", "scored_at",
        (F.col("prediction") == F.col("label")).alias("right"))
    latest = keep_first(scored, ["run_id", "article_id"],
                        [*nulls_last(-F.unix_micros("scored_at")), -F.col("pred_id")])
    # One row per run, so the window over all of them is small.
    runs = scored.select("run_id").distinct().withColumn(
        "previous_run_id", F.lag("run_id").over(Window.orderBy("run_id"))).where("previous_run_id IS NOT NULL")
    new = latest.select("run_id", "article_id", F.col("right").alias("now")).join(runs, "run_id")
    old = latest.select(F.col("run_id").alias("previous_run_id"), "article_id", F.col("right").alias("before"))
    counts = new.join(old, ["previous_run_id", "article_id"]).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_common"), F.count_if(F.expr("now AND NOT before")).alias("n_fixed"),
        F.count_if(F.expr("before AND NOT now")).alias("n_broken"),
        F.count_if(F.expr("now AND before")).alias("n_both_right"),
        F.count_if(F.expr("NOT now AND NOT before")).alias("n_both_wrong"))
    return runs.join(counts, "run_id", "left").na.fill(0)


def accuracy_by_run(predictions: DataFrame) -> DataFrame:
    """Per run: rows with a prediction, correct ones, and their share (NULL when none)."""
    counts = distinct_predictions(predictions).groupBy("run_id").agg(
        F.count("prediction").alias("n"),
        F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("n_correct"))
    return counts.select(
        "run_id", "n", F.coalesce("n_correct", F.lit(0)).alias("n_correct"),
        F.when(F.col("n") > 0, F.col("n_correct") / F.col("n")).alias("accuracy"))


def confusion_by_run(predictions: DataFrame) -> DataFrame:
    """Rows per run, actual type and decoded predicted type."""
    return (distinct_predictions(predictions)
            .select("run_id", F.col("type").alias("actual_type"),
                    decode_prediction(F.col("prediction")).alias("predicted_type"))
            .groupBy("run_id", "actual_type", "predicted_type")
            .agg(F.count(F.lit(1)).alias("n")))


def calibration_by_run(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Per run and probability bin: rows, mean predicted probability of fake, and the share of
    rows that are fake. A calibrated model has the two close in every bin."""
    bin_of = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return (distinct_predictions(predictions).filter(F.col("probability").isNotNull())
            .groupBy("run_id", bin_of.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("probability").alias("mean_probability"),
                 F.avg("label").alias("fake_share")))


def domain_error_rates(predictions: DataFrame, corpus: DataFrame) -> DataFrame:
    """Per publishing domain of the scored article: rows with a prediction, wrong ones, and the
    error rate. The domain comes from the newest corpus version of the article id (greatest
    parsed ``updated_at``, ties to the smallest domain, NULL first), so only the id, time and
    domain columns of the corpus are read; predictions of ids missing from the corpus fall
    under a NULL domain."""
    versions = corpus.select("id", parse_corpus_time(F.col("updated_at")).alias("updated_at"),
                             "domain")
    order = [*nulls_last(-F.unix_micros(F.col("updated_at"))), *nulls_first(F.col("domain"))]
    domains = keep_first(versions, ["id"], order).select(
        F.col("id").alias("article_id"), normalise_domain(F.col("domain")).alias("domain"))
    scored = (distinct_predictions(predictions).filter(F.col("prediction").isNotNull())
              .select("article_id", (F.col("prediction") != F.col("label")).alias("wrong")))
    return (scored.join(domains, "article_id", "left").groupBy("domain")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.col("wrong").cast("long")).alias("n_wrong"))
            .withColumn("error_rate", F.col("n_wrong") / F.col("n")))


def repeated_prediction_rows(predictions: DataFrame) -> DataFrame:
    """pred_ids appended more than once, with their run, article and number of copies."""
    return (predictions.groupBy("pred_id")
            .agg(F.min("run_id").alias("run_id"), F.min("article_id").alias("article_id"),
                 F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


# --- The same metrics stated in SQL for DuckDB, over the table ``predictions``. ---

_DISTINCT = "(SELECT DISTINCT * FROM predictions)"

_AUC_TEMPLATE = """
WITH g AS (SELECT run_id, {score} AS score,
                  sum(CASE WHEN label = 1.0 THEN 1 ELSE 0 END) AS pos,
                  sum(CASE WHEN label = 0.0 THEN 1 ELSE 0 END) AS neg
           FROM {src} WHERE probability IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM g),
r AS (SELECT run_id, sum(pos) AS n_pos, sum(neg) AS n_neg,
             sum(pos * (neg_below + neg / 2.0)) AS wins FROM c GROUP BY run_id)
SELECT runs.run_id, CAST(coalesce(n_pos, 0) AS BIGINT) AS n_pos,
       CAST(coalesce(n_neg, 0) AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc
FROM (SELECT DISTINCT run_id FROM predictions) runs LEFT JOIN r USING (run_id)"""

ROC_AUC_BY_RUN_SQL = _AUC_TEMPLATE.format(score="probability", src=_DISTINCT)

ACCURACY_BY_RUN_SQL = f"""
SELECT run_id, count(prediction) AS n,
       coalesce(sum(CASE WHEN prediction = label THEN 1 ELSE 0 END), 0) AS n_correct,
       CASE WHEN count(prediction) > 0
            THEN sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(prediction) END
           AS accuracy
FROM {_DISTINCT} GROUP BY run_id"""

CONFUSION_BY_RUN_SQL = f"""
SELECT run_id, type AS actual_type,
       CASE WHEN prediction = 0.0 THEN 'reliable' ELSE 'fake' END AS predicted_type,
       count(*) AS n
FROM {_DISTINCT} GROUP BY 1, 2, 3"""

REPEATED_PREDICTION_ROWS_SQL = """
SELECT pred_id, min(run_id) AS run_id, min(article_id) AS article_id, count(*) AS copies
FROM predictions GROUP BY pred_id HAVING count(*) > 1"""

CALIBRATION_BY_RUN_SQL = f"""
SELECT run_id, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, count(*) AS n,
       avg(probability) AS mean_probability, avg(label) AS fake_share
FROM {_DISTINCT} WHERE probability IS NOT NULL GROUP BY 1, 2"""

PRECISION_RECALL_BY_RUN_SQL = f"""
WITH p AS (SELECT * FROM {_DISTINCT} WHERE probability IS NOT NULL AND NOT isnan(probability)),
t AS (SELECT DISTINCT run_id, probability AS threshold FROM p)
SELECT t.run_id, threshold, count(*) FILTER (probability >= threshold) AS n_flagged,
       count(*) FILTER (probability >= threshold AND label = 1.0) AS n_hits,
       n_hits / n_flagged AS precision, n_hits / nullif(count(*) FILTER (label = 1.0), 0) AS recall
FROM t JOIN p USING (run_id) GROUP BY ALL"""

COMPARE_MODEL_RUNS_SQL = """
WITH latest AS (
    SELECT run_id, article_id, prediction = label AS ok FROM predictions WHERE prediction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, article_id
                               ORDER BY scored_at DESC NULLS LAST, pred_id DESC) = 1),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
         FROM (SELECT DISTINCT run_id FROM latest))
SELECT r.run_id, previous_run_id, count(b.ok) AS n_common,
       count(*) FILTER (a.ok AND NOT b.ok) AS n_fixed, count(*) FILTER (b.ok AND NOT a.ok) AS n_broken,
       count(*) FILTER (a.ok AND b.ok) AS n_both_right,
       count(*) FILTER (NOT a.ok AND NOT b.ok) AS n_both_wrong
FROM runs r JOIN latest a USING (run_id)
LEFT JOIN latest b ON b.run_id = previous_run_id AND b.article_id = a.article_id
WHERE previous_run_id IS NOT NULL GROUP BY ALL"""

_VERSION_TIME = """CASE
    WHEN regexp_full_match(updated_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
      OR regexp_full_match(updated_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
      THEN TRY_CAST(replace(replace(updated_at, 'T', ' '), 'Z', '') AS TIMESTAMP)
    WHEN regexp_full_match(updated_at, '\\d{4}/\\d{2}/\\d{2} \\d{2}:\\d{2}')
      THEN try_strptime(updated_at, '%Y/%m/%d %H:%M') END"""

DOMAIN_ERROR_RATES_SQL = f"""
WITH latest AS (
    SELECT id AS article_id, regexp_replace(lower(domain), '^www\\.', '') AS domain FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_VERSION_TIME} DESC NULLS LAST,
            domain NULLS FIRST) AS rn
        FROM articles) WHERE rn = 1),
scored AS (SELECT article_id, prediction <> label AS wrong FROM {_DISTINCT}
           WHERE prediction IS NOT NULL)
SELECT domain, count(*) AS n, sum(CAST(wrong AS BIGINT)) AS n_wrong,
       sum(CAST(wrong AS BIGINT)) / count(*) AS error_rate
FROM scored LEFT JOIN latest USING (article_id) GROUP BY domain"""
