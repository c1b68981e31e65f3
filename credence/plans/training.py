"""Training workflows over prepared splits: tune, save, score, report and publish.

``prepared`` is the output of ``credence.plans.prepare.prepare_splits`` (id, title, type,
content, split). Training and test rows may be thinned by a seeded sample (``u('sample') < f``)
before tuning, as the tuning job does by default; ``fraction=1`` uses every row.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.functions.labels import label_value
from credence.functions.random import FOLD, uniform_sql
from credence.functions.timestamps import is_before
from credence.plans import features
from credence.plans import model as M
from credence.plans.metrics import quality_by_group
from credence.plans.prepare import PREPARE_SPLITS_SQL, union_articles
from credence.sources import prediction_store, versioned

SCORED_COLUMNS = ("id", "title", "type", "content", "label", "probability", "prediction")


def split_rows(prepared: DataFrame, split: str, fraction: float = 1.0) -> DataFrame:
    rows = prepared.filter(F.col("split") == split).select("id", "title", "type", "content")
    return M.sampled(M.labelled(rows), fraction)


def tune(prepared: DataFrame, fraction: float = 0.05,
         grid: Sequence[M.GridPoint] | None = None) -> M.TuningResult:
    """Cross-validate the grid on the (sampled) training rows and refit the best point."""
    return M.cross_validate(split_rows(prepared, "train", fraction), grid)


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return M.scored(model, rows).select(*SCORED_COLUMNS)


def best_point_report(prepared: DataFrame, result: M.TuningResult,
                      fraction: float = 0.05) -> DataFrame:
    """One row: the chosen point, its mean cross-validated AUC and its AUC on the test rows."""
    test_scored = score_rows(result.model, split_rows(prepared, "test", fraction))
    test_auc = M.roc_auc(test_scored)
    best = result.best
    return prepared.sparkSession.createDataFrame(
        [(best.max_iter, best.reg_param, best.elastic_net_param, result.best_mean_auc, test_auc)],
        "max_iter int, reg_param double, elastic_net_param double, mean_auc double, "
        "test_auc double")


def train_and_evaluate(prepared: DataFrame, model_path: str, report_path: str,
                       predictions_path: str | None = None, fraction: float = 0.05,
                       grid: Sequence[M.GridPoint] | None = None) -> DataFrame:
    """Tune on the training rows, save the model, score the test rows and report.

    Saves the model as the new current version under ``model_path``; writes the grid scores, the test
    ROC AUC and accuracy, and the scored test rows as new versions under ``report_path``; and appends
    those rows, without feature vectors, to the predictions table at ``predictions_path`` when given.
    Returns the scored test rows.
    """
    spark = prepared.sparkSession
    result = tune(prepared, fraction, grid)
    M.save_model(result.model, model_path)
    model = M.load_model(model_path)
    # Written once, so that neither the figures nor later readers score the rows again.
    test_scored = versioned.write_version(score_rows(model, split_rows(prepared, "test", fraction)),
                                          f"{report_path}/test_rows")
    report = spark.createDataFrame(
        [(result.best.max_iter, result.best.reg_param, result.best.elastic_net_param,
          result.best_mean_auc, M.roc_auc(test_scored), M.accuracy(test_scored))],
        "max_iter int, reg_param double, elastic_net_param double, mean_auc double, "
        "test_roc_auc double, test_accuracy double")
    versioned.write_version(report, f"{report_path}/summary")
    versioned.write_version(M.grid_table(spark, result).coalesce(1), f"{report_path}/grid")
    if predictions_path is not None:
        run_id = int(time.time() * 1000)
        prediction_store.append_predictions(
            prediction_store.as_prediction_rows(test_scored, run_id), predictions_path)
    return test_scored


def fit_text_model(prepared: DataFrame, model_path: str, point: M.GridPoint | None = None,
                   evaluate_on: str = "val") -> DataFrame:
    """Fit once with fixed parameters on all training rows, save, and score ``evaluate_on``."""
    point = point or M.GridPoint(10, 0.1, 0.0)
    fitted = M.fit_pipeline(split_rows(prepared, "train"), point)
    M.save_model(fitted, model_path)
    out = score_rows(M.load_model(model_path), split_rows(prepared, evaluate_on))
    return out.select("id", "title", "type", "label", "probability", "prediction")


def fit_classifier(prepared: DataFrame, point: M.GridPoint | None = None) -> DataFrame:
    """Regression weights per bucket (and the intercept as bucket -1) on all training rows."""
    point = point or M.GridPoint(100, 0.1, 0.0)
    fitted = M.fit_pipeline(split_rows(prepared, "train"), point)
    return M.coefficients_table(prepared.sparkSession, fitted)


def _has_both_classes(rows: DataFrame) -> bool:
    return rows.select("label").distinct().count() == 2


def evaluate_splits(splits: DataFrame, point: M.GridPoint | None = None) -> DataFrame:
    """Rows, fake rows, ROC AUC and accuracy of every split under a model fitted on ``train``.

    A much better result on ``train`` than on the others shows overfitting. Without both classes
    in ``train`` there is no model, and AUC and accuracy are NULL.
    """
    train, rows = split_rows(splits, "train"), M.labelled(splits)
    if not _has_both_classes(train):
        unknown = F.lit(None).cast("double")
        return rows.groupBy("split").agg(
            F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("n_fake")).select(
            "*", unknown.alias("auc"), unknown.alias("accuracy"))
    model = M.fit_pipeline(train, point or M.GridPoint(100, 0.1, 0.0))
    return quality_by_group(M.scored(model, rows), "split")


def rows_with_verdicts(prepared: DataFrame, submissions: DataFrame, checks: DataFrame) -> DataFrame:
    """Training rows (content, label, ``checked``): the training split, and the submissions that the last of
    ``checks`` found fake or reliable, once each and with that label. NULL content is the empty text."""
    base = split_rows(prepared, "train").select("content", "label", F.lit(False).alias("checked"))
    return base.unionByName(_checked_texts(submissions, checks).withColumn("checked", F.lit(True)))


def _checked_texts(submissions: DataFrame, checks: DataFrame) -> DataFrame:
    items = M.checked_submissions(submissions, checks).dropDuplicates(["item_id"])
    return items.select(F.coalesce("content", F.lit("")).alias("content"), label_value(F.col("verdict")).alias("label"))


def retrain_with_verdicts(prepared: DataFrame, submissions: DataFrame, checks: DataFrame, cutoff: str,
                          model_path: str, work: str, point: M.GridPoint | None = None) -> DataFrame:
    """Compare a model that also learns from fact-checked submissions with one of the corpus alone.

    The ``extended`` model learns from the training split and all verdicts reached before ``cutoff`` (UTC) and
    is saved under ``model_path``; ``base`` learns from the split alone. Both are tested on the checked
    submissions from ``cutoff`` on whose content ``extended`` has not seen. One row per model: training
    rows, test rows, accuracy and exact ROC AUC. The last two are NULL without test rows, or without both
    classes to learn from; AUC also without both classes in the test. Training and test rows are
    written under ``work``, so each is found once.
    """
    spark = prepared.sparkSession
    rows = versioned.write_version(
        rows_with_verdicts(prepared, submissions, checks.where(is_before(F.col("checked_at"), cutoff))), f"{work}/training_rows")
    digest = F.sha2("content", 256).alias("digest")
    later = _checked_texts(submissions.where(~is_before(F.col("submitted_at"), cutoff)), checks).select("*", digest)
    test = versioned.write_version(later.join(rows.select(digest).distinct(), "digest", "left_anti"), f"{work}/test_rows")
    sizes, quality = [], []
    for name, learned in (("base", rows.where("NOT checked")), ("extended", rows)):
        sizes.append((name, learned.count(), test.count()))
        if not _has_both_classes(learned):
            continue
        model = M.fit_pipeline(learned, point or M.GridPoint(100, 0.1, 0.0))
        if name == "extended":
            M.save_model(model, model_path)
        quality.append(M.scored(model, test.withColumn("model", F.lit(name))).select("model", "label", "prediction", "probability"))
    report = spark.createDataFrame(sizes, "model string, n_train bigint, n_test bigint")
    if not quality:
        return report.select("*", *(F.lit(None).cast("double").alias(c) for c in ("accuracy", "auc")))
    measured = quality_by_group(union_articles(*quality), "model").select("model", "accuracy", "auc")
    return report.join(measured, "model", "left")


def explain_model_words(splits: DataFrame, point: M.GridPoint | None = None) -> DataFrame:
    """Every distinct word of the training articles with the weight the classifier gives it.

    ``weight`` is what one more occurrence adds to the log-odds of fake: the idf of the word's
    bucket times its coefficient; ``n_sharing`` words share that bucket. Without both classes in
    ``train`` weights are NULL.
    """
    train = split_rows(splits, "train")
    words = (train.select(F.explode(F.array_distinct(features.tokens(F.col("content")))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n_articles")))
    hashed = features.hashing_tf("__words", "tf").transform(words.withColumn("__words", F.array("word")))
    buckets = hashed.select("word", F.unwrap_udt("tf")["indices"][0].alias("bucket"), "n_articles")
    weights = []
    if _has_both_classes(train):
        idf, regression = M.fit_pipeline(train, point or M.GridPoint(100, 0.1, 0.0)).stages[-2:]
        weights = list(enumerate((idf.idf.toArray() * regression.coefficients.toArray()).tolist()))
    # One row per bucket.
    weights = splits.sparkSession.createDataFrame(weights, "bucket int, weight double")
    sharing = F.count(F.lit(1)).over(Window.partitionBy("bucket")).alias("n_sharing")
    return buckets.select("*", sharing).join(weights, "bucket", "left").select(
        "word", "bucket", "n_articles", "n_sharing", "weight")


def assign_folds(prepared: DataFrame) -> DataFrame:
    """Training rows with their cross-validation fold."""
    train = prepared.filter(F.col("split") == "train")
    return M.with_folds(train).select("id", "title", "fold")


# --- Fold assignment stated in SQL for DuckDB, over ``articles``. ---

ASSIGN_FOLDS_SQL = f"""
SELECT id, title, CAST(floor(3 * {uniform_sql(FOLD)}) AS INTEGER) AS fold
FROM ({PREPARE_SPLITS_SQL}) WHERE split = 'train'"""
