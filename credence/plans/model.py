"""The reliability classifier: TF-IDF features and logistic regression, tuned by grid search.

Labels are pinned: ``reliable`` is 0.0 and ``fake`` 1.0, whatever the class frequencies.

Training reuses work across the grid: content is tokenized and hashed once and cached; only
the IDF (fitted inside each fold, so held-out rows never leak into it) and the regression are
refitted. Grid points that differ only in the L1 ratio at zero regularisation are the same
model, so each distinct point is fitted once and its score reported for all of them. Folds come
from the row id (``u('fold')``), so the cross-validation is reproducible.

The saved model is one ``PipelineModel`` from raw ``content`` to prediction: NULL content
counts as the empty text, then the tokenizer, hashing, the fitted IDF and the regression. It
loads and scores new articles without refitting anything.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from credence.functions.labels import FAKE, RELIABLE, label_value
from credence.functions.random import DEFAULT_SEED, FOLD, SAMPLE, uniform
from credence.functions.text import WHITESPACE_CLASS
from credence.operators.keyed import keep_first
from credence.plans import features
from credence.sources import versioned

NUM_FOLDS = 3
# The tuning grid: iterations x regularisation x L1 ratio, 27 points.
MAX_ITERS = (10, 50, 100)
REG_PARAMS = (0.0, 0.1, 0.3)
ELASTIC_NET_PARAMS = (0.0, 0.5, 1.0)
THRESHOLD = 0.5
# Training rows per cached partition. Each optimiser step is one Spark job over the cached
# rows, so small training sets run fastest in few tasks; large ones still spread out.
ROWS_PER_PARTITION = 50000


@dataclass(frozen=True)
class GridPoint:
    max_iter: int
    reg_param: float
    elastic_net_param: float

    def distinct(self) -> GridPoint:
        """The point that fits the same model (the L1 ratio is idle without regularisation)."""
        if self.reg_param == 0.0:
            return GridPoint(self.max_iter, 0.0, 0.0)
        return self


def grid_order(point: GridPoint) -> tuple[int, float, float]:
    """Grid points in order of iterations, then regularisation, then L1 ratio."""
    return point.max_iter, point.reg_param, point.elastic_net_param


def full_grid(max_iters: Sequence[int] = MAX_ITERS, reg_params: Sequence[float] = REG_PARAMS,
              elastic_net_params: Sequence[float] = ELASTIC_NET_PARAMS) -> list[GridPoint]:
    return [GridPoint(m, r, a) for m, r, a in
            itertools.product(max_iters, reg_params, elastic_net_params)]


def labelled(df: DataFrame) -> DataFrame:
    """Add the pinned numeric label of ``type``."""
    return df.withColumn("label", label_value(F.col("type")))


def sampled(df: DataFrame, fraction: float, seed: int = DEFAULT_SEED) -> DataFrame:
    return df if fraction >= 1.0 else df.filter(uniform(SAMPLE, seed=seed) < fraction)


def with_folds(df: DataFrame, folds: int = NUM_FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``fold``: floor(folds * u('fold')), from the row id."""
    return df.withColumn("fold", F.floor(F.lit(folds) * uniform(FOLD, seed=seed)).cast("int"))


def text_stages() -> list:
    """Stages from raw content to hashed term counts; nothing in them is fitted."""
    return [SQLTransformer(statement="SELECT *, coalesce(content, '') AS __text FROM __THIS__"),
            features.tokenizer("__text", "words"), features.hashing_tf("words", "tf")]


def regression(point: GridPoint) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=point.max_iter,
                              regParam=point.reg_param, elasticNetParam=point.elastic_net_param,
                              threshold=THRESHOLD, family="binomial")


def featurise(df: DataFrame) -> DataFrame:
    """Hashed term counts of the content, computed once per training set."""
    return PipelineModel(stages=text_stages()).transform(df)


def auc_evaluator(score_col: str = "rawPrediction") -> BinaryClassificationEvaluator:
    """Exact ROC AUC (no down-sampling), ties counting one half. ``score_col`` is the model's
    raw prediction vector or any double score."""
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=score_col,
                                         metricName="areaUnderROC", numBins=0)


def fit_pipeline(train: DataFrame, point: GridPoint) -> PipelineModel:
    """Fit the text-to-prediction model with one parameter point."""
    # Term counts are cached rather than text, so no pass of the optimiser tokenizes again.
    rows = cached_for_fitting(featurise(train).select("tf", "label"))
    try:
        fitted = Pipeline(stages=[features.idf(), regression(point)]).fit(rows)
        return PipelineModel(stages=[*text_stages(), *fitted.stages])
    finally:
        rows.unpersist()


def scored(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (of fake) and ``prediction`` (1.0 when it exceeds the threshold)."""
    out = model.transform(df)
    out = out.withColumn("__fake", vector_to_array(F.col("probability"))[1])
    return (drop_vectors(out).drop("prediction", "words", "__text")
            .withColumnRenamed("__fake", "probability")
            .withColumn("prediction", F.when(F.col("probability") > THRESHOLD, 1.0)
                        .otherwise(0.0)))


VECTOR_COLUMNS = ("tf", "features", "rawPrediction", "probability")


def drop_vectors(scored_df: DataFrame) -> DataFrame:
    """Drop the model's vector columns (term counts, features, raw prediction, probability)
    before storing rows; the tokens stay."""
    return scored_df.drop(*VECTOR_COLUMNS)


def roc_auc(scored_df: DataFrame, score_col: str = "probability") -> float | None:
    """Exact ROC AUC of scored rows (see ``scored``); None unless both classes are present."""
    classes = scored_df.agg(F.sum(F.col("label")).alias("pos"),
                            F.sum(1.0 - F.col("label")).alias("neg")).first()
    if not classes.pos or not classes.neg:
        return None
    return float(auc_evaluator(score_col).evaluate(scored_df))


def accuracy(scored_df: DataFrame) -> float | None:
    value = scored_df.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return None if value is None else float(value)


@dataclass
class TuningResult:
    grid: list[tuple[GridPoint, float | None]]
    best: GridPoint
    best_mean_auc: float | None
    model: PipelineModel


def cached_for_fitting(df: DataFrame) -> DataFrame:
    """Persist ``df`` in as many partitions as its size needs (at least one)."""
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = rows.count()
    wanted = max(1, math.ceil(n / ROWS_PER_PARTITION))
    if wanted >= rows.rdd.getNumPartitions():
        return rows
    fitted = rows.coalesce(wanted).persist(StorageLevel.MEMORY_AND_DISK)
    fitted.count()
    rows.unpersist()
    return fitted


def _fit_runs(train: DataFrame, test: DataFrame, reg_param: float, elastic_net_param: float,
              max_iters: Sequence[int]) -> dict[int, float]:
    """Held-out AUC for each iteration budget of one (regParam, L1 ratio) pair.

    Each optimiser iteration is a full pass over the training rows. The optimiser is
    deterministic, so a run that converged after k iterations is also the run for every
    budget above k: the longest budget is fitted first and reused for smaller budgets it
    converged within; only the others are fitted.
    """
    scores: dict[int, float] = {}
    longest: tuple[int, float] | None = None
    for budget in sorted(max_iters, reverse=True):
        if longest is not None and longest[0] < budget - 1:
            scores[budget] = longest[1]
            continue
        fitted = regression(GridPoint(budget, reg_param, elastic_net_param)).fit(train)
        auc = float(auc_evaluator().evaluate(fitted.transform(test)))
        scores[budget] = auc
        if longest is None:
            longest = (fitted.summary.totalIterations, auc)
    return scores


def cross_validate(train: DataFrame, grid: Sequence[GridPoint] | None = None,
                   folds: int = NUM_FOLDS, parallelism: int = 4,
                   seed: int = DEFAULT_SEED) -> TuningResult:
    """Mean held-out AUC of every grid point, and the best point refitted on all rows.

    ``train`` holds ``content`` and ``label``. Term counts are computed once and cached. Each
    fold fits its own IDF on the other folds (so held-out rows never inform the weights), then
    the regressions; fits run ``parallelism`` at a time, each a distributed Spark job. A fold whose
    held-out rows lack a class has no AUC, and the mean is that of the other folds.
    """
    grid = list(grid or full_grid())
    distinct = sorted({p.distinct() for p in grid}, key=grid_order)
    pairs = sorted({(p.reg_param, p.elastic_net_param) for p in distinct})
    counts = cached_for_fitting(
        featurise(with_folds(train, folds, seed)).select("tf", "label", "fold"))
    cached: list[DataFrame] = []
    try:
        # Rows and positives per fold: at most ``folds`` rows reach the driver.
        sizes = {r.fold: (r.n, r.pos or 0.0) for r in counts.groupBy("fold").agg(
            F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).collect()}
        total = sum(n for n, _ in sizes.values())
        if total == 0:
            raise ValueError("no training rows to tune on")
        scorable = [fold for fold in range(folds)
                    if total - sizes.get(fold, (0, 0.0))[0] > 0
                    and 0 < sizes.get(fold, (0, 0.0))[1] < sizes.get(fold, (0, 0.0))[0]]
        fold_data = {}
        for fold in scorable:
            fold_train = counts.filter(F.col("fold") != fold)
            weights = features.idf().fit(fold_train)
            train_f = weights.transform(fold_train).persist(StorageLevel.MEMORY_AND_DISK)
            test_f = weights.transform(counts.filter(F.col("fold") == fold)).persist(
                StorageLevel.MEMORY_AND_DISK)
            cached += [train_f, test_f]
            fold_data[fold] = (train_f, test_f)

        def run(task):
            fold, (reg, alpha) = task
            budgets = [p.max_iter for p in distinct if (p.reg_param, p.elastic_net_param)
                       == (reg, alpha)]
            return fold, reg, alpha, _fit_runs(*fold_data[fold], reg, alpha, budgets)

        tasks = [(fold, pair) for fold in scorable for pair in pairs]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            outcomes = list(pool.map(run, tasks))
        results, best_point, best_mean = _summarise(grid, distinct, outcomes, len(scorable))
        # The final model is fitted on the cached term counts of all training rows, so the
        # text is not tokenized and hashed a second time.
        final = Pipeline(stages=[features.idf(), regression(best_point)]).fit(counts)
        model = PipelineModel(stages=[*text_stages(), *final.stages])
    finally:
        for df in cached:
            df.unpersist()
        counts.unpersist()
    return TuningResult(results, best_point, best_mean, model)


def _summarise(grid: list[GridPoint], distinct: list[GridPoint], outcomes: list,
               scored_folds: int) -> tuple[list[tuple[GridPoint, float | None]], GridPoint,
                                           float | None]:
    """Mean held-out AUC per grid point and the best point (ties to the earliest in order).

    Folds without training rows, or whose held-out rows lack a class, have no AUC; the mean is
    over the folds that have one, and NULL when none has.
    """
    totals: dict[GridPoint, float] = {}
    for _, reg, alpha, scores in outcomes:
        for budget, auc in scores.items():
            point = GridPoint(budget, reg, alpha)
            totals[point] = totals.get(point, 0.0) + auc
    by_point = {p: (totals[p] / scored_folds if scored_folds else None) for p in distinct}
    results = [(p, by_point[p.distinct()]) for p in grid]
    scored_points = [(p, auc) for p, auc in results if auc is not None]
    if not scored_points:
        return results, min(grid, key=grid_order), None
    best_mean = max(auc for _, auc in scored_points)
    best_point = min((p for p, auc in scored_points if auc == best_mean), key=grid_order)
    return results, best_point, best_mean


def grid_table(spark: SparkSession, result: TuningResult) -> DataFrame:
    """The cross-validation scores as rows (27 for the full grid)."""
    rows = [(p.max_iter, p.reg_param, p.elastic_net_param, auc) for p, auc in result.grid]
    return spark.createDataFrame(rows, "max_iter int, reg_param double, "
                                       "elastic_net_param double, mean_auc double")


def coefficients_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Regression weights by bucket, and the intercept as bucket -1."""
    lr = model.stages[-1]
    weights = lr.coefficients.toArray().tolist()
    rows = [(i, float(w)) for i, w in enumerate(weights)] + [(-1, float(lr.intercept))]
    return spark.createDataFrame(rows, "bucket int, coefficient double")


def classify(model: PipelineModel, articles: DataFrame, key: str = "item_id") -> DataFrame:
    """Label articles with a fitted model: probability of fake, prediction and type name."""
    out = scored(model, articles)
    return out.select(key, "probability", "prediction",
                      F.when(F.col("prediction") == 1.0, F.lit(FAKE)).otherwise(F.lit(RELIABLE))
                      .alias("predicted_type"))


def checked_submissions(submissions: DataFrame, checks: DataFrame) -> DataFrame:
    """Submissions whose last fact check found them fake or reliable, with that ``verdict``.

    The last check has the latest ``checked_at``, then the largest ``check_id``.
    """
    last = keep_first(checks.select("item_id", "checked_at", "check_id", "verdict"), ["item_id"],
                      [F.col("checked_at").isNull(), -F.unix_micros("checked_at"), -F.col("check_id")])
    return submissions.join(last.where(F.col("verdict").isin(FAKE, RELIABLE)).select("item_id", "verdict"),
                            "item_id")


def repeated_submissions(submissions: DataFrame) -> DataFrame:
    """Submissions whose content (not NULL, not only white space) equals an earlier
    submission's, with that first submission; their scores can be reused instead of recomputed.

    Earlier means smaller ``submitted_at``, then smaller ``item_id``. The first submission per
    content is one partial-and-final aggregate keyed by a hash of the content and the content.
    """
    distinct = submissions.dropDuplicates(["item_id"]).filter(
        F.col("content").isNotNull() & ~F.col("content").rlike(f"^{WHITESPACE_CLASS}*\\z"))
    keyed = distinct.select("item_id", "submitted_at", "content",
                            F.xxhash64("content").alias("content_hash"))
    first = keep_first(keyed, ["content_hash", "content"],
                       [F.col("submitted_at"), F.col("item_id")]).select(
        "content_hash", "content", F.col("item_id").alias("first_item_id"),
        F.col("submitted_at").alias("first_submitted_at"))
    return (keyed.join(first, ["content_hash", "content"], "inner")
            .filter(F.col("item_id") != F.col("first_item_id"))
            .select("item_id", "submitted_at", "first_item_id", "first_submitted_at"))


REPEATED_SUBMISSIONS_SQL = """
WITH d AS (SELECT DISTINCT item_id, submitted_at, content FROM new_articles
           WHERE content IS NOT NULL AND NOT regexp_full_match(content, '[ \\t\\n\\r\\v\\f]*')),
f AS (SELECT content, item_id AS first_item_id, submitted_at AS first_submitted_at FROM (
          SELECT *, row_number() OVER (PARTITION BY content ORDER BY submitted_at, item_id) AS rn
          FROM d) WHERE rn = 1)
SELECT item_id, submitted_at, first_item_id, first_submitted_at
FROM d JOIN f USING (content) WHERE item_id <> first_item_id"""


def classify_new(model_path: str, articles: DataFrame, key: str = "item_id") -> DataFrame:
    """Load a saved model and label unlabelled articles with it (nothing is refitted)."""
    return classify(load_model(model_path), articles, key)


def save_model(model: PipelineModel, root: str) -> str:
    """Save the fitted pipeline as the new current version under ``root``; earlier versions
    stay on disk but are no longer loaded. Returns the version's folder."""
    return versioned.save_model_version(model, root)


def load_model(root: str) -> PipelineModel:
    """The current saved pipeline under ``root``."""
    spark = SparkSession.getActiveSession()
    model = versioned.load_model_version(spark, root)
    if model is None:
        raise FileNotFoundError(f"no saved model under {root}")
    return model


def has_model(spark: SparkSession, root: str) -> bool:
    return versioned.current_path(spark, root, versioned.MODEL_DONE) is not None
