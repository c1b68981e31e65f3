"""One function per job, taking a session and the folder that holds the tables.

Each reads the tables it needs by name (``articles``, ``predictions``, ``feed_files``,
``new_articles``, ``saved_searches``), runs the job over all of their rows, and returns the
result as a DataFrame. Jobs that must write (splits, models, result tables) write under the
session's workspace (``credence.session.workspace``), in a new folder per run unless the output
is meant to be shared, such as the model that later jobs load.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import uuid

from credence.functions.labels import label_value
from credence.functions.timestamps import utc_month
from credence.plans import (distinct_store, domains, explore, feed, features, metrics, prepare, profile, rescoring,
                            search_index, split_updates, training)
from credence.plans import model as M
from credence.session import fresh_folder, workspace
from credence.sources import batches, csv_corpus, prediction_store, versioned
from credence.sources.splits import read_splits, write_splits
from credence.sources.tables import (CORPUS_SCHEMA, FEED_FILES_SCHEMA, NEW_ARTICLES_SCHEMA,
                                     PREDICTIONS_SCHEMA, read_table)
from credence.streaming import jobs as streams
from credence.streaming.runner import table_stream


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.select_articles(read_table(spark, folder, "articles"))


# --- Preparation ---

def exclude_uncertain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows whose label is not NULL, political or unreliable (exact match), repeats kept."""
    return prepare.exclude_uncertain_labels(_articles(spark, folder))


def collapse_fake_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows with the eight unreliable-source labels renamed to fake."""
    return prepare.collapse_fake_labels(_articles(spark, folder))


def split_by_fake_label(spark: SparkSession, folder: str) -> DataFrame:
    """Relabelled rows tagged fake or other, so each side can be handled on its own."""
    return prepare.split_by_fake_label(prepare.collapse_fake_labels(_articles(spark, folder)))


def balance_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Certain, relabelled rows with the fake class halved by a seeded Bernoulli sample."""
    articles = prepare.exclude_uncertain_labels(_articles(spark, folder))
    return prepare.balance_classes(prepare.collapse_fake_labels(articles))


def deduplicate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """One corpus row per exact (title, content): smallest numeric id, then smallest type."""
    return prepare.deduplicate_articles(_articles(spark, folder))


def deduplicate_with_feed(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """One row per exact (title, content) of the corpus and its feed deliveries.

    ``store`` names a store of distinct articles that already holds the corpus. The deliveries are then compared
    with its digests only. By default a new store is filled from the corpus first.
    """
    if store is None:
        store = fresh_folder(spark, "distinct-articles")
        distinct_store.add_articles(_articles(spark, folder), store)
    distinct_store.add_articles(feed.ingest_feed_files(_feed(spark, folder)), store)
    return distinct_store.distinct_articles(spark, store)


def drop_incomplete_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows with title, type and content present and type not unknown."""
    return prepare.drop_incomplete_articles(_articles(spark, folder))


def keep_binary_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Relabelled rows labelled exactly fake or reliable: the classifier's two classes."""
    return prepare.keep_binary_labels(prepare.collapse_fake_labels(_articles(spark, folder)))


def assign_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated articles with their train, val or test split, decided by id."""
    deduplicated = prepare.deduplicate_articles(_articles(spark, folder))
    return prepare.assign_splits(deduplicated).select("id", "title", "content", "split")


def sample_rows(spark: SparkSession, folder: str, fraction: float = 0.05) -> DataFrame:
    """Seeded Bernoulli sample of the deduplicated articles (nested across fractions)."""
    return prepare.sample_rows(prepare.deduplicate_articles(_articles(spark, folder)), fraction)


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated articles numbered 1..n in a seeded random order."""
    return prepare.shuffle_rows(prepare.deduplicate_articles(_articles(spark, folder)))


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first n corpus rows by numeric id, for a quick look."""
    return prepare.preview_rows(read_table(spark, folder, "articles"), n)


def prepare_splits(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Prepare the corpus, write the splits as Parquet partitioned by split, report the fake
    and reliable counts per split beside them, and return the written rows.

    The splits go to ``output/splits`` and the counts to ``output/class_counts``, each as a new
    version; the counts are taken from the written splits, not recomputed from the corpus.
    """
    output = output or f"{workspace(spark)}/prepared-{_tag(folder)}"
    return _written_splits(spark, read_table(spark, folder, "articles"), output)


def _written_splits(spark: SparkSession, corpus: DataFrame, output: str) -> DataFrame:
    write_splits(prepare.prepare_splits(corpus), f"{output}/splits")
    written = read_splits(spark, f"{output}/splits")
    versioned.write_version(prepare.split_class_counts(written), f"{output}/class_counts")
    return written


def prepare_delivered_articles(spark: SparkSession, folder: str) -> DataFrame:
    """``prepare_splits`` for the valid records of the delivered CSV files in ``feed_files``."""
    return _written_splits(spark, feed.ingest_feed_files(_feed(spark, folder)),
                           f"{workspace(spark)}/prepared-deliveries-{_tag(folder)}")


def prepare_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``prepare_splits`` for the valid records of a folder of header-named CSV files.

    Every file is read by many tasks, so the folder may hold one large dump beside small deliveries.
    """
    return _written_splits(spark, feed.valid_file_records(spark, folder),
                           f"{workspace(spark)}/prepared-csv-{_tag(folder)}")


def split_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fake and reliable articles per split, as reported by the preparation job."""
    output = f"{workspace(spark)}/prepared-{_tag(folder)}"
    prepare_splits(spark, folder, output)
    return versioned.read_current(spark, f"{output}/class_counts")


def update_splits_from_feed(spark: SparkSession, folder: str, splits: str | None = None) -> DataFrame:
    """Bring written splits up to date with the delivered files of ``feed_files`` and return what changed.

    ``splits`` names the folder of splits that were prepared from the newest version of each article; by
    default they are written first.
    """
    corpus = read_table(spark, folder, "articles")
    work = fresh_folder(spark, "split-updates")
    if splits is None:
        splits = f"{work}/splits"
        write_splits(split_updates.resolved_splits(corpus), splits)
    changes = split_updates.split_changes(corpus, feed.ingest_feed_files(_feed(spark, folder)), work)
    split_updates.apply_changes(changes, splits)
    return changes


# --- Corpus profiles ---

def raw_label_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact raw label value and what preparation does with it."""
    return profile.raw_label_profile(read_table(spark, folder, "articles"))


def labelled_article_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fake and reliable rows before balancing and their shares: the balancing input."""
    return profile.labelled_article_counts(_articles(spark, folder))


def domain_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per normalised domain and collapsed label, with each domain's corpus share."""
    return profile.domain_label_counts(read_table(spark, folder, "articles"))


def duplicate_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates whose copies disagree on the label, with the label deduplication keeps."""
    return profile.duplicate_label_conflicts(read_table(spark, folder, "articles"))


def corpus_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, empty and white-space-only values per corpus column."""
    return profile.corpus_null_profile(read_table(spark, folder, "articles"))


def approx_distinct_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and a HyperLogLog estimate of distinct articles per collapsed label."""
    return profile.approx_distinct_articles(read_table(spark, folder, "articles"))


def label_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Fake and reliable balance of the corpus per scrape month."""
    return profile.label_share_by_month(read_table(spark, folder, "articles"))


def latest_article_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of each article id and how many versions it has."""
    return profile.latest_article_versions(read_table(spark, folder, "articles"))


# --- Model-run metrics over stored predictions ---

def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "predictions")


def roc_auc_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of each model run's stored scores."""
    return metrics.roc_auc_by_run(_predictions(spark, folder))


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of each run from sketches of its scores, for runs too large to sort."""
    return metrics.roc_auc_binned(_predictions(spark, folder))


def accuracy_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct predictions of each model run."""
    return metrics.accuracy_by_run(_predictions(spark, folder))


def confusion_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per run by actual and predicted type."""
    return metrics.confusion_by_run(_predictions(spark, folder))


def calibration_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed fake share per run and probability decile."""
    return metrics.calibration_by_run(_predictions(spark, folder))


def domain_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Error rate of stored predictions per publishing domain of the scored article."""
    return metrics.domain_error_rates(_predictions(spark, folder),
                                      read_table(spark, folder, "articles"))


def precision_recall_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of each run at every threshold, to choose a better cut than 0.5."""
    return metrics.precision_recall_by_run(_predictions(spark, folder))


def compare_model_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Articles that each run newly gets right or wrong against the run before."""
    return metrics.compare_model_runs(_predictions(spark, folder))


def repeated_prediction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """pred_ids appended to the predictions table more than once."""
    return metrics.repeated_prediction_rows(_predictions(spark, folder))


# --- Explorer ---

def search_all(spark: SparkSession, folder: str, term: str | None = "update") -> DataFrame:
    """Stored predictions whose searched text contains ``term``, ignoring case."""
    return explore.search_all(_predictions(spark, folder), term)


def indexed_search(spark: SparkSession, folder: str, term: str | None = "update") -> DataFrame:
    """``search_all`` through a stored index, which names the files that can hold ``term``.

    The first call for a folder stores and indexes its predictions; later ones only search.
    """
    index = f"{workspace(spark)}/search-index-{_tag(folder)}"
    if batches.committed(spark, index) is None:
        search_index.add_to_index(_predictions(spark, folder), index)
    return search_index.search(spark, index, term).select("pred_id", "title", "type")


def search_title(spark: SparkSession, folder: str, term: str | None = "update") -> DataFrame:
    """Stored predictions whose title contains ``term``, ignoring case."""
    return explore.search_title(_predictions(spark, folder), term)


def filter_outcome(spark: SparkSession, folder: str, outcome: str = "incorrect") -> DataFrame:
    """Stored predictions the model got right (``correct``) or wrong (``incorrect``)."""
    return explore.filter_outcome(_predictions(spark, folder), outcome)


def decode_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored prediction with its type name for readers."""
    return explore.decode_predictions(_predictions(spark, folder))


def add_snippet(spark: SparkSession, folder: str) -> DataFrame:
    """A snippet of at most 200 characters plus an ellipsis per stored article."""
    return explore.add_snippet(_predictions(spark, folder))


def sort_results(spark: SparkSession, folder: str, key: str = "title",
                 direction: str = "ascending") -> DataFrame:
    """All stored predictions numbered in title or type order, ties by pred_id."""
    return explore.sort_results(_predictions(spark, folder), key, direction)


def first_pages(spark: SparkSession, folder: str, key: str = "title",
                direction: str = "ascending", pages: int = 2) -> DataFrame:
    """The first ``pages`` pages of twenty sorted stored predictions."""
    return explore.first_pages(_predictions(spark, folder), key, direction, pages)


def count_matches(spark: SparkSession, folder: str, term: str | None = "", scope: str = "all",
                  outcome: str = "all") -> DataFrame:
    """How many stored predictions an explorer request matches before paging."""
    return explore.count_matches(_predictions(spark, folder), term, scope, outcome)


def explore_predictions(spark: SparkSession, folder: str, term: str | None = "",
                        scope: str = "all", outcome: str = "all", sort_key: str | None = None,
                        direction: str | None = "ascending", pages: int = 1) -> DataFrame:
    """One explorer request's listing: search, outcome filter, sort and pages."""
    return explore.explore_predictions(_predictions(spark, folder), term, scope, outcome,
                                       sort_key, direction, pages)


def article_detail(spark: SparkSession, folder: str, ids: Sequence[int] | None = None) -> DataFrame:
    """Full records of the stored predictions with the given pred_ids; without ``ids``, those of
    the first page of the default listing."""
    predictions = _predictions(spark, folder)
    if ids is not None:
        return explore.article_detail_for_ids(predictions, list(ids))
    listing = explore.explore_predictions(predictions)
    return explore.article_detail(predictions, listing)


def saved_search_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The listing of every saved explorer request, answered together."""
    return explore.saved_search_listings(_predictions(spark, folder),
                                         read_table(spark, folder, "saved_searches"))


def saved_search_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of every saved explorer request before paging."""
    return explore.saved_search_counts(_predictions(spark, folder),
                                       read_table(spark, folder, "saved_searches"))


# --- Text features ---

def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return features.documents(_predictions(spark, folder))


def tokenize_content(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased white-space tokens of each stored article's content."""
    return features.tokenize_content(_documents(spark, folder))


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts in 10,000 hashed buckets per stored article."""
    return features.hashed_term_counts(_documents(spark, folder))


def document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and idf of every hashed bucket over the stored articles."""
    return features.document_frequencies(_documents(spark, folder))


def tfidf_vectors(spark: SparkSession, folder: str,
                  fit_runs: tuple[int, ...] = (101, 102, 103, 104, 105),
                  applied_runs: tuple[int, ...] = (106,)) -> DataFrame:
    """TF-IDF weights of the ``applied_runs`` articles under idf fitted on ``fit_runs`` only,
    so the applied documents never inform the weights."""
    predictions = _predictions(spark, folder)
    fitted, applied = (features.documents(predictions.filter(F.col("run_id").isin(*runs)))
                       for runs in (fit_runs, applied_runs))
    return features.tfidf_vectors(fitted, applied)


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of complete articles indexed by frequency, most frequent first."""
    return features.index_labels(read_table(spark, folder, "articles"))


def strip_non_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus text columns with every non-ASCII character removed, for export."""
    return features.strip_corpus_text(read_table(spark, folder, "articles"))


def export_clean_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored predictions and their tokens with non-ASCII characters removed."""
    return features.export_clean_predictions(_predictions(spark, folder))


# --- Model training and scoring ---

def prepared_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared articles with their splits, computed from the corpus (not written)."""
    return prepare.prepare_splits(read_table(spark, folder, "articles"))


def _tag(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def model_path(spark: SparkSession, folder: str, name: str = "reliability") -> str:
    """Where the tuned model fitted from ``folder``'s corpus is kept for later scoring jobs."""
    return f"{workspace(spark)}/models/{name}-{_tag(folder)}"


def assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Training articles with their cross-validation fold, decided by id."""
    return training.assign_folds(prepared_articles(spark, folder))


def fit_classifier(spark: SparkSession, folder: str, max_iter: int = 100, reg_param: float = 0.1,
                   elastic_net_param: float = 0.0) -> DataFrame:
    """Regression weights per bucket (intercept as -1) fitted on all training articles."""
    return training.fit_classifier(prepared_articles(spark, folder),
                                   M.GridPoint(max_iter, reg_param, elastic_net_param))


def evaluate_from_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Quality on each written split of a model trained on the training split alone."""
    return training.evaluate_splits(prepare_splits(spark, folder))


def explain_model_words(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's weight for every word of the training articles."""
    return training.explain_model_words(prepare_splits(spark, folder))


def cross_validate_grid(spark: SparkSession, folder: str, fraction: float = 0.05) -> DataFrame:
    """Mean 3-fold ROC AUC of every point of the 27-point grid."""
    return M.grid_table(spark, training.tune(prepared_articles(spark, folder), fraction))


def grid_search_best(spark: SparkSession, folder: str, fraction: float = 0.05) -> DataFrame:
    """The best grid point, refitted on all training rows, saved and tested."""
    prepared = prepare_splits(spark, folder)
    result = training.tune(prepared, fraction)
    M.save_model(result.model, model_path(spark, folder, "grid-search"))
    return training.best_point_report(prepared, result, fraction)


def train_and_evaluate(spark: SparkSession, folder: str, fraction: float = 0.05) -> DataFrame:
    """Tune, save the model for later scoring, report, and publish the scored test rows."""
    run = fresh_folder(spark, "training")
    return training.train_and_evaluate(
        prepare_splits(spark, folder), model_path(spark, folder), f"{run}/report",
        predictions_path=f"{workspace(spark)}/predictions-{_tag(folder)}", fraction=fraction)


def fit_text_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model once with fixed parameters, save it, and score the validation split."""
    return training.fit_text_model(prepare_splits(spark, folder),
                                   model_path(spark, folder, "fixed-parameters"))


def _saved_model(spark: SparkSession, folder: str):
    path = model_path(spark, folder)
    if not M.has_model(spark, path):
        train_and_evaluate(spark, folder)
    return M.load_model(path)


def repeated_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions repeating an earlier submission's content, with the first one."""
    return M.repeated_submissions(read_table(spark, folder, "new_articles"))


def classify_new_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Score every submission with the saved model and write the labels to a results table."""
    # Repeats are dropped after scoring, which spares a shuffle of all text.
    labelled = M.classify(_saved_model(spark, folder), read_table(spark, folder, "new_articles"))
    labelled = labelled.dropDuplicates(["item_id"])
    output = fresh_folder(spark, "classified")
    labelled.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def score_changed_articles(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Score every labelled article that has no stored score of its present text: id, reason, probability
    and prediction.

    ``store`` is the table that the scores are appended to. Give the same one to every run, and each scores
    only what is new or changed since; by default a run starts a table of its own.
    """
    return rescoring.score_changed_articles(read_table(spark, folder, "articles"), _predictions(spark, folder),
                                            _saved_model(spark, folder), store or fresh_folder(spark, "added-scores"))


def live_accuracy_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How often the saved model agrees with the fact checks of submissions, per month (UTC)."""
    checked = M.checked_submissions(read_table(spark, folder, "new_articles"),
                                    read_table(spark, folder, "fact_checks"))
    rows = checked.select("item_id", "content", utc_month(F.col("submitted_at")).alias("month"),
                          label_value(F.col("verdict")).alias("label"))
    scored = M.scored(_saved_model(spark, folder), rows).drop("content").dropDuplicates(["item_id"])
    return metrics.quality_by_group(scored, "month").select("month", "n", "n_fake", "accuracy", "auc")


def rate_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Per publishing domain, how much of its output the saved model calls fake."""
    return domains.rate_domains(read_table(spark, folder, "articles"), _saved_model(spark, folder))


def retrain_with_verdicts(spark: SparkSession, folder: str, cutoff: str = "2017-10-01 00:00:00") -> DataFrame:
    """Whether learning from the fact checks before ``cutoff`` (UTC) makes the model better on later submissions.

    The model that learned from them is saved under its own name; the present one stays in use.
    """
    return training.retrain_with_verdicts(
        prepared_articles(spark, folder), read_table(spark, folder, "new_articles"),
        read_table(spark, folder, "fact_checks"), cutoff, model_path(spark, folder, "with-verdicts"),
        fresh_folder(spark, "retraining"))


# --- Feed ingestion ---

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_files")


def feed_store(spark: SparkSession, folder: str) -> str:
    """The corpus store that feed deliveries for ``folder``'s corpus are appended to."""
    return f"{workspace(spark)}/feed-store-{_tag(folder)}"


def ingest_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append the valid rows of files not ingested before to the corpus store, quarantine the
    rejects, and return every valid row of the counted deliveries."""
    deliveries = _feed(spark, folder)
    store = feed_store(spark, folder)
    feed.ingest_into(deliveries, store, uuid.uuid4().hex)
    # The store now holds every counted delivery of this feed, parsed once; read them back
    # instead of splitting the bodies again.
    return feed.rows_of_deliveries(spark, store, deliveries)


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected record of the counted feed deliveries, with its reason."""
    return feed.feed_quarantine(_feed(spark, folder))


def feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered feed file: repeat status, records, accepted, rejected, revisions."""
    return feed.feed_file_summary(_feed(spark, folder), read_table(spark, folder, "articles"))


def merge_feed_into_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert valid feed rows into the corpus and write the result as a new table version."""
    merged = feed.merge_feed_into_corpus(read_table(spark, folder, "articles"),
                                         feed.ingest_feed_files(_feed(spark, folder)))
    return versioned.write_version(merged, f"{workspace(spark)}/corpus-{_tag(folder)}")


# --- Exports and the predictions store ---

def export_corpus_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as header-named CSV files and return the rows read back from them."""
    root = f"{workspace(spark)}/corpus-csv-{_tag(folder)}"
    csv_corpus.export_corpus_csv(read_table(spark, folder, "articles"), root)
    return csv_corpus.read_corpus_csv(spark, csv_corpus.current_export(spark, root))


def publish_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty predictions table, append every stored prediction to it twice (two
    jobs), and read the table back."""
    target = fresh_folder(spark, "published-predictions")
    prediction_store.create_predictions_table(spark, target)
    rows = _predictions(spark, folder)
    prediction_store.append_predictions(rows, target)
    prediction_store.append_predictions(rows, target)
    return prediction_store.read_predictions(spark, target)


def upsert_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every stored prediction into a store keyed by pred_id, then upsert them again:
    the second write replaces each stored row by key, so the store keeps one row per pred_id."""
    root = fresh_folder(spark, "keyed-predictions")
    rows = _predictions(spark, folder)
    prediction_store.upsert_predictions(spark, rows, root)
    return prediction_store.upsert_predictions(spark, rows, root)


# --- Streaming jobs: process what has arrived, resumable from their checkpoints ---

def _stream_folder(spark: SparkSession, folder: str, name: str) -> str:
    """Where a stream over ``folder`` keeps its output and progress, so that a restart resumes."""
    return f"{workspace(spark)}/streams/{name}-{_tag(folder)}"


def stream_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Collapsed label counts kept by a stream over the corpus, resumable."""
    run = _stream_folder(spark, folder, "label-counts")
    articles = table_stream(spark, folder, "articles", CORPUS_SCHEMA)
    return streams.label_counts(articles, f"{run}/counts", f"{run}/checkpoint")


def stream_deduplicate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (title, content) emitted once by a stream over the corpus."""
    run = _stream_folder(spark, folder, "deduplicate")
    articles = table_stream(spark, folder, "articles", CORPUS_SCHEMA)
    return streams.deduplicate_articles(articles, f"{run}/pairs", f"{run}/checkpoint",
                                        digest_state=True)


def stream_ingest_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Feed deliveries ingested by a stream, each valid row once across restarts."""
    run = _stream_folder(spark, folder, "feed")
    deliveries = table_stream(spark, folder, "feed_files", FEED_FILES_SCHEMA)
    return streams.ingest_feed_files(deliveries, f"{run}/store", f"{run}/checkpoint")


def stream_classify_new_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions scored by a stream with the saved model, each item once.

    A new version of the model starts over, so all scores come from one model.
    """
    model = _saved_model(spark, folder)
    version = versioned.current_path(spark, model_path(spark, folder), versioned.MODEL_DONE)
    run = _stream_folder(spark, folder, "classify") + "/" + version.rsplit("/", 1)[-1]
    submissions = table_stream(spark, folder, "new_articles", NEW_ARTICLES_SCHEMA)
    return streams.classify_new_articles(submissions, model, f"{run}/classified",
                                         f"{run}/checkpoint")


def stream_search_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Newly scored articles that match a saved search, each announced once to the search, resumable."""
    run = _stream_folder(spark, folder, "search-alerts")
    predictions = table_stream(spark, folder, "predictions", PREDICTIONS_SCHEMA)
    return streams.search_alerts(predictions, read_table(spark, folder, "saved_searches"), f"{run}/alerts",
                                 f"{run}/checkpoint")
