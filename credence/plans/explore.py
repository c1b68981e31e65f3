"""The predictions explorer: search, outcome filter, sort, pages, detail and counts.

A request is ``(term, scope, outcome, sort_key, direction, pages)``. A row matches when the
lower-cased term is a literal substring of the lower-cased searched text: for scope ``all``,
``title || ' ' || type || ' ' || content || ' ' || p`` with ``p`` the prediction as integer text;
for scope ``title``, the title. Outcome ``correct`` keeps rows whose decoded prediction equals
the actual type, ``incorrect`` the rest. Rows are ordered by the sort key in code-point order
(reversed when descending), ties and unsorted rows by ``pred_id``. A listing is the first
``20 * pages`` rows.

One request is a lazy plan: scan -> filter -> top-k (each task keeps its best ``k`` rows) ->
project. Saved requests are answered together: predictions are joined to the requests whose
term's rarest trigram they hold, with the match as a further join condition; the request table
is broadcast behind a size check. Listings keep each request's first rows with a window group limit that trims each task's output per request
before the shuffle, and counts aggregate map-side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.functions.labels import decode_prediction
from credence.functions.text import prediction_text, snippet
from credence.functions.trigrams import trigrams
from credence.operators.ordering import with_positions
from credence.plans.metrics import distinct_predictions
from credence.session import fresh_folder

PAGE_SIZE = 20
# Saved requests broadcast to every task in one piece; beyond this they go in several pieces.
MAX_BROADCAST_REQUESTS = 20000
TRIGRAM_SAMPLE = 10_000


def searched_text(scope: str = "all") -> Column:
    """The lower-cased text a term is looked up in."""
    if scope == "title":
        return F.lower(F.coalesce(F.col("title"), F.lit("")))
    return F.lower(F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" "),
                            F.coalesce(F.col("type"), F.lit("")), F.lit(" "),
                            F.coalesce(F.col("content"), F.lit("")), F.lit(" "),
                            prediction_text(F.col("prediction"))))


def matches(term: str | None, scope: str = "all") -> Column:
    """Literal, case-insensitive substring match; the empty term matches every row."""
    return searched_text(scope).contains(F.lower(F.lit(term or "")))


def is_correct() -> Column:
    """Decoded prediction equals the actual type."""
    return decode_prediction(F.col("prediction")).eqNullSafe(F.col("type"))


def outcome_filter(outcome: str = "all") -> Column:
    if outcome == "correct":
        return is_correct()
    if outcome == "incorrect":
        return ~is_correct()
    return F.lit(True)


def search_all(predictions: DataFrame, term: str | None = "update") -> DataFrame:
    return predictions.filter(matches(term, "all")).select("pred_id", "title", "type")


def search_title(predictions: DataFrame, term: str | None = "update") -> DataFrame:
    return predictions.filter(matches(term, "title")).select("pred_id", "title", "type")


def filter_outcome(predictions: DataFrame, outcome: str = "incorrect") -> DataFrame:
    return predictions.filter(outcome_filter(outcome)).select("pred_id", "title", "type")


def decode_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.select("pred_id", "prediction",
                              decode_prediction(F.col("prediction")).alias("predicted_type"))


def add_snippet(predictions: DataFrame) -> DataFrame:
    # Cut first: dropping repeats then shuffles snippets instead of whole articles.
    return distinct_predictions(
        predictions.select("pred_id", snippet(F.col("content")).alias("snippet")))


def sort_order(sort_key: str | None, direction: str | None = "ascending") -> list[Column]:
    """Listing order: the key in code-point order (reversed when descending), then pred_id."""
    if sort_key not in ("title", "type"):
        return [F.col("pred_id").asc()]
    key = F.col(sort_key)
    key = key.desc_nulls_last() if direction == "descending" else key.asc_nulls_first()
    return [key, F.col("pred_id").asc()]


def sort_results(predictions: DataFrame, key: str = "title",
                 direction: str = "ascending") -> DataFrame:
    """Every row with its position 1..n in the listing order."""
    rows = predictions.select("pred_id", "title", "type")
    ranked = with_positions(rows, sort_order(key, direction))
    return ranked.select(F.col("position").cast("int"), "pred_id", "title", "type")


def _top(rows: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows with positions 1..k.

    ``orderBy().limit(k)`` plans as a top-k: each task keeps only its best ``k`` rows and at
    most ``k`` are merged, so numbering them in one window is bounded by ``k``.
    """
    top = rows.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_pages(predictions: DataFrame, key: str = "title", direction: str = "ascending",
                pages: int = 2) -> DataFrame:
    rows = predictions.select("pred_id", "title", "type")
    return _top(rows, sort_order(key, direction), PAGE_SIZE * pages).select(
        "position", "pred_id", "title", "type")


def _request_filter(term: str | None, scope: str, outcome: str) -> Column:
    return matches(term, scope) & outcome_filter(outcome)


def count_matches(predictions: DataFrame, term: str | None = "", scope: str = "all",
                  outcome: str = "all") -> DataFrame:
    return predictions.filter(_request_filter(term, scope, outcome)).agg(
        F.count(F.lit(1)).alias("n"))


def explore_predictions(predictions: DataFrame, term: str | None = "", scope: str = "all",
                        outcome: str = "all", sort_key: str | None = None,
                        direction: str | None = "ascending", pages: int = 1) -> DataFrame:
    """One listing: matching rows in order, first ``20 * pages``, with decoded type and snippet."""
    rows = (predictions.filter(_request_filter(term, scope, outcome))
            .select("pred_id", "title", decode_prediction(F.col("prediction"))
                    .alias("predicted_type"), "type", snippet(F.col("content")).alias("snippet")))
    return _top(rows, sort_order(sort_key, direction), PAGE_SIZE * pages).select(
        "position", "pred_id", "title", "predicted_type", "type", "snippet")


def article_detail(predictions: DataFrame, chosen: DataFrame) -> DataFrame:
    """Full stored record of each chosen ``pred_id`` present, once however often it repeats.

    ``chosen`` holds the requested ids in a ``pred_id`` column; it is a semi join, so the
    requests can come from another job (such as the rows of a listing).
    """
    present = predictions.join(chosen.select("pred_id").distinct(), "pred_id", "left_semi")
    return distinct_predictions(present).select(
        "pred_id", "title", decode_prediction(F.col("prediction")).alias("predicted_type"),
        "type", "content")


def article_detail_for_ids(predictions: DataFrame, ids: list[int]) -> DataFrame:
    chosen = predictions.sparkSession.createDataFrame([(int(i),) for i in ids], "pred_id bigint")
    return article_detail(predictions, chosen)


# --- Saved requests, answered together ---

def _prepared_predictions(predictions: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Per prediction, everything a request needs, computed once rather than per request."""
    return predictions.select(
        "pred_id", "title", "type", *also,
        searched_text("all").alias("__all"), searched_text("title").alias("__title"),
        is_correct().alias("__correct"),
        decode_prediction(F.col("prediction")).alias("predicted_type"),
        snippet(F.col("content")).alias("snippet"))


def _prepared_requests(searches: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    return searches.select(
        "search_id", *also, F.lower(F.coalesce(F.col("term"), F.lit(""))).alias("__term"),
        F.col("scope").alias("__scope"), F.col("outcome").alias("__outcome"),
        F.col("sort_key").alias("__sort_key"),
        F.coalesce(F.col("direction"), F.lit("ascending")).alias("__direction"),
        F.col("pages").alias("__pages"))


def _pair_condition() -> Column:
    text = F.when(F.col("__scope") == "title", F.col("__title")).otherwise(F.col("__all"))
    outcome = (F.when(F.col("__outcome") == "correct", F.col("__correct"))
               .when(F.col("__outcome") == "incorrect", ~F.col("__correct"))
               .otherwise(F.lit(True)))
    return text.contains(F.col("__term")) & outcome


def _request_pieces(requests: DataFrame) -> list[DataFrame]:
    """The request table in pieces small enough to broadcast; together they hold every row."""
    n = requests.count()
    pieces = max(1, math.ceil(n / MAX_BROADCAST_REQUESTS))
    if pieces == 1:
        return [requests]
    piece = F.pmod(F.xxhash64("search_id"), F.lit(pieces))
    return [requests.filter(piece == i) for i in range(pieces)]


def _rarest_trigrams(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """search_id and the trigram of its term that the fewest of some sample rows hold.

    Any trigram of a term finds all its matches, so the sample decides about speed only.
    """
    own = requests.select("search_id", F.explode(trigrams(F.col("__term"))).alias("__trigram"))
    sample = predictions.select(searched_text("all").alias("text")).limit(TRIGRAM_SAMPLE)
    counts = sample.select(F.explode(trigrams(F.col("text"))).alias("__trigram")).groupBy("__trigram").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "__trigram")
    return own.join(counts, "__trigram", "left").groupBy("search_id").agg(F.min(rarity)["__trigram"].alias("__trigram"))


def _matched_pairs(predictions: DataFrame, searches: DataFrame, of_predictions: Sequence[str] = (),
                   of_searches: Sequence[str] = ()) -> DataFrame:
    """Every prediction with each request that it matches.

    Predictions meet the requests whose rarest trigram they hold, and only those are compared. Terms of
    one or two bytes have no trigram and are compared with every prediction. ``of_predictions`` and
    ``of_searches`` name further columns to keep.
    """
    prepared, requests = _prepared_predictions(predictions, of_predictions), _prepared_requests(searches, of_searches)
    chosen = _rarest_trigrams(predictions, requests)
    folder = fresh_folder(predictions.sparkSession, "request_trigrams")
    chosen.write.parquet(folder)
    chosen = predictions.sparkSession.read.schema(chosen.schema).parquet(folder)
    wanted = [row[0] for row in chosen.select("__trigram").distinct().collect()]  # below 2^24 in any case
    pairs = []
    if wanted:
        by_trigram = prepared.withColumn("__trigram", F.explode(trigrams(F.col("__all"), wanted)))
        pairs += [by_trigram.join(F.broadcast(piece), (by_trigram["__trigram"] == piece["__own"]) & _pair_condition())
                  for piece in _request_pieces(requests.join(chosen.withColumnRenamed("__trigram", "__own"), "search_id"))]
    pairs += [prepared.join(F.broadcast(piece), _pair_condition())
              for piece in _request_pieces(requests.where(F.octet_length("__term") < 3))]
    return reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), pairs)


def saved_search_counts(predictions: DataFrame, searches: DataFrame) -> DataFrame:
    """Matches of every saved request before paging; 0 when nothing matches."""
    counts = (_matched_pairs(predictions, searches).groupBy("search_id")
              .agg(F.count(F.lit(1)).alias("n")))
    return (searches.select("search_id").join(counts, "search_id", "left")
            .select("search_id", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def search_alerts(predictions: DataFrame, searches: DataFrame) -> DataFrame:
    """search_id and article_id of the articles with a prediction that a saved search matches and that was
    scored after the search was saved. Sorting and pages have no effect."""
    pairs = _matched_pairs(predictions, searches, ["article_id", "scored_at"], ["created_at"])
    return pairs.where("scored_at > created_at").select("search_id", "article_id").distinct()


def saved_search_listings(predictions: DataFrame, searches: DataFrame) -> DataFrame:
    """The listing of every saved request: one row per (search_id, position)."""
    max_pages = searches.agg(F.max("pages")).first()[0] or 0
    pairs = _matched_pairs(predictions, searches)
    key = (F.when(F.col("__sort_key") == "title", F.col("title"))
           .when(F.col("__sort_key") == "type", F.col("type")))
    descending = F.col("__direction") == "descending"
    order = Window.partitionBy("search_id").orderBy(
        F.when(~descending, key).asc_nulls_first(), F.when(descending, key).desc_nulls_last(),
        F.col("pred_id").asc())
    ranked = pairs.withColumn("position", F.row_number().over(order))
    # A literal bound lets Spark trim each task's rows per request before the shuffle.
    ranked = ranked.filter(F.col("position") <= PAGE_SIZE * max_pages)
    return (ranked.filter(F.col("position") <= PAGE_SIZE * F.col("__pages"))
            .select("search_id", F.col("position").cast("int"), "pred_id", "title",
                    "predicted_type", "type", "snippet"))


# --- The same requests stated in SQL for DuckDB, over ``predictions`` and ``saved_searches``. ---

def _all_text_sql(alias: str = "") -> str:
    """The searched text of scope ``all`` in DuckDB; ``alias`` qualifies the columns."""
    a = f"{alias}." if alias else ""
    return (f"lower(coalesce({a}title, '') || ' ' || coalesce({a}type, '') || ' ' || "
            f"coalesce({a}content, '') || ' ' || "
            f"coalesce(CAST(CAST({a}prediction AS BIGINT) AS VARCHAR), ''))")


def _decoded_sql(alias: str = "") -> str:
    a = f"{alias}." if alias else ""
    return f"CASE WHEN {a}prediction = 0.0 THEN 'reliable' ELSE 'fake' END"


def _snippet_sql(alias: str = "") -> str:
    a = f"{alias}." if alias else ""
    return (f"CASE WHEN length({a}content) > 200 THEN substr({a}content, 1, 200) || '...' "
            f"ELSE {a}content END")


_ALL_TEXT = _all_text_sql()
_DECODED = _decoded_sql()
_SNIPPET = _snippet_sql()

SEARCH_ALL_SQL = f"""
SELECT pred_id, title, type FROM predictions WHERE contains({_ALL_TEXT}, lower('update'))"""

SEARCH_TITLE_SQL = """
SELECT pred_id, title, type FROM predictions WHERE contains(lower(coalesce(title, '')), 'update')"""

FILTER_OUTCOME_SQL = f"""
SELECT pred_id, title, type FROM predictions WHERE {_DECODED} IS DISTINCT FROM type"""

DECODE_PREDICTION_SQL = f"""
SELECT pred_id, prediction, {_DECODED} AS predicted_type FROM predictions"""

ADD_SNIPPET_SQL = f"SELECT DISTINCT pred_id, {_SNIPPET} AS snippet FROM predictions"

SORT_RESULTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY title, pred_id) AS INTEGER) AS position,
       pred_id, title, type
FROM predictions"""

FIRST_PAGES_SQL = f"SELECT * FROM ({SORT_RESULTS_SQL}) WHERE position <= 40"

COUNT_MATCHES_SQL = "SELECT count(*) AS n FROM predictions"

EXPLORE_PREDICTIONS_SQL = f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY pred_id) AS INTEGER) AS position, pred_id, title,
           {_DECODED} AS predicted_type, type, {_SNIPPET} AS snippet
    FROM predictions)
WHERE position <= 20"""

ARTICLE_DETAIL_SQL = f"""
SELECT DISTINCT pred_id, title, {_DECODED} AS predicted_type, type, content FROM predictions
WHERE pred_id IN (SELECT pred_id FROM ({EXPLORE_PREDICTIONS_SQL}))"""

_PAIRS_SQL = f"""
SELECT s.search_id, s.pages, s.sort_key, coalesce(s.direction, 'ascending') AS direction,
       p.pred_id, p.title, p.type, {_decoded_sql("p")} AS predicted_type,
       {_snippet_sql("p")} AS snippet, p.article_id, p.scored_at, s.created_at
FROM saved_searches s JOIN predictions p ON
    contains(CASE WHEN s.scope = 'title' THEN lower(coalesce(p.title, ''))
                  ELSE {_all_text_sql("p")} END,
             lower(coalesce(s.term, '')))
    AND (s.outcome NOT IN ('correct', 'incorrect')
         OR (s.outcome = 'correct') = (({_decoded_sql("p")}) IS NOT DISTINCT FROM p.type))"""

SAVED_SEARCH_COUNTS_SQL = f"""
SELECT s.search_id, coalesce(c.n, 0) AS n
FROM saved_searches s LEFT JOIN (SELECT search_id, count(*) AS n FROM ({_PAIRS_SQL})
                                 GROUP BY search_id) c USING (search_id)"""

SEARCH_ALERTS_SQL = f"""
SELECT DISTINCT search_id, article_id FROM ({_PAIRS_SQL}) WHERE scored_at > created_at"""

SAVED_SEARCH_LISTINGS_SQL = f"""
SELECT search_id, position, pred_id, title, predicted_type, type, snippet FROM (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY search_id
        ORDER BY CASE WHEN direction <> 'descending' THEN
                      CASE sort_key WHEN 'title' THEN title WHEN 'type' THEN type END END
                     ASC NULLS FIRST,
                 CASE WHEN direction = 'descending' THEN
                      CASE sort_key WHEN 'title' THEN title WHEN 'type' THEN type END END
                     DESC NULLS LAST,
                 pred_id) AS INTEGER) AS position
    FROM ({_PAIRS_SQL}))
WHERE position <= 20 * pages"""
