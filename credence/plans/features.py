"""Text features: tokens, hashed term counts, inverse document frequencies, TF-IDF, label index.

The model's features are the stock Spark ML stages: ``Tokenizer`` (lower-case, split at each
white-space character), ``HashingTF`` (signed MurmurHash3 x86-32, seed 42, of the token's UTF-8
bytes, modulo 10,000 buckets) and ``IDF`` (``ln((m + 1) / (df + 1))``). The tables here expose
the same values one row per (document, bucket), reading the sparse vectors' entries JVM-side.

``tokens`` restates ``Tokenizer`` as a SQL expression that passes NULL through; it is used where
text is exported rather than scored, and the tests check that the two agree.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.functions.text import WHITESPACE_CLASS, strip_non_ascii, strip_non_ascii_tokens
from credence.operators.ordering import with_positions
from credence.plans import prepare
from credence.plans.metrics import distinct_predictions

NUM_FEATURES = 10000


def tokens(text: Column) -> Column:
    """Lower-case and split at each white-space character; trailing empty tokens are dropped.

    Leading and repeated separators give empty tokens; the empty text gives one empty token;
    NULL stays NULL (where the ML ``Tokenizer`` stage would fail).
    """
    lowered = F.lower(text)
    trimmed = F.regexp_replace(lowered, WHITESPACE_CLASS + "+\\z", "")
    return (F.when(text.isNull(), F.lit(None).cast("array<string>"))
            .when(text == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, WHITESPACE_CLASS, -1)))


def vector_entries(vector: Column) -> Column:
    """The (index, value) entries of an ML vector column, as an array of structs.

    The vector's storage struct is read as it is, so sparse vectors stay sparse and nothing
    leaves the JVM. Dense vectors (no indices) number their values from 0.
    """
    stored = F.unwrap_udt(vector)
    indices = F.coalesce(stored["indices"],
                         F.sequence(F.lit(0), F.size(stored["values"]) - 1))
    return F.arrays_zip(indices.alias("index"), stored["values"].alias("value"))


def tokenizer(input_col: str = "content", output_col: str = "words") -> Tokenizer:
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def hashing_tf(input_col: str = "words", output_col: str = "tf",
               num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def idf(input_col: str = "tf", output_col: str = "features") -> IDF:
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=0)


def documents(predictions: DataFrame) -> DataFrame:
    """One document per distinct pred_id (repeated appends count once)."""
    return distinct_predictions(predictions)


def tokenize_content(docs: DataFrame, key: str = "pred_id") -> DataFrame:
    return docs.select(key, tokens(F.col("content")).alias("words"))


def term_vectors(docs: DataFrame, key: str = "pred_id",
                 num_features: int = NUM_FEATURES) -> DataFrame:
    """key, tf: hashed term-count vectors of each document's tokens."""
    return hashing_tf(num_features=num_features).transform(tokenize_content(docs, key)).select(
        key, "tf")


def explode_vector(df: DataFrame, key: str, vector: str, index_name: str,
                   value_name: str) -> DataFrame:
    entry = F.explode(vector_entries(F.col(vector))).alias("e")
    return df.select(key, entry).select(key, F.col("e.index").alias(index_name),
                                        F.col("e.value").alias(value_name))


def hashed_term_counts(docs: DataFrame, key: str = "pred_id") -> DataFrame:
    """One row per (document, bucket) with its token count."""
    counts = explode_vector(term_vectors(docs, key), key, "tf", "bucket", "tf")
    return counts.withColumn("tf", F.col("tf").cast("long"))


def fit_idf(term_vecs: DataFrame):
    """Fit document frequencies on the given documents only."""
    return idf().fit(term_vecs)


def document_frequencies(docs: DataFrame, key: str = "pred_id") -> DataFrame:
    """One row per bucket present in a document: documents holding it and its idf.

    Computed as an aggregate over the exploded counts, which combines map-side per bucket;
    it equals the fitted ``IDF`` model's document frequencies and weights.
    """
    counts = hashed_term_counts(docs, key)
    m = docs.select(F.count(F.lit(1))).scalar()
    return (counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
            .withColumn("idf", F.log((m + F.lit(1.0)) / (F.col("df") + F.lit(1.0)))))


def tfidf_vectors(fit_docs: DataFrame, applied_docs: DataFrame, key: str = "pred_id") -> DataFrame:
    """Weights of the applied documents under idf fitted on ``fit_docs`` alone."""
    model = fit_idf(term_vectors(fit_docs, key))
    weighted = model.transform(term_vectors(applied_docs, key))
    return explode_vector(weighted, key, "features", "bucket", "weight")


def index_labels(corpus: DataFrame) -> DataFrame:
    """Labels by frequency, most frequent first (ties by label), as indexes 0.0, 1.0, ..."""
    articles = prepare.collapse_fake_labels(
        prepare.drop_incomplete_articles(prepare.select_articles(corpus)))
    counts = articles.groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    ranked = with_positions(counts, [F.col("n").desc(), F.col("type").asc()])
    return ranked.select("type", "n", (F.col("position") - 1).cast("double").alias("label_index"))


def strip_corpus_text(corpus: DataFrame) -> DataFrame:
    """The corpus text columns with every non-ASCII character removed."""
    return corpus.select("id", *[strip_non_ascii(F.col(c)).alias(c)
                                 for c in ("title", "type", "content")])


def export_clean_predictions(predictions: DataFrame) -> DataFrame:
    """Stored predictions with non-ASCII removed from text and from each token of the content."""
    return predictions.select(
        "pred_id", *[strip_non_ascii(F.col(c)).alias(c) for c in ("title", "type", "content")],
        strip_non_ascii_tokens(tokens(F.col("content"))).alias("words"))


# --- The same features stated in SQL for DuckDB, over ``predictions`` and ``articles``. ---

_WS = "[ \\t\\n\\r\\v\\f]"
_TRIMMED = f"regexp_replace(lower(content), '{_WS}+$', '')"
_TOKENS_SQL = f"""CASE WHEN content IS NULL THEN NULL
    WHEN content = '' THEN ['']
    WHEN {_TRIMMED} = '' THEN []::VARCHAR[]
    ELSE regexp_split_to_array({_TRIMMED}, '{_WS}') END"""
_DOCS_SQL = "SELECT DISTINCT pred_id, run_id, content FROM predictions"

TOKENIZE_CONTENT_SQL = f"SELECT pred_id, {_TOKENS_SQL} AS words FROM ({_DOCS_SQL})"

# Bucket of each term: MurmurHash3 x86-32 with seed 42 over the term's UTF-8 bytes, taken as a
# signed 32-bit value, then its non-negative remainder modulo 10,000 (as the hashing stage does).
_BUCKETS_SQL = """
b AS (SELECT term, hex(encode(term)) AS x, octet_length(encode(term)) AS n FROM terms),
w AS (SELECT term, n, list_transform(range(n // 4 + 1), lambda i: CAST(CAST('0x0'
        || substr(x, 8*i+7, 2) || substr(x, 8*i+5, 2) || substr(x, 8*i+3, 2) || substr(x, 8*i+1, 2)
        AS BIGINT) AS HUGEINT) * 3432918353 % 4294967296) AS k FROM b),
m AS (SELECT term, n, list_transform(k, lambda v:
        ((v << 15) % 4294967296 + (v >> 17)) * 461845907 % 4294967296) AS k FROM w),
r AS (SELECT term, xor(xor(list_reduce(list_prepend(42::HUGEINT, k[1:n // 4]), lambda h, v:
        (((xor(h, v) << 13) % 4294967296 + (xor(h, v) >> 19)) * 5 + 3864292196) % 4294967296),
        k[n // 4 + 1]), n) AS h FROM m),
f1 AS (SELECT term, xor(h, h >> 16) * 2246822507 % 4294967296 AS h FROM r),
f2 AS (SELECT term, xor(h, h >> 13) * 3266489909 % 4294967296 AS h FROM f1),
f3 AS (SELECT term, xor(h, h >> 16) AS h FROM f2),
buckets AS (SELECT term, CAST(((h - (h >> 31) * 4294967296) % 10000 + 10000) % 10000 AS INT)
            AS bucket FROM f3)"""

_COUNTS_SQL = f"""
WITH docs AS ({_DOCS_SQL}),
toks AS (SELECT pred_id, run_id, unnest({_TOKENS_SQL}) AS term FROM docs),
terms AS (SELECT DISTINCT term FROM toks),
{_BUCKETS_SQL},
counts AS (SELECT pred_id, run_id, bucket, count(*) AS tf FROM toks JOIN buckets USING (term)
           GROUP BY 1, 2, 3)"""

HASHED_TERM_COUNTS_SQL = f"{_COUNTS_SQL} SELECT pred_id, bucket, tf FROM counts"

DOCUMENT_FREQUENCIES_SQL = f"""{_COUNTS_SQL}
SELECT bucket, count(*) AS df,
       ln(((SELECT count(*) FROM docs) + 1.0) / (count(*) + 1.0)) AS idf
FROM counts GROUP BY bucket"""

TFIDF_VECTORS_SQL = f"""{_COUNTS_SQL},
fit AS (SELECT bucket, count(*) AS df FROM counts WHERE run_id BETWEEN 101 AND 105 GROUP BY bucket),
fit_size AS (SELECT count(*) AS n_docs FROM docs WHERE run_id BETWEEN 101 AND 105)
SELECT c.pred_id, c.bucket,
       c.tf * ln((fit_size.n_docs + 1.0) / (coalesce(fit.df, 0) + 1.0)) AS weight
FROM counts c CROSS JOIN fit_size LEFT JOIN fit USING (bucket)
WHERE c.run_id = 106"""

INDEX_LABELS_SQL = """
SELECT type, n, CAST(row_number() OVER (ORDER BY n DESC, type) - 1 AS DOUBLE) AS label_index
FROM (SELECT CASE WHEN type IN ('bias', 'clickbait', 'conspiracy', 'fake', 'hate', 'junksci',
                                'rumor', 'satire') THEN 'fake' ELSE type END AS type,
             count(*) AS n
      FROM articles
      WHERE title IS NOT NULL AND type IS NOT NULL AND content IS NOT NULL AND type <> 'unknown'
      GROUP BY 1)"""

_ASCII = "regexp_replace({0}, '[^\\x00-\\x7F]', '', 'g')"

STRIP_NON_ASCII_SQL = f"""
SELECT id, {_ASCII.format('title')} AS title, {_ASCII.format('type')} AS type,
       {_ASCII.format('content')} AS content
FROM articles"""

EXPORT_CLEAN_PREDICTIONS_SQL = f"""
SELECT pred_id, {_ASCII.format('title')} AS title, {_ASCII.format('type')} AS type,
       {_ASCII.format('content')} AS content,
       list_transform({_TOKENS_SQL}, lambda t: {_ASCII.format('t')}) AS words
FROM predictions"""
