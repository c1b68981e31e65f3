"""Language identification by known words, with a backoff to character n-grams for the others.

A word seen in training counts with its log frequency in each language. Any other word is cut into
the longest character n-grams that training has seen, starting from five characters and going down
to one, and counts with their mean.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from credence.llm.steps import broadcast_if_small, written

FIT_DOCUMENTS = 1500
KNOWN_WORDS = 200_000
LONGEST_GRAM = 5
UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Log frequencies by language, as rows of ``words`` and ``grams``, and a prior."""

    languages: list[str]
    word_rows: dict[str, int]
    words: np.ndarray
    gram_rows: dict[str, int]
    grams: np.ndarray
    prior: np.ndarray

    def backoff(self, word: str) -> list[int]:
        """Rows of the word's n-grams of the greatest length of which training has seen any."""
        padded = f"^{word}$"
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            rows = [r for i in range(len(padded) - n + 1)
                    if (r := self.gram_rows.get(padded[i:i + n])) is not None]
            if rows:
                return rows
        return []


def _log_frequencies(counts: dict[str, Counter], languages: list[str],
                     chosen: list[str]) -> np.ndarray:
    """Smoothed log frequencies of the chosen strings among all that were counted."""
    table = np.array([[counts[l][x] for l in languages] for x in chosen], float).reshape(len(chosen), len(languages))
    totals = np.array([max(sum(counts[l].values()), 1) for l in languages], float)
    return np.log((table + 0.1) / (totals + 0.1 * max(len(chosen), 1)))


def build_model(words: dict[str, Counter], documents: dict[str, int], known: int = KNOWN_WORDS) -> LanguageModel:
    """A model from word counts and document counts by language."""
    languages = sorted(words)
    total = Counter()
    for counts in words.values():
        total.update(counts)
    chosen = [w for w, n in sorted(total.items(), key=lambda x: (-x[1], x[0]))[:known] if n > 1]
    grams: list[dict[str, Counter]] = []
    for n in range(1, LONGEST_GRAM + 1):
        by_language = {}
        for language in languages:
            found = by_language[language] = Counter()
            for word, count in words[language].items():
                padded = f"^{word}$"
                for i in range(len(padded) - n + 1):
                    found[padded[i:i + n]] += count
        grams.append(by_language)
    names, rows = [], []
    for by_language in grams:
        all_counts = Counter()
        for found in by_language.values():
            all_counts.update(found)
        seen = [g for g, n in all_counts.items() if n > 2]
        names += seen
        rows.append(_log_frequencies(by_language, languages, seen))
    share = np.array([documents[l] for l in languages], float)
    return LanguageModel(languages, {w: i for i, w in enumerate(chosen)},
                         _log_frequencies(words, languages, chosen), {g: i for i, g in enumerate(names)},
                         np.concatenate(rows) if rows else np.empty((0, 0)), np.log(share / max(share.sum(), 1)))


def train_language_model(docs: DataFrame, documents: int = FIT_DOCUMENTS, known: int = KNOWN_WORDS) -> LanguageModel:
    """Learn from at most ``documents`` texts of each language, chosen by a hash of their ids.

    ``docs`` has doc_id, text and lang; rows with a NULL lang or doc_id are left out, and repeated rows
    count as often as they occur. Words are
    counted by Spark; the model knows the ``known`` most frequent of those that occur twice.
    """
    labelled = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
    # The smallest hashes are chosen. Those beyond four times the share that is needed are left out
    # first, so that no task sorts all ids of a language.
    share = F.least(F.lit(1.0), F.lit(4.0 * documents) / F.col("n_documents"))
    in_order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    counts = written(labelled.groupBy("lang").agg(F.count("*").alias("n_documents")), "language_counts")
    chosen = (labelled.join(broadcast_if_small(counts), "lang")
              .where(F.xxhash64("doc_id").cast("double") <= (share - 0.5) * 2.0 ** 64).select("doc_id", "lang")
              .withColumn("n", F.row_number().over(in_order)).where(F.col("n") <= documents).drop("n"))
    chosen = written(chosen, "language_labels")
    sizes = {r.lang: r.n for r in chosen.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    texts = docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found.setdefault(lang, Counter()).update(count_words(text))
            rows = [(lang, word, n) for lang, words in found.items() for word, n in words.items()]
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in
                                   enumerate((pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"])

    counts = texts.mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(
        F.sum("n").alias("n"))
    rank = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    counts = counts.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= 2 * known).drop("rank").toArrow()
    words: dict[str, Counter] = {lang: Counter() for lang in sizes}
    for lang, word, n in zip(*(counts[c].to_pylist() for c in ("lang", "word", "n"))):
        words[lang][word] = n
    return build_model(words, sizes, known)


def count_words(text: str | None) -> Counter:
    """The words of a text in lower case; numerals such as a half sign are none."""
    counts = Counter(_WORD.findall(text.lower())) if text else Counter()
    for word in [w for w in counts if not w.isalpha() and not any(map(str.isalpha, w))]:
        del counts[word]
    return counts


def identify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The most probable language of a text and its probability."""
    counts = count_words(text)
    if not counts or not model.languages:
        return UNDETERMINED, 0.0
    rows = np.fromiter(map(model.word_rows.get, counts, repeat(-1)), np.int64, len(counts))
    times = np.fromiter(counts.values(), np.float64, len(counts))
    known = rows >= 0
    total = model.prior + times[known] @ model.words[rows[known]]
    grams, gram_times = [], []
    for word in compress(counts, (~known).tolist()):
        if found := model.backoff(word):
            grams += found
            gram_times += [counts[word] / len(found)] * len(found)
    if grams:
        total += np.array(gram_times) @ model.grams[grams]
    odds = np.exp(total - total.max())
    best = int(odds.argmax())
    return model.languages[best], float(odds[best] / odds.sum())


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows (doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``lang_pred`` is a learned language, or ``und`` with score 0 for a text that is NULL or has no
    letter. ``score`` is its probability. Equal probabilities go to the first name in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(**shared.value)
        for batch in batches:
            found = [identify(text.as_py(), model) for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()),
                                   pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    return docs.select("doc_id", "text").mapInArrow(predict, schema)
