"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like, what its neighbours look like, and the labels next
to it decide together; forward and backward passes give each line's probability of being good, and
their mean, weighted by line length, is the document's score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.steps import broadcast_if_small, written
from credence.llm.words import text_chunks, word_hashes

FIT_DOCUMENTS = 3000
FIT_LINES = 64

# Byte classes whose share of a line is a feature: lower case, capitals, digits, the symbols that
# mark up junk, exclamation and question marks, other punctuation, and parts of longer characters.
_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?",
            b".,;:'\"()-", bytes(range(128, 256)))
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)
for _k, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _k
_LEVELS = (0.02, 0.1, 0.3)


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line with a word, and each text's offsets in them.

    A line's features are followed by those of the line before and the line after in its text.
    """
    words, starts, bounds = word_hashes(data, offsets)
    if not len(words):
        return np.empty((0, 3 * _n_features()), np.float32), np.empty(0), np.zeros(len(offsets), int)
    opens = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
    opens = opens[opens < len(data)]
    first_word = np.append(np.searchsorted(starts, opens), len(words))
    solid = np.diff(first_word) > 0
    lengths = np.diff(np.append(opens, len(data)))
    shares = np.stack([np.add.reduceat(_CLASS_OF[data] == k, opens, dtype=np.int64) for k in range(len(_CLASSES))], 1)
    shares = (shares / lengths[:, None])[solid]
    n_words = np.diff(first_word)[solid]
    line = np.repeat(np.arange(len(n_words)), n_words)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    repeated = np.bincount(line, again, len(n_words)) / n_words
    lengths = lengths[solid]
    own = np.column_stack([shares, repeated])
    own = np.column_stack([own, *(own > level for level in _LEVELS), np.log1p(lengths / n_words) - 2,
                           np.ones(len(own))]).astype(np.float32)
    texts = np.searchsorted(opens[solid], offsets)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    inner = texts[(texts > 0) & (texts < len(own))]
    before[inner] = 0
    after[inner - 1] = 0
    return np.concatenate([own, before, after], axis=1), lengths, texts


def _n_features() -> int:
    return (len(_CLASSES) + 1) * (1 + len(_LEVELS)) + 2


@dataclass
class LineModel:
    """``weights`` favour good over bad for a line's features; ``follow[i, j]`` favours label j
    after label i; ``empty`` is the score of a text without lines."""

    weights: np.ndarray
    follow: np.ndarray
    empty: float


def marginals(scores: np.ndarray, follow: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and that of every pair of labels with the next line.

    ``scores`` favour good for each line and ``texts`` are the texts' offsets. All texts advance
    together, the longest first, so each step works on those that still have a line.
    """
    counts = np.diff(texts)
    order = np.argsort(-counts, kind="stable")
    first, counts = texts[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), side="left")
    local = np.stack([np.zeros(len(scores)), scores], 1)
    forward, backward = np.zeros_like(local), np.zeros_like(local)
    for t, n in enumerate(active):
        at = first[:n] + t
        if t:
            step = forward[at - 1]
            forward[at] = np.logaddexp(step[:, :1] + follow[0], step[:, 1:] + follow[1])
        forward[at] += local[at]
        forward[at] -= forward[at].max(axis=1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = first[:active[t + 1]] + t
        step = backward[at + 1] + local[at + 1]
        backward[at] = np.logaddexp(step[:, :1] + follow[:, 0], step[:, 1:] + follow[:, 1])
        backward[at] -= backward[at].max(axis=1, keepdims=True)
    both = forward + backward
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
    inner = np.ones(len(scores), bool)
    inner[texts[1:][np.diff(texts) > 0] - 1] = False
    i = np.flatnonzero(inner)
    pairs = forward[i][:, :, None] + follow + (local[i + 1] + backward[i + 1])[:, None, :]
    pairs = np.exp(pairs - pairs.max(axis=(1, 2), keepdims=True))
    return good, pairs / pairs.sum(axis=(1, 2), keepdims=True)


def fit(features: np.ndarray, texts: np.ndarray, good: np.ndarray, steps: int = 120,
        penalty: float = 1e-3, rate: float = 0.1) -> LineModel:
    """Maximise the penalised likelihood of the line labels; a line has its document's label."""
    counts = np.diff(texts)
    labels = np.repeat(good, counts).astype(int)
    share = np.repeat(1 / np.maximum(counts, 1), counts)  # every document weighs the same
    inner = np.ones(len(labels), bool)
    inner[texts[1:][counts > 0] - 1] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[inner], labels[inner]), share[inner])
    params = np.zeros(features.shape[1] + 4)
    moment, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, follow = params[:-4], params[-4:].reshape(2, 2)
        p, pairs = marginals(features @ weights, follow, texts)
        slope = np.concatenate([features.T @ (share * (labels - p)),
                                (seen - (pairs * share[inner][:, None, None]).sum(axis=0)).ravel()])
        slope = slope / max(len(good), 1) - penalty * params
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        params = params + rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(params[:-4], params[-4:].reshape(2, 2), float((good.sum() + 1) / (len(good) + 2)))


def score_texts(column: pa.Array, model: LineModel) -> np.ndarray:
    """The share of good text in each text, weighted by line length."""
    scores = []
    for _, _, data, offsets in text_chunks(column):
        features, lengths, texts = line_features(data, offsets)
        good, _ = marginals(features @ model.weights, model.follow, texts)
        sums = np.concatenate([[0], np.cumsum(good * lengths)]), np.concatenate([[0], np.cumsum(lengths)])
        part, whole = (s[texts[1:]] - s[texts[:-1]] for s in sums)
        scores.append(np.where(whole > 0, part / np.maximum(whole, 1), model.empty))
    return np.clip(np.concatenate(scores), 0, 1) if scores else np.empty(0)


def train_line_model(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS,
                     lines: int = FIT_LINES) -> LineModel:
    """Fit on at most ``documents`` labelled texts, chosen by a hash of their ids.

    ``labels`` has doc_id and quality (1 good, 0 bad; others are left out; repeated rows count as often
    as they occur). Of a text with more than ``lines`` lines, a run of that many is learned, with a start
    that depends on the text, which bounds what the fit holds. Without any labelled text every score is a
    half.
    """
    chosen = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    chosen = broadcast_if_small(written(chosen, "line_labels"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, data, offsets in text_chunks(batch.column("text")):
                found, _, texts = line_features(data, offsets)
                kept = np.flatnonzero(np.diff(texts))
                rows = []
                for i in kept.tolist():
                    spare = max(texts[i + 1] - texts[i] - lines, 0)
                    start = texts[i] + zlib.crc32(data[offsets[i]:offsets[i + 1]]) % (spare + 1)
                    rows.append(found[start:min(start + lines, texts[i + 1])].tobytes())
                good = batch.column("quality").take(pa.array(a + kept, pa.int64()))
                yield pa.record_batch([good.cast(pa.int64()), pa.array(rows, pa.binary())], ["good", "features"])

    sample = (docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality")
              .mapInArrow(features, "good bigint, features binary").toArrow())
    found = [np.frombuffer(x, np.float32).reshape(-1, 3 * _n_features()) for x in sample["features"].to_pylist()]
    if not found:
        return LineModel(np.zeros(3 * _n_features()), np.zeros((2, 2)), 0.5)
    texts = np.concatenate([[0], np.cumsum([len(x) for x in found])])
    return fit(np.concatenate(found), texts, sample["good"].to_numpy())


def with_quality(docs: DataFrame, model: LineModel, name: str = "quality_score") -> DataFrame:
    """Add the quality score of ``text``, from 0 to 1, to every row.

    A NULL text, or one without a word, gets the share of good texts among those learned from. A
    column named ``name`` is replaced; the others are kept as they are.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_texts(texts, model))

    return docs.withColumn(name, score(F.col("text")))
