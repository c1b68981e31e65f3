"""Ranked lexical search: the documents that best match each item of a query table.

Every document is a vector with an impact for each term that the items use, every item a vector of
term weights, and a document's score is their inner product. The vectors are written in descending
order of length. The longest are searched first and give each item a score to beat. By the
Cauchy-Schwarz inequality a run of shorter vectors can then be left out whole, mostly without being
read from disk. Within a run, the item's heaviest terms are summed up and the rest is bounded by the
lengths that remain. Only documents that may still reach the item's best are scored, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from credence.llm.steps import written

BLOCK_TERMS = 250_000
LONGEST = 0.02
HEAVY_SHARE = 0.5

_LAST_ID = 2 ** 63 - 1
_SLACK = 1 + 1e-9
# Letters, digits and all bytes above 0x7F make up terms; A-Z become a-z, everything else a space.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_COUNTS = "doc_id bigint, n bigint, terms array<int>, counts array<int>"
_VECTORS = "doc_id bigint, length double, terms array<int>, impacts array<int>"
_FOUND = "item_id bigint, doc_id bigint, score bigint"


def split_terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; NULL has none."""
    return text.translate(_TERM_BYTES).split() if text else []


def _texts(column: pa.Array) -> Iterator[bytes | None]:
    return (text.as_py() for text in column.cast(pa.large_string()).cast(pa.large_binary()))


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column end to end, and the offset of each row in them."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0]:offsets[-1]], offsets - offsets[0]


def _item_terms(items: DataFrame) -> DataFrame:
    """Each term of each item once; rows that share an item_id make up one item."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(i, term) for i, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1)))
                     for term in set(split_terms(text))]
            yield pa.record_batch([pa.array([i for i, _ in pairs], pa.int64()),
                                   pa.array([term for _, term in pairs], pa.binary())], ["item_id", "term"])

    rows = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    return rows.mapInArrow(split, "item_id bigint, term binary").distinct()


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it has those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in _texts(batch.column(1)):
                found = split_terms(text)
                known = Counter(filter(places.__contains__, found))
                sizes.append(len(found))
                terms.extend(map(places.__getitem__, known))
                counts.extend(known.values())
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return written(rows.mapInArrow(count, _COUNTS), "term_counts")


def term_weight(n_documents: int, frequency: int) -> int:
    """The weight of a term that ``frequency`` of ``n_documents`` documents hold."""
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * frequency + 1)))


def _vectors(counts: DataFrame, weights: np.ndarray, n_documents: int, n_terms: int) -> DataFrame:
    """Impact vectors in descending order of length, without those that no item can score.

    Lengths are taken with the weights as the scale of each coordinate, which keeps frequent terms from
    making every vector long.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, ends = _lists(batch.column(2))
            times = _lists(batch.column(3))[0].astype(np.int64)
            size = np.repeat(batch.column(1).to_numpy(), np.diff(ends))
            norm = 10 + (90 * size * n_documents) // max(n_terms, 1)
            impacts = (1_000_000_000 * times) // (1000 * times + 8 * norm)
            rows = np.repeat(np.arange(len(batch)), np.diff(ends))
            squares = np.bincount(rows, weights[terms] * impacts.astype(float) ** 2, len(batch))
            yield pa.record_batch(
                [batch.column(0), np.sqrt(squares), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), terms),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), impacts.astype(np.int32))],
                ["doc_id", "length", "terms", "impacts"])

    longest_first = [F.col("length").desc(), F.col("doc_id")]
    vectors = counts.mapInArrow(measure, _VECTORS).where("length > 0")
    return written(vectors.repartitionByRange(*longest_first).sortWithinPartitions(*longest_first), "impact_vectors")


class _Item:
    """An item's terms from the heaviest, its best documents so far and the score that others must reach."""

    def __init__(self, item_id: int | None, terms: np.ndarray, weights: np.ndarray, score_to_beat: int):
        self.item_id, self.floor = item_id, score_to_beat
        order = np.argsort(-weights[terms], kind="stable")
        self.terms, self.weights = terms[order], weights[terms[order]]
        self.length = math.sqrt(self.weights.sum())
        self.n_heavy = max(1, round(HEAVY_SHARE * len(terms)))
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def keep_best(self, ids: np.ndarray, scores: np.ndarray, top: int) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        best = np.lexsort((ids, -scores))[:top]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == top:
            self.floor = max(self.floor, int(self.scores[-1]))


class _Run:
    """A run of impact vectors, with the rows that have each term."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch.column(0).fill_null(_LAST_ID).to_numpy()
        self.lengths = batch.column(1).to_numpy()
        self.terms, self.ends = _lists(batch.column(2))
        self.impacts = _lists(batch.column(3))[0].astype(np.int64)
        self.by_term = np.argsort(self.terms, kind="stable")
        self.sorted_terms = self.terms[self.by_term]
        self.rows = np.repeat(np.arange(len(self.ids)), np.diff(self.ends))[self.by_term]

    def may_reach(self, item: _Item, top: int) -> np.ndarray:
        """Rows whose score may reach the item's floor: the heavy terms' part of it is summed, the rest
        is at most the product of what remains of both lengths. The best parts can raise the floor."""
        part, used = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        heavy = item.terms[:item.n_heavy]
        starts, ends = (np.searchsorted(self.sorted_terms, heavy, side) for side in ("left", "right"))
        for weight, start, end in zip(item.weights.tolist(), starts.tolist(), ends.tolist()):
            if end > start:
                rows, impacts = self.rows[start:end], self.impacts[self.by_term[start:end]]
                part[rows] += weight * impacts
                used[rows] += weight * impacts.astype(float) ** 2
        if len(part) >= top:
            item.floor = max(item.floor, int(np.partition(part, -top)[-top]))
        rest = item.weights[item.n_heavy:].sum() * np.maximum(self.lengths ** 2 * _SLACK - used, 0)
        return np.flatnonzero((part + np.sqrt(rest)) * _SLACK >= item.floor)

    def scores(self, item: _Item, rows: np.ndarray, scratch: np.ndarray) -> np.ndarray:
        """Exact scores of some rows; ``scratch`` has a zero for every term."""
        scratch[item.terms] = item.weights
        sizes = np.diff(self.ends)[rows]
        firsts = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.ends[rows] - firsts, sizes)
        found = np.add.reduceat(scratch[self.terms[places]] * self.impacts[places], firsts)
        scratch[item.terms] = 0
        return found


def _best(vectors: DataFrame, items: dict[int | None, np.ndarray], weights: np.ndarray, floors: dict[int | None, int],
          top: int) -> DataFrame:
    """The best documents of each task for each item, if they reach the item's floor."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, weights, floors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of, weights, floors = shared.value
        searched = [_Item(i, terms, weights, floors.get(i, 1)) for i, terms in terms_of.items()]
        scratch = np.zeros_like(weights)
        for batch in batches:
            run = _Run(batch)
            longest = run.lengths.max(initial=0)
            for item in searched:
                if longest * item.length * _SLACK < item.floor:
                    continue
                rows = run.may_reach(item, top)
                if len(rows):
                    scores = run.scores(item, rows, scratch)
                    reached = scores >= item.floor
                    item.keep_best(run.ids[rows[reached]], scores[reached], top)
        for item in searched:
            if len(item.ids):
                yield pa.record_batch(
                    [pa.array([item.item_id] * len(item.ids), pa.int64()), item.ids, item.scores],
                    ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, _FOUND)


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, items: dict[int | None, list[bytes]], top: int) -> DataFrame:
    vocabulary = {term: place for place, term in enumerate(dict.fromkeys(t for terms in items.values() for t in terms))}
    places = {i: np.array([vocabulary[t] for t in terms], np.int64) for i, terms in items.items()}
    counts = _term_counts(docs, vocabulary)
    n_documents, n_terms = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    frequencies = counts.select(F.explode("terms").alias("term")).groupBy("term").count()
    for term, frequency in frequencies.collect():  # a row for each term of the block at most
        weights[term] = term_weight(n_documents, frequency)
    vectors = _vectors(counts, weights, n_documents, n_terms)

    cut = vectors.approxQuantile("length", [1 - LONGEST], LONGEST / 4)
    cut = cut[0] if cut else 0.0
    first = written(_ranked(_best(vectors.where(F.col("length") >= cut), places, weights, {}, top), top), "first_best")
    floors = {row.item_id: row.score for row in first.where(F.col("rank") == top).collect()}
    lengths = {i: math.sqrt(weights[terms].sum()) for i, terms in places.items()}
    least = min((floors.get(i, 1) / (length * _SLACK) for i, length in lengths.items() if length), default=0.0)
    shorter = vectors.where((F.col("length") < cut) & (F.col("length") >= least))
    return first.drop("rank").unionByName(_best(shorter, places, weights, floors, top))


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each item (item_id, text) as item_id, rank, doc_id and score.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. A document's score
    sums, over the item's distinct terms, a weight that falls with the number of documents holding the term,
    times an impact that rises with the term's count in the document and falls with the document's length.
    Ranks count from 1; equal scores rank by ascending doc_id, NULL last. Documents that score 0 are left
    out, so an item without terms, or with none that a document has, gets no rows. Rows that share an
    item_id are one item; rows that share a doc_id are ranked apart. Other columns are ignored.

    Items are searched in blocks of about ``BLOCK_TERMS`` terms, each against all documents.
    """
    spark = docs.sparkSession
    terms = written(_item_terms(items), "item_terms")
    blocks = math.ceil(terms.count() / BLOCK_TERMS)
    found = []
    for block in range(blocks):
        members = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        grouped: dict[int | None, list[bytes]] = {}
        for item_id, term in members.collect():
            grouped.setdefault(item_id, []).append(bytes(term))
        if grouped:
            found.append(_search_block(docs, grouped, top))
    rows = reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], _FOUND)
    return _ranked(rows, top).select(
        "item_id", "rank", F.when(F.col("doc_id") != _LAST_ID, F.col("doc_id")).alias("doc_id"), "score")
