"""How probable every text is, under word frequencies and under a recurrent language model.

Word counts cover all training texts. They are kept by hash in buckets, and so are the rare words
of the texts to score; only the most frequent words go to every task. The recurrent model knows the
most frequent of those, more of them the more text there is, and takes all others as one token, whose
probability is shared out by their counts. It learns from all training texts: tasks train copies of
it side by side, each on its part of the texts, and between rounds the copies are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm import recurrent_lm as lm
from credence.llm.steps import written
from credence.llm.words import text_chunks, word_hashes
from credence.session import fresh_folder

FREQUENT_WORDS = 65_536
LEAST_MODEL_WORDS = 4094
SMOOTHING = 0.1
ROUNDS = 6
TASK_TOKENS_PER_WORD = 128
LEAST_WINDOWS = 500
PIECE_WEIGHTS = 65_536
WINDOW_WORDS = 2_000_000
# The text whose rare words one task keeps apart by their hash.
BUCKET_BYTES = 1 << 25
FIRST_BITS = 18

_COUNTED = "bucket int, words binary, counts binary"
_SCORED = ("row_key bigint, doc_id bigint, n_tokens bigint, n_known bigint, log_all double, log_other double, "
           "n_other bigint, log_model double, bucket int, words binary, rows binary")


def _by_bucket(words: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket and the places of its words."""
    bucket = (words >> np.uint64(40)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for i in np.flatnonzero(np.diff(cuts)):
        yield int(i), order[cuts[i]:cuts[i + 1]]


def _count_words(texts: DataFrame, buckets: int) -> DataFrame:
    """Rows (word, n): how often each word occurs, by its hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0

        def flush() -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate(held), return_counts=True)
            rows = [(b, words[at].tobytes(), counts[at].tobytes()) for b, at in _by_bucket(words, buckets)]
            return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in
                                    enumerate((pa.int32(), pa.binary(), pa.binary()))], ["bucket", "words", "counts"])

        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                held.append(word_hashes(data, offsets)[0])
                n_held += len(held[-1])
                if n_held >= WINDOW_WORDS:
                    yield flush()
                    held, n_held = [], 0
        if n_held:
            yield flush()

    def total(bucket: pa.Table) -> pa.Table:
        words = np.frombuffer(b"".join(bucket["words"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(bucket["counts"].to_pylist()), np.int64)
        words, place = np.unique(words, return_inverse=True)
        sums = np.bincount(place, counts).astype(np.int64)
        return pa.table({"bucket": pa.array([bucket["bucket"][0].as_py()] * len(words), pa.int32()),
                         "word": words.view(np.int64), "n": sums})

    return texts.select("text").mapInArrow(count, _COUNTED).groupBy("bucket").applyInArrow(
        total, "bucket int, word bigint, n bigint")


def _model_words(n_tokens: int) -> int:
    """How many words the recurrent model knows: the square root of the training tokens, so that its
    size and the time to train it stay in proportion, but no fewer than suit a small corpus."""
    return max(LEAST_MODEL_WORDS, math.isqrt(n_tokens))


def _fit(docs: DataFrame, words: np.ndarray, counts: np.ndarray) -> lm.Network:
    """Train the recurrent model on all texts of ``docs`` (doc_id, text).

    The texts are dealt to rounds by a hash. In each round, tasks go on from the same weights, and
    the next round from the mean of theirs, weighted by the tokens they read. A task reads a number of
    tokens in proportion to the model's size, so the weights that are sent grow with the texts only.
    """
    end, other = len(words), len(words) + 1
    network = lm.new_network(counts)
    tasks = math.ceil(counts.sum() / (TASK_TOKENS_PER_WORD * max(len(counts), LEAST_MODEL_WORDS)))
    if not tasks:
        return network
    rounds = min(ROUNDS, tasks)
    names = list(vars(network))
    shapes = [getattr(network, n).shape for n in names]
    cuts = np.cumsum([math.prod(shape) for shape in shapes])[:-1]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _numberer(words, other)
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                found, _, bounds = word_hashes(data, offsets)
                tokens = numbers(found)
                rows = [tokens[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch([batch.column("round").slice(first, last - first),
                                       pa.array(rows, pa.binary())], ["round", "tokens"])

    path = fresh_folder(docs.sparkSession, "numbered_texts")
    in_round = F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)).cast("int").alias("round")
    docs.select(in_round, "text").mapInArrow(number, "round int, tokens binary").write.partitionBy(
        "round").parquet(path)
    numbered = docs.sparkSession.read.schema("tokens binary, round int").parquet(path)
    for done in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(vars(network))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = sorted(row for batch in batches for row in batch.column("tokens").to_pylist())
            if rows:
                texts = [np.frombuffer(row, np.min_scalar_type(other)) for row in rows]
                start = lm.Network(**{n: weights.copy() for n, weights in shared.value.items()})
                learned = lm.train(start, texts, end, LEAST_WINDOWS // rounds, done / rounds, 1 / rounds)
                flat = np.concatenate([getattr(learned, n).ravel() for n in names])
                pieces = [flat[i:i + PIECE_WEIGHTS].tobytes() for i in range(0, len(flat), PIECE_WEIGHTS)]
                n_read = sum(map(len, texts)) + len(texts)
                yield pa.record_batch([pa.array(range(len(pieces)), pa.int32()), pa.array([n_read] * len(pieces)),
                                       pa.array(pieces, pa.binary())], ["piece", "n_read", "weights"])

        dealt = numbered.where(F.col("round") == done).select("tokens").repartition(math.ceil(tasks / rounds))
        copies = dealt.mapInArrow(learn, "piece int, n_read bigint, weights binary")
        means = copies.groupBy("piece").applyInArrow(_mean_weights, "piece int, weights binary").toArrow()
        if len(means):
            flat = np.frombuffer(b"".join(means.sort_by("piece")["weights"].to_pylist()), np.float32)
            network = lm.Network(*(part.reshape(shape) for part, shape in zip(np.split(flat, cuts), shapes)))
    return network


def _mean_weights(copies: pa.Table) -> pa.Table:
    """The mean of a piece of the weights over the tasks that trained it."""
    shares = copies["n_read"].to_numpy() / copies["n_read"].to_numpy().sum()
    mean = sum(share * np.frombuffer(weights.as_buffer(), np.float32)
               for share, weights in zip(shares, copies["weights"]))
    return pa.table({"piece": copies["piece"].slice(0, 1),
                     "weights": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})


def _finder(words: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function that gives for each of some word hashes whether it is among ``words``, which are sorted, and where.

    The search starts at the first word with the same leading bits; hashes are spread evenly, so few share them.
    """
    shift, last = np.uint64(64 - FIRST_BITS), len(words) - 1
    sizes = np.bincount((words >> shift).astype(np.int64), minlength=1 << FIRST_BITS)
    starts = np.minimum(np.cumsum(sizes) - sizes, max(last, 0)).astype(np.int32)

    def find(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = starts.take((found >> shift).astype(np.int64))
        if last < 0:
            return np.zeros(len(found), bool), at
        for _ in range(sizes.max() - 1):
            at += words.take(at) < found
            np.minimum(at, last, out=at)
        return words.take(at) == found, at

    return find


def _numberer(words: np.ndarray, other: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function from word hashes to token numbers: the place among ``words`` in order of frequency, or ``other``."""
    order = np.argsort(words)
    find, numbers = _finder(words[order]), np.append(order, other).astype(np.min_scalar_type(other))

    def number(found: np.ndarray) -> np.ndarray:
        known, at = find(found)
        return numbers.take(np.where(known, at, len(order)))

    return number


def text_likelihoods(docs: DataFrame, training: Column) -> DataFrame:
    """Rows (doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    ``training`` marks the rows to learn from. Tokens are the words of a text and one end.
    ``n_known`` counts tokens seen in training, ``train_tokens`` is the number of training tokens.
    ``base_score`` adds up log10((c + 0.1) / (N + 0.1 (V + 1))) with a token's count c, all N and V
    distinct training tokens; ``score`` is the recurrent model's log10 probability. A NULL text
    counts as empty and has only its end. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                       F.coalesce(training, F.lit(False)).alias("training"))
    learned = docs.where("training").select("doc_id", "text")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil((n_bytes + 1) / BUCKET_BYTES)
    counted = written(_count_words(learned, buckets), "word_counts")
    sums = counted.agg(F.sum("n"), F.count("*")).first()
    n_texts = learned.count()
    n_all, n_distinct = (sums[0] or 0) + n_texts, sums[1] + (n_texts > 0)
    n_model = _model_words(n_all)
    top = counted.select("word", "n").orderBy(F.desc("n"), "word").limit(max(FREQUENT_WORDS, n_model)).toArrow()
    frequent, times = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    known = frequent[:n_model]
    end, other = len(known), len(known) + 1
    n_other = n_all - n_texts - int(times[:n_model].sum())
    network = _fit(learned, known, np.concatenate([times[:n_model], [n_texts, n_other]]).astype(float))
    order = np.argsort(frequent)
    shared = spark.sparkContext.broadcast((frequent[order], times[order], order < len(known), order, vars(network)))
    end_log = float(np.log10(n_texts + SMOOTHING))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, times, modelled, rank, weights = shared.value
        network = lm.Network(**weights)
        find = _finder(frequent)
        # Words that are not frequent have the place after the last.
        logs = np.append(np.log10(times + SMOOTHING), 0.0)
        numbers = np.append(np.where(modelled, rank, other), other).astype(np.int32)
        next_key = TaskContext.get().partitionId() << 31
        for batch in batches:
            tokens, counts, rows = [], [], []
            for first, last, data, offsets in text_chunks(batch.column("text")):
                words, _, bounds = word_hashes(data, offsets)
                text = np.repeat(np.arange(last - first), np.diff(bounds))
                common, at = find(words)
                at = np.where(common, at, len(frequent))
                tokens.append(numbers.take(at))
                known = tokens[-1] != other
                counts.append(np.diff(bounds))
                value = logs.take(at)
                n = last - first
                keys = next_key + np.arange(n)
                next_key += n
                rows.append((keys, np.diff(bounds) + 1, np.bincount(text, common, n).astype(np.int64) + (n_texts > 0),
                             np.bincount(text, value, n) + end_log, np.bincount(text, value * ~known, n),
                             np.bincount(text, ~known, n).astype(np.int64)))
                rare, text = words[~common], text[~common]
                yield _rare_batch(rare, keys, text, buckets)
            if rows:
                bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
                model = lm.log_likelihoods(network, np.concatenate(tokens), bounds, end) / np.log(10)
                keys, *sums = (np.concatenate([r[i] for r in rows]) for i in range(6))
                yield _scored_batch(row_key=keys, doc_id=batch.column("doc_id"), n_tokens=sums[0], n_known=sums[1],
                                    log_all=sums[2], log_other=sums[3], n_other=sums[4], log_model=model)

    scored = written(docs.select("doc_id", "text").mapInArrow(score, _SCORED), "scored_texts")
    rare = scored.where("bucket IS NOT NULL").select("bucket", "words", "rows")
    parts = rare.groupBy("bucket").cogroup(counted.groupBy("bucket")).applyInArrow(
        lambda rare, counted: _rare_sums(rare, counted, buckets), "block int, keys binary, logs binary, seen binary")
    found = parts.groupBy("block").applyInArrow(_text_sums, "row_key bigint, log_rare double, n_seen bigint")
    texts = scored.where("bucket IS NULL").drop("bucket", "words", "rows").join(found, "row_key", "left")
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    base = float(np.log10(n_all + SMOOTHING * (n_distinct + 1)))
    others = float(np.log10(n_other + SMOOTHING * (max(n_distinct - 1 - len(known), 0) + 1)))
    return texts.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("n_seen", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("bigint").alias("train_tokens"),
        (F.col("log_all") + log_rare - F.col("n_tokens") * base).alias("base_score"),
        (F.col("log_model") + F.col("log_other") + log_rare - F.col("n_other") * others).alias("score"))


def _scored_batch(**columns) -> pa.RecordBatch:
    """A batch of the scored table; columns that are not given are NULL."""
    n = len(next(iter(columns.values())))
    schema = pa.schema([(name, {"bigint": pa.int64(), "double": pa.float64(), "int": pa.int32(),
                                "binary": pa.binary()}[kind]) for name, kind in
                        (c.split() for c in _SCORED.split(", "))])
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                            for f in schema], schema=schema)


def _rare_batch(rare: np.ndarray, keys: np.ndarray, text: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The rare words of some texts, packed by bucket, with the key of the text of each."""
    parts = [(b, rare[at].tobytes(), keys[text[at]].tobytes()) for b, at in _by_bucket(rare, buckets)]
    return _scored_batch(bucket=[p[0] for p in parts], words=[p[1] for p in parts], rows=[p[2] for p in parts])


def _rare_sums(rare: pa.Table, counted: pa.Table, blocks: int) -> pa.Table:
    """For each text with words in a bucket: their summed logs and how many training has seen.

    A row packs the sums of a block of texts, which were scored by the same tasks.
    """
    words = np.frombuffer(b"".join(rare["words"].to_pylist()), np.uint64)
    rows = np.frombuffer(b"".join(rare["rows"].to_pylist()), np.int64)
    known = counted["word"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, times = known[order], counted["n"].to_numpy()[order]
    counts = np.zeros(len(words), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        counts = np.where(known[at] == words, times[at], 0)
    keys, place = np.unique(rows, return_inverse=True)
    logs, seen = np.bincount(place, np.log10(counts + SMOOTHING)), np.bincount(place, counts > 0)
    block = (keys >> 31) % blocks
    order = np.argsort(block, kind="stable")
    cuts = np.searchsorted(block[order], np.arange(blocks + 1))
    parts = [(i, order[cuts[i]:cuts[i + 1]]) for i in range(blocks) if cuts[i] < cuts[i + 1]]
    return pa.table({"block": pa.array([i for i, _ in parts], pa.int32()),
                     **{name: pa.array([values[at].tobytes() for _, at in parts], pa.binary())
                        for name, values in (("keys", keys), ("logs", logs), ("seen", seen))}})


def _text_sums(block: pa.Table) -> pa.Table:
    """Add up what the buckets found for each text of a block."""
    keys = np.frombuffer(b"".join(block["keys"].to_pylist()), np.int64)
    logs, seen = (np.frombuffer(b"".join(block[name].to_pylist()), np.float64) for name in ("logs", "seen"))
    keys, place = np.unique(keys, return_inverse=True)
    return pa.table({"row_key": keys, "log_rare": np.bincount(place, logs, len(keys)),
                     "n_seen": np.bincount(place, seen, len(keys)).astype(np.int64)})
