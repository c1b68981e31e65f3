"""Exact similarity join of texts on five-word shingles, and the groups that its links form.

Two texts link when their shingle sets have a Jaccard similarity of at least 0.75. No pair of
linked texts is missed, and texts are compared only where they can still reach that similarity:

1. One pass describes every text by its number of shingles and a hash of the whole set, so that
   exact copies count once from then on, and counts shingles that recur within a window of texts.
2. Any order of the shingles gives a valid prefix filter: two linked sets share a shingle among
   the first quarter of each. The order puts the most frequent shingles last, so that texts which
   share only a common passage seldom meet. Shingles that are too rare to recur within a window, but
   that many texts of a large table have among their first ones, are found by counting those.
3. Texts that meet count their shared prefix shingles, which bounds the overlap from above. Where
   very many meet at one shingle they are chained by size instead of paired.
4. What is left forms candidate groups, cut into tiles of neighbouring sizes. In a tile, hashed
   bitmaps bound every overlap by bit counts, and sorted arrays decide what passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.graph import components
from credence.llm.steps import broadcast_if_small, written
from credence.llm.words import mix, shingle_sets, text_chunks
from credence.operators.ordering import running_sums

SIMILAR_PERCENT = 75
COMMON_SHINGLES = 500_000
COMMON_COPIES = 16
PAIRED_TEXTS = 64
BUCKET_SHINGLES = 4_000_000
WINDOW_SHINGLES = 2_000_000
TILE_SHINGLES = 2_000_000
SET_OVERHEAD = 50

_SKETCH = "doc_id bigint, n_shingles bigint, set_key bigint, shingle bigint, copies bigint"
_PACKED = "bucket int, grams binary, texts binary, keys binary, sizes binary"
_MEETING = "a bigint, b bigint, size_a bigint, size_b bigint, shared bigint"


def _set_keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each whole set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
    sizes = np.diff(bounds).astype(np.uint64)
    return mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ mix(sizes)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for first, last, data, offsets in text_chunks(batch.column("text")):
            grams, bounds = shingle_sets(data, offsets)
            yield batch.slice(first, last - first), grams, bounds


def _take(grams: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sets at the chosen places, end to end, and the ordinal of the set of each shingle."""
    sizes = np.diff(bounds)[chosen]
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(chosen)), sizes)
    return grams[np.arange(len(text)) - (ends - sizes)[text] + bounds[chosen][text]], text


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text, and one for each shingle that recurs in a window of texts."""
    window, held = [], 0

    def recurring() -> pa.RecordBatch:
        grams, copies = np.unique(np.concatenate(window), return_counts=True)
        grams, copies = grams[copies > 1].view(np.int64), copies[copies > 1]
        none = pa.nulls(len(grams), pa.int64())
        return pa.record_batch([none, none, none, pa.array(grams), pa.array(copies)],
                               ["doc_id", "n_shingles", "set_key", "shingle", "copies"])

    for batch, grams, bounds in _sets(batches):
        keys = _set_keys(grams, bounds)
        none = pa.nulls(len(keys), pa.int64())
        yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(keys), none,
                               none], ["doc_id", "n_shingles", "set_key", "shingle", "copies"])
        distinct, _ = _take(grams, bounds, np.unique(keys, return_index=True)[1])
        window.append(distinct)
        held += len(distinct)
        if held >= WINDOW_SHINGLES:
            yield recurring()
            window, held = [], 0
    if window:
        yield recurring()


def _places(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Where shingles meet: the bucket in the upper half, the shingle's lower half below it."""
    return (grams >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | grams & np.uint64(0xFFFFFFFF)


def _prefixes(common: np.ndarray, buckets: int, stretch: float = 1):
    """Pack the prefix shingles of every distinct set by the bucket that compares them.

    ``common`` has the places of the shingles that come last, in ascending order. ``stretch`` lengthens
    the prefixes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, grams, bounds in _sets(batches):
            keys = _set_keys(grams, bounds)
            chosen = np.unique(keys, return_index=True)[1]
            chosen = chosen[np.diff(bounds)[chosen] > 0]
            if not len(chosen):
                continue
            keys, sizes = keys[chosen], np.diff(bounds)[chosen]
            grams, text = _take(grams, bounds, chosen)
            grams_at = _places(grams, buckets)
            at = np.minimum(np.searchsorted(common, grams_at), len(common) - 1) if len(common) else None
            last = common[at] == grams_at if len(common) else np.zeros(len(grams), bool)
            order = np.argsort(text * 2 + last, kind="stable")
            place = np.arange(len(grams)) - (np.cumsum(sizes) - sizes)[text]
            keep = order[place < stretch * _prefix_length(sizes)[text]]
            grams, text = grams_at[keep], text[keep]
            bucket = grams >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = []
            for i in np.flatnonzero(np.diff(cuts)):
                part = order[cuts[i]:cuts[i + 1]]
                present, local = np.unique(text[part], return_inverse=True)
                rows.append((int(i), grams[part].astype(np.uint32).tobytes(),
                             local.astype(np.uint32).tobytes(), keys[present].tobytes(),
                             sizes[present].astype(np.int64).tobytes()))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)]
            yield pa.record_batch(columns, ["bucket", "grams", "texts", "keys", "sizes"])

    return pack


def _prefix_length(sizes: np.ndarray) -> np.ndarray:
    return sizes - (SIMILAR_PERCENT * sizes + 99) // 100 + 1


def _crowded(bucket: pa.Table) -> pa.Table:
    """The places of a bucket where more than half of ``PAIRED_TEXTS`` texts meet."""
    grams, copies = np.unique(np.frombuffer(b"".join(bucket.column("grams").to_pylist()), np.uint32), return_counts=True)
    often = copies > PAIRED_TEXTS // 2
    places = (bucket.column("bucket")[0].as_py() << 32) + grams[often].astype(np.int64)
    return pa.table({"shingle": places, "copies": copies[often]})


def _most_frequent(counted: DataFrame) -> np.ndarray:
    """The most frequent shingles of a table (shingle, copies)."""
    most = counted.orderBy(F.desc("copies"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow()
    return most.column(0).to_numpy().view(np.uint64)


def _meetings(bucket: pa.Table) -> pa.Table:
    """Pairs of sets that share prefix shingles of a bucket, with the number they share there.

    Where more than ``PAIRED_TEXTS`` sets share a shingle, successive sizes are chained instead
    (``shared`` is NULL); every two linked sets are then joined by a path of the chain.
    """
    grams, keys, sizes = [], [], []
    for row in bucket.select(["grams", "texts", "keys", "sizes"]).to_pylist():
        local = np.frombuffer(row["texts"], np.uint32)
        grams.append(np.frombuffer(row["grams"], np.uint32))
        keys.append(np.frombuffer(row["keys"], np.int64)[local])
        sizes.append(np.frombuffer(row["sizes"], np.int64)[local])
    grams, keys, sizes = map(np.concatenate, (grams, keys, sizes))
    # Only shingles that occur more than once matter from here on.
    order = np.argsort(grams, kind="stable")
    ordered = grams[order]
    same = np.concatenate([[False], ordered[1:] == ordered[:-1], [False]])
    order = order[same[1:] | same[:-1]]
    grams, keys, sizes = grams[order], keys[order], sizes[order]
    order = np.lexsort((keys, sizes, grams))
    grams, keys, sizes = grams[order], keys[order], sizes[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (keys[1:] != keys[:-1])
    grams, keys, sizes = grams[new], keys[new], sizes[new]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.empty(0, int)
    members = np.repeat(np.diff(np.append(starts, len(grams))), np.diff(np.append(starts, len(grams))))
    ends = np.repeat(np.append(starts[1:], len(grams)), np.diff(np.append(starts, len(grams)))) if len(grams) else starts
    pairs, chained = [np.empty((0, 2), int)], [np.empty((0, 2), int)]
    left = np.arange(len(grams))
    step = 1
    while len(left := left[left + step < ends[left]]):
        right = left + step
        near = 100 * sizes[left] >= SIMILAR_PERCENT * sizes[right]
        if step == 1:
            big = members[left] > PAIRED_TEXTS
            chained.append(np.stack([left[big & near], right[big & near]], 1))
            left, right, near = left[~big], right[~big], near[~big]
        pairs.append(np.stack([left[near], right[near]], 1))
        left = left[near]
        step += 1
    pairs, chained = np.concatenate(pairs), np.concatenate(chained)
    distinct, ident = np.unique(keys, return_inverse=True)
    sizes_of = np.zeros(len(distinct), np.int64)
    sizes_of[ident] = sizes
    tables = []
    for found, counted in ((pairs, True), (chained, False)):
        low, high = np.minimum(*ident[found].T), np.maximum(*ident[found].T)
        codes, shared = np.unique(low * max(len(distinct), 1) + high, return_counts=True)
        low, high = codes // max(len(distinct), 1), codes % max(len(distinct), 1)
        tables.append(pa.table({"a": distinct[low], "b": distinct[high], "size_a": sizes_of[low],
                                "size_b": sizes_of[high],
                                "shared": pa.array(shared) if counted else pa.nulls(len(codes), pa.int64())}))
    return pa.concat_tables(tables)


def _candidates(docs: DataFrame, sketch: DataFrame) -> DataFrame:
    """Edges (a, b) between set keys that connect at least all linked sets."""
    spark = docs.sparkSession
    recurring = sketch.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("copies").alias("copies"))
    total = sketch.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")) // 2,
                  total // (4 * BUCKET_SHINGLES), 1)
    common = np.unique(_places(_most_frequent(recurring.where(F.col("copies") >= COMMON_COPIES)), buckets))
    # Later shingles move up where crowded ones leave a prefix, so they are counted too.
    first = docs.select("text").mapInArrow(_prefixes(common, buckets, 1.5), _PACKED).select("bucket", "grams")
    crowded = first.groupBy("bucket").applyInArrow(_crowded, "shingle bigint, copies bigint")
    common = np.union1d(common, _most_frequent(crowded))
    packed = docs.select("text").mapInArrow(_prefixes(common, buckets), _PACKED)
    met = packed.groupBy("bucket").applyInArrow(_meetings, _MEETING)
    met = met.groupBy("a", "b").agg(F.max("size_a").alias("size_a"), F.max("size_b").alias("size_b"),
                                    F.sum("shared").alias("shared"),
                                    F.max(F.col("shared").isNull()).alias("chained"))
    needed = F.ceil(F.lit(SIMILAR_PERCENT) * (F.col("size_a") + F.col("size_b")) / (100 + SIMILAR_PERCENT))
    beyond = F.greatest(*(F.floor(F.lit(SIMILAR_PERCENT) * F.col(c) / 100) for c in ("size_a", "size_b")))
    return met.where(F.col("chained") | (F.col("shared") + beyond >= needed)).select("a", "b")


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of hashed bits for each set, about two bits for each shingle of the largest."""
    bits = 1 << max(6, int(2 * max(map(len, sets)) - 1).bit_length())
    maps = np.empty((len(sets), bits // 64), np.uint64)
    for row, grams in zip(maps, sets):
        flags = np.zeros(bits, bool)
        flags[(grams & np.uint64(bits - 1)).astype(np.int64)] = True
        row[:] = np.packbits(flags).view(np.uint64)
    return maps


def linked_in_tile(keys: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links of the tile: one for each set reached.

    Sets are visited breadth first. Those already reached are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    keys, sizes, sets = keys[order], sizes[order], [sets[i] for i in order]
    maps = _bitmaps(sets)
    left, links = np.arange(len(sets)), []
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            u = waiting.pop()
            near = left[(100 * sizes[left] >= SIMILAR_PERCENT * sizes[u])
                        & (100 * sizes[u] >= SIMILAR_PERCENT * sizes[left])]
            if not len(near):
                continue
            apart = np.bitwise_count(maps[near] ^ maps[u]).sum(axis=1, dtype=np.int64)
            overlap = (sizes[near] + sizes[u] - apart) // 2
            near = near[100 * overlap >= SIMILAR_PERCENT * (sizes[near] + sizes[u] - overlap)]
            reached = []
            for v in near:
                at = np.minimum(np.searchsorted(sets[u], sets[v]), sizes[u] - 1)
                both = int((sets[u][at] == sets[v]).sum())
                if 100 * both >= SIMILAR_PERCENT * (sizes[u] + sizes[v] - both):
                    reached.append(v)
                    links.append((int(keys[u]), int(keys[v])))
            if reached:
                left = left[~np.isin(left, reached)]
                waiting += reached
    return links


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packed = set()
    for batch, grams, bounds in _sets(batches):
        # Rows that share a doc_id may hold another text than the one the tile asks for, or the same again.
        asked = []
        for i in np.flatnonzero(_set_keys(grams, bounds) == batch.column("set_key").to_numpy()).tolist():
            place = batch.column("tile")[i].as_py(), batch.column("set_key")[i].as_py()
            if place not in packed:
                packed.add(place)
                asked.append(i)
        sets = pa.array([grams[bounds[i]:bounds[i + 1]].tobytes() for i in asked], pa.binary())
        yield pa.record_batch([*(batch.column(c).take(pa.array(asked, pa.int64())) for c in ("tile", "set_key")), sets],
                              ["tile", "set_key", "grams"])


def _tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sets of each tile; a tile's rows follow one another, in order of their keys."""
    tile, keys, sets, links = None, [], [], []
    for batch in batches:
        for t, key, grams in zip(*(batch.column(c).to_pylist() for c in ("tile", "set_key", "grams"))):
            if t != tile:
                links += linked_in_tile(np.array(keys), sets) if len(sets) > 1 else []
                tile, keys, sets = t, [], []
            if not keys or key != keys[-1]:
                keys.append(key)
                sets.append(np.frombuffer(grams, np.uint64))
        yield _edge_batch(links)
        links = []
    yield _edge_batch(linked_in_tile(np.array(keys), sets) if len(sets) > 1 else [])


def _edge_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _tiles(members: DataFrame) -> DataFrame:
    """Rows (tile, doc_id, set_key): each candidate group in order of size, cut into blocks of
    about ``TILE_SHINGLES``, and every two blocks whose sizes can still link put side by side.

    A large group is spread over several range partitions while its sizes are summed up."""
    sums = running_sums(members, {"before": F.col("n_shingles") + SET_OVERHEAD}, [F.col("n_shingles"), F.col("set_key")],
                        partition=["component"], inclusive=False)
    blocks = sums.withColumn("block", F.floor(F.col("before") / TILE_SHINGLES)).drop("before")
    spans = blocks.groupBy("component", "block").agg(F.min("n_shingles").alias("low"),
                                                     F.max("n_shingles").alias("high"))
    after = spans.select("component", *(F.col(c).alias(f"next_{c}") for c in ("block", "low", "high")))
    last = spans.groupBy("component").agg(F.max("block").alias("last"))
    sides = (spans.join(after, "component").join(last, "component")
             .where((F.col("last") == 0)
                    | (F.col("next_block") > F.col("block"))
                    & ((F.col("next_block") == F.col("block") + 1)
                       | (100 * F.col("high") >= SIMILAR_PERCENT * F.col("next_low"))))
             .select("component", F.explode(F.array_distinct(F.array("block", "next_block"))).alias("side"),
                     F.concat_ws(":", "component", "block", "next_block").alias("tile")))
    return blocks.withColumnRenamed("block", "side").join(sides, ["component", "side"]).select(
        "tile", "doc_id", "set_key")


def similar_groups(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id) for the texts of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach from a row, itself included. A text
    without words, or NULL, has no shingles and links with nothing. Every input row gives one
    row. A text whose rows all have a NULL doc_id links with nothing. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = written(docs.mapInArrow(_sketch, _SKETCH), "shingle_sketch")
    texts = sketch.where("set_key IS NOT NULL").select("doc_id", "n_shingles", "set_key")
    classes = texts.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
    near = components(_candidates(docs, sketch))
    members = classes.where("doc_id IS NOT NULL").join(near.withColumnRenamed("node", "set_key"), "set_key")
    tiles = broadcast_if_small(written(_tiles(members), "similar_tiles"))
    links = (docs.join(tiles, "doc_id").select("tile", "set_key", "text")
             .mapInArrow(_packed_sets, "tile string, set_key bigint, grams binary")
             .repartition("tile").sortWithinPartitions("tile", "set_key").mapInArrow(_tile_links, "a bigint, b bigint"))
    joined = components(links)
    groups = classes.join(joined.withColumnRenamed("node", "set_key"), "set_key")
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = written(groups.join(least, "component").select("set_key", "component_id"), "similar_groups")
    copies = classes.select("set_key", F.col("doc_id").alias("first_id"))
    named = copies.join(named, "set_key", "left").select(
        "set_key", F.coalesce("component_id", "first_id").alias("component_id"))
    return texts.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
