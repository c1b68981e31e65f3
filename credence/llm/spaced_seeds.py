"""Benchmark passages in training texts, found by spaced seeds that tolerate replaced words.

A mask such as ``110110011`` hashes the tokens under its ones and ignores those under its zeros, so
a seed survives a replaced word that falls on a zero. Test and training texts are joined on their
seeds; each hit fixes an alignment of the two, which is then compared token by token.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.steps import broadcast_if_small, written

MASKS = ("110110011", "111010011", "110101011")
# Items of up to 15 tokens in which a quarter is replaced keep three tokens in a row.
SHORT_ITEM, SHORT_MASK = 15, "111"
MISMATCH_COST = 3
LONG_OVERLAP = 13
ITEM_PERCENT = 75


def tokens(text: str) -> Column:
    """Runs of letters and digits in lower case; punctuation and layout do not matter."""
    return F.expr(f"filter(split(lower(`{text}`), '[^\\\\p{{L}}\\\\p{{N}}]+'), t -> t <> '')")


def _seeds(texts: DataFrame, masks: tuple[str, ...], ident: str, at: str) -> DataFrame:
    """Rows (ident, at, seed): the seed of every mask at every place where it fits.

    Shifted copies of the token array are zipped and exploded, so that hashing runs in compiled code
    on plain rows. The outer form matters: for the inner one Spark infers a filter on the array's
    size and builds all of it a second time to evaluate that.
    """
    span = len(masks[0])
    shifted = F.arrays_zip(*(F.slice("tokens", k + 1, F.greatest(F.size("tokens"), F.lit(0))) for k in range(span)))
    places = texts.select(ident, shifted.alias("shifted")).select(
        ident, F.posexplode_outer("shifted").alias(at, "under")).where(F.col("under")[str(span - 1)].isNotNull())
    hashes = [F.xxhash64(F.lit(m), *(F.col("under")[str(k)] for k in range(span) if mask[k] == "1"))
              for m, mask in enumerate(masks)]
    return places.select(ident, at, F.explode(F.array(*hashes)).alias("seed"))


def _alignments(docs: DataFrame, items: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Rows (doc_id, item_id, shift): the alignments in which a text and an item share a seed.

    Short items have seeds of their own, those shorter than the masks one of all their tokens. Texts are
    only searched for the kinds of seeds that some item has.
    """
    span, size = len(masks[0]), F.size("tokens")
    kinds = [(masks, items.where(size > SHORT_ITEM)), ((SHORT_MASK,), items.where(size.between(span, SHORT_ITEM)))]
    lengths = items.where(size.between(1, span - 1)).select(size).distinct().collect()  # fewer than the span
    kinds += [(("1" * n,), items.where(size == n)) for n, in lengths]
    found = []
    for masks, own in kinds:
        of_items = written(_seeds(own, masks, "item_id", "item_at"), "benchmark_seeds")
        if not found or not of_items.isEmpty():
            found.append(_seeds(docs, masks, "doc_id", "doc_at").join(broadcast_if_small(of_items), "seed").select(
                "doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")))
    return reduce(DataFrame.unionByName, found).distinct()


# The part of a text that lies beside an item, which begins ``shift`` tokens into the text.
_BESIDE = "slice(tokens, greatest(shift, 0) + 1, greatest(size(item_tokens) + least(shift, 0), 0))"

# The stretch of an alignment with the most agreeing tokens among those in which over three quarters
# agree, as its number of agreeing tokens and the place in the item where it ends. The k-th agreeing
# token, at place i, has the balance 4 k - 3 i; a stretch from one agreeing token to another
# qualifies if the balance is no lower at its end. So in order of balance, each token's longest
# stretch begins at the first of the tokens before it.
_COMPARE = f"""
aggregate(
    array_sort(transform(
        filter(sequence(greatest(0, -shift), greatest(0, -shift) + size(beside) - 1),
               i -> get(beside, i + least(shift, 0)) = get(item_tokens, i)),
        (i, k) -> named_struct('balance', {MISMATCH_COST + 1} * k - {MISMATCH_COST} * i, 'k', k, 'i', i))),
    named_struct('first', {2 ** 31 - 1}, 'best', 0, 'until', -1),
    (s, x) -> named_struct(
        'first', least(s.first, x.k), 'best', greatest(s.best, x.k - least(s.first, x.k) + 1),
        'until', CASE WHEN x.k - least(s.first, x.k) + 1 > s.best THEN x.i
                      WHEN x.k - least(s.first, x.k) + 1 = s.best THEN least(s.until, x.i) ELSE s.until END))
"""


def leaked_passages(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """Rows (doc_id, item_id, n_matched, item_until, doc_until) for every item that a text repeats.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A text repeats an item if, in one
    alignment, a stretch in which over three quarters of the tokens agree has at least 13 agreeing
    tokens, or three quarters of a shorter item; an item shorter than the masks must be repeated whole. The
    last two columns say where the best stretch ends, counted in tokens. Items without tokens, NULL texts
    and rows without an id find nothing; repeated rows count once; other columns are ignored.
    """
    if len({len(mask) for mask in masks}) != 1:
        raise ValueError("all masks must have the same length")
    items = benchmark.where("item_id IS NOT NULL").select("item_id", tokens("text").alias("tokens"))
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    found = written(_alignments(texts.select("doc_id", tokens("text").alias("tokens")), items, masks),
                    "benchmark_alignments")
    # A text is cut into tokens once, however many alignments it has.
    by_text = found.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift")).alias("found"))
    compared = (texts.join(broadcast_if_small(by_text, packed=found), "doc_id")
                .select("doc_id", tokens("text").alias("tokens"), "found")
                .select("doc_id", "tokens", F.explode("found").alias("at")).select("doc_id", "tokens", "at.*")
                .join(items.select("item_id", F.col("tokens").alias("item_tokens")), "item_id")
                .select("doc_id", "item_id", "shift", "item_tokens", F.expr(_BESIDE).alias("beside"))
                .where("size(beside) > 0").withColumn("same", F.expr(_COMPARE)))
    size = F.size("item_tokens")
    enough = F.when(size < len(masks[0]), size).otherwise(
        F.least(F.lit(LONG_OVERLAP), F.ceil(size * ITEM_PERCENT / 100)))
    return (compared.where(F.col("same.best") >= enough)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct(
                F.col("same.best").alias("n_matched"), F.col("same.until").alias("item_until"),
                (F.col("same.until") + F.col("shift")).alias("doc_until"))).alias("best"))
            .select("doc_id", "item_id", "best.*"))
