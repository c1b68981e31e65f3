"""Mix sources towards target weights by temperature, and deal out the documents to match.

A source's weight is its share of all tokens raised to an exponent between 0 (all sources alike)
and 1 (as they are), then normalised. The exponent is bisected until the weights reach a target
entropy, or until no source repeats more often than allowed. The weights become token budgets, and
each source spends its budget on whole passes over its documents and part of one more: in every
pass its documents lie in blocks, and blocks and documents are permuted anew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from credence.llm.steps import broadcast_if_small, written

BLOCKS = 4096
HALVINGS = 5
ROUNDS = 5


@dataclass(frozen=True)
class Mixture:
    """The exponent found, and rows (source_key, weight, passes, rest) for each source.

    A source is used ``passes`` times in full; ``rest`` tokens of one more pass follow.
    """

    exponent: float
    budgets: DataFrame


def _source_key(source: str = "source") -> Column:
    """A source's name, with NULL as a source of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("NULL"))


def _n_tokens(text: str = "text") -> Column:
    """Words, and one for the end of the document."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1


def _block(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS))


def _measures(shares: DataFrame, exponents: list[float]) -> list:
    """Entropy and the ratio of most to least repeats, for each exponent in order."""
    powered = shares.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
    power = F.pow("share", "exponent")
    sums = powered.groupBy("exponent").agg(
        F.sum(power).alias("z"), F.sum(power * F.log("share")).alias("l"),
        F.max(F.pow("share", F.col("exponent") - 1)).alias("most"),
        F.min(F.pow("share", F.col("exponent") - 1)).alias("least"))
    return sums.select("exponent", (F.log("z") - F.col("exponent") * F.col("l") / F.col("z")).alias("entropy"),
                       (F.col("most") / F.col("least")).alias("repeats")).orderBy("exponent").collect()


def find_exponent(shares: DataFrame, target_entropy: float | None = None,
                  max_repeats: float | None = None) -> float:
    """The largest exponent whose weights reach ``target_entropy`` (in nats), or the smallest at
    which no source repeats more than ``max_repeats`` times as often as another.

    Both measures fall as the exponent grows. A round looks at the 31 exponents that five halvings
    could reach, so that they cost one job.
    """
    if (target_entropy is None) == (max_repeats is None):
        raise ValueError("give either target_entropy or max_repeats")
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        step = (high - low) / 2 ** HALVINGS
        found = _measures(shares, [low + k * step for k in range(2 ** HALVINGS + 1)])
        # Rows on the near side hold the measure above its bound.
        above = [r.exponent for r in found if (r.entropy >= target_entropy if max_repeats is None
                                               else r.repeats > max_repeats)]
        if len(above) == len(found):
            return high
        if not above:
            return low
        low, high = above[-1], above[-1] + step
    return low if max_repeats is None else high


def plan_mixture(blocks: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None,
                 budget_tokens: int | None = None) -> Mixture:
    """Weights and budgets from rows (source_key, block, n_tokens).

    Without ``budget_tokens`` the budget is the smallest that uses every document at least once.
    """
    sources = blocks.groupBy("source_key").agg(F.sum("n_tokens").alias("n_tokens"))
    sources = written(sources, "mixture_sources")
    total = sources.agg(F.sum("n_tokens")).first()[0] or 1
    shares = sources.withColumn("share", F.col("n_tokens") / total)
    exponent = find_exponent(shares, target_entropy, max_repeats)
    power = F.pow("share", F.lit(exponent))
    sums = shares.agg(F.sum(power).alias("z"), F.max(F.col("share") / power).alias("scarcest")).first()
    scale = budget_tokens / sums.z if budget_tokens is not None and sums.z else total * (sums.scarcest or 0)
    uses = F.round(power * scale).cast("bigint")
    return Mixture(exponent, shares.select(
        "source_key", (power / (sums.z or 1)).alias("weight"),
        F.floor(uses / F.col("n_tokens")).alias("passes"), (uses % F.col("n_tokens")).alias("rest")))


def mix_sources(docs: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None,
                budget_tokens: int | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source), as often as the mixture uses them.

    Adds ``pass_number`` (from 1), ``block_order`` and ``doc_order``; sorting a source by the three
    gives its permutation. The part of a pass that ends a budget takes whole blocks in their order
    and then documents of one more block, so it misses its budget by less than one document. NULL is
    a source of its own, an empty text has one token, and rows that share a doc_id are used alike.
    Columns of ``docs`` named like the added ones are replaced.
    """
    sized = docs.select("doc_id", _source_key().alias("source_key"), _block(seed).alias("block"), "text")
    blocks = written(sized.groupBy("source_key", "block").agg(F.sum(_n_tokens()).alias("n_tokens")),
                     "mixture_blocks")
    budgets = plan_mixture(blocks, target_entropy, max_repeats, budget_tokens).budgets
    last = F.col("passes") + 1
    in_order = Window.partitionBy("source_key").orderBy(F.xxhash64(F.lit(seed), last, "block"), "block")
    spent = blocks.join(budgets, "source_key").withColumn("before", F.coalesce(F.sum("n_tokens").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    spent = written(spent.select("source_key", "block", "passes",
                                 (F.col("rest") - F.col("before")).alias("left"), "n_tokens"), "mixture_plan")
    # One block of a source can be used in part: up to the document at which its budget ends.
    doc_order = F.xxhash64(F.lit(seed), last, "doc_id")
    partial = spent.where("left > 0 AND left < n_tokens").select("source_key", "block", "passes", "left")
    inside = sized.join(broadcast_if_small(partial), ["source_key", "block"]).select(
        "source_key", "block", "left", doc_order.alias("doc_order"), _n_tokens().alias("n"))
    within = Window.partitionBy("source_key", "block").orderBy("doc_order").rangeBetween(
        Window.unboundedPreceding, 0)
    cuts = (inside.withColumn("upto", F.sum("n").over(within)).where("upto <= left")
            .groupBy("source_key", "block").agg(F.max("doc_order").alias("cut")))
    plan = written(spent.join(cuts, ["source_key", "block"], "left"), "mixture_cuts")
    keyed = docs.drop("pass_number", "block_order", "doc_order").withColumns(
        {"__key": _source_key(), "__block": _block(seed)})
    plan = plan.select(F.col("source_key").alias("__key"), F.col("block").alias("__block"),
                       F.struct("passes", (F.col("left") >= F.col("n_tokens")).alias("whole"), "cut").alias("__plan"))
    used = keyed.join(broadcast_if_small(plan), ["__key", "__block"])
    order = F.xxhash64(F.lit(seed), F.col("__plan.passes") + 1, "doc_id")
    more = F.col("__plan.whole") | F.coalesce(order <= F.col("__plan.cut"), F.lit(False))
    times = F.col("__plan.passes") + more.cast("bigint")
    return used.where(times > 0).withColumn("pass_number", F.explode(F.sequence(F.lit(1).cast("bigint"), times))).withColumns({
        "block_order": F.xxhash64(F.lit(seed), "pass_number", "__block"),
        "doc_order": F.xxhash64(F.lit(seed), "pass_number", "doc_id")}).drop("__key", "__block", "__plan")
