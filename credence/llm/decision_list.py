"""Learned quality rules: an ordered list of threshold conditions over plain text statistics.

Sequential covering learns one rule at a time. A rule starts empty and grows by the threshold that
best separates the bad texts it covers from the good ones; then conditions that do not help on rows
set aside are pruned from its end. Texts that a rule covers leave the sample, and the next rule is
learned from the rest. The finished list is a Spark CASE expression that a reader can check.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.steps import broadcast_if_small, written

# Measured for every text; the rules see shares of them, so that they hold for any length.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_distinct_words", "n_capitals", "n_exclaimed")
SHARES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "exclaimed_words": ("n_exclaimed", "n_words"),
}
FIT_ROWS = 20_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SPACE = r"[\\x20\\x09-\\x0D]+"


@dataclass(frozen=True)
class Condition:
    """A share at least (or at most) a threshold."""

    share: str
    at_least: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return row[self.share] >= self.threshold if self.at_least else row[self.share] <= self.threshold

    def column(self) -> Column:
        share = F.col(self.share)
        return share >= self.threshold if self.at_least else share <= self.threshold


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``COUNTS`` (long) and ``SHARES`` (double, 0 for a text without words) to ``docs``.

    Words are separated by white space. ``n_dup_lines`` counts lines with a word that equal an
    earlier line; ``n_repeat_words`` counts words inside three-word windows that occur at least
    twice in the text. Windows are compared by a hash: its last bits give way to the window's
    place, so one sort of plain numbers brings equal windows together with their places. NULL
    counts as empty. Columns of ``docs`` with the name of a statistic are replaced.
    """
    body = "coalesce(`__text`, '')"
    docs = docs.withColumn("__text", F.col(text).cast("string"))
    docs = docs.withColumns({
        "__words": F.expr(f"filter(split({body}, '{_SPACE}'), w -> w <> '')"),
        "__lines": F.expr(f"filter(split({body}, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')"),
    })
    docs = docs.withColumn("__bits", F.expr("cast(ceil(log2(size(__words) + 2)) as int)"))
    docs = docs.withColumn("__windows", F.expr("""
        CASE WHEN size(__words) >= 3 THEN sort_array(transform(sequence(0, size(__words) - 3),
            i -> shiftleft(xxhash64(get(__words, i), get(__words, i + 1), get(__words, i + 2)), __bits) + i))
        ELSE array() END"""))
    docs = docs.withColumn("__places", F.expr("""
        sort_array(transform(
            filter(__windows, (w, i) -> coalesce(shiftrightunsigned(w ^ get(__windows, i - 1), __bits) = 0, false)
                                     OR coalesce(shiftrightunsigned(w ^ get(__windows, i + 1), __bits) = 0, false)),
            w -> w & (shiftleft(1L, __bits) - 1)))"""))
    docs = docs.withColumns({name: F.expr(f"cast({sql} as bigint)") for name, sql in {
        "n_words": "size(__words)",
        "word_chars": "length(array_join(__words, ''))",
        "n_symbols": f"regexp_count({body}, '[#*$%&|<>]')",
        "n_lines": "size(__lines)",
        "n_dup_lines": "size(__lines) - size(array_distinct(__lines))",
        "n_distinct_words": "size(array_distinct(__words))",
        "n_capitals": f"regexp_count({body}, '\\\\p{{Lu}}')",
        "n_exclaimed": f"regexp_count({body}, '!+')",
        "n_repeat_words": """aggregate(transform(__places,
            (p, i) -> least(3, coalesce(get(__places, i + 1) - p, 3))), 0L, (a, b) -> a + b)""",
    }.items()})
    docs = docs.withColumns({share: F.when(F.col(of) > 0, F.col(part) / F.col(of)).otherwise(0.0)
                             for share, (part, of) in SHARES.items()})
    return docs.drop("__text", "__words", "__lines", "__bits", "__windows", "__places")


def _gain(good: int, bad: int, good_before: int, bad_before: int) -> float:
    """Information that narrowing a rule brings about the bad texts it still covers."""
    if bad == 0:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _best_condition(rows: list[dict]) -> tuple[float, Condition | None]:
    """The threshold with the highest gain; each share is sorted once and cut between values."""
    bad_all = sum(r["bad"] for r in rows)
    good_all = len(rows) - bad_all
    best: tuple[float, Condition | None] = (1e-9, None)
    for share in SHARES:
        ordered = sorted(rows, key=lambda r: r[share])
        bad = 0
        for i in range(1, len(ordered)):
            bad += ordered[i - 1]["bad"]
            low, high = ordered[i - 1][share], ordered[i][share]
            if low == high:
                continue
            cut = (low + high) / 2
            for at_least, b, n in ((False, bad, i), (True, bad_all - bad, len(rows) - i)):
                gain = _gain(n - b, b, good_all, bad_all)
                if gain > best[0]:
                    best = gain, Condition(share, at_least, cut)
    return best


def _worth(rule: list[Condition], rows: list[dict]) -> float:
    """Bad less good texts that a rule covers, as a share of all that it covers."""
    covered = [r["bad"] for r in rows if all(c.holds(r) for c in rule)]
    return (2 * sum(covered) - len(covered)) / (len(covered) + 1)


def learn_rules(rows: list[dict], min_precision: float = 0.9, min_covered: int = 5,
                max_conditions: int = 4, max_rules: int = 16) -> list[list[Condition]]:
    """Rules that cover bad texts, best first, from rows of ``SHARES`` and ``bad`` (0 or 1).

    Every third row is set aside for pruning. Learning ends when a new rule would cover fewer than
    ``min_covered`` bad texts or more than ``1 - min_precision`` good ones.
    """
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        grow = [r for i, r in enumerate(rows) if i % 3]
        aside = rows[::3]
        rule: list[Condition] = []
        covered = grow
        while len(rule) < max_conditions and 0 < sum(r["bad"] for r in covered) < len(covered):
            _, condition = _best_condition(covered)
            if condition is None:
                break
            rule.append(condition)
            covered = [r for r in covered if condition.holds(r)]
        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda part: _worth(part, aside))
        hit = [r["bad"] for r in rows if all(c.holds(r) for c in rule)]
        if sum(hit) < min_covered or sum(hit) < min_precision * len(hit):
            break
        rules.append(rule)
        rows = [r for r in rows if not all(c.holds(r) for c in rule)]
    return rules


def keeps(rules: list[list[Condition]]) -> Column:
    """False for the first rule that covers a row, in order; true if none does."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        covers = F.lit(True)
        for condition in rule:
            covers = covers & condition.column()
        verdict = verdict.when(covers, F.lit(False))
    return verdict.otherwise(F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> list[dict]:
    """Statistics of at most ``rows`` labelled texts, chosen by a hash of their ids.

    ``labels`` has doc_id and quality (1 good, 0 bad); other values and NULL are left out.
    """
    chosen = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    chosen = broadcast_if_small(written(chosen, "rule_labels"))
    found = with_statistics(docs.select("doc_id", "text").join(chosen, "doc_id"))
    found = found.select("doc_id", *SHARES, (1 - F.col("quality")).cast("int").alias("bad"))
    return [r.asDict() for r in found.orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(rows).collect()]


def apply_rules(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Rows (doc_id, the statistics, base_failed, kept) for every row of ``docs``.

    ``base_failed`` marks texts of fewer than 50 words and those with more than half of their words
    in repeated windows; they are never kept, whatever the learned rules say.
    """
    stats = with_statistics(docs.select("doc_id", "text"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return stats.select("doc_id", *COUNTS, *SHARES, failed.alias("base_failed"),
                        (~failed & keeps(rules)).alias("kept"))
