"""The ranked search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from credence.llm import ranked_search
from credence.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", " .,-", "w1", "W1 w1-w1", "Été été É   \U0001F600", "w2 " * 5000]
DOCUMENTS, ITEMS = "doc_id long, text string, score int", "item_id long, text string, term int"


def brute_force(docs, items, top=10):
    terms = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text, _ in docs]
    terms = [(i, found, sum(found.values())) for i, found in terms if found]
    n_docs, n_terms = len(terms), sum(n for *_, n in terms)
    holders = Counter(term for _, found, _ in terms for term in found)
    wanted = {}
    for i, text, _ in items:
        wanted.setdefault(i, set()).update(TERM.findall((text or "").translate(LOWER)))
    rows = set()
    for item, asked in wanted.items():
        scored = []
        for doc, found, n in terms:
            norm = 10 + 90 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * found[t] // (1000 * found[t] + 8 * norm)) for t in asked if t in found)
            scored += [(-score, doc is None, doc)] if score else []
        rows |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:top], 1)}
    return rows


@pytest.mark.parametrize("block_terms", [ranked_search.BLOCK_TERMS, 20])
def test_best_documents_match_brute_force(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(400)], k=rng.randrange(1, 90))) for _ in range(500)]
    texts += texts[:1] * 30 + ODD_TEXTS  # a group of copies, whose scores tie
    docs = [(i, text, 0) for i, text in enumerate(texts)] + [(None, "w390 w391", 0), (3, "w390", 0)]
    items = [(i, " ".join(rng.sample(words, 12)), 0) for i in range(12)]
    items += [(20, texts[0], 0), (20, "w390", 0), (21, None, 0), (22, "nowhere", 0), (None, "w390 w391", 0)]
    found = best_documents(spark.createDataFrame(docs, DOCUMENTS), spark.createDataFrame(items, ITEMS))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 0)], DOCUMENTS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert best_documents(docs.limit(0), items).collect() == []
    assert best_documents(docs, items.limit(0)).collect() == []
