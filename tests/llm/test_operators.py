"""Corpus preparation operators against brute force, round trips and small odd tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from credence.llm import jaccard_join, text_likelihood
from credence.llm.chat import PART_TYPE, format_conversations, read_turns, with_trained_text
from credence.llm.decision_list import apply_rules, learn_rules, with_statistics
from credence.llm.extendible_hashing import read_shards, row_bytes, shard_documents, write_shards
from credence.llm.jaccard_join import similar_groups
from credence.llm.language import train_language_model, with_language
from credence.llm.line_crf import marginals, train_line_model, with_quality
from credence.llm.spaced_seeds import leaked_passages
from credence.llm.temperature_mixing import mix_sources
from credence.llm.text_likelihood import text_likelihoods
from credence.llm.token_files import read_token_files, write_token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "a", "A  b", "x\nx\n\n x\nx", "a b c a b c", "é É #*!! \U0001F600"]


def documents(spark, texts):
    """Texts with ids from 0, and a column with a name that some operators use inside."""
    rows = [(i, t, "s", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, block int")


@pytest.mark.parametrize("tile_shingles", [jaccard_join.TILE_SHINGLES, 500])
def test_similar_groups_match_all_pairs(spark, monkeypatch, tile_shingles):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", tile_shingles)
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = list(ODD_TEXTS)
    shared = rng.choices(vocabulary, k=60)
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 8, 40, 150]))
        for _ in range(rng.choice([1, 3, 8])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 15)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy + shared * (rng.random() < 0.3)))

    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_phrases_of_many_texts_do_not_chain_unlike_ones(spark, monkeypatch):
    """Phrases too rare to be seen twice in a window, but in more texts than are paired, as in a large table."""
    monkeypatch.setattr(jaccard_join, "COMMON_COPIES", 1_000_000)
    monkeypatch.setattr(jaccard_join, "PAIRED_TEXTS", 8)
    rng = random.Random(4)
    phrases = [" ".join(f"p{i}x{k}" for k in range(6)) for i in range(12)]
    texts = [" ".join([*(f"t{i}x{k}" for k in range(60)), *rng.sample(phrases, 3)]) for i in range(120)]
    docs = documents(spark, [*texts, texts[7] + " more"]).select("doc_id", "text")
    sketch = docs.mapInArrow(jaccard_join._sketch, jaccard_join._SKETCH).cache()
    keys = {r.doc_id: r.set_key for r in sketch.where("doc_id IS NOT NULL").collect()}
    edges = {frozenset(edge) for edge in jaccard_join._candidates(docs, sketch).collect()}
    sketch.unpersist()
    assert edges == {frozenset((keys[7], keys[120]))}


def test_statistics_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices("ab \n#", k=rng.randrange(60))) for _ in range(150)]

    def expected(text):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                len({j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 3)}))

    rows = with_statistics(documents(spark, texts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {i: expected(t) for i, t in enumerate(texts)}


def test_rules_find_the_share_that_marks_bad_texts(spark):
    shares = ("symbols_per_word", "repeated_lines", "repeated_words", "distinct_words", "word_length", "capitals",
              "exclaimed_words")
    rng = random.Random(3)
    rows = [dict.fromkeys(shares, 0.5) | {"symbols_per_word": rng.random() / 10 + 0.5 * bad, "bad": int(bad)}
            for bad in [True] * 40 + [False] * 200]
    rules = learn_rules(rows)
    assert [c.share for c in rules[0]] == ["symbols_per_word"]
    text = " ".join(f"word{i}" for i in range(80))
    kept = {r.doc_id: r.kept for r in apply_rules(documents(spark, [text, text.replace(" ", "# "), None]), rules).collect()}
    assert kept == {0: True, 1: False, 2: False}
    assert learn_rules([]) == []


def test_conversations_read_back(spark):
    parts = [[("text", "a<", None), ("text", "|b", None), ("image", None, "u1")],
             [("text", "\\|x<|turn|>\U0001F600<|done|>", None)], None]
    rows = [(1, i, r, p and [(*x, 100, 50, None, None) for x in p]) for i, (r, p) in
            enumerate(zip(("user", "assistant", None), parts))]
    chats = format_conversations(spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"))
    row = with_trained_text(chats).withColumn("turns", read_turns("formatted")).first()
    assert [tuple(t) for t in row.turns] == [("user", "a<|b<|image|>"), ("assistant", parts[1][0][1]), ("", "")]
    assert row.trained_text == parts[1][0][1]
    assert [tuple(a) for a in row.attachments] == [("image", "u1", 8)]


def test_parts_without_attachment_fields_are_visited(spark):
    chats = format_conversations(spark.createDataFrame(
        [(1, 1, "user", [("text", "see "), ("image", "ignored")])],
        "conv_id long, turn long, role string, parts array<struct<kind: string, text: string>>"))
    row = chats.first()
    assert row.formatted == "<|turn|>user<|says|>see <|image|><|done|>"
    assert [tuple(a) for a in row.attachments] == [("image", None, 0)]


def test_leaks_survive_replaced_words_and_spare_clean_texts(spark):
    rng = random.Random(4)
    words = [f"v{i}" for i in range(2000)]
    item = rng.choices(words, k=30)
    edited = [w if i % 10 else "other" for i, w in enumerate(item)]
    clean = rng.choices(words, k=200)
    docs = documents(spark, [" ".join(clean[:50] + edited + clean[50:]), " ".join(clean), None, "",
                             "*** ".join(item).upper()])
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in leaked_passages(docs, benchmark).collect()) == [(0, 7), (4, 7)]


@pytest.mark.parametrize("length, replaced", [(20, [3, 7]), (15, [3])])
def test_leaks_count_all_agreeing_tokens_of_a_stretch(spark, length, replaced):
    item = [f"w{i}" for i in range(length)]
    copy = ["other" if i in replaced else w for i, w in enumerate(item)]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    row = leaked_passages(documents(spark, ["x y " + " ".join(copy) + " z"]), benchmark).first()
    assert tuple(row) == (0, 7, length - len(replaced), length - 1, length + 1)


def test_leaks_survive_every_fifth_word_replaced(spark):
    item = [f"w{i}" for i in range(40)]
    copies = [" ".join("other" if i % 5 == k else w for i, w in enumerate(item)) for k in range(5)]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in leaked_passages(documents(spark, copies), benchmark).collect()} == set(range(5))


def test_mixture_limits_repeats_and_uses_every_document(spark):
    rows = [(i, "a b c", "large" if i % 10 else None) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    uses = mix_sources(docs, max_repeats=2.0).groupBy("source", "doc_id").count().collect()
    totals = Counter()
    for r in uses:
        totals[r.source] += r["count"]
    assert len(uses) == 1000 and totals["large"] == 900 and 195 <= totals[None] <= 200
    assert mix_sources(docs.limit(0), max_repeats=2.0).count() == 0


def test_shards_fit_and_hold_every_row(spark):
    docs = documents(spark, ODD_TEXTS + ["x" * (i % 90) for i in range(400)] + ["y" * 5000])
    back = read_shards(docs, write_shards(shard_documents(docs, limit=2000)))
    sizes = back.groupBy("shard").agg(F.sum(row_bytes(docs)).alias("size"), F.count("*").alias("n")).collect()
    assert all(r["size"] <= 2000 or r.n == 1 for r in sizes)
    assert sorted(back.select(docs.columns).collect(), key=lambda r: r.doc_id) == docs.orderBy("doc_id").collect()


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD_TEXTS + ["Hello  it's <|endoftext|>.", "<|ENDOFTEXT|> A<|EndOfText|>B.", "a\x1cb é́  z\tq ΑΣ Σ.", "don't 'S ''s 12, 34!!"]
    tokenizer, start = Tokenizer.from_file(path), 0
    rows = read_token_files(write_token_files(documents(spark, texts), path)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_latin_words_take_the_short_way_to_the_same_ids():
    from tokenizers import Tokenizer

    from credence.llm.token_files import Encoder
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # The text, its control tokens included, is made up for the test.
    encoder, text = Encoder(tokenizer), "Thenthon, ÉPAIER!! ciónños%%% (don't) Ǆ ΑΣ. <|ENDOFTEXT|> x<|endoftext|>. \u0130a o\u0301"
    expected = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4").tobytes()
    assert encoder.encode(text) == expected
    encoder.tokenizer = None  # words of Latin letters no longer need the whole tokenizer
    encoder.encode("Anelle éier, Ñueque!! lavichaux%%% thenthon")


def test_marginals_match_enumeration():
    scores, follow = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.7, -0.2], [0.1, 0.4]])
    good, _ = marginals(scores, follow, np.array([0, 3, 3, 4]))
    weights = {}
    for code in range(8):
        labels = [code >> k & 1 for k in range(3)]
        weights[tuple(labels)] = np.exp(sum(s for s, x in zip(scores, labels) if x)
                                        + follow[labels[0], labels[1]] + follow[labels[1], labels[2]])
    total = sum(weights.values())
    expected = [sum(w for x, w in weights.items() if x[k]) / total for k in range(3)]
    assert good == pytest.approx([*expected, 1 / (1 + np.exp(-0.5))])


def test_learned_models_on_small_tables(spark):
    rng = random.Random(5)
    good = ["\n".join(" ".join(rng.choices(["the", "of", "house", "green"], k=8)) + "." for _ in range(4))
            for _ in range(40)]
    bad = [t.upper().replace(" ", "## ") for t in good]
    docs = documents(spark, good + bad + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int")
    scores = {r.doc_id: r.s for r in with_quality(docs, train_line_model(docs, labels), "s").collect()}
    assert min(scores[i] for i in range(40)) > 0.7 > max(scores[i] for i in range(40, 80))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 88

    spoken = spark.createDataFrame([(i, "the house of stone" if i % 2 else "das haus aus stein", "en" if i % 2 else "de")
                                    for i in range(20)], "doc_id long, text string, lang string")
    found = with_language(documents(spark, ["the stones", "das steinhaus", None, "12 !"]), train_language_model(spoken))
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["en", "de", "und", "und"]


def test_base_likelihood_matches_a_plain_count(spark):
    texts = ODD_TEXTS + ["the cat sat", "the dog", "a cat and a dog"]
    rows = text_likelihoods(documents(spark, texts), F.col("doc_id") != 9).collect()
    tokens = [[w.lower() if w.isascii() else w for w in WORD.findall(t or "")] + ["\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i != 9 for w in t)
    n, v = sum(counts.values()), len(counts)
    for row in rows:
        expected = sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens[row.doc_id])
        assert row.base_score == pytest.approx(expected) and row.train_tokens == n and row.score < 0
        assert row.n_known == sum(counts[w] > 0 for w in tokens[row.doc_id])


@pytest.mark.parametrize("tokens_per_word", [text_likelihood.TASK_TOKENS_PER_WORD, 1])
def test_recurrent_model_learns_from_long_texts_in_one_task_or_many(spark, monkeypatch, tokens_per_word):
    monkeypatch.setattr(text_likelihood, "TASK_TOKENS_PER_WORD", tokens_per_word)
    docs = documents(spark, ["tick tock " * 20] + ["tick tock " * 1500] * 16)
    row = text_likelihoods(docs, F.col("doc_id") > 0).where("doc_id = 0").first()
    assert row.score > 0.5 * row.base_score


def test_recurrent_model_knows_more_words_of_a_larger_corpus():
    sizes = [text_likelihood._model_words(n) for n in (10 ** 3, 10 ** 8, 10 ** 10)]
    assert 4000 < sizes[0] < sizes[1] < sizes[2]
