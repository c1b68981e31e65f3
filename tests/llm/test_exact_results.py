"""Results of corpus preparation operators against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from credence.llm.chat import format_conversations, read_back, text_parts
from credence.llm.language import LONGEST_GRAM, build_model, identify, train_language_model
from credence.llm.line_crf import score_texts, train_line_model
from credence.llm.spaced_seeds import leaked_passages
from credence.llm.token_files import Encoder

WORDS = {"a": ["the", "house", "river", "green"], "b": ["das", "haus", "fluss", "the"]}


def _model():
    counts = {lang: Counter({w: 3 + i for i, w in enumerate(words)}) for lang, words in WORDS.items()}
    return build_model(counts, {"a": 5, "b": 3})


def test_languages_match_a_plain_sum():
    model, rng = _model(), random.Random(1)
    for _ in range(200):
        words = [rng.choice(["the", "house", "haus", "flus", "greenriver", "zzz", "q"]) for _ in range(rng.randrange(1, 6))]
        totals = []
        for k in range(2):
            total = math.log([5, 3][k] / 8)
            for word in words:
                if word in model.word_rows:
                    total += model.words[model.word_rows[word], k]
                    continue
                padded = f"^{word}$"
                for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
                    grams = [padded[i:i + n] for i in range(len(padded) - n + 1) if padded[i:i + n] in model.gram_rows]
                    if grams:
                        total += sum(model.grams[model.gram_rows[g], k] for g in grams) / len(grams)
                        break
            totals.append(total)
        language, score = identify(" ".join(words), model)
        odds = np.exp(np.array(totals) - max(totals))
        assert abs(score - odds.max() / odds.sum()) < 1e-9 and odds["ab".index(language)] == odds.max()


@pytest.mark.parametrize("text", [None, "", "12 34", "\u00bd \u00b2 \u2462", "_ ."])
def test_texts_without_letters_have_no_language(text):
    assert identify(text, _model()) == ("und", 0.0)
    assert identify(f"{text or ''} haus\u00bd", _model())[0] == "b"


def test_language_sample_is_bounded(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "concat('wort ', id % 7, ' haus') text", "if(id < 2900, 'a', 'b') lang")
    model = train_language_model(docs, documents=50)
    assert model.languages == ["a", "b"] and np.allclose(np.exp(model.prior), 0.5)


def test_token_ids_equal_the_tokenizers():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng, encoder = random.Random(9), Encoder(tokenizer)
    signs = ["\u0130", "\u0130.", "\u0130,", "a", "B", ".", ",", " ", "\u0301", "\u00e9", "\u00bd", "1", "'", "\u00df", "\n", "\u4e2d"]
    for text in ["\u0130.", "\u0130,"] + ["".join(rng.choices(signs, k=rng.randrange(1, 9))) for _ in range(20_000)]:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2], text


def test_conversation_digests_match_plain_python(spark):
    texts = ["\ufeffstarts with a mark", "\\<|turn|> |x<|done|>", "", "\U0001F600\ufeff", "a\n"]
    turns = [(c, t, ["user", "assistant", "tool"][(c + t) % 3], texts[(c * 3 + t) % 5]) for c in range(4) for t in range(c + 2)]
    messages = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = read_back(format_conversations(messages.withColumn("parts", text_parts("text")))).collect()
    for row in found:
        own = [(role, text) for c, _, role, text in turns if c == row.conv_id]
        said = "".join(text for role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in own)
        assert (row.n_turns, row.loss_chars) == (len(own), len(said))
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()


def test_short_benchmark_items_are_found(spark):
    rng, docs, items, expected = random.Random(7), [], [], set()
    for length in [1, 2, 5, 8, 9, 10, 12, 15]:
        item = [f"i{length}x{k}" for k in range(length)]
        items.append((length, " ".join(item)))
        for _ in range(10):
            replaced = rng.sample(range(length), length - math.floor(0.75 * length) - 1 if length > 8 else 0)
            copy = ["other" if k in replaced else w for k, w in enumerate(item)]
            if length > 8 and (replaced and {0, length - 1} & set(replaced)):
                copy = item  # a stretch begins and ends with agreeing tokens
            expected.add((len(docs), length))
            docs.append((len(docs), " ".join(["before", *copy, "after"])))
        docs.append((len(docs), " ".join(["before", *item[:length // 2], "after"])))
    found = leaked_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_long_texts_are_learned_from(spark):

    good, bad = "A plain line of words that ends well.\n" * 200, "$$ ## ** 77\n" * 200
    docs = spark.createDataFrame([(i, good if i % 2 else bad) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    low, high = score_texts(pa.array([bad, good]), train_line_model(docs, labels))
    assert low < 0.3 and high > 0.7
