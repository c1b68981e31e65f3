"""Words are found by their hash, also where many share the leading bits."""

from __future__ import annotations

import numpy as np
import pytest

from credence.llm import text_likelihood


@pytest.mark.parametrize("n_words", [0, 1, 5000])
@pytest.mark.parametrize("first_bits", [2, 18])
def test_numbers_are_places_in_the_list_of_words(monkeypatch, n_words, first_bits):
    monkeypatch.setattr(text_likelihood, "FIRST_BITS", first_bits)
    rng = np.random.default_rng(1)
    words = rng.permutation(np.unique(rng.integers(0, 2 ** 64, n_words, dtype=np.uint64)))
    found = np.concatenate([words[::2], rng.integers(0, 2 ** 64, 100, dtype=np.uint64),
                            np.array([0, 2 ** 64 - 1], np.uint64)])
    places = {word: place for place, word in enumerate(words.tolist())}
    other = len(words) + 1
    numbers = text_likelihood._numberer(words, other)(found)
    assert numbers.tolist() == [places.get(word, other) for word in found.tolist()]
