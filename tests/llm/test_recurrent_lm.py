"""The recurrent model's gradients against finite differences, and whole texts against single steps."""

from __future__ import annotations

import numpy as np

from credence.llm import recurrent_lm as lm

END = 11


def _network():
    net = lm.new_network(np.arange(1, 13, dtype=float), seed=4)
    return lm.Network(**{name: weights.astype(np.float64) for name, weights in vars(net).items()})


def _loss(net, tokens):
    """The negative log probability of each next token, one stream and one step at a time."""
    total = 0.0
    for stream in tokens.T:
        state = np.zeros((1, lm.HIDDEN))
        for now, following in zip(stream[:-1], stream[1:]):
            state, _ = lm.step(net, np.array([now]), state * (now != END))
            kind, place = divmod(following, net.words.shape[2])
            given = np.append(state[0], 1.0)
            for scores, at in ((given @ net.classes, kind), (given @ net.words[kind], place)):
                total -= scores[at] - np.log(np.exp(scores).sum())
    return total


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    net, tokens = _network(), rng.integers(0, 12, (7, 5))
    grads, read, _ = lm._window_gradients(net, tokens, np.zeros((5, lm.HIDDEN)), END)
    inputs = np.zeros_like(net.inputs)
    inputs[read] = grads.inputs
    for name, found in (("inputs", inputs), ("state", grads.state), ("classes", grads.classes), ("words", grads.words)):
        weights = getattr(net, name)
        for at in zip(*(rng.integers(0, n, 25) for n in weights.shape)):
            before, losses = weights[at], []
            for shift in (1e-4, -1e-4):
                weights[at] = before + shift
                losses.append(_loss(net, tokens))
            weights[at] = before
            assert abs((losses[0] - losses[1]) / 2e-4 - found[at]) < 1e-5, (name, at)


def test_whole_texts_equal_single_steps():
    rng = np.random.default_rng(3)
    net, texts = _network(), [rng.integers(0, 11, n) for n in (0, 1, 60, 7, 7)]
    bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
    found = lm.log_likelihoods(net, np.concatenate(texts), bounds, END)
    expected = [-_loss(net, np.concatenate([[END], text, [END]])[:, None]) for text in texts]
    assert np.allclose(found, expected, atol=1e-4)


def test_groups_of_texts_and_large_weights_equal_single_steps(monkeypatch):
    monkeypatch.setattr(lm, "GROUP", 2)
    rng = np.random.default_rng(5)
    net, texts = _network(), [rng.integers(0, 11, n) for n in (3, 40, 0, 9, 9)]
    net.words *= 30
    assert np.abs(net.words).sum(axis=1).max() > lm.SAFE_SCORE
    bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
    expected = [-_loss(net, np.concatenate([[END], text, [END]])[:, None]) for text in texts]
    assert np.allclose(lm.log_likelihoods(net, np.concatenate(texts), bounds, END), expected, atol=1e-4)


def test_sums_of_short_and_long_runs():
    counts = np.array([1, 2, lm.SHORT_RUN, lm.SHORT_RUN + 1, 1, 50])
    first = np.cumsum(counts) - counts
    rows = np.random.default_rng(6).normal(size=(counts.sum(), 3))
    assert np.allclose(lm._sum_runs(rows, first), np.add.reduceat(rows, first))


def test_blocks_of_states_give_the_same_gradients(monkeypatch):
    rng = np.random.default_rng(7)
    net, tokens = _network(), rng.integers(0, 12, (9, 6))
    whole, read, _ = lm._window_gradients(net, tokens, np.zeros((6, lm.HIDDEN)), END)
    monkeypatch.setattr(lm, "BLOCK", 5)
    parts, same, _ = lm._window_gradients(net, tokens, np.zeros((6, lm.HIDDEN)), END)
    assert np.array_equal(read, same)
    assert all(np.allclose(getattr(whole, name), getattr(parts, name)) for name in vars(whole))
