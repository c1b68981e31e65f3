"""A gated recurrent language model in numpy, with a class-factored softmax.

The model reads one token at a time and carries its state from window to window, so a document is
scored as a whole. The next token's class is predicted first, then the token within its class, which
keeps a step's cost near the square root of the vocabulary. Training cuts backpropagation at the
windows' edges.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

HIDDEN = 24
WINDOW = 24
STREAMS = (64, 256)
STREAM_TOKENS = 4096
SLICE = 16_384
BLOCK = 1024
GROUP = 512
SHORT_RUN = 8
SAFE_SCORE = 70.0  # its exponential, and weighted sums of many, fit 32-bit floats


@dataclass
class Network:
    """Weights: ``inputs`` maps a token to its part of the three gates, ``state`` maps the state.

    ``classes`` and ``words`` map the state to class and, by class, to token scores; their last row
    is the bias. Token k belongs to class k // s, where s is the last dimension of ``words``.
    """

    inputs: np.ndarray
    state: np.ndarray
    classes: np.ndarray
    words: np.ndarray


def new_network(counts: np.ndarray, seed: int = 0) -> Network:
    """Small random weights, with biases that reproduce the tokens' frequencies."""
    rng = np.random.default_rng(seed)
    size = math.isqrt(max(len(counts) - 1, 0)) + 1
    n_classes = -(-len(counts) // size)
    shares = np.full(n_classes * size, 1e-9)
    shares[:len(counts)] = (counts + 0.1) / (counts + 0.1).sum()
    shares = shares.reshape(n_classes, size)

    def weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    net = Network(weights(n_classes * size, 3 * HIDDEN), weights(HIDDEN, 3 * HIDDEN),
                  weights(HIDDEN + 1, n_classes), weights(n_classes, HIDDEN + 1, size))
    net.classes[-1] = np.log(shares.sum(axis=1))
    net.words[:, -1] = np.log(shares / shares.sum(axis=1, keepdims=True))
    return net


def step(net: Network, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The state after reading a token in each stream, and what backpropagation needs."""
    return _step(_read_inputs(net.inputs, tokens), _by_gate(net.state), state)


def _read_inputs(inputs: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The rows of some tokens as ``_by_gate`` gives them."""
    gates = np.arange(3).reshape(-1, *[1] * tokens.ndim)
    return _halved(inputs.reshape(-1, HIDDEN).take(tokens.astype(np.intp) * 3 + gates, axis=0))


def _by_gate(weights: np.ndarray) -> np.ndarray:
    """A copy with a matrix for each of the three gates, so that each lies in one piece of memory."""
    return _halved(np.ascontiguousarray(np.moveaxis(weights.reshape(-1, 3, HIDDEN), 1, 0)))


def _halved(gates: np.ndarray) -> np.ndarray:
    """Halve the first two gates in place: their logistic function is computed as tanh(x / 2) / 2 + 1 / 2."""
    gates[:2] *= 0.5
    return gates


def _step(given: np.ndarray, recurrent: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
    """``step`` with the inputs and the weights of the state by gate."""
    kept = state @ recurrent
    gates = given[:2] + kept[:2]
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    update, reset = gates
    fresh = reset * kept[2]
    fresh += given[2]
    np.tanh(fresh, out=fresh)
    after = state - fresh
    after *= update
    after += fresh
    return after, (state, update, reset, fresh, kept[2])


def _log_softmax(scores: np.ndarray, target: np.ndarray, large: bool
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the target in each row, and the factor that makes ``scores`` the gradient of its
    negative: all probabilities less one at the target. ``large`` scores are made smaller first."""
    if large:
        scores -= scores.max(axis=1, keepdims=True)
    at = np.arange(0, scores.size, scores.shape[1]) + target
    picked = scores.take(at)
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], scores.dtype)
    scores.reshape(-1)[at] -= total
    return picked - np.log(total), (1 / total)[:, None]


def _gives_large_scores(weights: np.ndarray) -> bool:
    """Whether scores may be too large for their exponentials. States lie between -1 and 1, so the
    weights bound the scores that they give."""
    return bool((np.ones(weights.shape[-2], weights.dtype) @ np.abs(weights)).max() > SAFE_SCORE)


def predict(net: Network, states: np.ndarray, targets: np.ndarray, grads: Network | None = None
            ) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of the target after each state; with ``grads``, also adds up the gradients
    of their negative sum and returns that of the states.

    States are sorted by the class of their target, so each class has one run of rows. They are taken
    in blocks whose scores fit a processor's cache.
    """
    size, trained = net.words.shape[2], grads is not None
    kind = (targets // size).astype(np.min_scalar_type(len(net.words)))
    order = np.argsort(kind, kind="stable")
    kind, place = kind[order], targets[order] % size
    ones = np.ones((len(states), HIDDEN + 1), states.dtype)
    ones[:, :-1] = states.take(order, axis=0)
    large = _gives_large_scores(net.classes), _gives_large_scores(net.words)
    logs, slopes = np.empty(len(states), states.dtype), np.empty_like(states) if trained else None
    for first in range(0, len(states), BLOCK):
        block = slice(first, first + BLOCK)
        given, found = ones[block], kind[block]
        scores = given @ net.classes
        logs[block], factor = _log_softmax(scores, found, large[0])
        if trained:
            grads.classes += (given * factor).T @ scores
            back = scores @ net.classes[:-1].T
            back *= factor
        classes = range(int(found[0]), int(found[-1]) + 1)
        cuts = [0, *np.searchsorted(found, np.array(classes, found.dtype), side="right").tolist()]
        runs = [(k, slice(a, b)) for k, a, b in zip(classes, cuts, cuts[1:]) if a < b]
        scores = np.empty((len(given), size), states.dtype)
        for k, rows in runs:
            np.matmul(given[rows], net.words[k], out=scores[rows])
        more, factor = _log_softmax(scores, place[block], large[1])
        logs[block] += more
        if trained:
            given, part = given * factor, np.empty_like(back)
            for k, rows in runs:
                grads.words[k] += given[rows].T @ scores[rows]
                np.matmul(scores[rows], net.words[k, :-1].T, out=part[rows])
            part *= factor
            np.add(back, part, out=slopes[block])
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return logs[places], slopes.take(places, axis=0) if trained else None


def _sum_runs(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each run of rows; ``first`` names the first row of each. Short runs are added up together."""
    counts = np.diff(first, append=len(rows))
    sums = rows[first]
    for k in range(1, SHORT_RUN):
        short = np.flatnonzero((counts > k) & (counts <= SHORT_RUN))
        sums[short] += rows[first[short] + k]
    for i in np.flatnonzero(counts > SHORT_RUN):
        sums[i] = rows[first[i]:first[i] + counts[i]].sum(axis=0)
    return sums


def _window_gradients(net: Network, tokens: np.ndarray, state: np.ndarray, end: int
                      ) -> tuple[Network, np.ndarray, np.ndarray]:
    """Gradients over one window of (time, stream) tokens, and the state to carry on with.

    Those of ``inputs`` have a row for each distinct token read; the second result names the tokens.
    Streams hold whole documents, each closed by ``end``; the state starts anew after it.
    """
    grads = Network(np.empty(0), *(np.zeros_like(x) for x in (net.state, net.classes, net.words)))
    given, recurrent = _read_inputs(net.inputs, tokens[:-1]), _by_gate(net.state)
    anew = [np.flatnonzero(ended) for ended in tokens[:-1] == end]
    states, memory = [], []
    for t, ended in enumerate(anew):
        if len(ended):
            state = state.copy()
            state[ended] = 0
        state, kept = _step(given[:, t], recurrent, state)
        states.append(state)
        memory.append(kept)
    targets = tokens[1:]
    _, back = predict(net, np.concatenate(states), targets.ravel(), grads)
    back = back.reshape(len(targets), -1, HIDDEN)
    back_weights = np.ascontiguousarray(net.state.T).reshape(3, HIDDEN, HIDDEN)
    carried = np.zeros_like(state)
    slopes = np.empty((4, *back.shape), back.dtype)  # of update, reset, fresh, and the state's part of fresh
    for t in range(len(targets) - 1, -1, -1):
        before, update, reset, fresh, kept = memory[t]
        to_update, to_reset, to_fresh, to_kept = slopes[:, t]
        slope = back[t] + carried
        carried = slope * update
        np.multiply(slope - carried, 1 - fresh * fresh, out=to_fresh)
        np.multiply(carried * (1 - update), before - fresh, out=to_update)
        np.multiply(to_fresh, reset, out=to_kept)
        np.multiply(to_kept * (1 - reset), kept, out=to_reset)
        carried += to_update @ back_weights[0]
        carried += to_reset @ back_weights[1]
        carried += to_kept @ back_weights[2]
        carried[anew[t]] = 0
    slopes = slopes.reshape(4, -1, HIDDEN)
    before = np.concatenate([m[0] for m in memory])
    grads.state += np.concatenate([before.T @ slopes[i] for i in (0, 1, 3)], axis=1)
    read = tokens[:-1].ravel()
    order = np.argsort(read, kind="stable")
    read = read[order]
    first = np.flatnonzero(np.concatenate([[True], read[1:] != read[:-1]]))
    rows = slopes.reshape(-1, HIDDEN).take(order[:, None] + len(order) * np.arange(3), axis=0)
    grads.inputs = _sum_runs(rows.reshape(len(order), -1), first)
    return grads, read[first], states[-1]


def train(net: Network, documents: list[np.ndarray], end: int, windows: int = 0, done: float = 0.0,
          share: float = 1.0, rate: float = 0.01, seed: int = 0) -> Network:
    """Fit ``net`` further on documents of token numbers and return it.

    All documents are read, in many streams of ``WINDOW`` tokens at a time, and again from the start
    until at least ``windows`` windows are read. Each document is read after an ``end``, which
    also closes it. The pace falls to nothing over the whole training, of which this call is a
    ``share`` that starts when ``done`` of it is over.
    """
    rng = np.random.default_rng(seed)
    closing = np.array([end], np.min_scalar_type(len(net.inputs)))
    text = np.concatenate([closing, *(part for i in rng.permutation(len(documents)) for part in (documents[i], closing))])
    n_streams = min(max(len(text) // STREAM_TOKENS, STREAMS[0]), STREAMS[1])
    per_pass = max(-(-(len(text) - 1) // (n_streams * WINDOW)), 1)
    # Each stream ends with the token that the next begins with, so that every token is predicted.
    streams = np.resize(text, n_streams * WINDOW * per_pass + 1)
    streams = np.lib.stride_tricks.sliding_window_view(streams, WINDOW * per_pass + 1)[::WINDOW * per_pass].T
    windows = -(-max(windows, per_pass) // per_pass) * per_pass
    names = ("inputs", "state", "classes", "words")
    first, second = ({n: np.zeros_like(getattr(net, n)) for n in names} for _ in range(2))
    for k in range(1, windows + 1):
        at = (k - 1) % per_pass * WINDOW
        if at == 0:
            state = np.zeros((n_streams, HIDDEN), np.float32)
        grads, read, state = _window_gradients(net, streams[at:at + WINDOW + 1], state, end)
        pace = rate * min(1.0, 2 * (1 - done - share * k / (windows + 1)))
        scale = math.sqrt(1 - 0.99 ** k)
        for n in names:
            gradient = getattr(grads, n)
            gradient *= 0.1 / (n_streams * WINDOW)
            rows = read if n == "inputs" else slice(None)
            mean, square = first[n][rows], second[n][rows]
            mean *= 0.9
            mean += gradient
            square *= 0.99
            square += np.square(gradient, out=gradient)
            if n == "inputs":
                first[n][rows], second[n][rows] = mean, square
            change = np.sqrt(square, out=gradient)
            change += 1e-6 * scale
            np.divide(mean, change, out=change)
            change *= pace * scale / (1 - 0.9 ** k)
            getattr(net, n)[rows] -= change
    return net


def log_likelihoods(net: Network, tokens: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """Natural log probability of each whole document, its end included.

    Document i is ``tokens[bounds[i]:bounds[i + 1]]``. Documents of similar length advance together, in
    groups whose states fit a processor's cache.
    """
    lengths = np.diff(bounds) + 1  # with the end
    starts = bounds[:-1] + np.arange(len(lengths))
    tokens = np.insert(tokens, bounds[1:], end)
    gates = _by_gate(net.inputs), _by_gate(net.state)
    order = np.argsort(-lengths, kind="stable")
    found = np.empty(len(order))
    for first in range(0, len(order), GROUP):
        group = order[first:first + GROUP]
        found[group] = _group_likelihoods(net, gates, tokens, starts[group], lengths[group], end)
    return found


def _group_likelihoods(net: Network, gates: tuple[np.ndarray, np.ndarray], tokens: np.ndarray, starts: np.ndarray,
                       lengths: np.ndarray, end: int) -> np.ndarray:
    """Log probability of each document of a group, the longest first.

    States are kept for a window, its tokens are scored at once, and the last state goes on.
    """
    inputs, recurrent = gates
    totals = np.zeros(len(lengths))
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left").tolist()
    state, now = np.zeros((len(lengths), HIDDEN), np.float32), np.full(len(lengths), end)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    n_held = 0
    for t, n in enumerate(active):
        state, _ = _step(inputs.take(now[:n], axis=1), recurrent, state[:n])
        now = tokens[starts[:n] + t]
        held.append((state, now))
        n_held += n
        if n_held >= SLICE or t == len(active) - 1:
            logs, _ = predict(net, np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]))
            first = 0
            for _, read in held:
                totals[:len(read)] += logs[first:first + len(read)]
                first += len(read)
            held, n_held = [], 0
    return totals
