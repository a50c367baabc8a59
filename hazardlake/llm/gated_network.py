"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are rows of a table of distinct words: an embedding per word and the mean embedding of
its character trigrams. Both directions read a window of words; attention weighs the states of
all positions, and a logistic unit scores their weighted mean.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WORD_DIMS = 8
CHAR_DIMS = 8
STATE = 8
#: Windows scored at once, few enough for their states to stay in the processor's cache.
BLOCK = 1024


class Vocabulary(NamedTuple):
    """Embedding rows of distinct words (0: rare ones), and trigram buckets; those of word i start at ``first[i]``."""

    words: np.ndarray
    trigrams: np.ndarray
    first: np.ndarray


def select(vocabulary: Vocabulary, rows: np.ndarray) -> Vocabulary:
    """The vocabulary of some of the words."""
    sizes = np.diff(vocabulary.first)[rows]
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - vocabulary.first[rows], sizes)
    return Vocabulary(vocabulary.words[rows], vocabulary.trigrams[at], first)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_parameters(word_scores: np.ndarray, trigram_buckets: int, seed: int = 3) -> dict[str, np.ndarray]:
    """Start values; the first dimension of a word's embedding is its score, all others are zero."""
    rng = np.random.default_rng(seed)
    inputs = WORD_DIMS + CHAR_DIMS
    p = {"words": np.zeros((len(word_scores), WORD_DIMS)), "chars": np.zeros((trigram_buckets, CHAR_DIMS))}
    p["words"][:, 0] = word_scores
    for way in "fb":
        p["in_" + way] = rng.normal(0, inputs ** -0.5, (inputs, 3 * STATE))
        p["bias_" + way] = np.zeros(3 * STATE)
        p["state_" + way] = rng.normal(0, STATE ** -0.5, (STATE, 3 * STATE))
    p["attend"] = rng.normal(0, 0.3, 2 * STATE)
    p["out"] = rng.normal(0, 0.3, 2 * STATE)
    p["out_bias"] = np.zeros(1)
    return {name: value.astype(np.float32) for name, value in p.items()}


def _sum_by_row(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the values that belong to each of ``size`` rows."""
    sums = np.zeros((size, values.shape[1]), np.float32)
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.diff(rows, prepend=-2))
    sums[rows[first]] = np.add.reduceat(values[order], first)
    return sums


def _features(p: dict[str, np.ndarray], vocabulary: Vocabulary) -> np.ndarray:
    chars = np.add.reduceat(p["chars"][vocabulary.trigrams], vocabulary.first[:-1])
    return np.hstack([p["words"][vocabulary.words], chars / np.diff(vocabulary.first)[:, None].astype(np.float32)])


def _run(p, way, gates_in, windows, mask, keep):
    """States at every position for one direction; ``keep`` collects what the gradient needs."""
    size, steps = windows.shape
    states = np.empty((steps, size, STATE), np.float32)
    h = np.zeros((size, STATE), np.float32)
    for t in range(steps) if way == "f" else reversed(range(steps)):
        given, own = gates_in[windows[:, t]], h @ p["state_" + way]
        gates = _sigmoid(given[:, :2 * STATE] + own[:, :2 * STATE])
        update, reset = gates[:, :STATE], gates[:, STATE:]
        fresh = np.tanh(given[:, 2 * STATE:] + reset * own[:, 2 * STATE:])
        new = (fresh + update * (h - fresh)) * mask[:, t, None]
        if keep is not None:
            keep.append((t, h, own, update, reset, fresh))
        states[t] = h = new
    return states


def _pool(p, states, mask):
    scores = np.where(mask.T, states @ p["attend"], -1e9)
    weights = np.exp(scores - scores.max(0))
    weights /= weights.sum(0)
    context = np.einsum("ts,tsd->sd", weights, states)
    return weights, context, _sigmoid(context @ p["out"] + p["out_bias"])


def score_windows(p: dict[str, np.ndarray], vocabulary: Vocabulary, windows: np.ndarray) -> np.ndarray:
    """Probability per window; ``windows`` holds rows of the vocabulary, -1 after the last word."""
    x = _features(p, vocabulary)
    gates_in = {way: x @ p["in_" + way] + p["bias_" + way] for way in "fb"}
    scores = np.empty(len(windows), np.float32)
    for at in range(0, len(windows), BLOCK):
        part = windows[at:at + BLOCK]
        mask = part >= 0
        states = np.concatenate([_run(p, way, gates_in[way], part, mask, None) for way in "fb"], axis=2)
        scores[at:at + BLOCK] = _pool(p, states, mask)[2]
    return scores


def gradients(p: dict[str, np.ndarray], vocabulary: Vocabulary, windows: np.ndarray,
              labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over the windows and its gradient by every parameter."""
    x, mask = _features(p, vocabulary), windows >= 0
    kept = {"f": [], "b": []}
    states = np.concatenate([_run(p, way, x @ p["in_" + way] + p["bias_" + way], windows, mask, kept[way])
                             for way in "fb"], axis=2)
    weights, context, scores = _pool(p, states, mask)
    loss = -np.mean(np.log(np.where(labels > 0, scores, 1 - scores) + 1e-7))
    g = {name: np.zeros_like(value) for name, value in p.items()}
    d_logit = (scores - labels) / len(labels)
    g["out"], g["out_bias"][0] = context.T @ d_logit, d_logit.sum()
    d_context = d_logit[:, None] * p["out"]
    d_weights = np.einsum("sd,tsd->ts", d_context, states)
    d_attend = weights * (d_weights - (weights * d_weights).sum(0))
    g["attend"] = np.einsum("ts,tsd->d", d_attend, states)
    d_states = weights[:, :, None] * d_context + d_attend[:, :, None] * p["attend"]
    d_x = np.zeros_like(x)
    for k, way in enumerate("fb"):
        d_given = np.empty((len(kept[way]), len(windows), 3 * STATE), np.float32)
        d_h = np.zeros((len(windows), STATE), np.float32)
        for t, h, own, update, reset, fresh in reversed(kept[way]):
            d_new = (d_h + d_states[t, :, k * STATE:(k + 1) * STATE]) * mask[:, t, None]
            d_fresh = d_new * (1 - update) * (1 - fresh ** 2)
            d_update = d_new * (h - fresh) * update * (1 - update)
            d_reset = d_fresh * own[:, 2 * STATE:] * reset * (1 - reset)
            d_own = np.hstack([d_update, d_reset, d_fresh * reset])
            d_given[t] = np.hstack([d_update, d_reset, d_fresh])
            g["state_" + way] += h.T @ d_own
            d_h = d_new * update + d_own @ p["state_" + way].T
        d_gates_in = _sum_by_row(windows.T[mask.T], d_given[mask.T], len(x))
        g["in_" + way], g["bias_" + way] = x.T @ d_gates_in, d_gates_in.sum(0)
        d_x += d_gates_in @ p["in_" + way].T
    sizes = np.diff(vocabulary.first)
    g["words"] = _sum_by_row(vocabulary.words, d_x[:, :WORD_DIMS], len(p["words"]))
    g["chars"] = _sum_by_row(
        vocabulary.trigrams, np.repeat(d_x[:, WORD_DIMS:] / sizes[:, None], sizes, axis=0), len(p["chars"]))
    return float(loss), g


def fit(p: dict[str, np.ndarray], vocabulary: Vocabulary, windows: np.ndarray, labels: np.ndarray,
        steps: int = 240, batch: int = 128, rate: float = 0.01, decay: float = 1e-2, seed: int = 4) -> dict[str, np.ndarray]:
    """Train with Adam; embeddings decay towards zero.

    An eighth of each batch is of class 1: the highest window counts for a text, so that many must stay low.
    """
    rng = np.random.default_rng(seed)
    classes = np.flatnonzero(labels > 0), np.flatnonzero(labels == 0)
    mean, square = ({name: np.zeros_like(value) for name, value in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(members, n) for members, n in zip(classes, (batch // 8, batch - batch // 8))])
        used, at = np.unique(windows[rows], return_inverse=True)
        at = at.reshape(len(rows), -1) - (used[0] < 0)
        part = select(vocabulary, used[used >= 0])
        _, g = gradients(p, part, at, labels[rows])
        g["words"][0] = 0
        g["chars"] += decay * p["chars"]
        for name in p:
            mean[name] += 0.1 * (g[name] - mean[name])
            square[name] += 0.01 * (g[name] ** 2 - square[name])
            p[name] = p[name] - rate * (mean[name] / (1 - 0.9 ** step)) / (
                np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)
    return p
