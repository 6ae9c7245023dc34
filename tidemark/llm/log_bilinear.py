"""A log-bilinear language model with a class-then-word output, in numpy.

A token's context is the sum of two vectors, one for each of the two tokens before it. Its probability is
that of its class times that of the token within the class; each is a softmax over products of the context
with target vectors, so probabilities are normalised at the cost of two short sums. Tokens are numbered by
falling frequency and a class is a range of numbers, so the classes of frequent tokens are small.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Rows of a minibatch, and cells of the largest matrix of scores.
BATCH = 8192
_CELLS = 1 << 20
#: Scores are kept within this bound, far from the limits of a float's exponential.
_LARGEST = 60
#: Noise tokens that are drawn for each class in advance.
_POOL = 1024


class LogBilinear(NamedTuple):
    """Class borders, and vectors by token or class; a target's last column is its bias."""

    edges: np.ndarray
    near: np.ndarray
    far: np.ndarray
    target: np.ndarray
    classes: np.ndarray


class Contexts(NamedTuple):
    """Tokens with the one before each and the one before that."""

    own: np.ndarray
    one: np.ndarray
    two: np.ndarray


def class_edges(counts: np.ndarray, classes: int) -> np.ndarray:
    """Borders of classes that hold equal sums of root counts, which keeps expected work small."""
    mass = np.cumsum(np.sqrt(counts + 1.0))
    number = np.minimum((mass - np.sqrt(counts + 1.0)) / mass[-1] * classes, classes - 1).astype(np.int64)
    return np.append(np.flatnonzero(np.diff(number, prepend=-1)), len(counts))


def untrained(counts: np.ndarray, width: int = 15, classes: int = 64, seed: int = 3) -> LogBilinear:
    """A model that gives every token its share of ``counts`` whatever comes before it, up to small noise."""
    edges = class_edges(counts, classes)
    rng = np.random.default_rng(seed)
    near, far, target, groups = (rng.normal(0, 0.1, (n, width + 1)).astype(np.float32) for n in (len(counts), len(counts), len(counts), len(edges) - 1))
    of_class, within = shares(counts, edges)
    target[:, -1], groups[:, -1] = np.log(within), np.log(of_class)
    return LogBilinear(edges, near, far, target, groups)


def shares(counts: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of each class among all tokens, and of each token within its class."""
    smooth = counts + 0.5
    sums = np.add.reduceat(smooth, edges[:-1])
    return sums / sums.sum(), smooth / np.repeat(sums, np.diff(edges))


def _vectors(model: LogBilinear, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    context = model.near.take(one, 0)
    context += model.far.take(two, 0)
    context[:, -1] = 1
    return context


def _log_softmax(scores: np.ndarray, own: np.ndarray) -> np.ndarray:
    np.clip(scores, -_LARGEST, _LARGEST, out=scores)
    picked = scores[np.arange(len(own)), own]
    return picked - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], np.float32))


def log_chances(model: LogBilinear, tokens: Contexts) -> np.ndarray:
    """Natural logarithm of each token's probability after the two before it."""
    own, one, two = tokens
    group = (np.searchsorted(model.edges, own, side="right") - 1).astype(np.uint16)
    out = np.empty(len(own))
    for low in range(0, len(own), BATCH):
        rows = slice(low, low + BATCH)
        out[rows] = _log_softmax(_vectors(model, one[rows], two[rows]) @ model.classes.T, group[rows])
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(len(model.edges)))
    for number in np.flatnonzero((np.diff(model.edges) > 1) & (np.diff(bounds) > 0)).tolist():
        first, stop = model.edges[number : number + 2]
        step = max(1, _CELLS // int(stop - first))
        for low in range(bounds[number], bounds[number + 1], step):
            at = order[low : min(low + step, bounds[number + 1])]
            out[at] += _log_softmax(_vectors(model, one[at], two[at]) @ model.target[first:stop].T, own[at] - first)
    return out


class Trainer:
    """Fits a model by noise-contrastive estimation, one minibatch after another.

    The noise over classes is taken as its exact expectation; within a class ``noise`` tokens are drawn for
    each token. Steps are scaled by the squared slopes so far (AdaGrad).
    """

    def __init__(self, model: LogBilinear, counts: np.ndarray, noise: int = 3, rate: float = 0.15, seed: int = 11):
        self.model = LogBilinear(model.edges, *(x.copy() for x in model[1:]))
        self.squares = LogBilinear(model.edges, *(np.full_like(x, 1e-6) for x in model[1:]))
        self.noise, self.rate, self.rng = noise, rate, np.random.default_rng(seed)
        of_class, within = shares(counts, model.edges)
        self.class_noise = (noise * of_class).astype(np.float32)
        self.log_noise = np.log(noise * within).astype(np.float32)
        drawn = np.arange(len(of_class))[:, None] + self.rng.random((len(of_class), _POOL))
        self.pool = np.clip(np.searchsorted(np.cumsum(within), drawn), model.edges[:-1, None], model.edges[1:, None] - 1).ravel()

    def _move(self, name: str, at: np.ndarray, slopes: np.ndarray) -> None:
        order = np.argsort(at)
        at = at[order]
        first = np.flatnonzero(np.diff(at, prepend=-1))
        total, at = np.add.reduceat(slopes.take(order, 0), first), at[first]
        squares = getattr(self.squares, name).take(at, 0) + total * total
        getattr(self.squares, name)[at] = squares
        getattr(self.model, name)[at] -= self.rate * total / np.sqrt(squares)

    def learn(self, tokens: Contexts) -> None:
        for low in range(0, len(tokens.own), BATCH):
            self._learn(*(x[low : low + BATCH] for x in tokens))

    def _learn(self, own: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        model, rows = self.model, np.arange(len(own))
        group = np.searchsorted(model.edges, own, side="right") - 1
        context = _vectors(model, one, two)
        # probability that a class comes from the text and not from the noise
        real = 1 / (1 + self.class_noise * np.exp(-(context @ model.classes.T)))
        slope = self.class_noise * real
        slope[rows, group] -= 1 - real[rows, group]
        inner = slope @ model.classes
        class_slopes = slope.T @ context

        open_rows = np.flatnonzero(np.diff(model.edges)[group] > 1)
        if len(open_rows):
            noise = self.pool[group[open_rows, None] * _POOL + self.rng.integers(0, _POOL, (len(open_rows), self.noise))]
            words = np.concatenate([own[open_rows, None], noise], 1)
            target, around = model.target.take(words, 0), context[open_rows]
            real = 1 / (1 + np.exp(self.log_noise[words] - np.einsum("bd,bsd->bs", around, target)))
            real[:, 0] -= 1
            inner[open_rows] += np.einsum("bs,bsd->bd", real, target)
            self._move("target", words.ravel(), (real[:, :, None] * around[:, None]).reshape(-1, around.shape[1]))
        inner[:, -1] = 0
        self._move("classes", np.arange(len(model.classes)), class_slopes)
        self._move("near", one, inner)
        self._move("far", two, inner)
