"""A log-bilinear model of sequences, trained by noise-contrastive estimation.

An output's score is the product of its own vector with the vectors of up to ``WINDOW`` outputs before
it, added up, plus a bias. Outputs are dealt into classes by frequency, about as many as a class has
members. The model gives the class first and then the member, so a probability over all outputs adds
up to one at the cost of two short lists of scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WINDOW, DIMENSIONS, BATCH = 32, 16, 8192
NOISE, RATE = 10, 0.05


def weights(counts: np.ndarray, seed: int = 0) -> list[np.ndarray]:
    """A model that knows how frequent outputs are: context vectors, then vectors and biases of classes
    and of their members. ``counts`` has the most frequent outputs first."""
    members = int(np.ceil(np.sqrt(len(counts))))
    shares = np.full(-(-len(counts) // members) * members, 1e-9)
    shares[:len(counts)] = np.maximum(counts, 0.5)
    shares = shares.reshape(-1, members)
    each, random = shares.sum(axis=1, keepdims=True), np.random.default_rng(seed)
    start = (random.normal(0, 0.3, (len(counts), DIMENSIONS)),
             random.normal(0, 0.1, (len(shares), DIMENSIONS)), np.log(each[:, 0] / each.sum()),
             random.normal(0, 0.1, (*shares.shape, DIMENSIONS)), np.log(shares / each))
    return [x.astype(np.float32) for x in start]


class Slice:
    """Outputs ``begin`` to ``end`` of joined texts, with what comes before them in their own text."""

    def __init__(self, outputs: np.ndarray, starts: np.ndarray, ends: np.ndarray, begin: int, end: int):
        first = max(0, begin - WINDOW)
        own, all_ = np.arange(begin, end), np.arange(first, end)
        self.before, self.outputs = outputs[first:end], outputs[begin:end]
        self.at, self.since = own - first, np.maximum(own - WINDOW, starts[begin:end]) - first
        self.scale = 1 / np.sqrt(np.maximum(self.at - self.since, 1), dtype=np.float32)[:, None]
        # the outputs whose context holds each one
        self.after = np.maximum(all_ + 1 - begin, 0)
        self.until = np.maximum(np.minimum(np.minimum(all_ + WINDOW + 1, ends[first:end]), end) - begin, self.after)

    def contexts(self, vectors: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self.before) + 1, DIMENSIONS), np.float32)
        np.cumsum(vectors[self.before], axis=0, out=sums[1:])
        return (sums[self.at] - sums[self.since]) * self.scale

    def vector_slopes(self, slopes: np.ndarray, size: int) -> np.ndarray:
        """Slopes of the context vectors, from those of the contexts."""
        sums = np.zeros((len(slopes) + 1, DIMENSIONS), np.float32)
        np.cumsum(slopes * self.scale, axis=0, out=sums[1:])
        places = self.before[:, None] * DIMENSIONS + np.arange(DIMENSIONS)
        return np.bincount(places.ravel(), (sums[self.until] - sums[self.after]).ravel(),
                           size * DIMENSIONS).reshape(size, DIMENSIONS)


def slices(texts: list[np.ndarray]) -> Iterator[Slice]:
    """All outputs of ``texts`` in slices of ``BATCH``, however long a text is."""
    lengths = np.array([len(t) for t in texts])
    outputs, last = np.concatenate(texts), np.cumsum(lengths)
    starts, ends = np.repeat(last - lengths, lengths), np.repeat(last, lengths)
    for begin in range(0, len(outputs), BATCH):
        yield Slice(outputs, starts, ends, begin, min(begin + BATCH, len(outputs)))


def _by_class(outputs: np.ndarray, classes: int, members: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """The order of outputs by class, their classes and members, and (class, begin, end) of those used."""
    of = (outputs // members).astype(np.int16)
    order = np.argsort(of, kind="stable")
    of = of[order]
    edges = np.searchsorted(of, np.arange(classes + 1)).tolist()
    used = [(c, *edges[c:c + 2]) for c in range(classes) if edges[c] < edges[c + 1]]
    return order, of, (outputs % members)[order], used


def _log_shares(scores: np.ndarray, which: np.ndarray) -> np.ndarray:
    """For each column, the log probability of its row ``which``. Changes ``scores``."""
    scores -= scores.max(axis=0)
    picked = scores[which, np.arange(len(which))]
    return picked - np.log(np.exp(scores, out=scores).sum(axis=0))


def log_probabilities(model: list[np.ndarray], part: Slice) -> np.ndarray:
    """Natural logarithm of the probability of each output of ``part``."""
    vectors, classes, class_bias, members, member_bias = model
    order, of, own, used = _by_class(part.outputs, *member_bias.shape)
    contexts = np.ascontiguousarray(part.contexts(vectors)[order].T)
    sorted_ = _log_shares(classes @ contexts + class_bias[:, None], of)
    for c, begin, end in used:
        sorted_[begin:end] += _log_shares(members[c] @ contexts[:, begin:end] + member_bias[c][:, None], own[begin:end])
    found = np.empty(len(order))
    found[order] = sorted_
    return found


def _surplus(scores: np.ndarray, noise: np.ndarray, which: np.ndarray) -> np.ndarray:
    """How far each score should rise to tell the real output, row ``which`` of its column, from noise.

    ``scores`` are less the logarithm of ``noise``, the expected number of times that each output is
    drawn by frequency. Changes ``scores``.
    """
    odds = np.exp(np.minimum(scores, 60, out=scores), out=scores)
    odds /= odds + 1
    place = which, np.arange(len(which))
    missing = 1 - odds[place]
    odds *= -noise[:, None]
    odds[place] += missing
    return odds


def slopes(model: list[np.ndarray], noise: list[np.ndarray], part: Slice) -> list[np.ndarray]:
    """The direction in which each weight explains the outputs of ``part`` better."""
    vectors, classes, class_bias, members, member_bias = model
    order, of, own, used = _by_class(part.outputs, *member_bias.shape)
    contexts = np.ascontiguousarray(part.contexts(vectors)[order].T)
    class_bias, member_bias = class_bias - np.log(noise[0]), member_bias - np.log(noise[1])
    more = _surplus(classes @ contexts + class_bias[:, None], noise[0], of)
    back = classes.T @ more
    found = [more @ contexts.T, more.sum(axis=1), np.zeros_like(members), np.zeros_like(member_bias)]
    for c, begin, end in used:
        here = contexts[:, begin:end]
        more = _surplus(members[c] @ here + member_bias[c][:, None], noise[1][c], own[begin:end])
        back[:, begin:end] += members[c].T @ more
        found[2][c], found[3][c] = more @ here.T, more.sum(axis=1)
    in_place = np.empty((len(order), DIMENSIONS), np.float32)
    in_place[order] = back.T
    return [x / np.float32(len(order)) for x in (part.vector_slopes(in_place, len(vectors)), *found)]


class Learner:
    """Improves a copy of a model with every slice, in steps that even out over the last slices."""

    def __init__(self, model: list[np.ndarray], frequencies: list[np.ndarray]):
        """``frequencies`` is the model that knows how frequent outputs are; noise is drawn by it."""
        self.model, self.seen, self.steps = [x.copy() for x in model], 0, 0
        self.noise = [NOISE * np.exp(frequencies[2]), NOISE * np.exp(frequencies[4])]
        self.moments = [(np.zeros_like(x), np.zeros_like(x)) for x in model]

    def learn(self, part: Slice) -> None:
        self.steps += 1
        self.seen += len(part.outputs)
        for weight, slope, (mean, spread) in zip(self.model, slopes(self.model, self.noise, part), self.moments):
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope * slope - spread)
            size = np.sqrt(spread / (1 - 0.99 ** self.steps)) + 1e-7
            weight += RATE / (1 + self.steps / 50) ** 0.5 / (1 - 0.9 ** self.steps) * mean / size
