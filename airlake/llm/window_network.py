"""A small network that predicts a token from the tokens on both sides, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np

#: Places of the window, seen from the masked token.
WINDOW = (-2, -1, 1, 2)
HIDDEN = 32
#: The first tokens are weighed one by one; the others by group, and then within their group.
SINGLE = 32
BATCH = 8192
#: The length of a row's first steps, and the squared gradient that it starts with.
RATE = 0.1
START = 0.1


def _scores(hidden: np.ndarray, weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """How the tokens are weighed, with 0 for the likeliest of each row."""
    scores = hidden @ weights.T
    scores += prior
    scores -= scores.max(axis=1, keepdims=True)
    return scores


def _chosen(scores: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The logarithm of the softmax of each row in one column."""
    chosen = scores[np.arange(len(scores)), column]
    return chosen - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], np.float32))


def _errors(scores: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The softmax of each row, less 1 in the column that was right."""
    np.exp(scores, out=scores)
    scores /= (scores @ np.ones(scores.shape[1], np.float32))[:, None]
    scores[np.arange(len(scores)), column] -= 1
    return scores


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the keys, the distinct keys, and where each one starts in that order."""
    order = np.argsort(keys, kind="stable")
    found, starts = np.unique(keys[order], return_index=True)
    return order, found, starts


class WindowNetwork:
    """Adds up a vector for each token of the window, squashes the sum, and weighs the tokens by it.

    ``counts`` says how often each token occurs, frequent ones first; the token after the last is the
    edge of a text, which is never predicted. The tokens' shares are the network's prior, so without
    training each token is as likely as it is frequent. There are about as many groups as tokens in
    a group, so the work for a word grows with the square root of the number of tokens.
    """

    def __init__(self, counts: np.ndarray, flat: np.ndarray | None = None):
        grouped = max(0, len(counts) - SINGLE)
        self.groups = isqrt(grouped - 1) + 1 if grouped else 0
        members = -(-grouped // self.groups) if grouped else 0
        padded = np.zeros(SINGLE + self.groups * members)
        padded[: len(counts)] = counts
        within = padded[SINGLE:].reshape(members, self.groups).T
        heads = np.append(padded[:SINGLE], within.sum(axis=1))
        self.head_prior, self.prior = (np.log(np.maximum(x / max(1, padded.sum()), 1e-30)).astype(np.float32) for x in (heads, within))
        rows = [(len(WINDOW), len(counts) + 1), (1,), (len(heads),), within.shape]
        shapes = [(*x, HIDDEN) for x in rows] + rows
        sizes = [int(np.prod(x)) for x in shapes]
        if flat is None:
            flat = np.zeros(sum(sizes))
            flat[: sizes[0]] = np.random.default_rng(1).standard_normal(sizes[0]) * 0.1
            flat[sum(sizes[:4]) :] = START
        self.flat = flat.astype(np.float32)
        parts = [x.reshape(s) for x, s in zip(np.split(self.flat, np.cumsum(sizes)[:-1]), shapes, strict=True)]
        self.inputs, self.shift, self.heads, self.outputs = parts[:4]
        self.squares = parts[4:]

    def _hidden(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.tanh(sum(self.inputs[k].take(tokens[at + step], axis=0) for k, step in enumerate(WINDOW)) + self.shift)

    def _heads_of(self, tokens: np.ndarray) -> np.ndarray:
        return np.where(tokens < SINGLE, tokens, SINGLE + (tokens - SINGLE) % max(1, self.groups))

    def _grouped(self, tokens: np.ndarray, heads: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each group with the rows whose token is in it, and the tokens' places in the group."""
        order, found, starts = _runs(heads)
        for head, rows in zip(found.tolist(), np.split(order, starts[1:]), strict=True):
            if head >= SINGLE:
                yield head - SINGLE, rows, (tokens[rows] - SINGLE) // self.groups

    def log_probabilities(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The logarithm of the probability of the token at each place, given its window."""
        found = np.empty(len(at), np.float32)
        for start in range(0, len(at), 16 * BATCH):
            part = at[start : start + 16 * BATCH]
            target, logs, hidden = tokens[part], found[start : start + len(part)], np.empty((len(part), HIDDEN), np.float32)
            heads = self._heads_of(target)
            for i in range(0, len(part), 2048):
                some = slice(i, i + 2048)
                hidden[some] = self._hidden(tokens, part[some])
                logs[some] = _chosen(_scores(hidden[some], self.heads, self.head_prior), heads[some])
            for group, rows, member in self._grouped(target, heads):
                logs[rows] += _chosen(_scores(hidden[rows], self.outputs[group], self.prior[group]), member)
        return found

    def train(self, tokens: np.ndarray, at: np.ndarray) -> None:
        """One pass of gradient steps over the tokens at these places."""
        for start in range(0, len(at), BATCH):
            part = at[start : start + BATCH]
            target, hidden = tokens[part], self._hidden(tokens, part)
            heads = self._heads_of(target)
            error = _errors(_scores(hidden, self.heads, self.head_prior), heads)
            back = error @ self.heads
            self._step(self.heads, self.squares[2], error.T @ hidden)
            for group, rows, member in self._grouped(target, heads):
                near = hidden[rows]
                error = _errors(_scores(near, self.outputs[group], self.prior[group]), member)
                back[rows] += error @ self.outputs[group]
                self._step(self.outputs[group], self.squares[3][group], error.T @ near)
            back *= 1 - hidden**2
            self._step(self.shift, self.squares[1], back.sum(axis=0, keepdims=True))
            for k, step in enumerate(WINDOW):
                order, found, starts = _runs(tokens[part + step])
                self._step(self.inputs[k], self.squares[0][k], np.add.reduceat(back[order], starts), found)

    @staticmethod
    def _step(weights: np.ndarray, squares: np.ndarray, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        """A step for these rows, shorter the more a row has moved, so that rarer tokens learn as well."""
        squares[rows] += np.square(gradient).mean(axis=1)
        weights[rows] -= RATE * gradient / np.sqrt(squares[rows])[:, None]
