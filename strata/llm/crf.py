"""A linear-chain conditional random field in numpy: training by gradient, decoding by batched Viterbi."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Chain:
    """Weights of a trained field; features never seen in training are ignored."""

    labels: tuple[str, ...]
    features: dict[str, int]
    emission: np.ndarray  # features x labels; the last row is all zero and serves padding
    transition: np.ndarray
    first: np.ndarray


def _encode(sequences: Sequence[Sequence[Sequence[str]]], features: dict[str, int], width: int) -> np.ndarray:
    none = len(features)
    out = np.full((len(sequences), max(map(len, sequences)), width), none, dtype=np.int32)
    for s, tokens in enumerate(sequences):
        for t, names in enumerate(tokens):
            found = [features[n] for n in names if n in features]
            out[s, t, : len(found)] = found
    return out


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(examples: Sequence[tuple[Sequence[Sequence[str]], Sequence[str]]], steps: int = 200,
          decay: float = 0.02, rate: float = 0.1) -> Chain:
    """Fit by gradient ascent (Adam) on the regularised likelihood of (token features, token labels) sequences."""
    labels = tuple(sorted({y for _, ys in examples for y in ys}))
    features = {n: i for i, n in enumerate(dict.fromkeys(n for xs, _ in examples for names in xs for n in names))}
    width = max(len(names) for xs, _ in examples for names in xs)
    x = _encode([xs for xs, _ in examples], features, width)
    count, length = x.shape[:2]
    real = np.zeros((count, length), bool)
    y = np.zeros((count, length), dtype=np.int64)
    for s, (_, ys) in enumerate(examples):
        real[s, : len(ys)] = True
        y[s, : len(ys)] = [labels.index(v) for v in ys]
    n = len(labels)
    rows = np.arange(count)
    params = [np.zeros((len(features) + 1, n)), np.zeros((n, n)), np.zeros(n)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        emission, transition, first = params
        score = emission[x].sum(axis=2)
        forward = np.zeros((count, length, n))
        forward[:, 0] = score[:, 0] + first
        for t in range(1, length):
            moved = _logsum(forward[:, t - 1, :, None] + transition, 1) + score[:, t]
            forward[:, t] = np.where(real[:, t, None], moved, forward[:, t - 1])
        backward = np.zeros((count, length, n))
        for t in range(length - 2, -1, -1):
            moved = _logsum(transition + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], moved, 0)
        total = _logsum(forward[:, -1], 1)
        chance = np.exp(forward + backward - total[:, None, None]) * real[..., None]
        rest = -chance
        rest[np.nonzero(real) + (y[real],)] += 1
        grad = [np.zeros_like(params[0]), np.zeros((n, n)), rest[:, 0].sum(axis=0)]
        np.add.at(grad[0], x, rest[:, :, None, :])
        grad[0][-1] = 0
        for t in range(1, length):
            on = real[:, t]
            pair = np.exp(forward[on, t - 1, :, None] + transition + (score + backward)[on, t][:, None, :] - total[on, None, None])
            np.add.at(grad[1], (y[rows[on], t - 1], y[rows[on], t]), 1)
            grad[1] -= pair.sum(axis=0)
        for p, g, (m, v) in zip(params, grad, moments):
            g = g - decay * p * count / 10
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Chain(labels, features, *params)


def decode(chain: Chain, sequences: Sequence[Sequence[Sequence[str]]], cells: int = 1 << 17) -> list[list[str]]:
    """Most likely labels of each sequence; sequences of similar length are decoded together."""
    out: list[list[str]] = [[] for _ in sequences]
    order = sorted((i for i, s in enumerate(sequences) if s), key=lambda i: len(sequences[i]), reverse=True)
    while order:
        share = max(1, cells // len(sequences[order[0]]))
        batch, order = order[:share], order[share:]
        own = [sequences[i] for i in batch]
        score = chain.emission[_encode(own, chain.features, max(len(n) for s in own for n in s) or 1)].sum(axis=2)
        lengths = np.array([len(s) for s in own])
        rows = np.arange(len(own))
        best = score[:, 0] + chain.first
        back = np.zeros(score.shape, dtype=np.int8)
        for t in range(1, score.shape[1]):
            options = best[:, :, None] + chain.transition
            back[:, t] = options.argmax(axis=1)
            best = np.where((t < lengths)[:, None], options.max(axis=1) + score[:, t], best)
        label = best.argmax(axis=1)
        path = np.zeros(score.shape[:2], dtype=np.int8)
        for t in range(score.shape[1] - 1, -1, -1):
            path[:, t] = label
            label = np.where(t < lengths, back[rows, t, label], label)
        for i, p, size in zip(batch, path, lengths):
            out[i] = [chain.labels[v] for v in p[:size]]
    return out
