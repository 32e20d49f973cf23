"""Texts as flat numpy arrays: the shared base of the operators that scan every character."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

SPACE, LOWER, UPPER, DIGIT, MARK = range(5)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: white space, letter (lower or caseless), upper-case letter, digit, other mark."""
    table = np.full(0x110000, MARK, dtype=np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = UPPER if char.isupper() else LOWER
        elif char.isspace():
            table[point] = SPACE
        elif char.isdigit():
            table[point] = DIGIT
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def blocks(texts: Sequence[str], max_chars: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts holding at most ``max_chars`` characters together (one longer text alone)."""
    start = total = 0
    for i, text in enumerate(texts):
        if i > start and total + len(text) > max_chars:
            yield start, i
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)


def flatten(texts: Sequence[str], gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts with ``gap`` spaces after each, and where each text starts and ends."""
    points = code_points((" " * gap).join([*texts, ""]))
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    starts = np.concatenate(([0], np.cumsum(lengths + gap)[:-1])) if len(texts) else np.zeros(0, np.int64)
    return points, starts, starts + lengths


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, dtype=np.float64) -> np.ndarray:
    """Sum of ``values`` in each half-open range; ranges are in order, disjoint and may be empty."""
    if not len(starts):
        return np.zeros(0, dtype)
    padded = np.append(values, values[:0].dtype.type(0))
    edges = np.stack([starts, ends], axis=1).ravel()
    sums = np.add.reduceat(padded, edges, dtype=dtype)[::2]
    return np.where(ends > starts, sums, 0)
