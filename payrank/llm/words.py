"""Words of many texts at once, as numpy arrays inside tasks.

A word is a run of characters other than space and \\x09-\\x0D.  Words are compared by
64-bit hashes; all functions take and return whole arrays, so a task's cost per word is
a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that powers have inverses modulo 2^64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(1)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


class Words(NamedTuple):
    """Words in text order: bytes start to end in data, the text's index, and a hash."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def bounds(self, n_texts: int) -> np.ndarray:
        """First word of each text, and the number of words as a last entry."""
        return np.searchsorted(self.text, np.arange(n_texts + 1))


@lru_cache(maxsize=1)
def _powers(size_log2: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.full(1 << size_log2, _BASE), np.full(1 << size_log2, _INVERSE)
    base[0] = inverse[0] = 1
    return np.cumprod(base, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def words_of(texts: Sequence[str | None], lower: bool = False) -> Words:
    """Words of all texts; lower folds A-Z first.  Null texts have none."""
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]) or b"\n", np.uint8)
    if lower:
        data = _LOWER[data]
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space))))
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in encoded]), start, side="right")
    power, inverse = _powers(max(16, int(len(data)).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * power[:len(data)], dtype=np.uint64)))
    return Words(data, start, end, text, mixed((sums[end] - sums[start]) * inverse[start]))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of `length` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return words[:0]
    total = words[:n].copy()
    for k in range(1, length):
        total = total * _BASE + words[k:k + n]
    return mixed(total)


def smallest_of(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every `size` consecutive values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        reach += step
    return values


def in_slices(texts: Sequence[str | None], max_chars: int = 1 << 20) -> Iterator[slice]:
    """Slices of texts of about max_chars each (a longer text gets one of its own)."""
    first = size = 0
    for k, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > max_chars:
            yield slice(first, k)
            first, size = k, 0
        size += n
    if first < len(texts):
        yield slice(first, len(texts))
