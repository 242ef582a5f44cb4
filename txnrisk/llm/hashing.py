"""Vectorised 64-bit hashes of words and word shingles over blocks of texts.

A word's hash is a polynomial over its bytes, read off a running sum over the whole block, so no
Python code runs per word. Bytes are first replaced by random 64-bit numbers and the result is
mixed, which makes accidental collisions as rare as for any 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Bytes of text hashed at once; bounds memory at about 60 bytes for each. A longer text is a
#: block of its own.
BLOCK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[32, *range(9, 14)]] = True
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full((2, length), 1, np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, _UNBASE
    return tuple(np.multiply.accumulate(steps, axis=1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """The words of a block of texts, in order."""

    data: np.ndarray  # the block's bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray  # the words of text i are offsets[i] to offsets[i + 1]

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def blocks(texts: Iterable[bytes | None], size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts, null as empty, in lists of about ``size`` bytes."""
    block, filled = [], 0
    for text in texts:
        if block and filled + len(text or b"") > size:
            yield block
            block, filled = [], 0
        block.append(text or b"")
        filled += len(text or b"") + 1
    if block:
        yield block


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    raise_by, lower_by = _powers(max(BLOCK_BYTES * 2, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * raise_by[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * lower_by[starts] + (ends - starts).astype(np.uint64))


def hash_words(texts: list[bytes], fold_ascii: bool = False) -> Words:
    """Words are runs of bytes other than the space and 0x09 to 0x0D."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    blank = np.concatenate(([True], _SEPARATORS[data]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = _span_hashes(data, starts, ends, _FOLDED if fold_ascii else _BYTES)
    limits = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, limits))


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` consecutive words."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k : k + count]
    return mix(total)


def shingle_sets(texts: list[bytes], size: int = 5) -> list[np.ndarray]:
    """Each text's sorted distinct shingles, A-Z folded.

    With fewer than ``size`` words the whole sequence is the one shingle; without words there is none.
    """
    words = hash_words(texts, fold_ascii=True)
    windows = combine(words.hashes, size)
    sets = []
    for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(windows[a : b - size + 1]))
        else:
            sets.append(combine(words.hashes[a:b], b - a) if b > a else np.empty(0, np.uint64))
    return sets
