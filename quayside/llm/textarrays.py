"""Words, hashes and shingles of many texts at once, as numpy arrays.

Tasks get their texts in Arrow batches. These helpers work on the bytes of a
whole block of texts together, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: One random 64-bit number for each byte value, the same in every process.
_BYTE = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x2545F4914F6CDD1D)
_BACK = np.uint64(pow(0x2545F4914F6CDD1D, -1, 1 << 64))

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _ODD
    return h ^ (h >> np.uint64(32))


class Texts(NamedTuple):
    """The rows ``first`` to ``last`` of a batch; text i is data[ends[i-1]:ends[i]]."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in blocks of about ``block_bytes``; nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + block_bytes, "right")) - 1)
        low = at[first]
        yield Texts(first, last, whole[low : at[last]], at[first:last] - low, at[first + 1 : last + 1] - low)
        first = last


class Words(NamedTuple):
    """Hash, text (its place in the block), start and end of every word, in order."""

    hashes: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _powers(n: int, step: np.uint64, kept: dict = {}) -> np.ndarray:
    if step not in kept or len(kept[step]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), step)
        steps[0] = 1
        kept[step] = np.multiply.accumulate(steps)
    return kept[step][:n]


def words(block: Texts, lower: bool = True) -> Words:
    """The words of a block: runs of other bytes than ASCII white space, A-Z as a-z if ``lower``."""
    data = _LOWER[block.data] if lower else block.data
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = np.zeros(n + 1, bool)
    closes[1:] = inside[:-1] & ~inside[1:]
    edges = block.starts[(block.starts > 0) & (block.starts < n)]
    edges = edges[inside[edges] & inside[edges - 1]]  # words of neighbouring texts that touch
    opens[edges] = closes[edges] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(n, _STEP), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers(n + 1, _BACK)[starts] + (ends - starts).astype(np.uint64))
    text = np.searchsorted(block.ends, starts, "right")
    return Words(hashes, text, starts, ends)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` neighbouring hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, factor = np.full(n, np.uint64(width)), _ODD
    for k in range(width):
        total += hashes[k : k + n] * factor
        factor = np.uint64((int(factor) * int(_ODD) + 2 * k) % (1 << 64) | 1)
    return mixed(total)
