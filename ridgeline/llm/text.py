"""Texts of Arrow batches as flat UTF-8 byte arrays, and vectorised word hashes on them.

Operators that need their own loops over text work on whole batches with numpy: one byte
array holds all texts of a block, and ``bounds`` tells where each begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
#: Bytes whose word hashes share one prefix sum.
SPAN_BYTES = 1 << 17

#: Bytes of words: letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.array(
    [c >= 128 or chr(c).isalnum() for c in range(256)]
)
#: Bytes of words that only white space separates.
NOT_BLANK = np.array([c != 0x20 and not 0x09 <= c <= 0x0D for c in range(256)])

_MULTIPLIER = 0x9E3779B97F4A7C15


def _byte_hashes(alphabet: bytes) -> np.ndarray:
    digests = (blake2b(alphabet[c : c + 1], digest_size=8).digest() for c in range(256))
    return np.frombuffer(b"".join(digests), "<u8")


#: Random values of the bytes: all different, or the same for A-Z as for a-z.
EXACT = _byte_hashes(bytes(range(256)))
FOLDED = _byte_hashes(bytes(range(256)).lower())


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the n + 1 bounds of its texts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The rows of a text column in runs of about ``size`` bytes, so temporaries stay small.

    Yields the rows' slice, their bytes and bounds. A longer text is a run of its own.
    """
    data, bounds = utf8(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield slice(at, to), data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def words(
    data: np.ndarray, bounds: np.ndarray, of_word: np.ndarray, byte_hashes: np.ndarray = FOLDED
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word, and the n + 1 bounds of each text's words.

    A word is a longest run of bytes of one text that ``of_word`` marks. The hash is a
    polynomial over ``byte_hashes``, taken from prefix sums.
    """
    mark = np.zeros(len(data) + 2, bool)
    mark[1:-1] = of_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    change = edge | (mark[1:] != mark[:-1])
    starts = np.flatnonzero(change[:-1] & mark[1:-1])
    ends = np.flatnonzero(change[1:] & mark[1:-1]) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SPAN_BYTES, "right")))
        low, high = starts[at], ends[to - 1]
        room = max(SPAN_BYTES, int(high - low))
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(byte_hashes[data[low:high]] * _powers(room, _MULTIPLIER)[: high - low], out=total[1:])
        begin, end = starts[at:to] - low, ends[at:to] - low
        inverse = _powers(room, pow(_MULTIPLIER, -1, 1 << 64))
        hashes[at:to] = mix((total[end] - total[begin]) * inverse[begin])
        at = to
    return starts, ends, hashes, np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words of each text, and the bounds of each text's runs.

    A text of fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(firsts)
    size = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(size)))
    start = np.repeat(firsts[:-1] - bounds[:-1], size) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(counts, n), size)
    out = np.zeros(len(start), np.uint64)
    for k in range(n):
        inside = length > k
        step = hashes[np.where(inside, start + k, 0)] if len(hashes) else out
        out = np.where(inside, out * np.uint64(_MULTIPLIER) + step, out)
    return mix(out), bounds
