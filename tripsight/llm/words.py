"""Hash the words and word runs of whole Arrow text columns with numpy.

A word is a longest run of bytes other than space and ``\\t \\n \\v \\f \\r``;
A-Z count as a-z. Hashes are 64-bit polynomial (Karp-Rabin) values, so equal
words always agree and unequal ones collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 5
_PIECE = 1 << 17  # bytes hashed at a time; the working arrays have many times this size
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    for _ in range(2):
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """The base's powers from 0 to n - 1, modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def text_blocks(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about max_bytes (one row at least).

    Yields the first row, the UTF-8 bytes and the rows' byte offsets; a null is an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if texts.null_count and np.diff(offsets)[texts.is_null().to_numpy(zero_copy_only=False)].any():  # nulls may hide bytes
        yield from text_blocks(texts.fill_null(""), max_bytes)
        return
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes, and for each row where its words begin (with one closing entry).

    gaps tells for each byte value whether it separates words. The bytes are hashed piece by piece, so that
    one very long text takes little more memory than its words' hashes; a word cut by a piece's end is joined again.
    """
    up, down = (_powers(base, min(len(data), _PIECE)) for base in (_BASE, pow(_BASE, -1, 2**64))) if len(data) else (None, None)
    first, found, total, open_bytes = np.zeros(len(offsets), np.int64), [np.zeros(0, np.uint64)], 0, 0
    for at in range(0, len(data), _PIECE):
        part = data[at:at + _PIECE]
        low, high = np.searchsorted(offsets, [at, at + len(part)])
        edges = offsets[low:high] - at
        solid = ~gaps[part]
        opens, closes = solid.copy(), solid.copy()
        opens[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        opens[edges] = solid[edges]
        closes[edges[edges > 0] - 1] = solid[edges[edges > 0] - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * up[:len(part)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * down[starts]
        reaches_end = len(ends) and ends[-1] == len(part)
        tail = int(len(part) - starts[-1]) if reaches_end else 0
        if open_bytes and solid[0] and not (len(edges) and edges[0] == 0):
            found[-1][-1:] += hashes[:1] * np.uint64(pow(_BASE, open_bytes, 2**64))
            tail += open_bytes if len(starts) == 1 else 0
            starts, hashes = starts[1:], hashes[1:]
        open_bytes = tail if reaches_end else 0
        first[low:high] = total + np.searchsorted(starts, edges)
        total += len(hashes)
        if len(hashes):
            found.append(hashes)
    first[np.searchsorted(offsets, len(data)):] = total
    return mix(np.concatenate(found)), first


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of so many consecutive words, by the run's first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total *= np.uint64(_BASE)
        total += words[i:i + n]
    return mix(total)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct word runs.

    A text with fewer words has its whole word sequence as its one member; without words, none.
    """
    for _, data, offsets in text_blocks(texts):
        words, first = word_hashes(data, offsets)
        runs = run_hashes(words, length)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= length:
                yield np.unique(runs[a:b - length + 1])
            else:
                yield run_hashes(words[a:b], b - a) + np.uint64(b - a) if b > a else runs[:0]
