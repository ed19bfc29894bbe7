"""Vectorised hashing of words, shingles and byte windows in Arrow text columns.

The functions work on the UTF-8 bytes of a whole Arrow batch at once.  A word
is a longest run of bytes other than space and ``\\t \\n \\v \\f \\r``; letters
A-Z count as a-z.  Temporary arrays cover one block of bytes, so memory does
not grow with the length of a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
LONG_WORD = 4096  # words from this length on may not fit in a block and have a hash of their own kind
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C13
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values with all bits of the input spread over all bits of the output."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def seeds(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit constants that depend only on ``seed``."""
    start = np.uint64(seed) << np.uint64(32)
    return mixed(np.arange(1, n + 1, dtype=np.uint64) + start) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE = seeds(256, 7)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_UP = _powers(_BASE, BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK + 1)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset where each row starts (one more at the end); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``limit`` bytes each, or a single longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end
        row = end


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word; a word does not go on into the next row."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(column: pa.Array, prefix: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Hashes of all words in row order, the index of each row's first word (one more at the end),
    and, if ``prefix`` is set, hashes of each word's first ``prefix`` bytes."""
    return byte_word_hashes(*utf8(column), prefix)


def byte_word_hashes(data: np.ndarray, offsets: np.ndarray, prefix: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """``word_hashes`` of the texts with these bytes, which start at ``offsets``."""
    hashes, heads, starts = [], [], []
    begin = 0
    while begin < len(data):
        # A block ends after a separator or before a row, so that words stay whole.
        end = min(len(data), begin + BLOCK)
        if end < len(data):
            row = int(offsets[np.searchsorted(offsets, end, "right") - 1])
            gaps = np.flatnonzero(_SPACE[data[max(begin, end - LONG_WORD) : end]])
            cut = max(row, max(begin, end - LONG_WORD) + int(gaps[-1]) + 1 if len(gaps) else begin)
            if cut <= begin:
                cut = _next_break(data, offsets, end)
            end = cut
        part = data[begin:end]
        near = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end, "right")] - begin
        a, b = _word_bounds(part, near)
        if len(part) > BLOCK:  # one word is longer than a block
            h = np.array([_word_hash(part[i:j]) for i, j in zip(a, b, strict=True)], np.uint64)
            p = np.array([_word_hash(part[i : min(j, i + prefix)]) for i, j in zip(a, b, strict=True)], np.uint64)
        else:
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_FOLDED[part] * _UP[: len(part)], out=total[1:])
            h = mixed((total[b] - total[a]) * _DOWN[a])
            p = mixed((total[np.minimum(b, a + prefix)] - total[a]) * _DOWN[a]) if prefix else None
            for k in np.flatnonzero(b - a >= LONG_WORD):
                h[k] = _word_hash(part[a[k] : b[k]])
        hashes.append(h)
        heads.append(p)
        starts.append(a + begin)
        begin = end
    if not hashes:
        none = np.empty(0, np.uint64)
        return none, np.zeros(len(offsets), np.int64), none if prefix else None
    first = np.searchsorted(np.concatenate(starts), offsets)
    return np.concatenate(hashes), first, np.concatenate(heads) if prefix else None


def _next_break(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The first separator or row start at or after ``at``."""
    row = int(offsets[np.searchsorted(offsets, at)])
    while at < row:
        gaps = np.flatnonzero(_SPACE[data[at : min(row, at + BLOCK)]])
        if len(gaps):
            return at + int(gaps[0])
        at += BLOCK
    return row


def _word_hash(word: np.ndarray) -> int:
    if len(word) < LONG_WORD:
        return int(mixed((_FOLDED[word] * _UP[: len(word)]).sum(keepdims=True))[0])
    return int.from_bytes(hashlib.blake2b(word.tobytes().lower(), digest_size=8).digest(), "little")


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of ``width`` words.

    A row with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    words, first, _ = word_hashes(column)
    by = seeds(width, 11)
    n = len(words)
    runs = np.zeros(max(0, n - width + 1), np.uint64)
    for k in range(width if len(runs) else 0):
        runs += words[k : n - width + 1 + k] * by[k]
    runs = mixed(runs)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            yield mixed(np.array([(words[a:b] * by[: b - a]).sum() + np.uint64(b - a)], np.uint64))
        else:
            yield words[:0]


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` bytes of one block of at most ``BLOCK`` bytes."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _UP[: len(data)], out=total[1:])
    return mixed((total[width:] - total[:-width]) * _DOWN[: len(data) - width + 1])
