"""Text columns as flat numpy arrays: chunks of whole rows, word positions, and rolling hashes.

All positions are byte positions in UTF-8. A word is a run of bytes other than space and the control
characters 9 to 13, which never occur inside a longer UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
# For matching that ignores punctuation: all of ASCII but letters and digits.
_UNSPOKEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_ODD = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * _ODD
    x ^= x >> np.uint64(29)
    x = x * _ODD
    return x ^ (x >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    both = []
    for base in (_MULTIPLIER, inverse):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling-hash multiplier and of its inverse, for at least ``n`` positions."""
    return _powers(1 << max(20, int(n).bit_length()))


class Text:
    """The texts of some rows, joined: ``data`` holds their bytes, ``offsets`` the ends of each row."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        buffer = column.buffers()[2]
        data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """The row that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def prefix_hash(self, fold_case: bool = False, fold_accented: bool = False) -> np.ndarray:
        """Running sums from which :func:`span_hash` derives the hash of any span of bytes.

        Case folding lower-cases A-Z, and with ``fold_accented`` the capitals from U+00C0 to U+00DE too.
        """
        data = _FOLD[self.data] if fold_case else self.data
        if fold_accented and len(data):
            capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
            data = data.copy()
            data[1:][capital] += 0x20
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data] * powers(len(data))[0][:len(data)], out=sums[1:])
        return sums

    def words(self, punctuation: bool = True, between: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word; no word crosses rows.

        Without ``punctuation``, ASCII marks separate words just as blanks do. ``between`` says of each
        byte value whether it separates words instead.
        """
        solid = ~((_BLANK if punctuation else _UNSPOKEN) if between is None else between)[self.data]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        full = self.offsets[:-1] < self.offsets[1:]
        starts, ends = self.offsets[:-1][full], self.offsets[1:][full] - 1
        first[starts] = solid[starts]
        last[ends] = solid[ends]
        return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes from ``starts`` up to ``ends``, the same wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_hashes(text: Text, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row and hash of every word, A-Z lower-cased; without punctuation, Latin-1 letters too."""
    starts, ends = text.words(punctuation)
    sums = text.prefix_hash(fold_case=True, fold_accented=not punctuation)
    return starts, ends, text.rows_of(starts), span_hash(sums, starts, ends)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; runs may cross rows, which callers mask."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = (total + hashes[k:k + n]) * _ODD
    return mix(total)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Text]]:
    """Cut record batches between rows so that each part holds about ``limit`` bytes of text.

    A longer text makes a part of its own and is never cut. Memory that Arrow keeps for later is given
    back at the end, as the worker process stays for other tasks.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            part = batch.slice(start, stop - start)
            yield part, Text(part.column(column))
            start = stop
    pa.default_memory_pool().release_unused()


def stretches(text: Text, limit: int, between: np.ndarray, ahead: int) -> Iterator[tuple[Text, int]]:
    """Cut the text of a single long row into parts of about ``limit`` bytes, so that each needs little memory.

    A cut falls on a byte that separates words (``between``). Each part goes on for ``ahead`` more words, and
    comes with the position up to which its words are its own. Texts of several rows stay as they are.
    """
    size = len(text.data)
    if len(text) != 1 or size <= 2 * limit:
        yield text, size
        return

    def next_place(start: int, separator: bool) -> int:
        for at in range(start, size, 4096):
            found = np.flatnonzero(between[text.data[at:at + 4096]] == separator)
            if len(found):
                return at + int(found[0])
        return size

    start = 0
    while start < size:
        stop = end = next_place(min(start + limit, size), True)
        for _ in range(ahead):
            end = next_place(next_place(end, False), True)
        part = copy(text)
        part.data, part.offsets = text.data[start:end], np.array([0, end - start])
        yield part, stop - start
        start = stop


def per_row(rows: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Sum of weights (or number of entries) by row, zero for rows without any."""
    return np.bincount(rows, weights=weights, minlength=n).astype(np.int64)
