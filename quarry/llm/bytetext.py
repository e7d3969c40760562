"""Words, lines and their hashes, computed for many texts at once on their UTF-8 bytes.

A word is a run of characters other than the space and the control characters 9 to 13. Texts come
as Arrow string columns; null counts as empty. Hashes have 64 bits, so two different words, lines or
sets among billions are taken for equal with a chance of about one in ten per billion squared / 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 21
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins (one entry more than texts)."""
    text = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = text.buffers()
    if len(text) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(text) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, whole texts only."""
    for batch in batches:
        _, offsets = joined(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of True that lies in one text, and the number of each text's first run."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = np.diff(offsets) > 0
    begin, end = offsets[:-1][full], offsets[1:][full] - 1
    first[begin], last[end] = inside[begin], inside[end]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return spans(~SPACE[data], offsets)


def per_text(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many entries are marked between each two offsets (or their sum)."""
    total = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _power(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, or of hashes; equal spans have equal hashes.

    A running sum of codes times powers of a base gives each span's polynomial as a difference.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _BLOCK)))
        low, high = int(starts[i]), int(stops[j - 1])
        power, inverse = _power(max(high - low, _BLOCK))
        total = np.zeros(high - low + 1, np.uint64)
        codes = data[low:high] if data.dtype == np.uint64 else _CODES[data[low:high]]
        np.cumsum(codes * power[: high - low], out=total[1:])
        a, b = starts[i:j] - low, stops[i:j] - low
        out[i:j] = (total[b] - total[a]) * inverse[a]
        i = j
    return mix(out)


def windows(hashed: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words inside each text, and the number of each text's first."""

    def combined(at: np.ndarray | slice, n: int) -> np.ndarray:
        total = hashed[at] + np.uint64(n)
        for k in range(1, n):
            total = mix(total) + hashed[slice(k, k + len(total)) if isinstance(at, slice) else at + k]
        return mix(total)

    n = np.diff(firsts)
    counts = np.maximum(n - width + 1, 0)
    offsets = np.concatenate(([0], np.cumsum(counts)))
    if not offsets[-1]:
        return np.empty(0, np.uint64), offsets
    every = combined(slice(0, len(hashed) - width + 1), width)
    ends = np.repeat(firsts[1:], n)[: len(every)]
    return every[np.arange(len(every)) + width <= ends], offsets


def shingles(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The set of each text's word windows as sorted hashes, ASCII letters lower-cased.

    A text of fewer words gives its whole sequence as the one element; a text without words none.
    """
    data, offsets = joined(column)
    data = LOWER[data]
    starts, stops, firsts = words(data, offsets)
    hashed = hashes(data, starts, stops)
    found, at = windows(hashed, firsts, width)
    for k, n in enumerate(np.diff(firsts)):
        if n >= width:
            yield np.unique(found[at[k] : at[k + 1]])
        elif n:
            yield windows(hashed[firsts[k] : firsts[k + 1]], np.array([0, n]), int(n))[0]
        else:
            yield np.empty(0, np.uint64)
