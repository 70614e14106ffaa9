"""Hashes of the words and word runs of whole texts, computed a column at a time with numpy.

Words are what stands between blanks (space, tab, line breaks, form feeds); A-Z count as a-z.
A shingle is a run of ``SIZE`` words; a text with fewer words is one shingle as a whole, and a text
without words has none. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from mercato.llm.shared import text_buffer

SIZE = 5
STRETCH = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


_BYTES = _byte_values()


def _powers(length: int) -> list[np.ndarray]:
    """The powers 1 to ``length`` of the base and of its inverse."""
    tables = []
    for base in (_BASE, _INVERSE):
        few = np.cumprod(np.full(1024, base, np.uint64))
        steps = np.cumprod(np.append(np.uint64(1), np.full(length // 1024, few[-1], np.uint64)))
        tables.append(np.multiply.outer(steps, few).ravel()[:length])
    return tables


def _stretches(data: np.ndarray, blank: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of parts of about ``STRETCH`` bytes that end before a blank, so no word is cut."""
    start = 0
    while start < len(data):
        stop = start + STRETCH
        while stop < len(data) and not blank[stop]:
            stop += 1
        stop = min(stop, len(data))
        yield start, stop
        start = stop


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of texts that lie end to end, and each text's bounds among them."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    opens = ~blank
    opens[1:] &= blank[:-1] | first[1:-1]
    starts = np.flatnonzero(opens)
    closes = ~blank
    closes[:-1] &= blank[1:] | first[1:-1]
    stops = np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    power, inverse = _powers(min(len(data), STRETCH + (1 << 12)))
    for start, stop in _stretches(data, blank):
        until = np.searchsorted(starts, stop)
        if until == done:
            continue
        if stop - start > len(power):  # a very long word
            power, inverse = _powers(stop - start)
        total = np.zeros(stop - start + 1, np.uint64)
        np.cumsum(_BYTES[data[start:stop]] * power[:stop - start], out=total[1:])
        a, b = starts[done:until] - start, stops[done:until] - start
        hashes[done:until] = mix((total[b] - total[a]) * inverse[a])
        done = until
    return hashes, np.searchsorted(starts, bounds)


def shingle_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle in order of its first word, and each text's bounds among them."""
    words, edges = word_hashes(data, bounds)
    counts = np.diff(edges)
    sizes = np.where(counts >= SIZE, counts - SIZE + 1, np.minimum(counts, 1))
    out_edges = np.concatenate([[0], np.cumsum(sizes)])
    padded = np.concatenate([words, np.zeros(SIZE, np.uint64)])
    at = np.arange(out_edges[-1]) + np.repeat(edges[:-1] - out_edges[:-1], sizes)
    length = np.repeat(np.minimum(counts, SIZE), sizes)
    total = length.astype(np.uint64)
    for i in range(SIZE):
        total = total * _BASE + np.where(i < length, padded[at + i], np.uint64(0))
    return mix(total), out_edges


def text_parts(batches: Iterator[pa.RecordBatch], size: int = 3 << 20) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(keys, text bytes, bounds) of some rows at a time, about ``size`` bytes unless one text is longer.

    Batches hold a key and a text as binary.
    """
    for batch in batches:
        data, bounds = text_buffer(batch.column(1))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
            stop = min(stop, batch.num_rows)
            yield batch.column(0).slice(start, stop - start), data[bounds[start]:bounds[stop]], bounds[start:stop + 1] - bounds[start]
            start = stop
