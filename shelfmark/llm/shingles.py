"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Every word of a chunk of documents is hashed at once: a polynomial hash of
its bytes comes from the difference of two running sums.  No Python loop
runs over words, so a task hashes tens of megabytes of text a second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        tables = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of documents of about ``CHUNK_BYTES``.

    Yields (first row, bytes, offsets); nulls are empty texts.  A document is
    never cut, so one longer than a chunk makes a chunk of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and last byte of every word (A-Z lower-cased, split on ASCII white space).

    The fourth result is, per document, the position of its first word (one
    more entry at the end).
    """
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = _power_tables(len(data))
    running = np.cumsum(_VALUES[data] * power[: len(data)], dtype=np.uint64)
    before = np.where(begin > 0, running[begin - 1], np.uint64(0))
    hashes = mix((running[end] - before) * inverse[begin] + (end - begin).astype(np.uint64))
    return hashes, begin, end, np.searchsorted(begin, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``width``-word shingle hashes of each document, and where each set begins.

    A document with fewer words has its whole sequence as one shingle; one
    without words has none.
    """
    words, _, _, first = word_spans(data, offsets)
    n_words = np.diff(first)
    weights = mix(np.arange(101, 101 + width, dtype=np.uint64))
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    sums = np.zeros(len(words), np.uint64)
    for k in range(width):
        sums += padded[k : k + len(words)] * weights[k]
    owner = np.repeat(np.arange(len(n_words)), n_words)
    left = first[owner + 1] - np.arange(len(words)) if len(words) else np.zeros(0, np.int64)
    whole = left >= width
    for doc in np.flatnonzero((n_words > 0) & (n_words < width)):
        at, n = first[doc], n_words[doc]
        sums[at] = (words[at : at + n] * weights[:n]).sum(dtype=np.uint64) + np.uint64(n)
        whole[at] = True
    hashes, owner = mix(sums[whole]), owner[whole]
    bounds = np.searchsorted(owner, np.arange(len(n_words) + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(n_words) + 1))
