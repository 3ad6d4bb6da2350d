"""Simple-8b coding: as many integers as fit in each 64-bit word, told by a 4-bit selector.

Selector s > 0 packs ``COUNTS[s]`` values of ``WIDTHS[s]`` bits.  Selector 0
is the escape: its word is followed by one value of up to 64 bits as it is.
Values are coded in blocks of ``BLOCK``; a word never crosses a block, so all
blocks can be coded, and any of them decoded, at the same time.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_SHIFT = np.uint64(60)


def _selectors(bits: np.ndarray) -> np.ndarray:
    """Walk all blocks (rows of bit lengths) at once: a word's selector at its first value, -1 elsewhere."""
    n_blocks, n = bits.shape
    bits = np.pad(bits, ((0, 0), (0, int(COUNTS.max()))))
    rows, at = np.arange(n_blocks), np.zeros(n_blocks, np.int64)
    near, far = np.arange(12), np.arange(COUNTS.max())
    chosen = np.full(n_blocks * n, -1, np.int8)
    while len(rows):
        widest = np.maximum.accumulate(bits[rows[:, None], at[:, None] + near], axis=1)
        selector = np.zeros(len(rows), np.int64)
        for s in range(len(WIDTHS) - 1, 5, -1):
            selector[widest[:, COUNTS[s] - 1] <= WIDTHS[s]] = s
        narrow = np.flatnonzero(selector == 6)
        if len(narrow):
            widest = np.maximum.accumulate(bits[rows[narrow, None], at[narrow, None] + far], axis=1)
            for s in range(5, 0, -1):
                selector[narrow[widest[:, COUNTS[s] - 1] <= WIDTHS[s]]] = s
        chosen[rows * n + at] = selector
        at = at + COUNTS[selector]
        more = at < n
        rows, at = rows[more], at[more]
    return chosen


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, and for each block of values the position of its first word (one more entry at the end)."""
    n_blocks = -(-len(values) // BLOCK)
    if not n_blocks:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    padded = np.zeros(n_blocks * BLOCK, np.uint64)
    padded[: len(values)] = values
    high = padded >> np.uint64(32)
    bits = np.frexp((padded & np.uint64(0xFFFFFFFF)).astype(np.float64))[1].astype(np.uint8)
    if high.any():
        bits = np.where(high > 0, 32 + np.frexp(high.astype(np.float64))[1], bits).astype(np.uint8)
    selectors = _selectors(bits.reshape(n_blocks, BLOCK))[: len(values)]
    start = np.flatnonzero(selectors >= 0)
    row, selector = start // BLOCK, selectors[start]
    place = np.cumsum(1 + (selector == 0)) - (1 + (selector == 0))
    words = np.zeros(len(start) + int((selector == 0).sum()), np.uint64)
    for s in np.unique(selector):
        which = np.flatnonzero(selector == s)
        if s == 0:
            words[place[which] + 1] = padded[start[which]]
            continue
        packed = np.full(len(which), np.uint64(s) << _SHIFT)
        end = (row[which] + 1) * BLOCK
        for k in range(COUNTS[s]):
            at = start[which] + k
            value = np.where(at < end, padded[np.minimum(at, len(padded) - 1)], np.uint64(0))
            packed |= value << np.uint64(k * WIDTHS[s])
        words[place[which]] = packed
    return words, np.append(place[np.searchsorted(row, np.arange(n_blocks))], len(words))


def decode(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of consecutive blocks whose words begin at ``offsets``; every block but the last is full."""
    selector = (words >> _SHIFT).astype(np.int64)
    plain = np.zeros(len(words), bool)
    for escape in np.flatnonzero(selector == 0):
        plain[escape] = escape == 0 or selector[escape - 1] != 0 or not plain[escape - 1]
    after_escape = np.flatnonzero(plain) + 1
    heads = np.ones(len(words), bool)
    heads[after_escape] = False
    head = np.flatnonzero(heads)
    kind = selector[head]
    block = np.searchsorted(offsets, head, "right") - 1
    size = COUNTS[kind]
    before = np.cumsum(size) - size
    block_first = np.searchsorted(head, offsets[:-1])
    position = block * BLOCK + before - before[block_first[block]]
    values = np.zeros(n + COUNTS.max(), np.uint64)
    for s in np.unique(kind)[::-1]:
        which = kind == s
        if s == 0:
            values[position[which]] = words[head[which] + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        shifts = np.arange(COUNTS[s], dtype=np.uint64) * np.uint64(WIDTHS[s])
        index = position[which][:, None] + np.arange(COUNTS[s])
        inside = index < np.minimum((block[which] + 1) * BLOCK, n)[:, None]
        values[index[inside]] = ((words[head[which]][:, None] >> shifts) & mask)[inside]
    return values[:n]
