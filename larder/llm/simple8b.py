"""Simple-8b coding of integers in 64-bit words.

The top 4 bits of a word select how many values its other 60 bits hold, all of
one width: the more, the smaller they are. A value of 60 bits or more is an
escape: its word holds its place in a list of such values. Every ``BLOCK``
values start a new word whose place is kept, so that any block can be decoded
by itself and all words of a block at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
ESCAPE = 0
#: Values per word and bits per value, by selector from 1 on.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
_COUNTS = np.array([1, *(count for count, _ in LAYOUTS), 1], np.int64)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words, the escaped values, and the first word of each block."""
    values = values.astype(np.uint64)
    size = len(values)
    selector = np.zeros(size, np.uint8)
    padded = np.concatenate([values, np.zeros(LAYOUTS[0][0], np.uint64)])
    for s, (count, bits) in reversed(list(enumerate(LAYOUTS, 1))):
        # Later, denser layouts overwrite where all values of a word fit.
        fits = np.flatnonzero(padded < np.uint64(1 << bits))
        first = fits[: len(fits) - count + 1]
        first = first[fits[count - 1 :] - first == count - 1]
        selector[first[first < size]] = s
    starts = np.zeros(size, bool)
    at = np.arange(0, size, BLOCK)
    ends = np.minimum(at + BLOCK, size)
    while len(at):  # one word of every block at a time
        starts[at] = True
        at = at + _COUNTS[selector[at]]
        on = at < ends
        at, ends = at[on], ends[on]
    place = np.flatnonzero(starts)
    chosen = selector[place]
    words = chosen.astype(np.uint64) << np.uint64(60)
    escaped = place[chosen == ESCAPE]
    words[chosen == ESCAPE] = np.arange(len(escaped), dtype=np.uint64)
    for s, (count, bits) in enumerate(LAYOUTS, 1):
        rows = np.flatnonzero(chosen == s)
        if len(rows):
            first = place[rows]
            end = np.minimum((first // BLOCK + 1) * BLOCK, size)
            for j in range(count):
                part = np.where(first + j < end, values[np.minimum(first + j, size - 1)], np.uint64(0))
                words[rows] |= part << np.uint64(j * bits)
    return words, values[escaped], np.searchsorted(place, np.arange(0, size, BLOCK))


def unpack(words: np.ndarray, escapes: np.ndarray, blocks: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` values that ``pack`` turned into these words."""
    values = np.zeros(size, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(_COUNTS[selector]) - _COUNTS[selector]
    block = np.repeat(np.arange(len(blocks)), np.diff(np.append(blocks, len(words))))
    place = before - before[blocks][block] + block * BLOCK
    end = np.minimum((block + 1) * BLOCK, size)
    rows = selector == ESCAPE
    values[place[rows]] = escapes[(words[rows] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    for s, (count, bits) in enumerate(LAYOUTS, 1):
        rows = np.flatnonzero(selector == s)
        if len(rows):
            mask, data, first, last = np.uint64((1 << bits) - 1), words[rows], place[rows], end[rows]
            for j in range(count):
                inside = first + j < last
                values[first[inside] + j] = (data[inside] >> np.uint64(j * bits)) & mask
    return values
