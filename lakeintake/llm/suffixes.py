"""Sorts the suffixes of many short strings at once, one column of symbols after another.

The collection's Burrows-Wheeler transform starts with the strings' last symbols. Each round puts one more
symbol in front of every string's suffix: its place follows from how often that symbol stands before it in
the transform, and its common prefix with its neighbours from the smallest one between the places where
their remainders stand.
"""

from __future__ import annotations

import numpy as np

END = 0
BLOCK = 64


def _least(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Smallest of ``values[first:end]`` for each pair; 255 where that is empty."""
    order = np.argsort(-first)  # falling, so that nothing between two ranges is read
    first, end = first[order], end[order]
    least = np.empty(len(order), np.uint8)
    least[order] = np.minimum.reduceat(np.append(values, 255), np.stack((first, end), axis=1).ravel())[::2]
    least[order[first >= end]] = 255
    return least


def _least_between(prefixes: np.ndarray, after: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Smallest of ``prefixes[after + 1 : upto + 1]`` for each pair; whole blocks are looked up by their minimum."""
    if not len(after):
        return np.zeros(0, np.uint8)
    first, end = after + 1, upto + 1
    blocks = np.minimum.reduceat(prefixes, np.arange(0, len(prefixes), BLOCK))
    first_block, end_block = -(-first // BLOCK), end // BLOCK
    head = _least(prefixes, first, np.minimum(first_block * BLOCK, end))
    tail = _least(prefixes, np.maximum(end_block * BLOCK, first), end)
    return np.minimum(np.minimum(head, tail), _least(blocks, np.minimum(first_block, end_block), end_block))


def sorted_suffixes(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every suffix in sorted order, and the length of its common prefix with the one before.

    ``symbols`` holds the strings one after another, without end marks, and ``ends`` where each stops. Empty
    suffixes are included. Strings are shorter than 255, so common prefixes fit in a byte.
    """
    first = np.concatenate(([0], ends[:-1]))
    used, symbols = np.unique(symbols, return_inverse=True)
    kind = np.min_scalar_type(len(used) + 1)  # the narrower, the faster it sorts
    before = np.append(symbols + 1, END).astype(kind)  # END sorts before every symbol
    transform = np.where(ends > first, before[ends - 1], END).astype(kind)
    starts, prefixes = ends.astype(np.int32), np.zeros(len(ends), np.uint8)
    newest = np.arange(len(ends))  # where the suffixes of the last round stand, in order
    strings, length = newest, 0
    while True:
        longer = transform[newest] != END
        newest, strings, length = newest[longer], strings[longer], length + 1
        if not len(newest):
            return starts, prefixes
        order = np.argsort(transform, kind="stable")
        sorted_before = np.concatenate(([0], np.cumsum(np.bincount(transform, minlength=len(used) + 1))))
        is_newest = np.zeros(len(order), bool)
        is_newest[newest] = True
        at = np.flatnonzero(is_newest[order])
        remainder = order[at]
        strings = strings[np.searchsorted(newest, remainder)]
        # Suffixes that start with a symbol stand after the empty ones, in the order of their remainders.
        place = at + len(ends) - sorted_before[1]

        symbol = transform[remainder]
        has_previous = at > sorted_before[symbol]
        common = np.zeros(len(at), np.uint8)
        common[has_previous] = 1 + _least_between(prefixes, order[at[has_previous] - 1], remainder[has_previous])
        has_next = at + 1 < sorted_before[symbol.astype(np.int64) + 1]
        next_common = 1 + _least_between(prefixes, remainder[has_next], order[at[has_next] + 1])

        old = np.ones(len(starts) + len(place), bool)
        old[place] = False
        old = np.flatnonzero(old)
        grown = []
        start = ends[strings] - length
        ahead = np.where(start > first[strings], before[start - 1], END)
        for kept, new in ((transform, ahead), (starts, start), (prefixes, common)):
            column = np.empty(len(starts) + len(place), kept.dtype)
            column[old] = kept
            column[place] = new
            grown.append(column)
        transform, starts, prefixes = grown
        prefixes[place[has_next] + 1] = next_common
        newest = place
