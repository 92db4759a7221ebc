"""Sorting a block of suffixes with the help of a difference cover.

Of every 13 positions four are ranked beforehand.  The differences of these four
reach every remainder, so for any two suffixes there is an offset below 13 at which
both stand on a ranked position: a tie longer than the first bytes is settled by
comparing two ranks, not by reading on.
"""

from __future__ import annotations

import numpy as np

PERIOD, COVER = 13, (0, 1, 3, 9)
# OFFSET[a, b]: how far to go from positions with remainders a and b until both are in the cover.
OFFSET = np.array([[next(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER)
                    for b in range(PERIOD)] for a in range(PERIOD)])


def words_at(text: np.ndarray) -> np.ndarray:
    """For every position but the last seven, the eight bytes from there as a number that sorts like them."""
    words = np.empty(len(text) - 7, np.uint64)
    for shift in range(8):
        part = text[shift : shift + (len(text) - shift) // 8 * 8].view(">u8")
        words[shift::8] = part
    return words


def same_start(text: np.ndarray, words: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Whether the first ``depth`` bytes from positions ``a`` and ``b`` agree."""
    equal = words[a + depth - 8] == words[b + depth - 8]
    for at in range(0, depth - 8, 8):
        equal &= words[a + at] == words[b + at]
    return equal


def classes(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """A number for each of ``starts``; equal numbers mean equal strings of ``depth`` bytes.

    ``text`` holds at least ``depth`` bytes from every start, then ``depth`` + 32 more bytes of any kind.
    """
    words = words_at(text)
    ranked = np.flatnonzero(np.isin(np.arange(int(starts.max()) + PERIOD + 1) % PERIOD, COVER))
    keys = [words[ranked + at] for at in (*range(0, depth - 8, 8), depth - 8)]
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), np.int64)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.zeros(int(ranked[-1]) + 1, np.int64)
    ranks[ranked[order]] = np.cumsum(new)

    heads = words[starts], words[starts + 8]  # 16 bytes, more than any offset
    order = np.lexsort(heads[::-1])
    group = np.zeros(len(order), np.int64)
    group[1:] = np.cumsum((heads[0][order[1:]] != heads[0][order[:-1]]) | (heads[1][order[1:]] != heads[1][order[:-1]]))
    # Ties are split around one of their members until all of a tie rank alike.
    open_ = np.flatnonzero(np.bincount(group)[group] > 1)
    while len(open_):
        first = np.flatnonzero(np.r_[True, group[open_[1:]] != group[open_[:-1]]])
        size = np.diff(np.r_[first, len(open_)])
        at = starts[order[open_]]
        pivot = np.repeat(at[first + size // 2], size)
        offset = OFFSET[at % PERIOD, pivot % PERIOD]
        side = np.sign(ranks[at + offset] - ranks[pivot + offset])
        sorting = np.lexsort((side, group[open_]))
        order[open_], side = order[open_[sorting]], side[sorting]
        # A part's group is the place where it starts, so parts keep their order and never meet others.
        part = np.r_[True, (np.diff(side) != 0) | (np.diff(group[open_]) != 0)]
        begin = np.flatnonzero(part)
        count = np.diff(np.r_[begin, len(open_)])
        group[open_] = np.repeat(open_[begin], count) + len(order)
        open_ = open_[np.repeat(count > 1, count) & (side != 0)]
    # Neighbours in this order that agree in their first bytes are one class.
    sorted_starts = starts[order]
    fresh = ~same_start(text, words, sorted_starts[1:], sorted_starts[:-1], depth)
    found = np.empty(len(starts), np.int64)
    found[order] = np.r_[0, np.cumsum(fresh)]
    return found
