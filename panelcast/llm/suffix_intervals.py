"""Which windows of a text occur twice, from its Burrows-Wheeler transform.

Sorting all suffixes puts equal beginnings side by side.  The lengths of the common
prefixes of neighbours are derived in increasing order: the suffixes that begin with
some string form an interval, and extending the string backwards by one byte maps
the interval to new ones whose right border, if not known yet, has a common prefix
as long as the string.  The search stops at the window length.  Borders it has not
reached by then separate suffixes that share a whole window.
"""

from __future__ import annotations

import numpy as np

_PACKED = 8


def _packed(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; the text is a ring."""
    value = text.astype(np.uint64)
    for width in (1, 2, 4):
        value = (value << np.uint64(8 * width)) | np.roll(value, -width)
    return value


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and the borders of equal first eight bytes.

    The last byte of ``text`` must occur nowhere else.
    """
    n = len(text)
    value = _packed(text)
    order = np.argsort(value)
    value = value[order]
    new = np.concatenate(([True], value[1:] != value[:-1]))
    borders = np.append(new, True)
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = first
    tied = np.flatnonzero(~(new & borders[1:]))
    known = _PACKED
    while len(tied):
        at = order[tied]
        # Positions tied so far are told apart by the rank of what follows the known part.
        pair = (rank[at] << 32) | rank[(at + known) % n]
        by = np.argsort(pair)
        at, pair = at[by], pair[by]
        order[tied] = at
        new = np.concatenate(([True], pair[1:] != pair[:-1]))
        rank[at] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        tied = tied[~(new & np.append(new[1:], True))]
        known *= 2
    return order, borders


def repeated_windows(text: np.ndarray, length: int) -> np.ndarray:
    """Per position, whether the ``length`` bytes from there also start somewhere else.

    ``text`` is a ring whose last byte occurs nowhere else; ``length`` is at least 8.
    """
    n = len(text)
    order, known = suffix_order(text)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    back = place[order - 1]  # where the suffix one byte longer stands
    symbol = text[order - 1]
    forth = np.empty(n, np.int64)
    forth[back] = np.arange(n)
    # For each suffix, the nearest ones before and after it that follow the same byte.
    same = symbol[forth[1:]] == symbol[forth[:-1]]
    later, earlier = np.full(n, n), np.full(n, -1)
    later[forth[:-1][same]] = forth[1:][same]
    earlier[forth[1:][same]] = forth[:-1][same]

    edges = np.flatnonzero(known)
    low, high = edges[:-1], edges[1:]
    for _ in range(_PACKED, length):
        if not len(low):
            break
        size = high - low
        begin = np.cumsum(size) - size
        row = np.arange(size.sum()) + np.repeat(low - begin, size)
        ends = back[row[later[row] >= np.repeat(high, size)]] + 1
        starts = back[row[earlier[row] < np.repeat(low, size)]]
        ends.sort()
        starts.sort()
        new = ~known[ends]
        low, high = starts[new], ends[new]
        known[high] = True
    found = np.empty(n, bool)
    found[order] = ~known[:-1] | ~known[1:]
    return found
