"""Signature trees over sets: which sets may be similar, found by pruning whole branches.

A set's signature is a bitmap with one bit per element hash.  Larger sets have longer
bitmaps, as a full one would tell nothing.  A tree node holds the
OR of the bitmaps below it and the range of their set sizes.  Two nodes are compared
by the largest overlap any pair of their sets could have; a pair of nodes below the
needed overlap is dropped with everything under it.
"""

from __future__ import annotations

import numpy as np

# A signature has the power of two from this on that gives each element two bits.  That is
# enough to tell unrelated sets apart, and longer ones cost more to move.
SIGNATURE_BITS = 64
# Signatures compared at once are shortened to fit this.
_MATRIX_BYTES = 1 << 25
_FANOUT = 8
_SLICE = 1 << 14


def signature(elements: np.ndarray) -> np.ndarray:
    """Bitmap of a set of 64-bit hashes, as bytes."""
    bits = np.zeros(max(SIGNATURE_BITS, 1 << (2 * len(elements) - 1).bit_length()), bool)
    bits[(elements >> np.uint64(20)) % np.uint64(len(bits))] = True
    return np.packbits(bits)


def _even(sizes: np.ndarray, signatures: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of one length, how often each repeats in it, and how many elements of
    each set share a bit with another one.

    A bit is a hash modulo the length.  So a shorter signature is repeated, and the parts
    of a longer one are joined by OR.
    """
    length = np.array([len(s) for s in signatures])
    most = max(SIGNATURE_BITS // 8, 1 << (_MATRIX_BYTES // len(sizes)).bit_length() - 1)
    width = min(int(length.max()), most)
    even, spare = np.empty((len(sizes), width), np.uint8), np.empty(len(sizes), np.int64)
    for own in np.unique(length):
        rows = np.flatnonzero(length == own)
        bits = np.stack([signatures[k] for k in rows])
        if own > width:
            bits = np.bitwise_or.reduce(bits.reshape(len(rows), -1, width), axis=1)
        spare[rows] = sizes[rows] - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        even[rows] = np.tile(bits, (1, width // bits.shape[1]))
    return even, np.maximum(width // length, 1), spare


def linked(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups named by ``labels`` along the links ``a``-``b``."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels = up
        open_links = labels[a] != labels[b]
        a, b = a[open_links], b[open_links]
    return labels


class _Level:
    def __init__(self, bits: np.ndarray, repeats: np.ndarray, low: np.ndarray, high: np.ndarray, spare: np.ndarray):
        self.bits, self.repeats, self.low, self.high, self.spare = bits, repeats, low, high, spare

    def above(self) -> _Level:
        at = np.arange(0, len(self.low), _FANOUT)
        return _Level(np.bitwise_or.reduceat(self.bits, at), np.minimum.reduceat(self.repeats, at), np.minimum.reduceat(self.low, at),
                      np.maximum.reduceat(self.high, at), np.maximum.reduceat(self.spare, at))

    def possible(self, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether some pair below nodes ``i`` and ``j`` can reach the similarity."""
        # Elements that share a bit with another one of their set can overlap unseen.
        common = np.bitwise_count(self.bits[i] & self.bits[j]).sum(axis=1, dtype=np.int64)
        # A bit that both have comes again with the longer of the two signatures.
        common //= np.minimum(self.repeats[i], self.repeats[j])
        most = np.minimum(common + np.minimum(self.spare[i], self.spare[j]), np.minimum(self.high[i], self.high[j]))
        return (100 + percent) * most >= percent * (self.low[i] + self.low[j])


def possible_groups(sizes: np.ndarray, signatures: list[np.ndarray], percent: int) -> np.ndarray:
    """Group label (a row number) per set, so that sets which may be similar share a group.

    ``signatures`` has the bytes of each set's signature.  Pairs inside one group already are
    not looked at again, so many copies of one text cost little.
    """
    n = len(sizes)
    labels = np.arange(n)
    even, repeats, spare = _even(sizes, signatures)
    order = np.lexsort((even[:, 0], sizes))
    bits = np.ascontiguousarray(even[order]).view(np.uint64)
    sizes = sizes[order]
    levels = [_Level(bits, repeats[order], sizes, sizes, spare[order])]
    while len(levels[-1].low) > _FANOUT:
        levels.append(levels[-1].above())
    i, j = np.triu_indices(len(levels[-1].low), 1 if len(levels) == 1 else 0)
    stack = [(len(levels) - 1, i, j)]
    while stack:
        depth, i, j = stack.pop()
        if len(i) > _SLICE:
            stack.append((depth, i[_SLICE:], j[_SLICE:]))
            i, j = i[:_SLICE], j[:_SLICE]
        width = _FANOUT**depth
        if depth:
            first = np.arange(0, n, width)
            low, high = np.minimum.reduceat(labels, first), np.maximum.reduceat(labels, first)
            apart = (np.minimum(low[i], low[j]) != np.maximum(high[i], high[j]))
        else:
            apart = labels[i] != labels[j]
        i, j = i[apart], j[apart]
        keep = levels[depth].possible(i, j, percent)
        i, j = i[keep], j[keep]
        if not depth:
            labels = linked(labels, i, j)
        elif len(i):
            below, step = len(levels[depth - 1].low), np.arange(_FANOUT)
            ci = (i[:, None, None] * _FANOUT + step[:, None] + 0 * step).ravel()
            cj = (j[:, None, None] * _FANOUT + step + 0 * step[:, None]).ravel()
            real = (ci < below) & (cj < below) & ((ci < cj) | ((ci == cj) & (depth > 1)))
            stack.append((depth - 1, ci[real], cj[real]))
    found = np.empty(n, np.int64)
    found[order] = order[labels]
    return found
