"""Maximal runs of a sequence by Lyndon roots.

``lyndon_lengths`` is the first phase of Baier's suffix sorter.  It puts positions into
groups, highest first, and each finished group lengthens the words of the nearest lower
positions before its members.  When all groups are done, the length kept for a group is
that of the longest Lyndon word at each of its positions.

A run repeats a word whose smallest rotation is a Lyndon word under the usual or the
reversed order of symbols.  So the Lyndon words of both orders name all places and
periods a run can have, and the lengths of common extensions to both sides give its ends.
"""

from __future__ import annotations

import numpy as np

from panelcast.llm.words import mix, powers


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position.

    ``symbols`` begins and ends with 0, the separator, which no word crosses; what is
    found for separators has no meaning.
    """
    order = np.argsort(symbols, kind="stable")
    new = np.concatenate(([0], np.flatnonzero(np.diff(symbols[order])) + 1))
    end = np.append(new[1:], len(order))
    owner = np.empty(len(symbols), np.int64)
    owner[order] = np.repeat(np.arange(len(new)), end - new)
    behind, ahead = np.full(len(symbols), -1), np.full(len(symbols), -1)
    behind[order[1:]], ahead[order[:-1]] = order[:-1], order[1:]
    behind[order[new]], ahead[order[end - 1]] = -1, -1
    # Per position its group and the group's members around it; per group its ends, word length and neighbours.
    group, behind, ahead = owner.tolist(), behind.tolist(), ahead.tolist()
    first, final, length = order[new].tolist(), order[end - 1].tolist(), [1] * len(new)
    below, above = list(range(-1, len(new) - 1)), list(range(1, len(new) + 1))
    # Positions not finished yet, in order.
    before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
    now = len(new) - 1
    while now > 0:
        size, last, i = length[now], -1, first[now]
        lower: list[int] = []
        copies: list[int] = []
        while i >= 0:
            a, b = before[i], after[i]
            after[a], before[b] = b, a
            if a == last:
                copies[-1] += 1
            else:
                lower.append(a)
                copies.append(1)
                last = a
            i = ahead[i]
        # A word followed by more copies of this group's word is higher.
        pairs = zip(lower, copies, strict=True) if len(lower) == sum(copies) else sorted(
            zip(lower, copies, strict=True), key=lambda pair: -pair[1])
        fresh: dict[int, int] = {}
        n = 0
        for a, c in pairs:
            if c != n:
                fresh, n = {}, c
            old = group[a]
            if old:
                x, y = behind[a], ahead[a]
                if x < 0:
                    first[old] = y
                else:
                    ahead[x] = y
                if y < 0:
                    final[old] = x
                else:
                    behind[y] = x
                to = fresh.get(old)
                if to is None:
                    to = fresh[old] = len(length)
                    first.append(a)
                    behind[a] = -1
                    final.append(a)
                    length.append(length[old] + n * size)
                    below.append(old)
                    above.append(above[old])
                    below[above[old]] = to
                    above[old] = to
                else:
                    behind[a], ahead[final[to]] = final[to], a
                    final[to] = a
                ahead[a] = -1
                group[a] = to
        now = below[now]
    return np.array(length)[group]


def _common(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many values are equal from each place of ``a`` and the later place of ``b`` on."""
    n = len(values)
    up, down = powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=total[1:])
    found, step = np.zeros(len(a), np.int64), 1 << n.bit_length()
    while step:
        fits = np.flatnonzero(b + found + step <= n)
        x, y = a[fits] + found[fits], b[fits] + found[fits]
        same = (total[x + step] - total[x]) * down[x] == (total[y + step] - total[y]) * down[y]
        found[fits[same]] += step
        step >>= 1
    return found


def _ends(symbols: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Where the stretch around ``at`` with this period begins and ends, value by value."""
    changes = np.flatnonzero(symbols[:-period] != symbols[period:])
    k = int(np.searchsorted(changes, at))
    return int(changes[k - 1]) + 1, int(changes[k]) + period


def maximal_runs(symbols: np.ndarray, shortest: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all maximal runs of ``shortest`` or more symbols.

    A run has its smallest period at least twice.  ``symbols`` is as in ``lyndon_lengths``.
    """
    top = int(symbols.max(initial=0)) + 1
    at, period = [], []
    for ordered in (symbols, np.where(symbols > 0, top - symbols, 0)):
        size = lyndon_lengths(ordered)
        # The first root of a run is followed by its own first symbol.
        own = np.flatnonzero(symbols > 0)
        own = own[symbols[own] == symbols[own + size[own]]]
        at.append(own)
        period.append(size[own])
    i, q = np.concatenate(at), np.concatenate(period)
    # Every separator is a value of its own, so no stretch crosses one.
    place = np.arange(len(symbols)).astype(np.uint64)
    values = mix(np.where(symbols > 0, symbols.astype(np.uint64), place + np.uint64(1 << 40)))
    right = _common(values, i, i + q)
    last = len(symbols) - 1
    left = _common(values[::-1], last - (i + q - 1), last - (i - 1))
    left = np.minimum(left, i)
    start, end = i - left, i + q + right
    whole = (end - start >= np.maximum(2 * q, shortest)) & (left < q)
    found = np.unique(np.stack((start[whole], end[whole] - start[whole], q[whole]), 1), return_index=True, axis=0)
    runs = found[0]
    for k, (s, n, p) in enumerate(runs.tolist()):
        # Equal hashes are no proof; the rare wrong one is settled on the symbols.
        if (symbols[s : s + n - p] != symbols[s + p : s + n]).any():
            s, e = _ends(symbols, int(i[whole][found[1][k]]), p)
            runs[k] = s, e - s, p
    runs = runs[runs[:, 1] >= np.maximum(2 * runs[:, 2], shortest)]
    return np.unique(runs, axis=0)
