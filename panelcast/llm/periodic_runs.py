"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of ``SHORTEST`` or more words that has its smallest period at least
twice and ends where the period does.  ``with_runs`` finds every run and drops all words
that a run covers after its first period, so one copy of what was repeated stays.

A run of m words or more contains, one period apart, equal stretches of at least m / 2
words.  So every word of a run lies in a window of that size which comes again within
half the length of a stretch of such windows.  Only these stretches need the search for
runs (see ``lyndon``).

NULL and empty texts have no runs and an empty collapsed text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.common import map_values
from panelcast.llm.lyndon import maximal_runs
from panelcast.llm.words import hashed_words, mix, text_chunks, word_spans

SHORTEST = 12
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _repeating(words: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Words that may be in a run: those in windows of ``size`` words that come again soon enough."""
    n = len(words) - size + 1
    if n < 2:
        return np.zeros(0, np.int64)
    window = text[:n].astype(np.uint64)
    for k in range(size):
        window = mix(window + words[k : k + n])
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    at = np.sort(order[np.append(same, False) | np.insert(same, 0, False)])
    # A window across the border of two texts belongs to neither.
    at = at[text[at] == text[at + size - 1]]
    order = np.argsort(window[at], kind="stable")
    gap = np.where(np.diff(window[at][order].view(np.int64)) == 0, np.diff(at[order]), len(words))
    near = np.empty(len(at), np.int64)
    near[order] = np.minimum(np.append(gap, len(words)), np.insert(gap, 0, len(words)))
    while len(at):
        # Windows that touch or overlap make a stretch; a run's period is at most half of it.
        new = np.concatenate(([True], (np.diff(at) > size) | (np.diff(text[at]) > 0)))
        stretch = np.cumsum(new) - 1
        long = np.append(at[np.flatnonzero(new)[1:] - 1], at[-1]) + size - at[new]
        soon = 2 * near <= long[stretch]
        if soon.all():
            break
        at, near = at[soon], near[soon]
    edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + size, minlength=len(words) + 1)
    return np.flatnonzero(np.cumsum(edges)[: len(words)])


def word_runs(words: np.ndarray, begin: np.ndarray, shortest: int) -> np.ndarray:
    """Rows ``(first word, length, period)`` of the runs in texts whose words begin at ``begin``."""
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    at = _repeating(words, text, -(-shortest // 2))
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # Stretches side by side, with separators around each.
    new = np.concatenate(([True], (np.diff(at) > 1) | (np.diff(text[at]) > 0)))
    place = np.arange(len(at)) + np.cumsum(new)
    symbols = np.zeros(place[-1] + 2, np.int64)
    symbols[place] = np.unique(words[at], return_inverse=True)[1] + 1
    runs = maximal_runs(symbols, shortest)
    runs[:, 0] = at[np.searchsorted(place, runs[:, 0])]
    return runs


def _kept(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words no run covers after its first period."""
    edges = np.bincount(runs[:, 0] + runs[:, 2], minlength=n + 1) - np.bincount(runs[:, 0] + runs[:, 1], minlength=n + 1)
    return np.cumsum(edges)[:n] == 0


def _joined(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray, begin: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    starts, ends = word_spans(data, offsets)
    starts, ends = starts[kept], ends[kept]
    count = np.concatenate(([0], np.cumsum(kept)))[begin]
    inside = np.zeros(len(data) + 1, np.int64)
    inside[starts] = 1
    inside[ends] -= 1
    stay, out = np.cumsum(inside)[:-1] > 0, data.copy()
    # The white space after a word becomes its space, but not after the last word of a text.
    last = np.zeros(len(ends), bool)
    last[count[1:][np.diff(count) > 0] - 1] = True
    out[ends[~last]] = 32
    stay[ends[~last]] = True
    bounds = np.concatenate(([0], np.cumsum(stay)))[offsets]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out[stay])]).cast(pa.string())


def with_runs(df: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``runs`` (by start, then period) and ``collapsed`` for every text, the other columns in ``row``.

    A run's ``start`` is the number of its first word, counted from 0.
    """

    def find(texts: pa.Array) -> list[pa.Array]:
        runs, rest = [], []
        for _, data, offsets in text_chunks(texts):
            words, begin = hashed_words(data, offsets)
            found = word_runs(words, begin, shortest)
            own = np.searchsorted(begin, found[:, 0], side="right") - 1
            order = np.lexsort((found[:, 2], found[:, 0]))
            columns = [found[order, 0] - begin[own[order]], found[order, 1], found[order, 2]]
            values = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN))
            runs.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(own[order], np.arange(len(begin))), pa.int32()), values))
            rest.append(_joined(data, offsets, _kept(len(words), found), begin))
        return [pa.concat_arrays(runs), pa.concat_arrays(rest)]

    return map_values(df, text, "runs array<struct<start:long,length:long,period:long>>, collapsed string", find)
