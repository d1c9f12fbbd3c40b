"""Words of many texts as 64-bit hashes, computed on Arrow buffers with numpy.

A word is a maximal run of characters other than the six ASCII white-space
characters (space, tab, newline, vertical tab, form feed, carriage return).
UTF-8 never uses those byte values inside a longer character, so words are found
on the bytes.  NULL texts count as empty.  Texts are handled in chunks of a few
megabytes; one text longer than a chunk is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Bytes of words: by default all but white space, or ASCII letters and all beyond ASCII.
WORD_BYTES = ~_SPACE
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)``: runs of rows of at most a few megabytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, raw[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, within: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends in the bytes of texts that begin at ``offsets``."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = ~within[data]
    before = np.empty(n, bool)
    before[0], before[1:] = True, space[:-1]
    after = np.empty(n, bool)
    after[-1], after[:-1] = True, space[1:]
    edges = offsets[offsets < n]
    before[edges] = True
    after[edges[edges > 0] - 1] = True
    return np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1


def hashed_words(
    data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, within: np.ndarray = WORD_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and where each text's words begin (one more than texts)."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_spans(data, offsets, within)
    up, down = powers(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTE)[data] * up, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; fewer words make one run, none make none."""
    size = min(size, len(words))
    if size == 0:
        return words
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total + words[k : k + n]) * _BASE
    return mix(total + np.uint64(size))


def byte_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function that hashes ``data[start : start + length]`` for arrays of starts."""
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up, out=total[1:])
    return lambda start, length: mix((total[start + length] - total[start]) * down[start] + np.asarray(length, np.uint64))


def byte_grams(data: np.ndarray, size: int, fold_case: bool = False) -> np.ndarray:
    """Every run of up to eight bytes, packed into one number; empty for shorter data."""
    if fold_case:
        data = data | (((data >= 65) & (data <= 90)).view(np.uint8) << 5)
    n = max(len(data) - size + 1, 0)
    packed = np.zeros(n, np.uint64)
    for k in range(size):
        packed = (packed << np.uint64(8)) | data[k : k + n]
    return packed
