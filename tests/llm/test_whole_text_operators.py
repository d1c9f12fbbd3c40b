"""Whitening, byte-level BPE and periodic runs against plain computations and the library.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import byte_pairs, whitening
from panelcast.llm.lyndon import lyndon_lengths, maximal_runs
from panelcast.llm.periodic_runs import with_runs

NAN, INFINITE = float("nan"), float("inf")


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitening_equals_a_plain_computation(spark, count_copies):
    pick = np.random.default_rng(4)
    vectors = (pick.standard_normal((60, 5)) @ pick.standard_normal((5, 5))).tolist()
    vectors += vectors[:1] * 40 + [[1e7, 0.0, 0.0, 0.0, 0.0]] * (not count_copies)
    odd = [None, [], [1.0, NAN, 0.0, 0.0, 0.0], [INFINITE] + [0.0] * 4, [None] + [0.0] * 4, [1.0, 2.0]]
    rows = spark.createDataFrame(
        [(i, v, "own") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, whitened string")
    found = {r.row.vec_id: r for r in whitening.whitened(rows.repartition(3), components=3, count_copies=count_copies).collect()}
    x = np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000
    fitted = x if count_copies else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert sorted(found) == list(range(len(vectors)))
    own = np.array([found[i].whitened for i in range(len(vectors))])
    expected = (x - sums / n) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.abs(np.abs(own) - np.abs(expected)).max() < 1e-6
    for i, r in found.items():
        exact = sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums, strict=True))
        assert (r.n, r.deviation, r.row.whitened) == (n, exact if exact < 1 << 63 else None, "own")
        assert r.explained == pytest.approx((values[::-1][:3] / values.sum()).tolist()) and r.identity_error < 1e-6


def test_whitening_without_variance_or_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whitened(rows).collect()] == [(2, 0, [])] * 2
    assert whitening.whitened(rows.limit(0)).count() == 0


def _odd_texts() -> list[str | None]:
    pick = random.Random(3)
    letters = list("ab1 \n\t'sé!#   　\x1c\x85中") + ["don't ", "<|endoftext|>", "word "]
    made = ["".join(pick.choice(letters) * pick.choice([1, 1, 2, 9]) for _ in range(pick.randint(0, 30))) for _ in range(300)]
    return [*made, None, "", "x" * 5000, "word and " * 3000]


@pytest.mark.parametrize("part", [1, 7, byte_pairs.PART_CHARS])
def test_byte_pairs_equal_the_library_and_decode(spark, monkeypatch, part):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    whole = byte_pairs.load_encoding(vocabulary)
    for text in filter(None, _odd_texts()):
        ids = [i for piece, single in byte_pairs.parts(text, part) for i in byte_pairs.load_encoding(
            vocabulary, r"[\s\S]+" if single else byte_pairs.SPLIT_PATTERN).encode_ordinary(piece)]
        assert ids == whole.encode_ordinary(text)
    rows = spark.createDataFrame(list(enumerate(_odd_texts())), "ids long, text string")
    back = byte_pairs.decoded(byte_pairs.encoded(rows, vocabulary), vocabulary).select("row.row.ids", "bytes")
    assert {r.ids: bytes(r.bytes).decode() for r in back.collect()} == {i: t or "" for i, t in enumerate(_odd_texts())}
    assert byte_pairs.encoded(rows.limit(0), vocabulary).count() == 0


def test_very_long_white_space_is_encoded(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    text = "a b" + " " * 1_500_000 + "c"
    ids = byte_pairs.encode(text, vocabulary)
    assert byte_pairs.load_encoding(vocabulary).decode_bytes(ids.tolist()) == text.encode()


def _runs(words: list, shortest: int) -> set[tuple[int, int, int]]:
    """All runs, by looking at every period."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        k = 0
        while k < len(words) - p:
            end = k
            while end < len(words) - p and words[end] == words[end + p]:
                end += 1
            if end - k >= p and end - k + p >= shortest:
                # The same stretch with a smaller period was found before.
                found.setdefault((k, end - k + p), p)
            k = end + 1
    return {(*place, p) for place, p in found.items()}


def test_runs_equal_brute_force():
    pick = np.random.default_rng(2)
    for t in range(800):
        texts = [pick.integers(1, pick.integers(2, 5), pick.integers(0, 40)) for _ in range(2)]
        if t % 3 == 0:
            texts[0] = np.resize(texts[0][:5], 30) if len(texts[0]) else texts[0]
        symbols = np.concatenate(([0], texts[0], [0], texts[1], [0]))
        shortest = int(pick.integers(2, 13))
        expected = {(k + 1, n, p) for k, n, p in _runs(texts[0].tolist(), shortest)}
        expected |= {(k + 2 + len(texts[0]), n, p) for k, n, p in _runs(texts[1].tolist(), shortest)}
        assert {tuple(r) for r in maximal_runs(symbols, shortest).tolist()} == expected


def test_lyndon_words_equal_brute_force():
    pick = np.random.default_rng(6)
    for _ in range(100):
        own = pick.integers(1, 4, pick.integers(1, 15)).tolist()
        words = [[own[i:j] for j in range(i + 1, len(own) + 1)] for i in range(len(own))]
        longest = [max(len(w) for w in at if all(w < w[k:] for k in range(1, len(w)))) for at in words]
        assert lyndon_lengths(np.array([0, *own, 0]))[1:-1].tolist() == longest


def test_runs_of_words_in_equal_halves_of_a_hard_sequence():
    # In this sequence long different stretches have equal polynomial hashes.
    own = np.array([bin(k).count("1") % 2 + 1 for k in range(1 << 12)])
    runs = maximal_runs(np.concatenate(([0], own, own, [0])), 3000)
    assert [1, 1 << 13, 1 << 12] in runs.tolist()
    for start, length, period in runs.tolist():
        whole = np.concatenate(([0], own, own))[start : start + length]
        assert (whole[period:] == whole[:-period]).all()


def test_repeated_words_are_collapsed(spark):
    pick = random.Random(8)
    texts = ["a b " * 9 + "end", "say it again. " * 8, " \n ", None, "one two", "x\t" * 30 + "\n y", "no run here at all", "é " * 11]
    texts += [" ".join(pick.choice("ab") for _ in range(pick.randint(5, 80))) for _ in range(100)]
    texts += [" ".join(w * pick.randint(1, 15) for w in ["q ", "r s t ", "u v "]) for _ in range(60)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "runs long, text string").repartition(3)
    for r in with_runs(rows).collect():
        words = (texts[r.row.runs] or "").split()
        runs = sorted(_runs(words, 12), key=lambda x: (x[0], x[2]))
        assert [tuple(x) for x in r.runs] == runs
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert with_runs(rows.limit(0)).count() == 0
    assert with_runs(rows.select("text")).count() == len(texts)
