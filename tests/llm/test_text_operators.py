"""The text operators against brute force, exact round trips and made-up rows.

All texts and conversations are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import (
    chat,
    fingerprints,
    ngram_join,
    packing,
    passages,
    quality_rules,
    sentence_pieces,
    sharding,
    signature_tree,
)
from panelcast.llm.calibration import fit_logistic, logistic
from panelcast.llm.sentence_pieces import PieceTable
from panelcast.llm.signature_tree import possible_groups, signature
from panelcast.llm.suffix_intervals import repeated_windows

SCHEMA = "doc_id long, text string, n_words string"


def _texts() -> list[str | None]:
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(2, 7))) for _ in range(300)]
    base = [" ".join(pick.choices(words, k=pick.choice([3, 60, 200, 400]))) for _ in range(30)]
    near = [b.replace(" ", " changed ", 1) for b in base[:8]]
    shared = " ".join(pick.choices(words, k=60))
    return [*base, *near, *base[:5], *[f"{b} {shared} {b[::-1]}" for b in base[8:14]], "x" * 700, "a b " * 400,
            None, "", " \n\t ", "one", "a  b\n c ", "é" * 150 + " 中文 🙂", "Don't  stop…  "]


@pytest.fixture(scope="module")
def docs(spark):
    # n_words clashes with a column that some operators compute.
    rows = [(i, t, "own") for i, t in enumerate(_texts())] + [(None, "row without an id", None), (0, _texts()[0], "own")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _components(texts: dict[int, str], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t.lower())
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    found = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize("block", [2048, 3])
def test_similar_documents_equal_brute_force(docs, none, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = ngram_join.similar_documents(docs, shingle_words=4, percent=85).collect()
    texts = {i: t or "" for i, t in enumerate(_texts())}
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == _components(texts, 4, 85)
    assert len(rows) == docs.count()
    assert ngram_join.similar_documents(none).count() == 0


def test_sets_that_meet_by_chance_go_no_further(spark):
    # Node 3 is too large for 1 and 2; 4 and 5 first share an element late in both sets.
    rows = [(1, 100, [7, 8]), (2, 100, [7, 9]), (3, 200, [7]), (4, 100, [*range(20, 29), 50]), (5, 100, [*range(30, 39), 50])]
    nodes = spark.createDataFrame(rows, "node long, n long, prefix array<long>")
    assert sorted(ngram_join._members(nodes, 85).collect()) == [(7, 1), (7, 2)]


@pytest.mark.parametrize("matrix_bytes", [1 << 25, 1 << 17])
def test_signature_tree_loses_no_similar_pair(monkeypatch, matrix_bytes):
    monkeypatch.setattr(signature_tree, "_MATRIX_BYTES", matrix_bytes)
    pick = np.random.default_rng(3)
    sets = [np.unique(pick.integers(0, 1 << 63, pick.integers(5, 400), dtype=np.uint64)) for _ in range(150)]
    sets += [np.unique(np.concatenate((s[1:], pick.integers(0, 1 << 63, 1, dtype=np.uint64)))) for s in sets[:60]]
    large = [np.unique(pick.integers(0, 1 << 63, n, dtype=np.uint64)) for n in range(2000, 4000, 100)]
    sets += large + [s[: len(s) * 9 // 10] for s in large]
    groups = possible_groups(np.array([len(s) for s in sets]), [signature(s) for s in sets], 80)
    # Sets that have nothing in common are told apart, short ones also beside long ones.
    assert matrix_bytes < 1 << 25 or len(set(groups[-20:])) == 20 and len(set(groups[:150])) == 150
    for a, x in enumerate(sets):
        for b, y in enumerate(sets):
            both = len(np.intersect1d(x, y))
            assert 180 * both < 80 * (len(x) + len(y)) or groups[a] == groups[b]


@pytest.mark.parametrize("max_pieces", [1 << 14, 0])
def test_repeated_passages_equal_brute_force(docs, none, max_pieces):
    rows = passages.without_repeats(docs, length=80, max_pieces=max_pieces).select("row.doc_id", "row.text", "kept", "spans").collect()
    texts = [(r.text or "").encode() for r in rows]
    starts: dict[bytes, int] = {}
    for t in texts:
        for k in range(len(t) - 79):
            starts[t[k : k + 80]] = starts.get(t[k : k + 80], 0) + 1
    for r, t in zip(rows, texts, strict=True):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 79):
            gone[k : k + 80] |= starts[t[k : k + 80]] > 1
        assert bytes(r.kept) == bytes(np.frombuffer(t, np.uint8)[~gone])
        assert sum(s.length for s in r.spans) == gone.sum()
        assert len(r.spans) == (np.diff(np.concatenate(([0], gone))) == 1).sum()
    assert passages.without_repeats(none).count() == 0


def test_repeated_windows_equal_brute_force():
    pick = np.random.default_rng(1)
    for _ in range(60):
        text = pick.integers(97, 97 + pick.integers(1, 4), pick.integers(10, 300)).astype(np.uint8)
        text[-1] = 254
        ring = bytes(text) * 4
        windows = [ring[k : k + 12] for k in range(len(text))]
        assert [windows.count(w) > 1 for w in windows] == repeated_windows(text, 12).tolist()


def test_packing_keeps_every_token_once(docs, none):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    keyed = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    rows = packing.packed_documents(keyed, length=64).orderBy("doc_id", "start").collect()
    ids: dict[int, list[int]] = {}
    sequences: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        own = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += own
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(own)))
    assert ids == {i: [*reference.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(_texts())}
    for pieces in sequences.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end <= 64 and end & (end - 1) == 0
    assert packing.packed_documents(none).count() == 0


def test_hilbert_curve_steps_to_neighbours():
    side = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    number = packing.hilbert_numbers(side, 3)
    assert sorted(number) == list(range(512))
    assert (np.abs(np.diff(side[np.argsort(number)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(("remembered", "window"), [(1 << 17, 1 << 16), (7, 32)])
def test_sentence_pieces_equal_the_library_and_decode(docs, none, monkeypatch, remembered, window):
    monkeypatch.setattr(sentence_pieces, "_REMEMBERED", remembered)
    monkeypatch.setattr(sentence_pieces, "_WINDOW", window)
    monkeypatch.setattr(sentence_pieces, "_PART", 8 * window)
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    table, reference = PieceTable.load(model), sentencepiece.SentencePieceProcessor(model_file=model)
    pick = random.Random(4)
    # Made-up words of many letters, digits and signs without a space.
    long = ["".join(pick.choices(letters, k=n)) for letters, n in (
        ("etaoinshr", 100_000), ("the=", 3000), ("中文字é🙂", 2000), ("a", 900), ("\u2581ab", 500), ("qxzjkwvß0", 700))]
    known: dict[str, bytes] = {}
    found = table.encode_texts(pa.array([*long, " ".join(long), None]), known).to_pylist()
    assert found == [reference.encode(t) for t in [*long, " ".join(long), ""]]
    encoded = table.encoded(docs.select("text", F.col("text").alias("row")))
    back = table.decoded(encoded.select("row.row", "ids", F.col("ids").alias("again")), "again")
    for r in back.select("row.row", "row.ids", "text").collect():
        assert r.ids == reference.encode(r.row or "") and r.text == (r.row or "")
    assert table.encoded(none).count() == 0


def test_text_statistics_and_base_rule(docs, none):
    for r in quality_rules.judged(docs, quality_rules.DecisionList()).collect():
        text = r.row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, x in enumerate(runs) if runs.count(x) > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_dup_lines == len(lines) - len(set(lines)) and r.row.n_words in ("own", None)
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) == (not r.kept)
    assert quality_rules.judged(none, quality_rules.DecisionList()).count() == 0


def test_short_signatures_tell_unrelated_sets_apart():
    pick = np.random.default_rng(5)
    sets = [pick.integers(0, 1 << 63, 1000, np.uint64) for _ in range(40)]
    sets += [np.concatenate((s[50:], pick.integers(0, 1 << 63, 50, np.uint64))) for s in sets]
    signatures = [signature(s) for s in sets]
    assert max(map(len, signatures)) <= 1000 * 4 / 8
    groups = possible_groups(np.full(80, 1000), [np.frombuffer(s.tobytes(), np.uint8) for s in signatures], 85)
    assert (groups[:40] == groups[40:]).all() and len(set(groups.tolist())) == 40


def _labelled(spark, n: int, bad: str):
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(400)]
    rows = []
    for i in range(n):
        own = pick.choices(words, k=80)
        if i % 4 == 0:
            own[::8] = [w + bad for w in own[::8]] if bad == "##" else [bad] * 10
        rows.append((i, " ".join(own), int(i % 4 > 0)))
    return spark.createDataFrame(rows, "key long, text string, label int")


def test_learned_rules_reject_only_bad_texts(spark, none):
    rows = _labelled(spark, 400, "##")
    marks = rows.select(F.col("key").alias("doc_id"), F.col("label").alias("quality"))
    rules = quality_rules.rules_from_labels(rows.withColumnRenamed("key", "doc_id"), marks)
    judged = quality_rules.judged(rows, rules).select("row.label", "kept").collect()
    assert rules.rules and all(r.kept == bool(r.label) for r in judged)
    assert quality_rules.rules_from_labels(none, marks) == quality_rules.DecisionList()


def test_a_rare_class_does_not_upset_the_probabilities():
    label = np.repeat([0, 1], [5, 195])
    margins = np.concatenate((np.linspace(-1.1, -0.9, 4), [1.0], np.linspace(0.9, 1.1, 195)))
    found = logistic(margins, *fit_logistic(margins, label))
    assert (found[:4] < 0.5).all() and (found[4:] > 0.9).all()
    # At the best curve the probabilities add up to the number of good texts.
    assert abs(found.sum() - 195) < 0.1


def test_fingerprints_estimate_similarity(spark, docs):
    pick = random.Random(9)
    words = [f"w{pick.randint(0, 10**6)}" for _ in range(1200)]
    pairs = [(k, " ".join(words[:1000]), " ".join(words[k : 1000 + k])) for k in (0, 50, 100, 200)]
    near = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    for r in spark.createDataFrame(pairs, "k int, a string, b string").select("k", near.alias("near")).collect():
        assert abs(r.near - (996 - r.k) / (996 + r.k)) < 0.17
    prints = docs.select("text", fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    assert all(len(r.f) == (fingerprints.BINS if (r.text or "").split() else 0) and "." not in r.f for r in prints)


def test_fingerprints_of_unrelated_short_texts_differ(spark):
    # Made-up texts of one to twelve words, none of which two texts share.
    rows = [(" ".join(f"a{k}x{j}" for j in range(k % 12 + 1)), " ".join(f"b{k}y{j}" for j in range(k % 12 + 1))) for k in range(600)]
    prints = spark.createDataFrame(rows, "a string, b string").select(*[fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"])
    found = [r.near for r in prints.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()]
    assert max(found) < 0.15 and sum(found) / len(found) < 0.02


def test_shards_fit_and_hold_every_row(spark, docs, none, tmp_path):
    same = spark.createDataFrame([(7, f"text {k}", None) for k in range(300)], SCHEMA)
    rows = docs.unionByName(same)
    size = F.octet_length("text")
    placed = sharding.with_shards(rows, "doc_id", size, limit=1500).collect()
    assert len(placed) == rows.count()
    total: dict[str, int] = {}
    for r in placed:
        total[r.shard] = total.get(r.shard, 0) + r.bytes
    assert all(total[r.shard] == r.shard_bytes and r.oversized == (r.shard_bytes > 1500) for r in placed)
    names = sorted(total)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    # Shards above the limit hold one row or exact repeats of one.
    whole = {r.shard: {tuple(o.row) for o in placed if o.shard == r.shard} for r in placed if r.oversized}
    assert all(len(v) == 1 for v in whole.values())
    sharding.write_shards(docs, "doc_id", size, str(tmp_path / "shards"), limit=1500)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == docs.count()
    assert sharding.with_shards(none, "doc_id", size).count() == 0


def test_a_hot_key_is_split_until_its_shards_fit(spark, monkeypatch):
    # With few bits a pass, rows of one key need several passes.
    monkeypatch.setattr(sharding, "_FINER_BITS", 0)
    rows = spark.createDataFrame([(1, "x" * 10 + str(k)) for k in range(400)] + [(1, "repeat" * 9)] * 5, "k int, text string")
    placed = sharding.with_shards(rows, "k", F.octet_length("text"), limit=40).collect()
    assert len(placed) == 405 and len({r.row.text for r in placed}) == 401
    assert {r.row.text for r in placed if r.oversized} == {"repeat" * 9}
    names = sorted({r.shard for r in placed})
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))


def test_only_maximal_conversations_are_rendered(spark):
    a = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "x<|im_end|>")]
    log = {1: a[:2], 2: a, 3: a, 4: a[:1] + [("assistant", "other")], 5: [("user", "hello")]}
    rows = [(c, k, r, t, "x") for c, turns in log.items() for k, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + rows[:3], "conv_id long, turn int, role string, text string, n_turns string")
    found = {r.conv_id: (r.n_turns, r.n_equal, r.chat) for r in chat.formatted_conversations(turns).collect()}
    assert {k: v[:2] for k, v in found.items()} == {2: (4, 2), 4: (2, 1), 5: (1, 1)}
    assert found[5][2] == "<|im_start|>user\nhello<|im_end|>\n" and found[2][2].count("<|im_end|>") == 4
    assert chat.formatted_conversations(turns.limit(0)).count() == 0


def test_turns_without_an_id_are_kept_and_remove_nothing(spark):
    # Made-up turns; conversation 1 equals the beginning of those without an id.
    rows = [(1, 0, "user", "hi"), (None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (None, 1, "assistant", "hello")]
    found = chat.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    hi, hello = "<|im_start|>user\nhi<|im_end|>\n", "<|im_start|>assistant\nhello<|im_end|>\n"
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 1, 1, hi), (None, 1, 1, hello), (None, 1, 1, hi)]


def test_checksums_are_unsigned(spark):
    assert spark.range(1).select(F.crc32(F.lit("a"))).first()[0] == zlib.crc32(b"a")
