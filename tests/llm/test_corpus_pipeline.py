"""Every stage of the corpus pipeline on made-up documents, odd rows and an empty table."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, source string, n_chars long"
STAGE = dict(STAGES)
BAD = range(0, 400, 4)


def _documents(spark, texts: dict[int | None, str | None]):
    rows = [(i, t, "web", None if t is None else len(t)) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _words(pick: random.Random, n: int) -> str:
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    marks = [(i, int(i not in BAD)) for i in range(400)]
    spark.createDataFrame(marks, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("stage", ["quality rules", "quality classifier"])
def test_filters_drop_bad_documents_and_keep_clean_ones(spark, root, stage):
    pick = random.Random(8)
    # Made-up damage: every second word of a bad text is a run of symbols.
    texts = {i: _words(pick, 80) for i in range(400)}
    texts |= {i: " ".join(f"{w} ##" for w in texts[i].split()) for i in BAD}
    docs = _documents(spark, texts | {1000: None, 1001: ""})
    kept = STAGE[stage](spark, docs, root)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert kept.columns == docs.columns
    assert not ids & set(BAD) and len(ids & set(range(400))) >= 0.98 * 300


def test_one_of_each_group_of_near_copies_stays(spark, root):
    pick = random.Random(9)
    a, b = _words(pick, 200), _words(pick, 200)
    docs = _documents(spark, {5: a, 3: a + " more", 9: "start " + a, 4: b, 6: None, 7: "", 8: " ", None: b})
    kept = STAGE["near duplicates"](spark, docs.unionByName(docs.where("doc_id = 4")), root)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 4, 6, 7, 8]


def test_repeated_passages_go_and_the_rest_stays(spark, root):
    pick = random.Random(10)
    shared = "|" + _words(pick, 80) + "|"
    own = [_words(pick, 50) for _ in range(4)]
    texts = {0: own[0] + shared + own[1], 1: own[2] + shared, 2: own[3], 3: None, 4: "", 5: "é" + shared}
    cut = STAGE["repeated passages"](spark, _documents(spark, texts), root)
    found = {r.doc_id: (r.text, r.n_chars, r.source) for r in cut.collect()}
    expected = {0: own[0] + own[1], 1: own[2], 2: own[3], 3: None, 4: "", 5: "é"}
    assert found == {i: (t, None if t is None else len(t), "web") for i, t in expected.items()}


def test_packing_holds_every_token_once(spark, root):
    docs = _documents(spark, {0: "one two three", 1: None, 2: "", 3: "long text " * 3000, 4: "one two three"})
    pieces = STAGE["packing"](spark, docs, root)
    whole = pieces.groupBy("doc_id").agg(F.sum(F.octet_length("ids") / 4).alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert sorted(r.doc_id for r in whole) == [0, 1, 2, 3, 4] and all(r.n == r.all >= 1 for r in whole)
    filled = pieces.groupBy("sequence_id").agg(F.sum(F.octet_length("ids") / 4).alias("n"), F.max(F.col("offset") + F.octet_length("ids") / 4).alias("end"))
    assert all(r.n == r.end <= 2048 for r in filled.collect())


@pytest.mark.parametrize("stage", STAGE)
def test_an_empty_table_stays_empty(spark, root, stage):
    assert STAGE[stage](spark, _documents(spark, {0: "x"}).limit(0), root).count() == 0
