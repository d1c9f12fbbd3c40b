"""Operators on small rows built here, checked against brute force."""

from __future__ import annotations

import math
import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.copies import with_copies
from panelcast.operators.encoding import count_labels, fit_dictionary
from panelcast.operators.ranking import with_later_minimum, with_neighbours, with_position, with_sum_before
from panelcast.operators.regression import EmptyTrainingSet, fit_linear, regression_metrics
from panelcast.operators.versions import latest_versions
from panelcast.plans import forecast as fc
from panelcast.sources.csv_io import read_csv, write_csv
from panelcast.sources.schemas import HOUSING_PANEL, HOUSING_VALUE_HEADER
from panelcast.sources.tables import Tables


def test_dictionary_orders_by_count_then_code_point(spark):
    df = spark.createDataFrame([(x,) for x in ["z", "z", "b", "a", "B", None]], "label string")
    d = fit_dictionary(count_labels(df, "label"), "label", "idx")
    got = {r["label"]: r["idx"] for r in d.table.collect()}
    assert got == {"z": 0.0, "B": 1.0, "a": 2.0, "b": 3.0}
    attached = d.attach(spark.createDataFrame([("a",), ("q",), (None,)], "label string"))
    assert {r["label"]: r["idx"] for r in attached.collect()} == {"a": 2.0, "q": None, None: None}


def test_positions_equal_a_sorted_list(spark):
    rows = [(random.Random(i).randint(0, 40), f"k{i:04d}") for i in range(700)]
    df = spark.createDataFrame(rows, "n int, k string").repartition(5)
    order = [F.col("n").desc(), F.col("k").asc()]
    expected = {r["k"]: i + 1 for i, r in enumerate(sorted(df.collect(), key=lambda r: (-r["n"], r["k"])))}
    got = {r["k"]: r["p"] for r in with_position(df, order, "p").collect()}
    assert got == expected
    groups: dict[int, int] = {}
    within = {r.k: r.p for r in with_position(df.withColumn("g", F.col("n") % 3), order, "p", within="g").collect()}
    for k in expected:
        g = rows[int(k[1:])][0] % 3
        groups[g] = groups.get(g, 0) + 1
        assert within[k] == groups[g]
    assert with_position(df.limit(0), order, "p").count() == 0


def test_later_minimum_equals_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 10_000)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(3)
    expected = {i: min((v for j, v in rows if j > i), default=None) for i, _ in rows}
    got = {r["id"]: r["m"] for r in with_later_minimum(df, "id", "v", "m").collect()}
    assert got == expected


def _brute_ols(x, y):
    design = np.column_stack([np.ones(len(x)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    return design @ beta


def test_fit_matches_least_squares_on_random_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 3)) * [1, 10, 5] + [0, 2000, 3]
    y = x @ [2.0, -0.5, 1.5] + rng.normal(size=60)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    model = fit_linear(df, ["a", "b", "c"], "y", F.lit(True))
    pred = np.array([r[0] for r in df.select(model.predict()).collect()])
    assert np.allclose(pred, _brute_ols(x, y), atol=1e-8)


def test_collinear_and_constant_features_still_fit(spark):
    rows = [(float(i), 2.0 * i, 7.0, 3.0 * i + 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    model = fit_linear(df, ["a", "b", "c"], "y", F.lit(True))
    assert model.scaler.stds[2] == 0.0 and model.coefficients[2] == 0.0
    pred = [r[0] for r in df.select(model.predict()).collect()]
    assert np.allclose(pred, [3.0 * i + 1.0 for i in range(10)], atol=1e-9)


def test_empty_training_set_and_bad_labels_raise(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, float("nan"))], "a double, y double")
    with pytest.raises(EmptyTrainingSet):
        fit_linear(df, ["a"], "y", F.lit(False))
    with pytest.raises(ValueError):
        fit_linear(df, ["a"], "y", F.lit(True))


def test_metrics_on_empty_and_constant_test_sets(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    row = regression_metrics(empty, "label", "prediction").first()
    assert row["n_test"] == 0 and row["mse"] is None and row["rmse"] is None and row["r2"] is None
    constant = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "label double, prediction double")
    row = regression_metrics(constant, "label", "prediction").first()
    assert row["mse"] == 1.0 and row["rmse"] == 1.0 and row["r2"] is None
    worse = spark.createDataFrame([(1.0, 3.0), (3.0, 1.0)], "label double, prediction double")
    assert regression_metrics(worse, "label", "prediction").first()["r2"] == pytest.approx(-3.0)


def test_csv_round_trip_keeps_awkward_values(spark):
    rows = [
        ("  padded ", 'say "hi", then', 2020, 1.5),
        ("", None, 2021, None),
        ("a,b", "line", None, 12345678.9),
        (None, "x", 2022, float("inf")),
    ]
    df = spark.createDataFrame(rows, HOUSING_PANEL)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path, order=[F.col("TIME").asc_nulls_first()])
    back = read_csv(spark, path, HOUSING_PANEL)
    assert back.columns == ["LOCATION", "SUBJECT", "TIME", HOUSING_VALUE_HEADER]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    header = open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv"))).readline()
    assert header.strip() == f"LOCATION,SUBJECT,TIME,{HOUSING_VALUE_HEADER}"


def test_latest_version_order(spark):
    t0 = datetime(2020, 1, 1, tzinfo=timezone.utc)
    nan = float("nan")
    rows = [
        ("k1", t0, 1, 10.0, "P"), ("k1", t0 + timedelta(days=1), 1, 5.0, None),  # later receipt wins
        ("k2", t0, 2, 1.0, None), ("k2", t0, 3, 0.5, None),  # larger delivery id wins
        ("k3", t0, 4, None, "Z"), ("k3", t0, 4, 2.0, None), ("k3", t0, 4, nan, None),  # NaN above numbers
        ("k4", t0, 5, 1.0, None), ("k4", t0, 5, 1.0, "E"),  # larger flags win, NULL lowest
        ("k5", None, 6, 9.0, None), ("k5", t0 - timedelta(days=900), 7, 1.0, None),  # unknown receipt loses
        (None, None, 8, 3.0, None),  # only version: wins with NULL receipt
    ]
    df = spark.createDataFrame(rows, "k string, RECEIVED_AT timestamp, DELIVERY_ID long, Value double, FLAG_CODES string")
    got = {r["k"]: r for r in latest_versions(df, ["k"], df.columns).collect()}
    assert got["k1"]["Value"] == 5.0
    assert got["k2"]["DELIVERY_ID"] == 3
    assert math.isnan(got["k3"]["Value"])
    assert got["k4"]["FLAG_CODES"] == "E"
    assert got["k5"]["DELIVERY_ID"] == 7
    assert got[None]["Value"] == 3.0 and got[None]["n_versions"] == 1
    assert got["k3"]["n_versions"] == 3


def test_fit_does_not_depend_on_how_dictionaries_are_joined(spark, small_root):
    obs = Tables(spark, small_root).house_price_obs
    small = fc.fit_housing(obs)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = fc.fit_housing(obs)
        assert shuffled.model.coefficients == pytest.approx(small.model.coefficients, rel=1e-12)
        assert shuffled.rows.count() == small.rows.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_neighbours_and_sums_cross_partition_borders(spark):
    # One key has most rows, another is NULL; with small partitions the large one spans many.
    pick = random.Random(5)
    rows = [(pick.choice([1, 1, 1, 1, 1, 2, 3, None]), k, float(pick.randint(0, 9))) for k in range(600)]
    df = spark.createDataFrame(rows, "k int, t long, v double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        beside = with_neighbours(df, ["k"], ["t"], "v")
        got = {r.t: (r.previous, r.following) for r in beside.collect()}
        ties = df.where("k IS NOT NULL").withColumn("half", F.expr("t div 2"))
        sums = {r.t: r.s for r in with_sum_before(ties, ["k"], "half", "v", "s").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(rows)
    for key in (1, 2, 3, None):
        own = [(t, v) for k, t, v in rows if k == key]
        values = [None, *[v for _, v in own], None]
        assert [got[t] for t, _ in own] == list(zip(values, values[2:], strict=False))
        assert key is None or all(sums[t] == sum(v for u, v in own if u // 2 < t // 2) for t, _ in own)
    assert with_neighbours(df.limit(0), ["k"], ["t"], "v").count() == 0


def test_copies_are_counted_across_partitions(spark):
    rows = [(None, float("nan")), ("a", 0.0), ("a", None), *[("b", 1.0)] * 50]
    df = spark.createDataFrame(rows * 7, "k string, v double").repartition(5)
    assert {(r.k, str(r.v)): r.copies for r in with_copies(df).collect()} == {
        (None, "nan"): 7, ("a", "0.0"): 7, ("a", "None"): 7, ("b", "1.0"): 350}
    assert with_copies(df.limit(0)).count() == 0
