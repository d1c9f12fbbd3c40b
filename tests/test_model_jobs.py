"""Saved models, model choice, drift and the run from files to files, against plain computations."""

from __future__ import annotations

import glob
import math
import os
import random
from datetime import timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.saved_models import load_model
from panelcast.plans import currency, scoring
from panelcast.plans.cleaning import annual_housing_rows
from panelcast.plans.csv_files import forecast_files
from panelcast.plans.model_choice import best_model_forecast, best_models
from panelcast.plans.monitoring import forecast_drift_monitor
from panelcast.plans.panels import annual_index_rows
from panelcast.sources.csv_io import read_named_columns, write_csv
from panelcast.sources.tables import Tables
from tests.oracle import assert_same


def _ranked(labels: list[str]) -> dict[str, int]:
    counts = {x: labels.count(x) for x in set(labels)}
    return {x: i for i, x in enumerate(sorted(counts, key=lambda x: (-counts[x], x)))}


def _pooled(rows: list[tuple]):
    """Least squares on (location index, subject index, year); gives a function of a series and year."""
    if not rows:
        return lambda s, y: None
    a, b = _ranked([r[0] for r in rows]), _ranked([r[1] for r in rows])
    x = np.array([[1, a[r[0]], b[r[1]], r[2] - 2000] for r in rows], float)
    beta = np.linalg.lstsq(x, np.array([r[3] for r in rows]), rcond=None)[0]
    return lambda s, y: None if s[0] not in a or s[1] not in b else float(beta @ [1, a[s[0]], b[s[1]], y - 2000])


def _expected_choice(rows: list[tuple]) -> dict[tuple, tuple]:
    def models(part):
        pooled, found = _pooled(part), {}
        for s in {r[:2] for r in rows}:
            own = sorted(r[2:] for r in part if r[:2] == s)
            line = np.polyfit([y - 2000 for y, _ in own], [v for _, v in own], 1) if len(own) > 1 else None
            found[s] = {
                "last": (lambda y, own=own: own[-1][1]) if own else None,
                "trend": (lambda y, line=line: float(np.polyval(line, y - 2000))) if line is not None else None,
                "pooled": (lambda y, s=s: pooled(s, y)) if pooled(s, 2000) is not None else None}
        return found

    early, whole, expected = models([r for r in rows if r[2] <= 2017]), models(rows), {}
    for s in early:
        later = [r[2:] for r in rows if r[:2] == s and r[2] > 2017]
        errors = {m: sum(abs(v - f(y)) for y, v in later) / len(later) for m, f in early[s].items() if f and later}
        best = next((m for m, e in errors.items() if e <= min(errors.values()) * (1 + 1e-9)), "last")
        for y in range(2022, 2031):
            expected[*s, y] = (best, errors.get(best), whole[s][best](y))
    return expected


def _check_choice(found, rows):
    expected = _expected_choice(rows)
    found = {(r.LOCATION, r.SUBJECT, r.year): (r.model, r.mae, r.value) for r in found.collect()}
    assert found.keys() == expected.keys()
    for key, (model, mae, value) in expected.items():
        assert found[key][0] == model and found[key][2] == pytest.approx(value, rel=1e-6, abs=1e-6), (key, found[key], expected[key])
        assert found[key][1] == (None if mae is None else pytest.approx(mae, rel=1e-6, abs=1e-9))
    return {m for m, _, _ in found.values()}


def test_best_model_of_series_with_ties(spark):
    # Made-up series: constant ones tie, others have no later or no earlier years.
    rows = [("A", "X", y, 5.0) for y in range(2010, 2021)] + [("B", "X", y, 2.0 * y) for y in range(2010, 2021)]
    rows += [("C", "Y", 2019, 7.0), ("C", "X", 2012, 3.0), ("D", "Z", 2020, 1.0), ("E", "Y", 2010, 4.0), ("E", "X", 2018, 9.0)]
    df = spark.createDataFrame(rows, "LOCATION string, SUBJECT string, year int, value double")
    _check_choice(best_models(df), rows)


def test_best_model_of_real_series(spark, small_root):
    source = annual_index_rows(Tables(spark, small_root)).where("LOCATION IS NOT NULL AND SUBJECT IS NOT NULL")
    assert len(_check_choice(best_model_forecast(spark, small_root), [tuple(r) for r in source.collect()])) == 3


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_drift_equals_separate_fits(spark, folder, request):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    received = {r.DELIVERY_ID: r.RECEIVED_AT.astimezone(timezone.utc).year for r in t.deliveries.collect()}
    rows = [(received[r.DELIVERY_ID], r.LOCATION, r.SUBJECT, r.TIME, r.Value)
            for r in annual_housing_rows(t.house_price_obs, ("DELIVERY_ID",)).collect() if r.DELIVERY_ID in received]
    found = {r.receipt_year: r for r in forecast_drift_monitor(spark, root).collect()}
    assert sorted(found) == sorted({r[0] for r in rows})[1:]
    for year, r in found.items():
        before = [x[1:] for x in rows if x[0] < year]
        fill = np.mean([x[3] for x in before if x[3] is not None])
        model = _pooled([(*x[:3], fill if x[3] is None else x[3]) for x in before])
        own = [(x[4], model(x[1:3], x[3])) for x in rows if x[0] == year and x[4] is not None]
        errors = np.array([v - p for v, p in own if p is not None])
        assert (r.n_train, r.n_scored, r.n_unknown) == (len(before), len(errors), len(own) - len(errors))
        if len(errors) and len(before) > 50:
            variance = np.var([v for v, p in own if p is not None])
            assert r.rmse == pytest.approx(math.sqrt((errors**2).mean()), rel=1e-6)
            assert r.median_abs_error == pytest.approx(np.median(np.abs(errors)), rel=1e-6)
            assert r.r2 == (pytest.approx(1 - (errors**2).mean() / variance, rel=1e-6, abs=1e-6) if variance else None)


def test_saved_model_scores_in_another_session(spark, small_root, tmp_path):
    folder = str(tmp_path / "model")
    scoring.save_housing_model(Tables(spark, small_root).house_price_obs, folder)
    other = spark.newSession()
    assert_same(scoring.score_pending_feeds(other, small_root, folder), small_root, scoring.SCORE_PENDING_FEEDS_SQL)
    # The model saved last counts.
    one = Tables(spark, small_root).house_price_obs.where("LOCATION = 'XAG'")
    scoring.save_housing_model(one, folder)
    assert load_model(other, folder).dictionaries[0].table.count() == 1


def test_wages_without_a_usable_rate(spark):
    rates = spark.createDataFrame(
        [("XAB1", 2020, 4.0), ("XAB1", 2020, 4.0), ("XAB2", 2020, 0.0), ("XAB3", 2020, float("nan")), ("XAB4", 2020, None)],
        "LOCATION string, TIME int, Value double")
    wages = [(" xab1\t", "NCU", 2020, 8.0), ("XAB1", "NCU", 2021, 8.0), ("XAB2", "NCU", 2020, 8.0), ("XAB3", "NCU", 2020, 8.0),
             ("XAB4", "NCU", 2020, 8.0), ("XAB1", "USD", 2020, 8.0), ("XAB1", "EUR", 2020, 8.0), ("XAB1", "NCU", 2020, None),
             ("XAB1", None, 2020, 8.0), (None, "NCU", 2020, 8.0)]
    rows = spark.createDataFrame(wages, "LOCATION string, MEASURE string, TIME int, Value double")
    found = {tuple(r)[:4]: r.value_usd for r in currency.wages_in_usd(rows, rates).collect()}
    assert [found[w] for w in wages] == [2.0, None, None, None, None, 8.0, None, None, None, None]


def test_columns_are_found_by_header_name(spark, tmp_path):
    # Text made up for the test: white space, quotes, commas and line breaks that must survive.
    rows = [(" padded ", 1, "x", 0.1), ('say "hi", then', 2, "y\nz", float("nan")), ("a\r\nb", None, "", 1e-300), (None, 4, None, None)]
    path = str(tmp_path / "in")
    write_csv(spark.createDataFrame(rows, "`other, one` string, n int, SUBJECT string, Value double"), path)
    found = read_named_columns(spark, path, "Value double, SUBJECT string, `other, one` string").collect()
    assert sorted(map(str, found)) == sorted(map(str, [
        type(found[0])(**{"Value": v, "SUBJECT": s or None, "other, one": o}) for o, _, s, v in rows]))
    with pytest.raises(ValueError, match="no column TIME"):
        read_named_columns(spark, path, "TIME int")


def _lines(folder: str) -> list[str]:
    """Records of a published folder in the order of its file names, each header checked."""
    found = []
    for path in sorted(glob.glob(os.path.join(folder, "*.csv"))):
        with open(path, encoding="utf-8", newline="") as file:
            header, *own = file.read().splitlines()
        found.append((header, own))
    assert len({h for h, _ in found}) == 1
    return [found[0][0], *[line for _, own in found for line in own]]


def test_files_are_published_in_order_where_asked(spark, tmp_path):
    # Made-up rows, many enough to be written as several files.
    pick = random.Random(1)
    housing = [(f"L{pick.randint(0, 40):02d}", pick.choice("XY"), "A", str(y), pick.random() * 100) for y in range(1990, 2020) for _ in range(40)]
    wages = [(f"L{i:02d}", y, 1000.0 + i + y) for i in range(45) for y in range(2000, 2010)]
    write_csv(spark.createDataFrame(housing + [("L01", "X", "a", "2000", 1.0)], "LOCATION string, SUBJECT string, FREQUENCY string, TIME string, Value double"), str(tmp_path / "h"))
    write_csv(spark.createDataFrame(wages, "LOCATION string, TIME int, Value double").select("Value", "TIME", "LOCATION"), str(tmp_path / "w"))
    paths = [str(tmp_path / p) for p in ("w", "h", "wages_out", "housing_out")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = forecast_files(spark, *paths, reports=str(tmp_path / "reports")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{paths[3]}/*.csv")) > 1
    for out, header, keys in ((paths[2], "LOCATION,TIME,Value (Average - USD)", 2), (paths[3], "LOCATION,SUBJECT,TIME,Value (Housing - IDX2015)", 3)):
        first, *lines = _lines(out)
        own = [tuple(line.split(",")[:keys]) for line in lines]
        assert first == header and own == sorted(own)
        assert len(own) == sum(r.dataset == ("wages" if keys == 2 else "housing") for r in rows)
    report = {r.item: r.value for r in spark.read.parquet(str(tmp_path / "reports/housing/report")).collect()}
    assert {"coef_location", "coef_intercept", "mse", "r2"} <= set(report) and report["rmse"] == pytest.approx(math.sqrt(report["mse"]))
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "reports/housing/quarantine")).collect()] == ["frequency_not_exact"]
    assert {r.reason for r in spark.read.parquet(str(tmp_path / "reports/wages/quarantine")).select(F.col("reason")).collect()} <= {"unknown_location"}
