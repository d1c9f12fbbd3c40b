"""Approximate reports against exact answers, and history jobs against brute force."""

from __future__ import annotations

import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

from panelcast.operators.merging import merge, merged_ids, snapshot
from panelcast.plans import deliveries, incremental, quality
from panelcast.plans.snapshots import HOUSE_COLUMNS, CURRENT_HOUSE_PANEL_SQL
from panelcast.sources.schemas import DELIVERIES
from panelcast.sources.tables import Tables
from tests.oracle import assert_same, duckdb_over


def _exact(root: str, sql: str):
    return duckdb_over(root).sql(sql).fetchall()


def test_distinct_locations_within_five_percent(spark, medium_root):
    got = {(r[0], r[1]): r[2] for r in quality.approx_distinct_locations(spark, medium_root).collect()}
    exact = {(r[0], r[1]): r[2] for r in _exact(medium_root, quality.APPROX_DISTINCT_LOCATIONS_EXACT_SQL)}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_value_quantiles_within_one_percent_of_rank(spark, medium_root):
    got = quality.approx_value_quantiles(spark, medium_root).collect()
    con = duckdb_over(medium_root)
    groups = {}
    for subject, year, value in con.sql(
        """SELECT SUBJECT, CAST(substr(TIME, 1, 4) AS INTEGER), Value FROM house_price_obs
           WHERE regexp_matches(substr(TIME, 1, 4), '^[0-9]{4}$')
             AND CAST(substr(TIME, 1, 4) AS INTEGER) BETWEEN 1950 AND 2100
             AND Value IS NOT NULL AND NOT isnan(Value)"""
    ).fetchall():
        groups.setdefault((subject, year), []).append(value)
    assert {(r[0], r[1]) for r in got} == set(groups)
    for r in got:
        values = groups[(r[0], r[1])]
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert _rank_ok(values, q, v), (r, q)


def test_heavy_hitters_meet_the_bounds(spark, medium_root):
    got = {r["LOCATION"]: r for r in quality.heavy_hitter_locations(spark, medium_root).collect()}
    exact = {r[0]: (r[1], r[2]) for r in _exact(medium_root, quality.HEAVY_HITTER_LOCATIONS_EXACT_SQL)}
    total = sum(n for n, _ in exact.values())
    for loc, (n, share) in exact.items():
        if loc is None:
            continue
        if share > 0.01:
            assert loc in got
        if share < 0.005:
            assert loc not in got
    for loc, r in got.items():
        assert abs(r["est_rows"] - exact[loc][0]) <= 0.005 * total


def test_delivery_lag_quantiles_within_one_percent_of_rank(spark, small_root):
    got = deliveries.approx_delivery_lag(spark, small_root).collect()
    lags = {}
    sql = deliveries.PERIOD_LAGS_SQL + "SELECT DATASET, CAST(year(RECEIVED_AT) AS INTEGER), lag_seconds / 86400 FROM lags"
    for dataset, year, lag in _exact(small_root, sql):
        lags.setdefault((dataset, year), []).append(lag)
    assert {(r[0], r[1]) for r in got} == set(lags)
    for r in got:
        values = lags[(r[0], r[1])]
        assert _rank_ok(values, 0.5, r["p50_days"]) and _rank_ok(values, 0.95, r["p95_days"])


def test_out_of_order_against_brute_force(spark):
    rng = random.Random(11)
    start = datetime(2010, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(300):
        late = timedelta(days=rng.choice([0, 0, 30, 200]), seconds=rng.randint(0, 86_399))
        rows.append((i, "housing", f"f{i}", start + timedelta(days=3 * i) + late, None))
    folder = tempfile.mkdtemp(prefix="deliveries-")
    spark.createDataFrame(rows, DELIVERIES).write.parquet(f"{folder}/deliveries.parquet")
    got = {r["DELIVERY_ID"]: (r["overtaken_by"], r["delay_seconds"])
           for r in deliveries.out_of_order_deliveries(spark, folder).collect()}
    expected = {}
    for i, _, _, at, _ in rows:
        later = [b for j, _, _, b, _ in rows if j > i and b < at]
        if later:
            first = min(b for j, _, _, b, _ in rows if j > i)
            expected[i] = (len(later), int((at - first).total_seconds() // 1))
    assert got == expected


def test_incremental_upsert_resumes_and_ignores_batching(spark, small_root):
    t = Tables(spark, small_root)
    state = tempfile.mkdtemp(prefix="upsert-")
    incremental.merge_in_arrival_order(spark, t.house_price_obs, t.deliveries, state, batch_size=3, max_batches=2)
    assert merged_ids(spark, state).count() == 6
    # A merge that stopped before its ids were noted leaves a snapshot that does not count.
    snapshot(spark, state).limit(1).write.parquet(f"{state}/snapshots/3")
    incremental.merge_in_arrival_order(spark, t.house_price_obs, t.deliveries, state, batch_size=20)
    assert_same(snapshot(spark, state).select(*HOUSE_COLUMNS), small_root, CURRENT_HOUSE_PANEL_SQL)
    ids = [r.id for r in merged_ids(spark, state).collect()]
    assert len(ids) == len(set(ids))


def _row_key(row):
    return tuple("nan" if isinstance(v, float) and v != v else v for v in row)


def test_house_preview_rows_are_real_rows(spark, small_root):
    rows = quality.house_obs_preview(spark, small_root).collect()
    assert len(rows) == 20
    source = Counter(_row_key(r) for r in Tables(spark, small_root).house_price_obs.collect())
    for key, n in Counter(_row_key(r) for r in rows).items():
        assert source[key] >= n


def test_upsert_merge_with_one_hot_key_matches_brute_force(spark):
    from panelcast.plans.snapshots import HOUSE_KEY

    # Made-up versions for the test: one key holds most rows of every batch,
    # with ties on receipt time, NULL and NaN values and NULL flags among them.
    rnd = random.Random(7)
    base = datetime(2020, 1, 1, tzinfo=timezone.utc)
    batches = []
    for b in range(3):
        rows = []
        for i in range(400):
            hot = i % 5 != 0
            key = ("AAA", "REAL", "IDX", "A", "2015") if hot else ("L%02d" % rnd.randrange(30), "NOMINAL", "IDX", "A", "2016")
            value = rnd.choice([None, float("nan"), round(rnd.uniform(0, 100), 3)])
            rows.append((*key, value, rnd.choice([None, "E", "P"]), rnd.randrange(20), base + timedelta(days=rnd.randrange(10))))
        batches.append(rows)
    schema = "LOCATION string, SUBJECT string, MEASURE string, FREQUENCY string, TIME string, " \
             "Value double, FLAG_CODES string, DELIVERY_ID long, RECEIVED_AT timestamp"
    state = tempfile.mkdtemp(prefix="upsert-")
    for b, rows in enumerate(batches):
        merge(spark.createDataFrame(rows, schema), spark.range(b, b + 1), "delivery", state, HOUSE_KEY, HOUSE_COLUMNS)

    def order(r):
        value = r[5]
        value_rank = (0, 0.0) if value is None else (2, 0.0) if value != value else (1, value)
        return (r[8], r[7], value_rank, (0, "") if r[6] is None else (1, r[6]))

    expected = {}
    for r in (r for rows in batches for r in rows):
        key = r[:5]
        if key not in expected or order(r) > order(expected[key]):
            expected[key] = r
    got = {tuple(r[:5]): r for r in snapshot(spark, state).collect()}
    assert got.keys() == expected.keys()
    for key, r in expected.items():
        g = got[key]
        assert g[7] == r[7] and g[6] == r[6] and g[8].timestamp() == r[8].timestamp(), key
        assert (g[5] is None and r[5] is None) or (g[5] != g[5] and r[5] != r[5]) or g[5] == r[5], key
