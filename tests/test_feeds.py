"""Raw feed parsing, schema inference and exactly-once loading."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from panelcast.plans import feeds
from panelcast.sources.feeds import HOUSING_LAYOUT, WAGES_LAYOUT, parse_lines, rejects, typed_rows
from panelcast.sources.schemas import DELIVERIES, FEED_LINES, HOUSE_PRICE_OBS, WAGE_OBS
from panelcast.sources.tables import Tables

# Lines made up for the test: a housing file with a byte-order mark, carriage
# returns, quoted fields, blank, comment, short, long and non-numeric lines.
HOUSING_LINES = [
    "\ufeffLOCATION,SUBJECT,MEASURE,FREQUENCY,TIME,Value,Flag Codes\r",
    "XAG,REAL,IDX2015,A,2019,101.5,\r",
    '"XAB000001",NOMINAL,IDX2015,Q,2019-Q3,99.25,"P,E"',
    'XAB000002,"RE""AL",IDX2015,M,2019-07,NaN,',
    "XAB000003,REAL,IDX2015,A,2019,,B\r\r",
    "",
    "\r",
    "# end of file",
    "XAB000004,REAL,IDX2015,A,2019,1.0",
    "XAB000005,REAL,IDX2015,A,2019,1.0,P,extra",
    "XAB000006,REAL,IDX2015,A,2019,12a,P",
    "XAB000007;REAL;IDX2015;A;2019;1.0;P",
    " xag ,REAL,IDX2015, A, 2019,-3e2,",
]
WAGE_LINES = [
    "LOCATION,MEASURE,TIME,Value,Flag Codes",
    "XAG,USD,2019,50000.5,",
    "XAG,USD, 2019,50000.5,",
    "XAG,USD,2019.0,1,",
    "XAG,USD,99999999999,1,",
    "XAG,NCU,-7,,E",
    'XAG,USD,2020,"1,5",',
]


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    lines = [(1, i + 1, text) for i, text in enumerate(HOUSING_LINES)]
    lines += [(2, i + 1, text) for i, text in enumerate(WAGE_LINES)]
    lines += [(3, 1, HOUSING_LINES[0])]  # a file holding only its header
    spark.createDataFrame(lines, FEED_LINES).write.parquet(f"{folder}/feed_lines.parquet")
    spark.createDataFrame(
        [(1, "housing", "h1.csv", at, 11), (2, "wages", "w1.csv", at, 6), (3, "housing", "h2.csv", at, 0),
         (4, "housing", "h0.csv", at, 1)],
        DELIVERIES,
    ).write.parquet(f"{folder}/deliveries.parquet")
    spark.createDataFrame([("XAG", "REAL", "IDX2015", "A", "2018", 100.0, None, 4)], HOUSE_PRICE_OBS).write.parquet(
        f"{folder}/house_price_obs.parquet"
    )
    spark.createDataFrame([("XAG", "USD", 2018, 49000.0, None, 4)], WAGE_OBS).write.parquet(f"{folder}/wage_obs.parquet")
    return folder


def test_housing_lines(spark, root):
    lines = feeds.pending_lines(Tables(spark, root), "housing")
    parsed = parse_lines(lines, HOUSING_LAYOUT)
    rows = {r["LINE_NO"]: r for r in typed_rows(parsed, HOUSING_LAYOUT).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 13]
    assert rows[2]["LOCATION"] == "XAG" and rows[2]["Value"] == 101.5 and rows[2]["FLAG_CODES"] is None
    assert rows[3]["LOCATION"] == "XAB000001" and rows[3]["FLAG_CODES"] == "P,E"
    assert rows[4]["SUBJECT"] == 'RE"AL' and rows[4]["Value"] != rows[4]["Value"]
    assert rows[5]["Value"] is None and rows[5]["FLAG_CODES"] == "B\r"
    assert rows[13]["LOCATION"] == " xag " and rows[13]["FREQUENCY"] == " A" and rows[13]["Value"] == -300.0
    reasons = {r["LINE_NO"]: r["reason"] for r in rejects(parsed).collect()}
    assert reasons == {6: "blank", 7: "blank", 8: "comment", 9: "field_count", 10: "field_count",
                       11: "bad_number", 12: "field_count"}


def test_wage_lines(spark, root):
    lines = feeds.pending_lines(Tables(spark, root), "wages")
    parsed = parse_lines(lines, WAGES_LAYOUT)
    rows = {r["LINE_NO"]: r for r in typed_rows(parsed, WAGES_LAYOUT).collect()}
    assert sorted(rows) == [2, 6]
    assert rows[2]["TIME"] == 2019 and rows[2]["Value"] == 50000.5
    assert rows[6]["TIME"] == -7 and rows[6]["Value"] is None and rows[6]["FLAG_CODES"] == "E"
    reasons = {r["LINE_NO"]: r["reason"] for r in rejects(parsed).collect()}
    assert reasons == {3: "bad_number", 4: "bad_number", 5: "bad_number", 7: "bad_number"}


def test_schema_inference(spark, root):
    got = {(r["DELIVERY_ID"], r["column_name"]): r["inferred_type"]
           for r in feeds.feed_schema_inference(spark, root).collect()}
    assert got[(2, "TIME")] == "double"
    assert got[(2, "Value")] == "string"
    assert got[(2, "LOCATION")] == "string"
    assert got[(1, "Value")] == "string"
    assert got[(3, "Value")] == "string"


def test_load_is_exactly_once(spark, root):
    state = tempfile.mkdtemp(prefix="load-")
    t = Tables(spark, root)
    first = {r["DATASET"]: (r["files_loaded"], r["rows_added"]) for r in feeds.load_pending(spark, t, state).collect()}
    assert first == {"housing": (2, 5), "wages": (1, 2)}
    again = {r["DATASET"]: (r["files_loaded"], r["rows_added"]) for r in feeds.load_pending(spark, t, state).collect()}
    assert again == {"housing": (0, 0), "wages": (0, 0)}
    housing = feeds.loaded_table(spark, t.house_price_obs, state, "housing")
    assert housing.count() == 1 + 5
    wages = feeds.loaded_table(spark, t.wage_obs, state, "wages")
    assert wages.count() == 1 + 2


def test_stopped_load_is_redone_once(spark, root):
    state = tempfile.mkdtemp(prefix="load-")
    t = Tables(spark, root)
    # A run that wrote its rows but stopped before appending to the ledger.
    orphan = typed_rows(parse_lines(feeds.pending_lines(t, "housing"), HOUSING_LAYOUT), HOUSING_LAYOUT)
    orphan.drop("LINE_NO").withColumn("batch", F.lit("stopped")).write.partitionBy("batch").parquet(f"{state}/housing")
    assert feeds.loaded_table(spark, t.house_price_obs, state, "housing").count() == 1
    feeds.load_pending(spark, t, state)
    assert feeds.loaded_table(spark, t.house_price_obs, state, "housing").count() == 1 + 5
    assert os.path.isdir(f"{state}/housing/batch=stopped")
