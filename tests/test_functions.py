"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from panelcast.functions.keys import canonical_code, flag_list, is_training_row
from panelcast.functions.periods import period_end_by_form, period_parts, trimmed_year, utc_date
from panelcast.functions.stats import pearson, plain_number_text


def test_trimmed_year(spark):
    texts = ["2019", " 2019", "2019 ", "2019.0", "2O19", "20199", "1949", "2100", "2101", "", None,
             "2019-Q3", "n/a", "+2019", "2019/20"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", trimmed_year("t").alias("y")).collect())
    assert got == {
        "2019": 2019, " 2019": 2019, "2019 ": 2019, "2019.0": None, "2O19": None, "20199": None,
        "1949": None, "2100": 2100, "2101": None, "": None, None: None, "2019-Q3": None,
        "n/a": None, "+2019": 2019, "2019/20": None,
    }


def test_period_parts_follow_the_frequency_code(spark):
    rows = [
        ("A", "2019"), ("Q", "2019-Q3"), ("M", "2019-07"), ("M", "2019-12"), ("M", "2019-13"),
        ("Q", "2019-Q5"), ("A", " 2019"), ("a", "2019"), ("A", "2019-Q3"), ("Q", "2019"),
        (None, "2019"), ("M", "2019-7"), ("S", "2019"),
    ]
    df = spark.createDataFrame(rows, "f string, t string")
    got = {(r["f"], r["t"]): tuple(r["p"]) for r in df.select("f", "t", period_parts("f", "t").alias("p")).collect()}
    assert got[("A", "2019")] == (2019, None, None)
    assert got[("Q", "2019-Q3")] == (2019, 3, None)
    assert got[("M", "2019-07")] == (2019, 3, 7)
    assert got[("M", "2019-12")] == (2019, 4, 12)
    for bad in [("M", "2019-13"), ("Q", "2019-Q5"), ("A", " 2019"), ("a", "2019"), ("A", "2019-Q3"),
                ("Q", "2019"), (None, "2019"), ("M", "2019-7"), ("S", "2019")]:
        assert got[bad] == (None, None, None), bad


def test_period_end_is_the_first_instant_after_the_period(spark):
    df = spark.createDataFrame([("2019",), ("2019-Q4",), ("2019-Q1",), ("2019-12",), ("2019-02",), ("x",)], "t string")
    got = dict(df.select("t", F.date_format(period_end_by_form("t"), "yyyy-MM-dd HH:mm").alias("e")).collect())
    assert got == {
        "2019": "2020-01-01 00:00", "2019-Q4": "2020-01-01 00:00", "2019-Q1": "2019-04-01 00:00",
        "2019-12": "2020-01-01 00:00", "2019-02": "2019-03-01 00:00", "x": None,
    }


def test_utc_date_ignores_the_session_time_zone(spark):
    df = spark.sql("SELECT TIMESTAMP '2020-12-31 23:30:00 UTC' AS ts")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert str(df.select(utc_date("ts")).first()[0]) == "2020-12-31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_canonical_codes_and_flags(spark):
    df = spark.createDataFrame([(" xag ", "P, e"), ("XAB000123 ", None), ("Xab000123", "P,P"), ("b", "")], "c string, f string")
    rows = df.select(canonical_code("c").alias("k"), F.array_distinct(flag_list("f")).alias("flags")).collect()
    assert [r["k"] for r in rows] == ["XAG", "XAB000123", "XAB000123", "B"]
    assert [r["flags"] for r in rows] == [["P", "E"], ["none"], ["P"], [""]]


def test_split_matches_md5_rule_and_ignores_partitioning(spark):
    rows = [(f"L{i % 7}", "REAL" if i % 2 else "NOMINAL", 1990 + i % 30) for i in range(500)]
    df = spark.createDataFrame(rows, "LOCATION string, SUBJECT string, TIME int")
    flag = is_training_row(42, "LOCATION", "SUBJECT", "TIME").alias("t")
    one = {tuple(r[:3]): r["t"] for r in df.repartition(1).select("*", flag).collect()}
    four = {tuple(r[:3]): r["t"] for r in df.repartition(4, "TIME").select("*", flag).collect()}
    assert one == four
    for (loc, sub, year), train in one.items():
        digest = hashlib.md5(f"42|{loc}|{sub}|{year}".encode()).hexdigest()
        assert train == (digest[:8] < "b3333333")


def test_pearson_is_null_on_constant_or_single_row(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    assert df.agg(pearson("x", "y")).first()[0] is None
    assert df.limit(1).agg(pearson("x", "x")).first()[0] is None
    assert abs(df.agg(pearson("x", "x")).first()[0] - 1.0) < 1e-12


def test_plain_number_text(spark):
    df = spark.createDataFrame([(1e7,), (92593.2,), (171869375.7,), (-166.5874,), (float("nan"),), (None,), (0.5,)], "x double")
    got = [r[0] for r in df.select(plain_number_text("x")).collect()]
    assert got == ["10000000.0", "92593.2", "171869375.7", "-166.5874", "NaN", None, "0.5"]
