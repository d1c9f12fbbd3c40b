"""Restarted loads and streams, odd feed lines and values at the edge of a definition."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelcast.functions.stats import plain_number_text
from panelcast.operators.merging import snapshot
from panelcast.plans.cleaning import housing_rejects
from panelcast.plans.feeds import LEDGER_SCHEMA, load_pending, loaded_table, quarantined_lines
from panelcast.runtime import output_path
from panelcast.sources.feeds import split_fields
from panelcast.sources.schemas import HOUSE_PRICE_OBS
from panelcast.sources.tables import Tables
from panelcast.streaming.upsert import start_house_upsert


def test_quotes_anywhere_in_a_line(spark):
    # Lines made up for the test.
    lines = ['a,b,P"', '"a,b,c', 'a,"b,c",d', 'a,b"x,y"z,c', '"a ""q"", b",', ""]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    found = [r[0] for r in rows.select("i", split_fields(F.col("line")).alias("f")).orderBy("i").select("f").collect()]
    assert found == [["a", "b", 'P"'], ['"a,b,c'], ["a", "b,c", "d"], ["a", 'b"x,y"z', "c"], ['a "q", b', None], [None]]


def test_very_many_quotes_are_split(spark):
    rows = spark.createDataFrame([('"",' * 50_000,)], "line string")
    assert rows.select(F.size(split_fields(F.col("line")))).first()[0] == 50_001


def test_numbers_have_no_exponent(spark):
    values = {1e-20: "0.00000000000000000001", 1e25: "10000000000000000000000000.0", -1.5e7: "-15000000.0",
              12345678.9: "12345678.9", 0.5: "0.5", 0.00012: "0.00012"}
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_number_text("v")).collect()
    assert dict(map(tuple, rows)) == values


def test_rows_without_frequency_are_rejected(spark):
    row = ("XAB1", "REAL", "IDX2015", None, "2019", 1.0, None, 1)
    assert [r.reason for r in housing_rejects(spark.createDataFrame([row], HOUSE_PRICE_OBS)).collect()] == ["null_frequency"]


def test_output_place_depends_on_the_source_only(spark):
    assert output_path(spark, "/a", "job") == output_path(spark.newSession(), "/a/", "job") != output_path(spark, "/b", "job")


def test_half_written_ledger_loads_every_file_once(spark, small_root, tmp_path):
    t, whole, halved = Tables(spark, small_root), str(tmp_path / "whole"), str(tmp_path / "halved")
    load_pending(spark, t, whole)
    load_pending(spark, t, halved)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{halved}/ledger").orderBy("DELIVERY_ID").collect()
    # What a stop in the middle of the ledger write leaves behind.
    spark.createDataFrame(ledger[::2], LEDGER_SCHEMA).write.mode("overwrite").parquet(f"{halved}/ledger")
    load_pending(spark, t, halved)
    for dataset, base in (("housing", t.house_price_obs), ("wages", t.wage_obs)):
        assert loaded_table(spark, base, halved, dataset).count() == loaded_table(spark, base, whole, dataset).count()
    assert quarantined_lines(spark, halved).count() == quarantined_lines(spark, whole).count()
    again = load_pending(spark, t, halved).collect()
    assert {(r.files_loaded, r.rows_added) for r in again} == {(0, 0)}


def test_second_stream_into_one_table_keeps_all_rows(spark, tmp_path):
    deliveries = spark.createDataFrame([(1,)], "DELIVERY_ID long").withColumn("RECEIVED_AT", F.lit("2020-01-01").cast("timestamp"))
    for k in range(2):
        row = (f"XAB{k}", "REAL", "IDX2015", "A", "2019", 1.0, None, 1)
        spark.createDataFrame([row], HOUSE_PRICE_OBS).write.parquet(f"{tmp_path}/in{k}")
        stream = spark.readStream.schema(HOUSE_PRICE_OBS).parquet(f"{tmp_path}/in{k}")
        start_house_upsert(stream, deliveries, f"{tmp_path}/state", f"{tmp_path}/checkpoint{k}").awaitTermination()
    assert {r.LOCATION for r in snapshot(spark, f"{tmp_path}/state").collect()} == {"XAB0", "XAB1"}
