"""Pending raw feed files: parse, quarantine, infer types and load exactly once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.runtime import output_path, run_path
from panelcast.sources.feeds import (
    HOUSING_LAYOUT,
    LAYOUTS,
    WAGES_LAYOUT,
    FeedLayout,
    clean_line,
    parse_lines,
    rejects,
    split_fields,
    typed_rows,
)
from panelcast.sources.tables import Tables


def pending_lines(t: Tables, dataset: str) -> DataFrame:
    """Raw lines of the files of ``dataset`` (by the delivery log)."""
    ids = t.deliveries.where(F.col("DATASET") == dataset).select("DELIVERY_ID")
    return t.feed_lines.join(ids, "DELIVERY_ID", "left_semi")


def parse_feed(spark: SparkSession, root: str, layout: FeedLayout, quarantine: str | None) -> DataFrame:
    parsed = parse_lines(pending_lines(Tables(spark, root), layout.dataset), layout)
    if quarantine:
        rejects(parsed).write.mode("overwrite").parquet(quarantine)
    return typed_rows(parsed, layout)


def parse_feed_housing(spark: SparkSession, root: str) -> DataFrame:
    """Typed housing rows from pending housing files; rejects go to quarantine."""
    return parse_feed(spark, root, HOUSING_LAYOUT, output_path(spark, root, "parse_feed_housing", "quarantine"))


def parse_feed_wages(spark: SparkSession, root: str) -> DataFrame:
    """Typed wage rows from pending wages files; rejects go to quarantine."""
    return parse_feed(spark, root, WAGES_LAYOUT, output_path(spark, root, "parse_feed_wages", "quarantine"))


def feed_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of pending files that fails parsing, with its reason."""
    t = Tables(spark, root)
    out = None
    for layout in (HOUSING_LAYOUT, WAGES_LAYOUT):
        part = rejects(parse_lines(pending_lines(t, layout.dataset), layout))
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL for the feed parser.  DuckDB has no look-ahead in its regular
# expressions, so a line is split on every comma and the pieces are glued back
# while the running number of double quotes is odd.
FEED_PIECES_SQL = """
WITH lines AS (
  SELECT f.DELIVERY_ID, f.LINE_NO, f.LINE, d.DATASET,
         regexp_replace(CASE WHEN f.LINE_NO = 1 THEN regexp_replace(f.LINE, '^' || chr(65279), '') ELSE f.LINE END,
                        '\\r$', '') AS txt
  FROM feed_lines f JOIN deliveries d ON f.DELIVERY_ID = d.DELIVERY_ID
  WHERE f.LINE_NO > 1 AND d.DATASET IN ('housing', 'wages')
), pieces AS (
  SELECT DELIVERY_ID, LINE_NO, p.piece, p.i
  FROM lines, LATERAL (SELECT unnest(string_split(txt, ',')) AS piece,
                              generate_subscripts(string_split(txt, ','), 1) AS i) p
), marked AS (
  SELECT *, sum(length(piece) - length(replace(piece, '"', ''))) OVER w AS quotes_through,
            sum(length(piece) - length(replace(piece, '"', ''))) OVER w
              - (length(piece) - length(replace(piece, '"', ''))) AS quotes_before
  FROM pieces
  WINDOW w AS (PARTITION BY DELIVERY_ID, LINE_NO ORDER BY i ROWS UNBOUNDED PRECEDING)
), fields AS (
  SELECT DELIVERY_ID, LINE_NO, field_no, string_agg(piece, ',' ORDER BY i) AS raw
  FROM (SELECT *, sum(CASE WHEN quotes_before % 2 = 0 THEN 1 ELSE 0 END) OVER w2 AS field_no FROM marked
        WINDOW w2 AS (PARTITION BY DELIVERY_ID, LINE_NO ORDER BY i ROWS UNBOUNDED PRECEDING))
  GROUP BY ALL
), clean AS (
  SELECT DELIVERY_ID, LINE_NO, field_no,
         nullif(CASE WHEN length(raw) >= 2 AND raw LIKE '"%"'
                     THEN replace(raw[2:length(raw) - 1], '""', '"') ELSE raw END, '') AS v
  FROM fields
), wide AS (
  SELECT l.DELIVERY_ID, l.LINE_NO, l.LINE, l.DATASET, l.txt, count(c.field_no) AS n_fields,
         max(CASE WHEN field_no = 1 THEN v END) AS f1, max(CASE WHEN field_no = 2 THEN v END) AS f2,
         max(CASE WHEN field_no = 3 THEN v END) AS f3, max(CASE WHEN field_no = 4 THEN v END) AS f4,
         max(CASE WHEN field_no = 5 THEN v END) AS f5, max(CASE WHEN field_no = 6 THEN v END) AS f6,
         max(CASE WHEN field_no = 7 THEN v END) AS f7
  FROM lines l LEFT JOIN clean c ON l.DELIVERY_ID = c.DELIVERY_ID AND l.LINE_NO = c.LINE_NO
  GROUP BY ALL
), judged AS (
  SELECT *, CASE
    WHEN txt = '' THEN 'blank'
    WHEN starts_with(txt, '#') THEN 'comment'
    WHEN n_fields <> CASE DATASET WHEN 'housing' THEN 7 ELSE 5 END THEN 'field_count'
    WHEN DATASET = 'housing' AND f6 IS NOT NULL
         AND NOT regexp_matches(f6, '^([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$') THEN 'bad_number'
    WHEN DATASET = 'wages' AND (f3 IS NULL OR NOT regexp_matches(f3, '^[+-]?[0-9]+$')
         OR TRY_CAST(f3 AS INTEGER) IS NULL) THEN 'bad_number'
    WHEN DATASET = 'wages' AND f4 IS NOT NULL
         AND NOT regexp_matches(f4, '^([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$') THEN 'bad_number'
  END AS reason
  FROM wide
)
"""

PARSE_FEED_HOUSING_SQL = FEED_PIECES_SQL + """
SELECT f1 AS LOCATION, f2 AS SUBJECT, f3 AS MEASURE, f4 AS FREQUENCY, f5 AS TIME,
       CAST(f6 AS DOUBLE) AS Value, f7 AS FLAG_CODES, DELIVERY_ID, LINE_NO
FROM judged WHERE DATASET = 'housing' AND reason IS NULL
"""

PARSE_FEED_WAGES_SQL = FEED_PIECES_SQL + """
SELECT f1 AS LOCATION, f2 AS MEASURE, CAST(f3 AS INTEGER) AS TIME, CAST(f4 AS DOUBLE) AS Value,
       f5 AS FLAG_CODES, DELIVERY_ID, LINE_NO
FROM judged WHERE DATASET = 'wages' AND reason IS NULL
"""

FEED_LINE_REJECTS_SQL = FEED_PIECES_SQL + """
SELECT DELIVERY_ID, LINE_NO, reason, CAST(length(LINE) AS INTEGER) AS line_length
FROM judged WHERE reason IS NOT NULL
"""


# -- schema inference ---------------------------------------------------------------

_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}(-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?)?\z"


def _value_kind(v):
    """Narrowest type a CSV reader would infer for one non-empty field."""
    integer = v.rlike(r"^[+-]?[0-9]+\z")
    return (
        F.when(integer & v.try_cast("int").isNotNull(), F.lit(1))
        .when(integer & v.try_cast("long").isNotNull(), F.lit(2))
        .when(v.try_cast("double").isNotNull() | v.isin("NaN", "Infinity", "-Infinity"), F.lit(3))
        .when(v.rlike(_TIMESTAMP_TEXT), F.lit(4))
        .when(F.lower(v).isin("true", "false"), F.lit(5))
        .otherwise(F.lit(6))
    )


def feed_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """Column types of each pending file, inferred from its text.

    Per file and column the narrowest type holding every non-empty value is
    taken: int, then bigint, then double for numbers; timestamp and boolean
    only when every value is one; anything mixed is string, as is a column of
    empty values.  Blank lines are skipped.  One aggregate over all lines, so
    files are inferred in parallel rather than one by one.
    """
    lines = Tables(spark, root).feed_lines.withColumn("_line", clean_line())
    header = lines.where(F.col("LINE_NO") == 1).select(
        "DELIVERY_ID", F.posexplode(split_fields(F.col("_line"))).alias("position", "column_name")
    )
    values = (
        lines.where((F.col("LINE_NO") > 1) & (F.col("_line") != ""))
        .select("DELIVERY_ID", F.posexplode(split_fields(F.col("_line"))).alias("position", "v"))
        .where(F.col("v").isNotNull())
        .withColumn("kind", _value_kind(F.col("v")))
    )
    kinds = values.groupBy("DELIVERY_ID", "position").agg(
        F.max("kind").alias("hi"), F.min("kind").alias("lo")
    )
    numeric = F.col("hi") <= 3
    inferred = (
        F.when(F.col("hi").isNull(), "string")
        .when(numeric & (F.col("hi") == 1), "int")
        .when(numeric & (F.col("hi") == 2), "bigint")
        .when(numeric, "double")
        .when((F.col("lo") == 4) & (F.col("hi") == 4), "timestamp")
        .when((F.col("lo") == 5) & (F.col("hi") == 5), "boolean")
        .otherwise("string")
    )
    return header.join(kinds, ["DELIVERY_ID", "position"], "left").select(
        "DELIVERY_ID", F.col("position").cast("int"), "column_name", inferred.alias("inferred_type")
    )


# -- loading exactly once -----------------------------------------------------------

LEDGER_SCHEMA = T.StructType([
    T.StructField("DELIVERY_ID", T.LongType()),
    T.StructField("DATASET", T.StringType()),
    T.StructField("rows_added", T.LongType()),
    T.StructField("batch", T.StringType()),
])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # a missing folder means nothing was committed yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def loaded_table(spark: SparkSession, base: DataFrame, state_dir: str, dataset: str) -> DataFrame:
    """``base`` plus every committed batch appended for ``dataset``.

    Rows whose batch and delivery are not in the ledger belong to a run that stopped
    before committing them; they are ignored and their deliveries load again.
    """
    layout = LAYOUTS[dataset]
    schema = T.StructType(
        [T.StructField(n, T.IntegerType() if d == "int" else T.DoubleType() if d == "double" else T.StringType())
         for n, d in layout.fields]
        + [T.StructField("DELIVERY_ID", T.LongType()), T.StructField("batch", T.StringType())]
    )
    ledger = _read_or_empty(spark, f"{state_dir}/ledger", LEDGER_SCHEMA)
    appended = _committed(_read_or_empty(spark, f"{state_dir}/{dataset}", schema), ledger)
    return base.unionByName(appended.drop("batch"))


def _committed(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows whose delivery the ledger lists for their very batch.

    A stop can leave only some deliveries of a batch in the ledger; the others load
    again in a later batch, so their first rows must not count.
    """
    return rows.join(ledger.select("batch", "DELIVERY_ID").distinct(), ["batch", "DELIVERY_ID"], "left_semi").select(
        *rows.columns)


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rejected lines of all loaded files, each once however often loading was restarted."""
    schema = T.StructType.fromDDL(
        "DELIVERY_ID BIGINT, LINE_NO INT, reason STRING, line_length INT, batch STRING")
    ledger = _read_or_empty(spark, f"{state_dir}/ledger", LEDGER_SCHEMA)
    return _committed(_read_or_empty(spark, f"{state_dir}/quarantine", schema), ledger).drop("batch")


def load_pending(spark: SparkSession, t: Tables, state_dir: str) -> DataFrame:
    """Parse every pending file not yet in the ledger, append its rows, then commit.

    Rows are written to a fresh batch folder first and the ledger entry (one row
    per delivery, naming the batch) is appended last: the ledger append is the
    commit.  Returns one row per dataset with the files and rows of this run.
    """
    ledger_path = f"{state_dir}/ledger"
    done = _read_or_empty(spark, ledger_path, LEDGER_SCHEMA).select("DELIVERY_ID")
    batch = uuid.uuid4().hex
    entries = []
    for layout in (HOUSING_LAYOUT, WAGES_LAYOUT):
        lines = pending_lines(t, layout.dataset).join(done, "DELIVERY_ID", "left_anti")
        parsed = parse_lines(lines, layout)
        rejects(parsed).write.mode("append").parquet(f"{state_dir}/quarantine/batch={batch}")
        rows = typed_rows(parsed, layout).drop("LINE_NO")
        rows.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch").parquet(
            f"{state_dir}/{layout.dataset}"
        )
        files = lines.select("DELIVERY_ID").distinct()
        counts = rows.groupBy("DELIVERY_ID").agg(F.count(F.lit(1)).alias("rows_added"))
        entries.append(
            files.join(counts, "DELIVERY_ID", "left").select(
                "DELIVERY_ID", F.lit(layout.dataset).alias("DATASET"),
                F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"),
                F.lit(batch).alias("batch"),
            )
        )
    entries[0].unionByName(entries[1]).write.mode("append").parquet(ledger_path)
    this_run = _read_or_empty(spark, ledger_path, LEDGER_SCHEMA).where(F.col("batch") == batch)
    datasets = spark.createDataFrame([(layout.dataset,) for layout in LAYOUTS.values()], "DATASET string")
    summary = this_run.groupBy("DATASET").agg(
        F.count(F.lit(1)).alias("files_loaded"), F.sum("rows_added").alias("rows_added")
    )
    return datasets.join(summary, "DATASET", "left").select(
        "DATASET",
        F.coalesce("files_loaded", F.lit(0)).cast("long").alias("files_loaded"),
        F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"),
    )


def load_pending_feeds(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Load every pending file that ``state_dir`` does not hold yet (by default a new folder)."""
    return load_pending(spark, Tables(spark, root), state_dir or run_path(spark, "load_pending_feeds"))
