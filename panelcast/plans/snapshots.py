"""Current and past states of the observation tables, revisions and repeats."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.copies import join_close_copies, with_copies
from panelcast.operators.ranking import with_neighbours
from panelcast.operators.versions import latest_versions, with_receipt_time
from panelcast.runtime import output_path
from panelcast.sources.tables import Tables

HOUSE_KEY = ["LOCATION", "SUBJECT", "MEASURE", "FREQUENCY", "TIME"]
HOUSE_COLUMNS = HOUSE_KEY + ["Value", "FLAG_CODES", "DELIVERY_ID", "RECEIVED_AT"]
WAGE_KEY = ["LOCATION", "MEASURE", "TIME"]
WAGE_COLUMNS = WAGE_KEY + ["Value", "FLAG_CODES", "DELIVERY_ID", "RECEIVED_AT"]
AS_OF = datetime(2020, 1, 1, tzinfo=timezone.utc)


def house_snapshot(obs: DataFrame, deliveries: DataFrame, with_counts: bool = True) -> DataFrame:
    """Latest version of every housing observation key (NULL equals NULL in keys)."""
    stamped = with_receipt_time(obs, deliveries)
    snap = latest_versions(stamped, HOUSE_KEY, HOUSE_COLUMNS, "n_versions" if with_counts else None)
    return snap.select(*HOUSE_COLUMNS, *(["n_versions"] if with_counts else []))


def wage_snapshot(obs: DataFrame, deliveries: DataFrame, with_counts: bool = True) -> DataFrame:
    """Latest version of every wage key (LOCATION, MEASURE, TIME)."""
    stamped = with_receipt_time(obs, deliveries)
    snap = latest_versions(stamped, WAGE_KEY, WAGE_COLUMNS, "n_versions" if with_counts else None)
    return snap.select(*WAGE_COLUMNS, *(["n_versions"] if with_counts else []))


def latest_house_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current housing panel, written as a table and read back."""
    t = Tables(spark, root)
    path = output_path(spark, root, "latest_house_snapshot")
    house_snapshot(t.house_price_obs, t.deliveries).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


VERSION_RANK_SQL = """
row_number() OVER (PARTITION BY {key}
  ORDER BY RECEIVED_AT DESC NULLS LAST, DELIVERY_ID DESC,
           CASE WHEN isnan(Value) THEN 2 WHEN Value IS NULL THEN 0 ELSE 1 END DESC,
           Value DESC NULLS LAST, FLAG_CODES DESC NULLS LAST)
"""
HOUSE_KEY_SQL = "LOCATION, SUBJECT, MEASURE, FREQUENCY, TIME"
WAGE_KEY_SQL = "LOCATION, MEASURE, TIME"


def _snapshot_sql(table: str, key: str, where: str = "", counts: bool = True) -> str:
    n = f", count(*) OVER (PARTITION BY {key}) AS n_versions" if counts else ""
    cols = key + ", Value, FLAG_CODES, DELIVERY_ID, RECEIVED_AT"
    return f"""
SELECT {cols}{', n_versions' if counts else ''} FROM (
  SELECT *{n}, {VERSION_RANK_SQL.format(key=key)} AS rn FROM (
    SELECT o.*, d.RECEIVED_AT
    FROM {table} o {'JOIN' if where else 'LEFT JOIN'} deliveries d ON o.DELIVERY_ID = d.DELIVERY_ID {where}
  )
) WHERE rn = 1
"""


LATEST_HOUSE_SNAPSHOT_SQL = _snapshot_sql("house_price_obs", HOUSE_KEY_SQL)
LATEST_WAGE_SNAPSHOT_SQL = _snapshot_sql("wage_obs", WAGE_KEY_SQL)


def latest_wage_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current wage panel, written as a table and read back."""
    t = Tables(spark, root)
    path = output_path(spark, root, "latest_wage_snapshot")
    wage_snapshot(t.wage_obs, t.deliveries).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def as_of_house_snapshot(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """The housing panel as known at ``as_of``: only deliveries received by then count."""
    t = Tables(spark, root)
    known = t.deliveries.where(F.col("RECEIVED_AT") <= F.lit(as_of))
    stamped = with_receipt_time(t.house_price_obs, known, how="inner")
    return latest_versions(stamped, HOUSE_KEY, HOUSE_COLUMNS, None).select(*HOUSE_COLUMNS)


AS_OF_HOUSE_SNAPSHOT_SQL = _snapshot_sql(
    "house_price_obs", HOUSE_KEY_SQL,
    where="WHERE d.RECEIVED_AT <= TIMESTAMPTZ '2020-01-01 00:00:00+00'", counts=False,
)


def revision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per housing key with two or more distinct values: first and latest value,
    number of distinct values and the largest jump between consecutive versions."""
    t = Tables(spark, root)
    stamped = with_receipt_time(t.house_price_obs, t.deliveries).where(
        F.col("Value").isNotNull() & ~F.isnan("Value")
    )
    # Flags only order versions of equal value, and neither they nor exact repeats change anything.
    order = ["RECEIVED_AT", "DELIVERY_ID", "Value"]
    versions = join_close_copies(stamped.select(*HOUSE_KEY, *order)).drop("copies")
    value = F.col("Value")
    # Versions that repeat the value before them add nothing, unless they are the last.
    steps = with_neighbours(versions, HOUSE_KEY, order, "Value").where(
        "previous IS NULL OR following IS NULL OR previous <> Value").select(
        *HOUSE_KEY, "Value",
        F.abs(value - F.col("previous")).alias("_change"),
        F.when(F.col("previous").isNull(), value).alias("first_value"),
        F.when(F.col("following").isNull(), value).alias("last_value"),
    )
    largest = [F.max(c).alias(c) for c in ("first_value", "last_value", "_change")]
    return (
        steps.groupBy(*HOUSE_KEY, "Value").agg(*largest)
        .groupBy(*HOUSE_KEY).agg(*largest, F.count(F.lit(1)).alias("n_values"))
        .where(F.col("n_values") >= 2)
        .select(*HOUSE_KEY, "first_value", "last_value", "n_values", F.col("_change").alias("max_abs_change"))
    )


REVISION_SUMMARY_SQL = f"""
WITH v AS (
  SELECT DISTINCT {HOUSE_KEY_SQL}, d.RECEIVED_AT, o.DELIVERY_ID, o.Value, o.FLAG_CODES
  FROM house_price_obs o LEFT JOIN deliveries d ON o.DELIVERY_ID = d.DELIVERY_ID
  WHERE o.Value IS NOT NULL AND NOT isnan(o.Value)
), s AS (
  SELECT *, lag(Value) OVER w AS prev,
         row_number() OVER w AS rn_first,
         row_number() OVER (PARTITION BY {HOUSE_KEY_SQL}
           ORDER BY RECEIVED_AT DESC NULLS LAST, DELIVERY_ID DESC, Value DESC, FLAG_CODES DESC NULLS LAST) AS rn_last
  FROM v
  WINDOW w AS (PARTITION BY {HOUSE_KEY_SQL}
               ORDER BY RECEIVED_AT NULLS FIRST, DELIVERY_ID, Value, FLAG_CODES NULLS FIRST)
)
SELECT {HOUSE_KEY_SQL},
       max(CASE WHEN rn_first = 1 THEN Value END) AS first_value,
       max(CASE WHEN rn_last = 1 THEN Value END) AS last_value,
       count(DISTINCT Value) AS n_values,
       max(abs(Value - prev)) AS max_abs_change
FROM s GROUP BY {HOUSE_KEY_SQL} HAVING count(DISTINCT Value) >= 2
"""


def observation_history(spark: SparkSession, root: str) -> DataFrame:
    """Every value a housing observation ever had, with the time from which until which it was valid.

    A period starts with the delivery that changed the value or its flags, and ends where
    the key's next one starts; ``valid_to`` is NULL while it lasts.  Deliveries that repeat
    what was known add nothing.  A missing value is a state like any other.  Rows without a
    known receipt time are left out.  The history is written as a table and read back.
    """
    t = Tables(spark, root)
    known = t.deliveries.where("RECEIVED_AT IS NOT NULL")
    stamped = with_receipt_time(t.house_price_obs, known, how="inner")
    # Of what arrived at the same moment, the latest version counts.
    latest = F.max(F.struct("DELIVERY_ID", "Value", "FLAG_CODES")).alias("latest")
    states = stamped.groupBy(*HOUSE_KEY, F.col("RECEIVED_AT").alias("valid_from")).agg(latest).select(
        *HOUSE_KEY, "valid_from", F.struct("latest.Value", "latest.FLAG_CODES").alias("state"))
    # A key has one state per moment of receipt at most, so even one with most of the rows
    # is no longer than the delivery log here.  Both steps share one shuffle and one sort.
    in_time = Window.partitionBy(*HOUSE_KEY).orderBy("valid_from")
    changes = states.withColumn("previous", F.lag("state").over(in_time)).where("previous IS NULL OR NOT previous <=> state")
    periods = changes.withColumn("valid_to", F.lead("valid_from").over(in_time))
    path = output_path(spark, root, "observation_history")
    periods.select(*HOUSE_KEY, "state.*", "valid_from", "valid_to").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


OBSERVATION_HISTORY_SQL = f"""
WITH s AS (
  SELECT {HOUSE_KEY_SQL}, Value, FLAG_CODES, RECEIVED_AT FROM (
    SELECT *, {VERSION_RANK_SQL.format(key=HOUSE_KEY_SQL + ', RECEIVED_AT')} AS rn
    FROM house_price_obs JOIN deliveries USING (DELIVERY_ID) WHERE RECEIVED_AT IS NOT NULL
  ) WHERE rn = 1
), c AS (
  SELECT *, row_number() OVER w = 1 OR Value IS DISTINCT FROM lag(Value) OVER w
            OR FLAG_CODES IS DISTINCT FROM lag(FLAG_CODES) OVER w AS changed
  FROM s WINDOW w AS (PARTITION BY {HOUSE_KEY_SQL} ORDER BY RECEIVED_AT)
)
SELECT {HOUSE_KEY_SQL}, Value, FLAG_CODES, RECEIVED_AT AS valid_from,
       lead(RECEIVED_AT) OVER (PARTITION BY {HOUSE_KEY_SQL} ORDER BY RECEIVED_AT) AS valid_to
FROM c WHERE changed
"""


def dedupe_house_obs(spark: SparkSession, root: str) -> DataFrame:
    """House observations with exact repeats removed, written as a table and read back.

    Rows are compared on every column with NULL equal to NULL and NaN equal to
    NaN; revisions (any column differs) are all kept.
    """
    t = Tables(spark, root)
    path = output_path(spark, root, "dedupe_house_obs")
    with_copies(t.house_price_obs).drop("copies").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


DEDUPE_HOUSE_OBS_SQL = "SELECT DISTINCT * FROM house_price_obs"


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows occurring more than once with all columns equal, per table."""
    t = Tables(spark, root)

    def repeats(name: str, df: DataFrame) -> DataFrame:
        return (
            with_copies(df)
            .where(F.col("copies") > 1)
            .select(
                F.lit(name).alias("table_name"), "LOCATION",
                F.col("TIME").cast("string").alias("TIME"), "DELIVERY_ID", "copies",
            )
        )

    return repeats("house_price_obs", t.house_price_obs).unionByName(repeats("wage_obs", t.wage_obs))


EXACT_DUPLICATE_ROWS_SQL = """
SELECT 'house_price_obs' AS table_name, LOCATION, TIME, DELIVERY_ID, c AS copies FROM (
  SELECT LOCATION, SUBJECT, MEASURE, FREQUENCY, TIME, Value, FLAG_CODES, DELIVERY_ID, count(*) AS c
  FROM house_price_obs
  GROUP BY LOCATION, SUBJECT, MEASURE, FREQUENCY, TIME, Value, FLAG_CODES, DELIVERY_ID
) WHERE c > 1
UNION ALL
SELECT 'wage_obs', LOCATION, CAST(TIME AS VARCHAR), DELIVERY_ID, c FROM (
  SELECT LOCATION, MEASURE, TIME, Value, FLAG_CODES, DELIVERY_ID, count(*) AS c
  FROM wage_obs GROUP BY LOCATION, MEASURE, TIME, Value, FLAG_CODES, DELIVERY_ID
) WHERE c > 1
"""

# The current panel without version counts: what the incremental and streaming
# upserts must converge to, however their input was batched.
CURRENT_HOUSE_PANEL_SQL = _snapshot_sql("house_price_obs", HOUSE_KEY_SQL, counts=False)
