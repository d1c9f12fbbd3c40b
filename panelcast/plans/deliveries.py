"""Checks on the delivery log: resent files, late files, manifests and lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.periods import (
    period_end_by_form,
    seconds_between,
    utc_date,
    year_end,
)
from panelcast.operators.ranking import with_later_minimum, with_sum_before
from panelcast.operators.versions import with_receipt_time
from panelcast.sources.tables import Tables

DAY_SECONDS = 86_400
LATE_AFTER_DAYS = 365


def resent_files(spark: SparkSession, root: str) -> DataFrame:
    """File names delivered under two or more delivery ids."""
    d = Tables(spark, root).deliveries
    return (
        d.groupBy("FILE_NAME")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.min("DELIVERY_ID").alias("first_id"),
            F.max("DELIVERY_ID").alias("last_id"),
            F.min("RECEIVED_AT").alias("first_received"),
            F.max("RECEIVED_AT").alias("last_received"),
        )
        .where(F.col("n_deliveries") >= 2)
    )


RESENT_FILES_SQL = """
SELECT FILE_NAME, count(*) AS n_deliveries, min(DELIVERY_ID) AS first_id, max(DELIVERY_ID) AS last_id,
       min(RECEIVED_AT) AS first_received, max(RECEIVED_AT) AS last_received
FROM deliveries GROUP BY FILE_NAME HAVING count(*) >= 2
"""


def _overtakers(d: DataFrame, late: DataFrame) -> DataFrame:
    """``(DELIVERY_ID, overtaken_by)``: how many larger ids were received before each late delivery.

    Of two ids, the larger one has a 1 at the highest bit in which they differ, and the bits
    above it are equal.  So for every bit, ids are grouped by the bits above, and a late id
    with a 0 there counts the ids with a 1 received earlier in its group.  That takes one row
    per id and bit, however many deliveries overtook each other.
    """
    low, high = d.agg(F.min("DELIVERY_ID"), F.max("DELIVERY_ID")).first()
    levels = max(1, (high - low).bit_length()) if low is not None else 1
    place = F.col("DELIVERY_ID") - F.lit(low or 0)
    ids = d.select("DELIVERY_ID", F.unix_micros("RECEIVED_AT").alias("at"), place.alias("place")).join(
        late.select("DELIVERY_ID", F.lit(True).alias("late")), "DELIVERY_ID", "left")
    digits = ids.select("*", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")).select(
        "DELIVERY_ID", "at", "late", "level",
        F.expr("shiftright(place, level) & 1").alias("digit"), F.expr("shiftright(shiftright(place, level), 1)").alias("above"))
    counted = with_sum_before(digits.where("digit = 1 OR late"), ["level", "above"], "at", "digit", "earlier")
    return counted.where("digit = 0").groupBy("DELIVERY_ID").agg(F.sum("earlier").alias("overtaken_by"))


def out_of_order_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries received after some delivery with a larger id.

    ``later_min`` is the earliest receipt among larger ids; a delivery is late
    when it arrived after that.  Deliveries without a receipt time take no part.
    """
    d = Tables(spark, root).deliveries.select("DELIVERY_ID", "DATASET", "RECEIVED_AT").where("RECEIVED_AT IS NOT NULL")
    marked = with_later_minimum(d, "DELIVERY_ID", "RECEIVED_AT", "later_min")
    late = marked.where(F.col("RECEIVED_AT") > F.col("later_min"))
    return late.join(_overtakers(d, late), "DELIVERY_ID").select(
        "DELIVERY_ID", "DATASET", "RECEIVED_AT", "overtaken_by",
        F.floor(seconds_between(F.col("RECEIVED_AT"), F.col("later_min"))).cast("long").alias("delay_seconds"),
    )


OUT_OF_ORDER_DELIVERIES_SQL = """
SELECT d.DELIVERY_ID, d.DATASET, d.RECEIVED_AT, count(*) AS overtaken_by,
       CAST(floor((epoch_us(d.RECEIVED_AT) - min(epoch_us(e.RECEIVED_AT))) / 1000000.0) AS BIGINT) AS delay_seconds
FROM deliveries d JOIN deliveries e ON e.DELIVERY_ID > d.DELIVERY_ID AND e.RECEIVED_AT < d.RECEIVED_AT
GROUP BY d.DELIVERY_ID, d.DATASET, d.RECEIVED_AT
"""


def delivery_row_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared rows of every delivery against the rows actually present.

    Loaded rows are counted per delivery in each observation table (partial
    counts combine before the shuffle); a delivery still in raw form counts its
    lines minus the header.
    """
    t = Tables(spark, root)

    def per_delivery(df: DataFrame, minus: int = 0) -> DataFrame:
        return df.groupBy("DELIVERY_ID").agg((F.count(F.lit(1)) - minus).alias("_n"))

    present = (
        per_delivery(t.house_price_obs)
        .unionByName(per_delivery(t.wage_obs))
        .unionByName(per_delivery(t.feed_lines, minus=1))
        .groupBy("DELIVERY_ID")
        .agg(F.sum("_n").alias("_n"))
    )
    actual = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    declared = F.col("DECLARED_ROWS")
    return (
        t.deliveries.join(present, "DELIVERY_ID", "left")
        .select(
            "DELIVERY_ID", "DATASET", "DECLARED_ROWS", actual.alias("actual_rows"),
            F.when(declared.isNull(), "no_manifest")
            .when(declared == actual, "ok")
            .when(actual > declared, "extra")
            .otherwise("missing")
            .alias("status"),
        )
    )


DELIVERY_ROW_COUNT_CHECK_SQL = """
WITH present AS (
  SELECT DELIVERY_ID, sum(n) AS n FROM (
    SELECT DELIVERY_ID, count(*) AS n FROM house_price_obs GROUP BY 1
    UNION ALL SELECT DELIVERY_ID, count(*) FROM wage_obs GROUP BY 1
    UNION ALL SELECT DELIVERY_ID, count(*) - 1 FROM feed_lines GROUP BY 1
  ) GROUP BY 1
)
SELECT d.DELIVERY_ID, d.DATASET, d.DECLARED_ROWS, CAST(coalesce(p.n, 0) AS BIGINT) AS actual_rows,
       CASE WHEN d.DECLARED_ROWS IS NULL THEN 'no_manifest'
            WHEN d.DECLARED_ROWS = coalesce(p.n, 0) THEN 'ok'
            WHEN coalesce(p.n, 0) > d.DECLARED_ROWS THEN 'extra' ELSE 'missing' END AS status
FROM deliveries d LEFT JOIN present p ON d.DELIVERY_ID = p.DELIVERY_ID
"""


def observation_lags(t: Tables) -> DataFrame:
    """Every observation with a readable period: ``DATASET, period_year, RECEIVED_AT,
    lag_seconds`` (receipt minus end of period), repeats included."""
    house = t.house_price_obs.select("TIME", "DELIVERY_ID").select(
        F.lit("housing").alias("DATASET"),
        F.substring("TIME", 1, 4).try_cast("int").alias("period_year"),
        period_end_by_form("TIME").alias("_end"),
        "DELIVERY_ID",
    )
    wage = t.wage_obs.select(
        F.lit("wages").alias("DATASET"),
        F.col("TIME").alias("period_year"),
        year_end("TIME").alias("_end"),
        "DELIVERY_ID",
    )
    rows = house.unionByName(wage).where(F.col("_end").isNotNull())
    return with_receipt_time(rows, t.deliveries, how="inner").select(
        "DATASET", "period_year", "RECEIVED_AT",
        seconds_between(F.col("RECEIVED_AT"), F.col("_end")).alias("lag_seconds"),
    )


def late_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observations received more than a year after their period ended."""
    lags = observation_lags(Tables(spark, root))
    return (
        lags.where(F.col("lag_seconds") > LATE_AFTER_DAYS * DAY_SECONDS)
        .groupBy("DATASET", "period_year")
        .agg(
            F.count(F.lit(1)).alias("n_late"),
            F.floor(F.max("lag_seconds") / DAY_SECONDS).cast("long").alias("max_lag_days"),
        )
    )


PERIOD_LAGS_SQL = """
WITH ends AS (
  SELECT 'housing' AS DATASET, TRY_CAST(substr(TIME, 1, 4) AS INTEGER) AS period_year, DELIVERY_ID,
         CASE WHEN regexp_matches(TIME, '^[0-9]{4}$')
                THEN make_timestamptz(CAST(substr(TIME, 1, 4) AS INTEGER) + 1, 1, 1, 0, 0, 0, 'UTC')
              WHEN regexp_matches(TIME, '^[0-9]{4}-Q[1-4]$')
                THEN make_timestamptz(CAST(substr(TIME, 1, 4) AS INTEGER), 1, 1, 0, 0, 0, 'UTC')
                     + to_months(3 * CAST(substr(TIME, 7, 1) AS INTEGER))
              WHEN regexp_matches(TIME, '^[0-9]{4}-(0[1-9]|1[0-2])$')
                THEN make_timestamptz(CAST(substr(TIME, 1, 4) AS INTEGER), 1, 1, 0, 0, 0, 'UTC')
                     + to_months(CAST(substr(TIME, 6, 2) AS INTEGER))
         END AS period_end
  FROM house_price_obs
  UNION ALL
  SELECT 'wages', TIME, DELIVERY_ID, make_timestamptz(TIME + 1, 1, 1, 0, 0, 0, 'UTC') FROM wage_obs
), lags AS (
  SELECT e.DATASET, e.period_year, d.RECEIVED_AT,
         (epoch_us(d.RECEIVED_AT) - epoch_us(e.period_end)) / 1000000.0 AS lag_seconds
  FROM ends e JOIN deliveries d ON e.DELIVERY_ID = d.DELIVERY_ID
  WHERE e.period_end IS NOT NULL
)
"""

LATE_OBSERVATIONS_SQL = PERIOD_LAGS_SQL + """
SELECT DATASET, period_year, count(*) AS n_late,
       CAST(floor(max(lag_seconds) / 86400) AS BIGINT) AS max_lag_days
FROM lags WHERE lag_seconds > 365 * 86400 GROUP BY DATASET, period_year
"""


def approx_delivery_lag(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of delivery lag in days, per dataset
    and receipt year (UTC).  Quantile sketches merge across partitions, so a hot
    group costs one sketch, not a sort."""
    lags = observation_lags(Tables(spark, root))
    q = F.percentile_approx(F.col("lag_seconds") / DAY_SECONDS, [0.5, 0.95], accuracy)
    return (
        lags.groupBy("DATASET", F.year(utc_date("RECEIVED_AT")).alias("receipt_year"))
        .agg(q.alias("_q"))
        .select("DATASET", "receipt_year", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p95_days"))
    )


APPROX_DELIVERY_LAG_SQL_EXACT = PERIOD_LAGS_SQL + """
SELECT DATASET, CAST(year(RECEIVED_AT) AS INTEGER) AS receipt_year,
       quantile_disc(lag_seconds / 86400, 0.5) AS p50_days,
       quantile_disc(lag_seconds / 86400, 0.95) AS p95_days
FROM lags GROUP BY ALL
"""
