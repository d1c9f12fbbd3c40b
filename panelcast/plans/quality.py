"""Data-quality passes over the loaded observation tables and their code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.keys import canonical_code, flag_list
from panelcast.functions.periods import MONTH_FORM, QUARTER_FORM, ANNUAL_FORM, in_year_range
from panelcast.operators.ranking import with_position
from panelcast.runtime import output_path
from panelcast.sources.tables import Tables


def location_spellings(t: Tables) -> DataFrame:
    """Rows per exact LOCATION spelling in both observation tables (NULL excluded),
    with the canonical code and whether the code list knows it."""
    spellings = (
        t.house_price_obs.select("LOCATION")
        .unionByName(t.wage_obs.select("LOCATION"))
        .where(F.col("LOCATION").isNotNull())
        .groupBy("LOCATION")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("canonical", canonical_code("LOCATION"))
    )
    codes = t.location_codes.select(F.col("LOCATION").alias("canonical")).distinct().withColumn("known", F.lit(True))
    return spellings.join(codes, "canonical", "left").select(
        "LOCATION", "canonical", F.coalesce("known", F.lit(False)).alias("known"), "n_rows"
    )


def normalize_location_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every location spelling, its canonical code and whether the code list knows it."""
    return location_spellings(Tables(spark, root))


CANONICAL_SQL = "upper(regexp_replace(LOCATION, '^\\s+|\\s+$', '', 'g'))"

NORMALIZE_LOCATION_CODES_SQL = f"""
SELECT LOCATION, {CANONICAL_SQL} AS canonical,
       {CANONICAL_SQL} IN (SELECT LOCATION FROM location_codes WHERE LOCATION IS NOT NULL) AS known,
       count(*) AS n_rows
FROM (SELECT LOCATION FROM house_price_obs UNION ALL SELECT LOCATION FROM wage_obs)
WHERE LOCATION IS NOT NULL GROUP BY LOCATION
"""


def unknown_locations(spark: SparkSession, root: str) -> DataFrame:
    """Canonical codes used in observations but missing from the code list."""
    t = Tables(spark, root)
    rows = (
        t.house_price_obs.select("LOCATION", "DELIVERY_ID", F.lit(1).alias("_h"), F.lit(0).alias("_w"))
        .unionByName(t.wage_obs.select("LOCATION", "DELIVERY_ID", F.lit(0).alias("_h"), F.lit(1).alias("_w")))
        .where(F.col("LOCATION").isNotNull())
        .withColumn("canonical", canonical_code("LOCATION"))
    )
    per_code = rows.groupBy("canonical").agg(
        F.sum("_h").cast("long").alias("housing_rows"),
        F.sum("_w").cast("long").alias("wage_rows"),
        F.min("DELIVERY_ID").alias("first_delivery"),
    )
    codes = t.location_codes.select(F.col("LOCATION").alias("canonical")).distinct()
    return per_code.join(codes, "canonical", "left_anti")


UNKNOWN_LOCATIONS_SQL = f"""
SELECT canonical, CAST(sum(h) AS BIGINT) AS housing_rows, CAST(sum(w) AS BIGINT) AS wage_rows,
       min(DELIVERY_ID) AS first_delivery
FROM (
  SELECT {CANONICAL_SQL} AS canonical, DELIVERY_ID, 1 AS h, 0 AS w FROM house_price_obs WHERE LOCATION IS NOT NULL
  UNION ALL
  SELECT {CANONICAL_SQL}, DELIVERY_ID, 0, 1 FROM wage_obs WHERE LOCATION IS NOT NULL
)
WHERE canonical NOT IN (SELECT LOCATION FROM location_codes WHERE LOCATION IS NOT NULL)
GROUP BY canonical
"""


def location_row_share(spark: SparkSession, root: str) -> DataFrame:
    """Rows, share of all rows and rank per housing LOCATION (NULL is a group)."""
    obs = Tables(spark, root).house_price_obs
    counts = obs.groupBy("LOCATION").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = with_position(
        counts, [F.col("n_rows").desc(), F.col("LOCATION").asc_nulls_last()], "rank"
    )
    return with_total(ranked, "n_rows").select(
        "LOCATION", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share"), F.col("rank").cast("int")
    )


def with_total(df: DataFrame, col: str) -> DataFrame:
    """Attach ``_total``, the sum of ``col`` over the whole table, to every row.

    The total is a one-row aggregate joined by broadcast, so no task ever holds
    the whole table (unlike a window without partitioning).
    """
    total = df.agg(F.sum(col).alias("_total"))
    return df.crossJoin(F.broadcast(total))


LOCATION_ROW_SHARE_SQL = """
SELECT LOCATION, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, LOCATION ASC NULLS LAST) AS INTEGER) AS rank
FROM house_price_obs GROUP BY LOCATION
"""


def flag_code_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows carrying each status flag, per dataset and frequency (``none``: no flag)."""
    t = Tables(spark, root)
    rows = t.house_price_obs.select(
        F.lit("housing").alias("dataset"), "FREQUENCY", "FLAG_CODES"
    ).unionByName(
        t.wage_obs.select(F.lit("wages").alias("dataset"), F.lit("A").alias("FREQUENCY"), "FLAG_CODES")
    )
    return (
        rows.select("dataset", "FREQUENCY", F.explode(F.array_distinct(flag_list("FLAG_CODES"))).alias("flag"))
        .groupBy("dataset", "FREQUENCY", "flag")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


FLAG_CODE_SUMMARY_SQL = """
WITH r AS (
  SELECT 'housing' AS dataset, FREQUENCY, FLAG_CODES, row_number() OVER () AS id FROM house_price_obs
  UNION ALL
  SELECT 'wages', 'A', FLAG_CODES, -row_number() OVER () FROM wage_obs
), f AS (
  SELECT DISTINCT dataset, FREQUENCY, id, upper(trim(x.part)) AS flag
  FROM r, LATERAL (SELECT unnest(string_split(r.FLAG_CODES, ',')) AS part) x
  WHERE FLAG_CODES IS NOT NULL
  UNION ALL SELECT dataset, FREQUENCY, id, 'none' FROM r WHERE FLAG_CODES IS NULL
)
SELECT dataset, FREQUENCY, flag, count(*) AS n_rows FROM f GROUP BY ALL
"""


HEAVY_HITTER_LOCATIONS_EXACT_SQL = """
SELECT LOCATION, count(*) AS est_rows, count(*) / (SELECT count(*) FROM house_price_obs) AS share
FROM house_price_obs GROUP BY LOCATION
"""


def quarantine_reason(known_subject):
    """First validation rule a housing row breaks, or NULL when it passes."""
    freq, time = F.col("FREQUENCY"), F.col("TIME")
    form_ok = (
        ((freq == "A") & time.rlike(ANNUAL_FORM))
        | ((freq == "Q") & time.rlike(QUARTER_FORM))
        | ((freq == "M") & time.rlike(MONTH_FORM))
    )
    year = F.substring(time, 1, 4).try_cast("int")
    value = F.col("Value")
    return (
        F.when(
            F.col("LOCATION").isNull() | F.col("SUBJECT").isNull() | freq.isNull() | time.isNull(),
            "null_key",
        )
        .when(~freq.isin("A", "Q", "M"), "bad_frequency")
        .when(~form_ok | ~in_year_range(year), "bad_period")
        .when(~known_subject, "unknown_subject")
        .when(F.isnan(value) | (value < 0), "bad_value")
    )


def quarantine_house_obs(spark: SparkSession, root: str) -> DataFrame:
    """Validate every loaded housing row, in one pass.

    Rows are written once, split by outcome into ``status=passed`` and
    ``status=quarantined`` below the output folder (each a table of its own);
    the returned rows are read back from them, every input row with its reason.
    """
    t = Tables(spark, root)
    subjects = t.subject_codes.select("SUBJECT").distinct().withColumn("_known", F.lit(True))
    checked = (
        t.house_price_obs.join(subjects, "SUBJECT", "left")
        .withColumn("reason", quarantine_reason(F.col("_known").isNotNull()))
        .select(*t.house_price_obs.columns, "reason")
    )
    base = output_path(spark, root, "quarantine_house_obs")
    status = F.when(F.col("reason").isNull(), "passed").otherwise("quarantined")
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(base)
    return spark.read.parquet(base).select(*t.house_price_obs.columns, "reason")


QUARANTINE_HOUSE_OBS_SQL = """
SELECT o.*, CASE
  WHEN LOCATION IS NULL OR SUBJECT IS NULL OR FREQUENCY IS NULL OR TIME IS NULL THEN 'null_key'
  WHEN FREQUENCY NOT IN ('A', 'Q', 'M') THEN 'bad_frequency'
  WHEN NOT ((FREQUENCY = 'A' AND regexp_matches(TIME, '^[0-9]{4}$'))
         OR (FREQUENCY = 'Q' AND regexp_matches(TIME, '^[0-9]{4}-Q[1-4]$'))
         OR (FREQUENCY = 'M' AND regexp_matches(TIME, '^[0-9]{4}-(0[1-9]|1[0-2])$')))
       OR NOT TRY_CAST(substr(TIME, 1, 4) AS INTEGER) BETWEEN 1950 AND 2100 THEN 'bad_period'
  WHEN SUBJECT NOT IN (SELECT SUBJECT FROM subject_codes WHERE SUBJECT IS NOT NULL) THEN 'unknown_subject'
  WHEN isnan(Value) OR Value < 0 THEN 'bad_value'
END AS reason
FROM house_price_obs o
"""


def house_obs_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the raw housing table, unchanged."""
    return Tables(spark, root).house_price_obs.limit(n)


def approx_distinct_locations(spark: SparkSession, root: str, lg_k: int = 12) -> DataFrame:
    """Estimated distinct locations per subject and period year.

    Uses mergeable HLL sketches: exact while a group has few distinct values,
    and within about 1.6% (one standard error) beyond; a hot group costs one
    sketch per partition, never a set of all its values.  Sketches skip empty text,
    so every code gets a prefix.
    """
    obs = Tables(spark, root).house_price_obs
    year = F.substring("TIME", 1, 4)
    rows = obs.where(
        year.rlike(r"^[0-9]{4}\z") & F.col("LOCATION").isNotNull() & F.col("SUBJECT").isNotNull()
    ).withColumn("period_year", year.cast("int")).where(in_year_range(F.col("period_year")))
    return rows.groupBy("SUBJECT", "period_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "LOCATION"), lg_k)).alias("n_locations")
    )


APPROX_DISTINCT_LOCATIONS_EXACT_SQL = """
SELECT SUBJECT, CAST(substr(TIME, 1, 4) AS INTEGER) AS period_year, count(DISTINCT LOCATION) AS n_locations
FROM house_price_obs
WHERE regexp_matches(substr(TIME, 1, 4), '^[0-9]{4}$') AND CAST(substr(TIME, 1, 4) AS INTEGER) BETWEEN 1950 AND 2100
  AND LOCATION IS NOT NULL AND SUBJECT IS NOT NULL
GROUP BY ALL
"""


def approx_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the index per subject (NULL a group) and period year."""
    obs = Tables(spark, root).house_price_obs
    year = F.substring("TIME", 1, 4)
    rows = (
        obs.where(year.rlike(r"^[0-9]{4}\z") & F.col("Value").isNotNull() & ~F.isnan("Value"))
        .withColumn("period_year", year.cast("int"))
        .where(in_year_range(F.col("period_year")))
    )
    q = F.percentile_approx("Value", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("SUBJECT", "period_year").agg(q.alias("_q")).select(
        "SUBJECT", "period_year", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


APPROX_VALUE_QUANTILES_EXACT_SQL = """
SELECT SUBJECT, CAST(substr(TIME, 1, 4) AS INTEGER) AS period_year,
       quantile_disc(Value, 0.25) AS p25, quantile_disc(Value, 0.5) AS p50, quantile_disc(Value, 0.75) AS p75
FROM house_price_obs
WHERE regexp_matches(substr(TIME, 1, 4), '^[0-9]{4}$') AND CAST(substr(TIME, 1, 4) AS INTEGER) BETWEEN 1950 AND 2100
  AND Value IS NOT NULL AND NOT isnan(Value)
GROUP BY ALL
"""

# Locations above 1% of the rows must be reported and none below 0.5%; the
# cut sits between the two.
HEAVY_HITTER_SHARE = 0.0075


def heavy_hitter_locations(spark: SparkSession, root: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Locations holding more than ``share`` of all housing rows, in one pass.

    Counting per location is one aggregate whose partial counts combine in each
    partition before the shuffle, so the hot locations this report looks for
    cost the least; the counts are exact, which meets any error bound.
    """
    obs = Tables(spark, root).house_price_obs
    counts = obs.groupBy("LOCATION").agg(F.count(F.lit(1)).alias("est_rows"))
    return (
        with_total(counts, "est_rows")
        .withColumn("share", F.col("est_rows") / F.col("_total"))
        .where(F.col("LOCATION").isNotNull() & (F.col("share") > share))
        .select("LOCATION", "est_rows", "share")
    )
