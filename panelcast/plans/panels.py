"""Analytics over the current (latest-version) annual panels.

Most reports start from the current housing panel restricted to clean annual
index rows: FREQUENCY ``A``, TIME exactly ``YYYY``, MEASURE ``IDX2015`` and a
numeric Value.  A series is (LOCATION, SUBJECT); after the snapshot it has at
most one row per year, so per-series windows hold at most the fixed period span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.periods import ANNUAL_FORM, in_year_range, period_parts
from panelcast.functions.stats import pearson
from panelcast.operators.versions import number_value
from panelcast.plans.cleaning import annual_housing_rows
from panelcast.plans.snapshots import house_snapshot, wage_snapshot
from panelcast.runtime import output_path
from panelcast.sources.csv_io import read_csv, write_csv
from panelcast.sources.tables import Tables

SERIES = ["LOCATION", "SUBJECT"]
HORIZON = (2022, 2030)
BASE_YEAR = 2020
AFFORDABILITY_BASE_YEAR = 2015
TOP_K = 10
# Salt buckets for per-year rankings: each year's candidates are first cut to the
# top k within each bucket, so no single task ranks a whole year.
RANK_BUCKETS = 64
SERIES_FORECAST_SCHEMA = "LOCATION string, SUBJECT string, year int, value double, is_forecast boolean"


def annual_index_rows(t: Tables) -> DataFrame:
    """Current annual IDX2015 rows: ``LOCATION, SUBJECT, year, value``."""
    snap = house_snapshot(t.house_price_obs, t.deliveries, with_counts=False)
    return snap.where(
        (F.col("FREQUENCY") == "A")
        & F.col("TIME").rlike(ANNUAL_FORM)
        & (F.col("MEASURE") == "IDX2015")
        & number_value()
    ).select(*SERIES, F.col("TIME").cast("int").alias("year"), F.col("Value").alias("value"))


ANNUAL_INDEX_SQL = """
WITH stamped AS (
  SELECT o.*, d.RECEIVED_AT FROM house_price_obs o LEFT JOIN deliveries d ON o.DELIVERY_ID = d.DELIVERY_ID
), snap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY LOCATION, SUBJECT, MEASURE, FREQUENCY, TIME
      ORDER BY RECEIVED_AT DESC NULLS LAST, DELIVERY_ID DESC,
               CASE WHEN isnan(Value) THEN 2 WHEN Value IS NULL THEN 0 ELSE 1 END DESC,
               Value DESC NULLS LAST, FLAG_CODES DESC NULLS LAST) AS rn
    FROM stamped) WHERE rn = 1
), wstamped AS (
  SELECT o.*, d.RECEIVED_AT FROM wage_obs o LEFT JOIN deliveries d ON o.DELIVERY_ID = d.DELIVERY_ID
), wsnap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY LOCATION, MEASURE, TIME
      ORDER BY RECEIVED_AT DESC NULLS LAST, DELIVERY_ID DESC,
               CASE WHEN isnan(Value) THEN 2 WHEN Value IS NULL THEN 0 ELSE 1 END DESC,
               Value DESC NULLS LAST, FLAG_CODES DESC NULLS LAST) AS rn
    FROM wstamped) WHERE rn = 1
), annual AS (
  SELECT LOCATION, SUBJECT, CAST(TIME AS INTEGER) AS year, Value AS value FROM snap
  WHERE FREQUENCY = 'A' AND regexp_matches(TIME, '^[0-9]{4}$') AND MEASURE = 'IDX2015'
    AND Value IS NOT NULL AND NOT isnan(Value)
)
"""


def annual_panel_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every series gets a row for every year of its span; gaps are filled by
    straight-line interpolation between the neighbouring observed years."""
    rows = annual_index_rows(Tables(spark, root))
    w = Window.partitionBy(*SERIES).orderBy("year")
    nxt = rows.withColumn("_ny", F.lead("year").over(w)).withColumn("_nv", F.lead("value").over(w))
    observed = nxt.select(*SERIES, "year", "value", F.lit(False).alias("filled"))
    gaps = (
        nxt.where(F.col("_ny") > F.col("year") + 1)
        .withColumn("_y", F.explode(F.sequence(F.col("year") + 1, F.col("_ny") - 1)))
        .select(
            *SERIES,
            F.col("_y").alias("year"),
            (
                F.col("value")
                + (F.col("_nv") - F.col("value")) * (F.col("_y") - F.col("year")) / (F.col("_ny") - F.col("year"))
            ).alias("value"),
            F.lit(True).alias("filled"),
        )
    )
    return observed.unionByName(gaps)


ANNUAL_PANEL_GAP_FILL_SQL = ANNUAL_INDEX_SQL + """
, nxt AS (
  SELECT *, lead(year) OVER w AS ny, lead(value) OVER w AS nv FROM annual
  WINDOW w AS (PARTITION BY LOCATION, SUBJECT ORDER BY year)
)
SELECT LOCATION, SUBJECT, year, value, false AS filled FROM nxt
UNION ALL
SELECT LOCATION, SUBJECT, CAST(y.g AS INTEGER), value + (nv - value) * (y.g - year) / (ny - year), true
FROM nxt, LATERAL (SELECT unnest(range(year + 1, ny)) AS g) y
WHERE ny > year + 1
"""


def house_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year growth of each annual series where the previous year exists."""
    return _yoy(annual_index_rows(Tables(spark, root)), SERIES)


def _yoy(rows: DataFrame, series: list[str]) -> DataFrame:
    w = Window.partitionBy(*series).orderBy("year")
    prev = rows.withColumn("_py", F.lag("year").over(w)).withColumn("prev_value", F.lag("value").over(w))
    return prev.where(F.col("_py") == F.col("year") - 1).select(
        *series, "year", "value", "prev_value",
        F.when(F.col("prev_value") != 0, 100 * (F.col("value") / F.col("prev_value") - 1)).alias("growth_pct"),
    )


HOUSE_YOY_GROWTH_SQL = ANNUAL_INDEX_SQL + """
SELECT a.LOCATION, a.SUBJECT, a.year, a.value, p.value AS prev_value,
       CASE WHEN p.value <> 0 THEN 100 * (a.value / p.value - 1) END AS growth_pct
FROM annual a JOIN annual p ON a.LOCATION IS NOT DISTINCT FROM p.LOCATION
  AND a.SUBJECT IS NOT DISTINCT FROM p.SUBJECT AND p.year = a.year - 1
"""


def usd_wage_rows(t: Tables) -> DataFrame:
    """Current wage rows in US dollars with a numeric value: ``LOCATION, year, value``."""
    snap = wage_snapshot(t.wage_obs, t.deliveries, with_counts=False)
    return snap.where((F.col("MEASURE") == "USD") & number_value()).select(
        "LOCATION", F.col("TIME").alias("year"), F.col("Value").alias("value")
    )


def wage_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year growth of average wages per location, in US dollars."""
    return _yoy(usd_wage_rows(Tables(spark, root)), ["LOCATION"])


WAGE_YOY_GROWTH_SQL = ANNUAL_INDEX_SQL + """
, wage AS (SELECT LOCATION, TIME AS year, Value AS value FROM wsnap
           WHERE MEASURE = 'USD' AND Value IS NOT NULL AND NOT isnan(Value))
SELECT a.LOCATION, a.year, a.value, p.value AS prev_value,
       CASE WHEN p.value <> 0 THEN 100 * (a.value / p.value - 1) END AS growth_pct
FROM wage a JOIN wage p ON a.LOCATION = p.LOCATION AND p.year = a.year - 1
"""


def rolling_three_year_mean(spark: SparkSession, root: str) -> DataFrame:
    """Trailing mean over the observed values of years ``year-2 .. year``."""
    rows = annual_index_rows(Tables(spark, root))
    w = Window.partitionBy(*SERIES).orderBy("year").rangeBetween(-2, 0)
    return rows.select(
        *SERIES, "year",
        F.avg("value").over(w).alias("mean_3y"),
        F.count("value").over(w).cast("int").alias("n_used"),
    )


ROLLING_THREE_YEAR_MEAN_SQL = ANNUAL_INDEX_SQL + """
SELECT LOCATION, SUBJECT, year, avg(value) OVER w AS mean_3y, CAST(count(value) OVER w AS INTEGER) AS n_used
FROM annual WINDOW w AS (PARTITION BY LOCATION, SUBJECT ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def index_rebase(spark: SparkSession, root: str, base_year: int = BASE_YEAR) -> DataFrame:
    """Rebase each series so ``base_year`` equals 100; series without a non-zero
    base value get no rows."""
    rows = annual_index_rows(Tables(spark, root))
    w = Window.partitionBy(*SERIES)
    based = rows.withColumn("_b", F.max(F.when(F.col("year") == base_year, F.col("value"))).over(w))
    return based.where(F.col("_b").isNotNull() & (F.col("_b") != 0)).select(
        *SERIES, "year", (100 * F.col("value") / F.col("_b")).alias("rebased")
    )


INDEX_REBASE_SQL = ANNUAL_INDEX_SQL + """
SELECT a.LOCATION, a.SUBJECT, a.year, 100 * a.value / b.value AS rebased
FROM annual a JOIN annual b ON a.LOCATION IS NOT DISTINCT FROM b.LOCATION
  AND a.SUBJECT IS NOT DISTINCT FROM b.SUBJECT AND b.year = 2020
WHERE b.value <> 0
"""


def country_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Country-level index per subject and year: mean over the country's regions."""
    t = Tables(spark, root)
    regions = t.location_codes.where(F.col("LEVEL") == "region").select(
        "LOCATION", F.col("PARENT").alias("country")
    )
    return (
        annual_index_rows(t)
        .join(regions, "LOCATION")
        .groupBy("country", "SUBJECT", "year")
        .agg(
            F.count(F.lit(1)).alias("n_regions"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


COUNTRY_ROLLUP_SQL = ANNUAL_INDEX_SQL + """
SELECT c.PARENT AS country, a.SUBJECT, a.year, count(*) AS n_regions, avg(a.value) AS mean_value,
       min(a.value) AS min_value, max(a.value) AS max_value
FROM annual a JOIN location_codes c ON a.LOCATION = c.LOCATION AND c.LEVEL = 'region'
GROUP BY ALL
"""


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Span, years present and years missing of each valid annual series."""
    rows = annual_housing_rows(Tables(spark, root).house_price_obs).where(F.col("Value").isNotNull())
    return rows.groupBy(*SERIES).agg(
        F.min("TIME").alias("first_year"),
        F.max("TIME").alias("last_year"),
        F.count_distinct("TIME").alias("n_years"),
        (F.max("TIME") - F.min("TIME") + 1 - F.count_distinct("TIME")).cast("long").alias("missing_years"),
        F.count(F.lit(1)).alias("n_rows"),
    )


SERIES_COVERAGE_SQL = """
WITH v AS (
  SELECT LOCATION, SUBJECT, TRY_CAST(trim(TIME) AS INTEGER) AS year FROM house_price_obs
  WHERE FREQUENCY = 'A' AND regexp_matches(trim(TIME), '^[+-]?[0-9]+$')
    AND TRY_CAST(trim(TIME) AS INTEGER) BETWEEN 1950 AND 2100
    AND LOCATION IS NOT NULL AND SUBJECT IS NOT NULL AND Value IS NOT NULL AND NOT isnan(Value)
)
SELECT LOCATION, SUBJECT, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS n_years,
       CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS BIGINT) AS missing_years, count(*) AS n_rows
FROM v GROUP BY ALL
"""


def price_to_wage_rows(t: Tables) -> DataFrame:
    """Nominal price index and US-dollar wage side by side per location and year."""
    prices = annual_index_rows(t).where(F.col("SUBJECT") == "NOMINAL").select(
        "LOCATION", "year", F.col("value").alias("price_index")
    )
    wages = usd_wage_rows(t).where(F.col("value") > 0).select(
        "LOCATION", "year", F.col("value").alias("wage_usd")
    )
    return prices.join(wages, ["LOCATION", "year"]).select(
        "LOCATION", "year", "price_index", "wage_usd",
        (F.col("price_index") / F.col("wage_usd") * 1000).alias("ratio"),
    )


def price_to_wage_panel(spark: SparkSession, root: str) -> DataFrame:
    """Nominal price index against average wage, with their ratio (x 1000)."""
    return price_to_wage_rows(Tables(spark, root))


PRICE_TO_WAGE_SQL = ANNUAL_INDEX_SQL + """
, ptw AS (
  SELECT a.LOCATION, a.year, a.value AS price_index, w.Value AS wage_usd, a.value / w.Value * 1000 AS ratio
  FROM annual a JOIN wsnap w ON a.LOCATION = w.LOCATION AND a.year = w.TIME
  WHERE a.SUBJECT = 'NOMINAL' AND w.MEASURE = 'USD' AND w.Value > 0 AND NOT isnan(w.Value)
)
"""
PRICE_TO_WAGE_PANEL_SQL = PRICE_TO_WAGE_SQL + "SELECT * FROM ptw"


def top_k_per_group(df: DataFrame, group: str, order: list[Column], tie: str, k: int, name: str) -> DataFrame:
    """The first ``k`` rows of each ``group`` under ``order``, numbered in ``name``.

    Rows are first cut to the top ``k`` within (group, hash bucket of ``tie``),
    so a large group is ranked in many tasks; the survivors (at most
    ``k * RANK_BUCKETS`` per group) are ranked once more.
    """
    bucket = F.abs(F.xxhash64(F.col(tie))) % RANK_BUCKETS
    first = Window.partitionBy(group, "_bucket").orderBy(*order)
    survivors = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
    )
    final = Window.partitionBy(group).orderBy(*order)
    return (
        survivors.withColumn(name, F.row_number().over(final).cast("int"))
        .where(F.col(name) <= k)
        .drop("_bucket", "_r")
    )


def affordability_top_locations(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the ten locations whose price-to-wage ratio rose most since 2015."""
    ptw = price_to_wage_rows(Tables(spark, root))
    base = ptw.where(F.col("year") == AFFORDABILITY_BASE_YEAR).select(
        "LOCATION", F.col("ratio").alias("_base")
    )
    rel = (
        ptw.where(F.col("year") != AFFORDABILITY_BASE_YEAR)
        .join(base, "LOCATION")
        .select("year", "LOCATION", F.try_divide("ratio", "_base").alias("rel"))
        .where(F.col("rel").isNotNull())
    )
    top = top_k_per_group(rel, "year", [F.col("rel").desc(), F.col("LOCATION").asc()], "LOCATION", TOP_K, "rank")
    return top.select("year", "rank", "LOCATION", "rel")


AFFORDABILITY_TOP_LOCATIONS_SQL = PRICE_TO_WAGE_SQL + """
, rel AS (
  SELECT p.year, p.LOCATION, p.ratio / b.ratio AS rel
  FROM ptw p JOIN ptw b ON p.LOCATION = b.LOCATION AND b.year = 2015 WHERE p.year <> 2015 AND b.ratio <> 0
)
SELECT year, rank, LOCATION, rel FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY rel DESC, LOCATION) AS INTEGER) AS rank FROM rel
) WHERE rank <= 10
"""


def series_trends(rows: DataFrame, series: list[str]) -> DataFrame:
    """OLS of value on year per series with two or more distinct years."""
    return (
        rows.groupBy(*series)
        .agg(
            F.regr_slope("value", "year").alias("slope"),
            F.regr_intercept("value", "year").alias("intercept"),
            F.count_distinct("year").alias("n_years"),
            pearson(F.col("value"), F.col("year").cast("double")).alias("_r"),
        )
        .where(F.col("n_years") >= 2)
        .withColumn("r2", F.col("_r") * F.col("_r"))
        .drop("_r")
    )


def per_series_trend(spark: SparkSession, root: str) -> DataFrame:
    """Slope, intercept (at year 0), years used and R2 of each housing series."""
    return series_trends(annual_index_rows(Tables(spark, root)), SERIES).select(
        *SERIES, "slope", "intercept", "n_years", "r2"
    )


TRENDS_SQL = ANNUAL_INDEX_SQL + """
, trends AS (
  SELECT LOCATION, SUBJECT, regr_slope(value, year) AS slope, regr_intercept(value, year) AS intercept,
         count(DISTINCT year) AS n_years,
         CASE WHEN var_pop(value) > 0 AND var_pop(year) > 0
              THEN power(covar_pop(value, year) / sqrt(var_pop(value) * var_pop(year)), 2) END AS r2
  FROM annual GROUP BY ALL HAVING count(DISTINCT year) >= 2
)
"""
PER_SERIES_TREND_SQL = TRENDS_SQL + "SELECT * FROM trends"


def per_series_forecast(spark: SparkSession, root: str, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """Every observed row plus each fitted series extended through ``horizon``,
    written sorted by series and year (history first) and read back."""
    rows = annual_index_rows(Tables(spark, root))
    trends = series_trends(rows, SERIES)
    years = spark.range(horizon[0], horizon[1] + 1).select(F.col("id").cast("int").alias("year"))
    forecast = trends.crossJoin(F.broadcast(years)).select(
        *SERIES, "year", (F.col("intercept") + F.col("slope") * F.col("year")).alias("value"),
        F.lit(True).alias("is_forecast"),
    )
    history = rows.select(*SERIES, "year", "value", F.lit(False).alias("is_forecast"))
    out = history.unionByName(forecast)
    path = output_path(spark, root, "per_series_forecast")
    write_csv(out, path, order=[F.col(c).asc() for c in SERIES] + [F.col("year"), F.col("is_forecast")])
    return read_csv(spark, path, SERIES_FORECAST_SCHEMA)


PER_SERIES_FORECAST_SQL = TRENDS_SQL + """
SELECT LOCATION, SUBJECT, year, value, false AS is_forecast FROM annual
UNION ALL
SELECT LOCATION, SUBJECT, CAST(y.range AS INTEGER), intercept + slope * y.range, true
FROM trends, range(2022, 2031) y
"""


def wage_trend_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Linear wage trend per location (current USD rows, years 1950-2100) and its 2030 value."""
    rows = usd_wage_rows(Tables(spark, root)).where(in_year_range(F.col("year")))
    return series_trends(rows, ["LOCATION"]).select(
        "LOCATION", "slope", "intercept", "n_years",
        (F.col("intercept") + F.col("slope") * 2030).alias("forecast_2030"),
    )


WAGE_TREND_BY_LOCATION_SQL = ANNUAL_INDEX_SQL + """
SELECT LOCATION, regr_slope(Value, TIME) AS slope, regr_intercept(Value, TIME) AS intercept,
       count(DISTINCT TIME) AS n_years, regr_intercept(Value, TIME) + regr_slope(Value, TIME) * 2030 AS forecast_2030
FROM wsnap WHERE MEASURE = 'USD' AND Value IS NOT NULL AND NOT isnan(Value) AND TIME BETWEEN 1950 AND 2100
GROUP BY LOCATION HAVING count(DISTINCT TIME) >= 2
"""


def growth_correlation_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Per location with 3+ matched years: correlation of nominal house-price growth
    with wage growth."""
    t = Tables(spark, root)
    house = _yoy(annual_index_rows(t), SERIES).where(F.col("SUBJECT") == "NOMINAL").select(
        "LOCATION", "year", F.col("growth_pct").alias("_h")
    )
    wage = _yoy(usd_wage_rows(t), ["LOCATION"]).select("LOCATION", "year", F.col("growth_pct").alias("_w"))
    pairs = house.join(wage, ["LOCATION", "year"]).where(F.col("_h").isNotNull() & F.col("_w").isNotNull())
    return (
        pairs.groupBy("LOCATION")
        .agg(F.count(F.lit(1)).alias("n_pairs"), pearson("_h", "_w").alias("corr"))
        .where(F.col("n_pairs") >= 3)
    )


GROWTH_CORRELATION_BY_LOCATION_SQL = ANNUAL_INDEX_SQL + """
, wage AS (SELECT LOCATION, TIME AS year, Value AS value FROM wsnap
           WHERE MEASURE = 'USD' AND Value IS NOT NULL AND NOT isnan(Value)),
hg AS (SELECT a.LOCATION, a.year, CASE WHEN p.value <> 0 THEN 100 * (a.value / p.value - 1) END AS g
       FROM annual a JOIN annual p ON a.LOCATION = p.LOCATION AND a.SUBJECT = p.SUBJECT AND p.year = a.year - 1
       WHERE a.SUBJECT = 'NOMINAL'),
wg AS (SELECT a.LOCATION, a.year, CASE WHEN p.value <> 0 THEN 100 * (a.value / p.value - 1) END AS g
       FROM wage a JOIN wage p ON a.LOCATION = p.LOCATION AND p.year = a.year - 1)
SELECT h.LOCATION, count(*) AS n_pairs,
       CASE WHEN var_pop(h.g) > 0 AND var_pop(w.g) > 0
            THEN covar_pop(h.g, w.g) / sqrt(var_pop(h.g) * var_pop(w.g)) END AS corr
FROM hg h JOIN wg w ON h.LOCATION = w.LOCATION AND h.year = w.year
WHERE h.g IS NOT NULL AND w.g IS NOT NULL
GROUP BY h.LOCATION HAVING count(*) >= 3
"""


def value_outliers(spark: SparkSession, root: str, threshold: float = 10.0) -> DataFrame:
    """Current observations whose distance from the series median exceeds
    ``threshold`` median absolute deviations."""
    t = Tables(spark, root)
    series = ["LOCATION", "SUBJECT", "MEASURE", "FREQUENCY"]
    snap = house_snapshot(t.house_price_obs, t.deliveries, with_counts=False).where(number_value())
    w = Window.partitionBy(*series)
    with_med = snap.withColumn("_med", F.median("Value").over(w))
    with_mad = with_med.withColumn("_dev", F.abs(F.col("Value") - F.col("_med"))).withColumn(
        "_mad", F.median("_dev").over(w)
    )
    return (
        with_mad.where((F.col("_mad") > 0) & (F.col("_dev") / F.col("_mad") > threshold))
        .select(*series, "TIME", "Value", (F.col("_dev") / F.col("_mad")).alias("score"))
    )


VALUE_OUTLIERS_SQL = ANNUAL_INDEX_SQL + """
, num AS (SELECT * FROM snap WHERE Value IS NOT NULL AND NOT isnan(Value)),
m AS (SELECT *, median(Value) OVER (PARTITION BY LOCATION, SUBJECT, MEASURE, FREQUENCY) AS med FROM num),
d AS (SELECT *, abs(Value - med) AS dev FROM m),
mm AS (SELECT *, median(dev) OVER (PARTITION BY LOCATION, SUBJECT, MEASURE, FREQUENCY) AS mad FROM d)
SELECT LOCATION, SUBJECT, MEASURE, FREQUENCY, TIME, Value, dev / mad AS score
FROM mm WHERE mad > 0 AND dev / mad > 10
"""


def subannual_rows(t: Tables) -> DataFrame:
    """Current quarterly and monthly rows with a numeric value and a parsed period."""
    snap = house_snapshot(t.house_price_obs, t.deliveries, with_counts=False)
    parts = period_parts("FREQUENCY", "TIME")
    return (
        snap.where(F.col("FREQUENCY").isin("Q", "M") & number_value())
        .withColumn("_p", parts)
        .where(F.col("_p.year").isNotNull())
    )


def annual_from_subannual_rows(t: Tables) -> DataFrame:
    need = F.when(F.col("FREQUENCY") == "Q", 4).otherwise(12)
    return (
        subannual_rows(t)
        .groupBy("LOCATION", "SUBJECT", "MEASURE", "FREQUENCY", F.col("_p.year").alias("year"))
        .agg(F.count_distinct("TIME").alias("_n"), F.avg("Value").alias("annual_value"))
        .where(F.col("_n") == need)
        .drop("_n")
    )


def annual_from_subannual(spark: SparkSession, root: str) -> DataFrame:
    """Annual figures from quarterly and monthly series, for complete years only."""
    return annual_from_subannual_rows(Tables(spark, root))


SUBANNUAL_SQL = ANNUAL_INDEX_SQL + """
, sub AS (
  SELECT LOCATION, SUBJECT, MEASURE, FREQUENCY, CAST(substr(TIME, 1, 4) AS INTEGER) AS year, TIME, Value FROM snap
  WHERE Value IS NOT NULL AND NOT isnan(Value)
    AND ((FREQUENCY = 'Q' AND regexp_matches(TIME, '^[0-9]{4}-Q[1-4]$'))
      OR (FREQUENCY = 'M' AND regexp_matches(TIME, '^[0-9]{4}-(0[1-9]|1[0-2])$')))
), afs AS (
  SELECT LOCATION, SUBJECT, MEASURE, FREQUENCY, year, avg(Value) AS annual_value FROM sub
  GROUP BY ALL HAVING count(DISTINCT TIME) = CASE WHEN FREQUENCY = 'Q' THEN 4 ELSE 12 END
)
"""
ANNUAL_FROM_SUBANNUAL_SQL = SUBANNUAL_SQL + "SELECT * FROM afs"


def annual_vs_subannual_gap(spark: SparkSession, root: str) -> DataFrame:
    """Published annual value against the mean of the same year's quarters."""
    t = Tables(spark, root)
    snap = house_snapshot(t.house_price_obs, t.deliveries, with_counts=False)
    annual = snap.where(
        (F.col("FREQUENCY") == "A") & F.col("TIME").rlike(ANNUAL_FORM) & number_value()
    ).select("LOCATION", "SUBJECT", "MEASURE", F.col("TIME").cast("int").alias("year"), F.col("Value").alias("annual_value"))
    quarterly = annual_from_subannual_rows(t).where(F.col("FREQUENCY") == "Q").select(
        F.col("LOCATION").alias("_l"), F.col("SUBJECT").alias("_s"), F.col("MEASURE").alias("_m"),
        F.col("year").alias("_y"), F.col("annual_value").alias("quarterly_mean"),
    )
    cond = (
        annual["LOCATION"].eqNullSafe(quarterly["_l"])
        & annual["SUBJECT"].eqNullSafe(quarterly["_s"])
        & annual["MEASURE"].eqNullSafe(quarterly["_m"])
        & (annual["year"] == quarterly["_y"])
    )
    gap = F.col("annual_value") - F.col("quarterly_mean")
    return annual.join(quarterly, cond).select(
        "LOCATION", "SUBJECT", "MEASURE", "year", "annual_value", "quarterly_mean",
        gap.alias("gap"),
        F.when(F.col("quarterly_mean") != 0, gap / F.col("quarterly_mean")).alias("rel_gap"),
    )


ANNUAL_VS_SUBANNUAL_GAP_SQL = SUBANNUAL_SQL + """
SELECT a.LOCATION, a.SUBJECT, a.MEASURE, CAST(a.TIME AS INTEGER) AS year, a.Value AS annual_value,
       q.annual_value AS quarterly_mean, a.Value - q.annual_value AS gap,
       CASE WHEN q.annual_value <> 0 THEN (a.Value - q.annual_value) / q.annual_value END AS rel_gap
FROM snap a JOIN afs q
  ON a.LOCATION IS NOT DISTINCT FROM q.LOCATION AND a.SUBJECT IS NOT DISTINCT FROM q.SUBJECT
 AND a.MEASURE IS NOT DISTINCT FROM q.MEASURE AND CAST(a.TIME AS INTEGER) = q.year
WHERE a.FREQUENCY = 'A' AND regexp_matches(a.TIME, '^[0-9]{4}$') AND a.Value IS NOT NULL
  AND NOT isnan(a.Value) AND q.FREQUENCY = 'Q'
"""


def parse_periods(spark: SparkSession, root: str) -> DataFrame:
    """Year, quarter and month of every housing period, read by its frequency code."""
    obs = Tables(spark, root).house_price_obs
    return obs.select("FREQUENCY", "TIME", period_parts("FREQUENCY", "TIME").alias("_p")).select(
        "FREQUENCY", "TIME", "_p.year", "_p.quarter", "_p.month"
    )


PARSE_PERIODS_SQL = """
SELECT FREQUENCY, TIME,
  CASE WHEN (FREQUENCY = 'A' AND regexp_matches(TIME, '^[0-9]{4}$'))
         OR (FREQUENCY = 'Q' AND regexp_matches(TIME, '^[0-9]{4}-Q[1-4]$'))
         OR (FREQUENCY = 'M' AND regexp_matches(TIME, '^[0-9]{4}-(0[1-9]|1[0-2])$'))
       THEN CAST(substr(TIME, 1, 4) AS INTEGER) END AS year,
  CASE WHEN FREQUENCY = 'Q' AND regexp_matches(TIME, '^[0-9]{4}-Q[1-4]$') THEN CAST(substr(TIME, 7, 1) AS INTEGER)
       WHEN FREQUENCY = 'M' AND regexp_matches(TIME, '^[0-9]{4}-(0[1-9]|1[0-2])$')
       THEN CAST((CAST(substr(TIME, 6, 2) AS INTEGER) + 2) // 3 AS INTEGER) END AS quarter,
  CASE WHEN FREQUENCY = 'M' AND regexp_matches(TIME, '^[0-9]{4}-(0[1-9]|1[0-2])$')
       THEN CAST(substr(TIME, 6, 2) AS INTEGER) END AS month
FROM house_price_obs
"""



def per_series_backtest(spark: SparkSession, root: str, last_train_year: int = 2017) -> DataFrame:
    """Time-ordered holdout of the per-series trends, comparable with the pooled
    housing backtest: each series (current annual index rows) is fitted on its
    years up to ``last_train_year`` and scores its later years.

    Series with fewer than two distinct training years are not scored.  The fit
    is a window aggregate per series, so rows and trends are never joined.
    """
    rows = annual_index_rows(Tables(spark, root))
    train = F.col("year") <= last_train_year
    w = Window.partitionBy(*SERIES)
    y, x = F.when(train, F.col("value")), F.when(train, F.col("year").cast("double"))
    fitted = (
        rows.withColumn("_slope", F.regr_slope(y, x).over(w))
        .withColumn("_intercept", F.regr_intercept(y, x).over(w))
        .withColumn("_years", F.size(F.collect_set(F.when(train, F.col("year"))).over(w)))
        .where(~train & (F.col("_years") >= 2))
        .withColumn("_e", F.col("value") - (F.col("_intercept") + F.col("_slope") * F.col("year")))
    )
    return (
        fitted.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(F.col("_e") * F.col("_e")).alias("mse"),
            F.avg(F.when(F.col("value") != 0, F.abs("_e") / F.abs("value"))).alias("mean_abs_pct_error"),
        )
        .select("year", "n_rows", "mse", F.sqrt("mse").alias("rmse"), "mean_abs_pct_error")
    )


PER_SERIES_BACKTEST_SQL = ANNUAL_INDEX_SQL + """
, fitted AS (
  SELECT *, regr_slope(CASE WHEN year <= 2017 THEN value END, CASE WHEN year <= 2017 THEN year END) OVER w AS slope,
         regr_intercept(CASE WHEN year <= 2017 THEN value END, CASE WHEN year <= 2017 THEN year END) OVER w AS icpt,
         count(DISTINCT CASE WHEN year <= 2017 THEN year END) OVER w AS n_train
  FROM annual WINDOW w AS (PARTITION BY LOCATION, SUBJECT)
)
SELECT year, count(*) AS n_rows, avg(power(value - (icpt + slope * year), 2)) AS mse,
       sqrt(avg(power(value - (icpt + slope * year), 2))) AS rmse,
       avg(CASE WHEN value <> 0 THEN abs(value - (icpt + slope * year)) / abs(value) END) AS mean_abs_pct_error
FROM fitted WHERE year > 2017 AND n_train >= 2 GROUP BY year
"""
