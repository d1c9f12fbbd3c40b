"""Reports on how the raw tables become model input.

Dictionaries, fill values, correlations, scaling statistics and the split are
the fitted state of the pooled trends; these reports expose them as tables so
they can be checked and tracked between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.stats import pearson
from panelcast.operators.encoding import count_labels, fit_dictionary
from panelcast.operators.profiling import profile_columns
from panelcast.plans.cleaning import annual_housing_rows, wage_candidates
from panelcast.plans.forecast import (
    POOLED_TREND_SQL,
    SUBJECT_INDEX,
    location_dictionary_of,
    prepare_housing,
    prepare_wages,
    valid_wage_rows,
)
from panelcast.sources.tables import Tables


def location_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Location -> index, fitted on valid annual housing rows by descending frequency."""
    return location_dictionary_of(Tables(spark, root).house_price_obs).table


LOCATION_DICTIONARY_SQL = POOLED_TREND_SQL + "SELECT LOCATION, n_rows, location_index FROM location_dictionary"


def subject_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Subject -> index, fitted on valid annual housing rows by descending frequency."""
    valid = annual_housing_rows(Tables(spark, root).house_price_obs)
    return fit_dictionary(count_labels(valid, "SUBJECT"), "SUBJECT", SUBJECT_INDEX).table


SUBJECT_DICTIONARY_SQL = POOLED_TREND_SQL + "SELECT SUBJECT, n_rows, subject_index FROM subject_dictionary"


def imputation_values(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: valid rows, rows with a missing Value, and the pooled mean filled in."""
    t = Tables(spark, root)

    def summary(name: str, rows: DataFrame) -> DataFrame:
        return rows.agg(
            F.lit(name).alias("dataset"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("Value").isNull(), F.lit(1))).alias("n_missing"),
            F.avg("Value").alias("fill_value"),
        )

    housing = summary("housing", annual_housing_rows(t.house_price_obs))
    locations = location_dictionary_of(t.house_price_obs)
    wage = summary("wages", valid_wage_rows(t.wage_obs, locations))
    return housing.unionByName(wage)


IMPUTATION_VALUES_SQL = POOLED_TREND_SQL + """
SELECT 'housing' AS dataset, count(*) AS n_rows, count(*) - count(Value) AS n_missing,
       avg(Value) AS fill_value FROM valid_housing
UNION ALL
SELECT 'wages', count(*), count(*) - count(Value), avg(Value) FROM valid_wages
"""


def measure_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of the imputed measure with year and with location index."""
    t = Tables(spark, root)

    def corr(name: str, rows: DataFrame) -> DataFrame:
        return rows.agg(
            pearson("Value", "TIME").alias("year"),
            pearson("Value", "location_index").alias("location_index"),
        ).select(
            F.lit(name).alias("dataset"),
            F.expr("stack(2, 'year', year, 'location_index', location_index)").alias("feature", "corr"),
        )

    prices = prepare_housing(t.house_price_obs)
    housing = corr("housing", prices.rows)
    wage = corr("wages", prepare_wages(t.wage_obs, t.house_price_obs, locations=prices.dictionaries[0]).rows)
    return housing.unionByName(wage)


def _corr_sql(x: str) -> str:
    return (
        f"CASE WHEN var_pop({x}) > 0 AND var_pop(Value) > 0 "
        f"THEN covar_pop({x}, Value) / sqrt(var_pop({x}) * var_pop(Value)) END"
    )


MEASURE_CORRELATIONS_SQL = POOLED_TREND_SQL + f"""
SELECT 'housing' AS dataset, 'year' AS feature, {_corr_sql('TIME')} AS corr FROM housing_rows
UNION ALL SELECT 'housing', 'location_index', {_corr_sql('location_index')} FROM housing_rows
UNION ALL SELECT 'wages', 'year', {_corr_sql('TIME')} FROM wage_rows
UNION ALL SELECT 'wages', 'location_index', {_corr_sql('location_index')} FROM wage_rows
"""


def feature_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Frozen scaling statistics: mean and sample standard deviation per feature."""
    t = Tables(spark, root)

    def stats(name: str, rows: DataFrame, features: list[tuple[str, str]]) -> DataFrame:
        aggs = []
        for label, col in features:
            aggs += [F.avg(col).alias(f"m_{label}"), F.stddev_samp(col).alias(f"s_{label}")]
        stack = ", ".join(f"'{label}', m_{label}, s_{label}" for label, _ in features)
        return rows.agg(*aggs).select(
            F.lit(name).alias("dataset"),
            F.expr(f"stack({len(features)}, {stack})").alias("feature", "mean", "stddev"),
        )

    prices = prepare_housing(t.house_price_obs)
    housing = stats(
        "housing", prices.rows,
        [("location", "location_index"), ("subject", "subject_index"), ("year", "TIME")],
    )
    wage = stats(
        "wages", prepare_wages(t.wage_obs, t.house_price_obs, locations=prices.dictionaries[0]).rows,
        [("location", "location_index"), ("year", "TIME")],
    )
    return housing.unionByName(wage)


FEATURE_STATISTICS_SQL = POOLED_TREND_SQL + """
SELECT 'housing' AS dataset, 'location' AS feature, avg(location_index) AS mean,
       stddev_samp(location_index) AS stddev FROM housing_rows
UNION ALL SELECT 'housing', 'subject', avg(subject_index), stddev_samp(subject_index) FROM housing_rows
UNION ALL SELECT 'housing', 'year', avg(TIME), stddev_samp(TIME) FROM housing_rows
UNION ALL SELECT 'wages', 'location', avg(location_index), stddev_samp(location_index) FROM wage_rows
UNION ALL SELECT 'wages', 'year', avg(TIME), stddev_samp(TIME) FROM wage_rows
"""


def split_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dataset and side of the repeatable train/test split."""
    t = Tables(spark, root)

    def sides(name: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy(
            F.lit(name).alias("dataset"),
            F.when(F.col("is_train"), "train").otherwise("test").alias("side"),
        ).agg(F.count(F.lit(1)).alias("n_rows"))

    prices = prepare_housing(t.house_price_obs)
    housing = sides("housing", prices.rows)
    wage = sides("wages", prepare_wages(t.wage_obs, t.house_price_obs, locations=prices.dictionaries[0]).rows)
    return housing.unionByName(wage)


SPLIT_ASSIGNMENT_SQL = POOLED_TREND_SQL + """
SELECT 'housing' AS dataset, CASE WHEN is_train THEN 'train' ELSE 'test' END AS side,
       count(*) AS n_rows FROM housing_rows GROUP BY ALL
UNION ALL
SELECT 'wages', CASE WHEN is_train THEN 'train' ELSE 'test' END, count(*) FROM wage_rows GROUP BY ALL
"""


def encoded_wages(spark: SparkSession, root: str) -> DataFrame:
    """Every wage row with the housing location index, or NULL and ``known = false``."""
    t = Tables(spark, root)
    locations = location_dictionary_of(t.house_price_obs)
    return locations.attach(t.wage_obs.select("LOCATION", "TIME", "Value"), "LOCATION").select(
        "LOCATION", "TIME", "Value", "location_index",
        F.col("location_index").isNotNull().alias("known"),
    )


ENCODED_WAGES_SQL = POOLED_TREND_SQL + """
SELECT w.LOCATION, w.TIME, w.Value, l.location_index, l.location_index IS NOT NULL AS known
FROM wage_obs w LEFT JOIN location_dictionary l ON w.LOCATION = l.LOCATION
"""


def missing_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose measure is missing before imputation: annual housing and all wages."""
    t = Tables(spark, root)
    housing = t.house_price_obs.where(
        (F.col("FREQUENCY") == "A") & F.col("Value").isNull()
    ).select(
        F.lit("housing").alias("dataset"), "LOCATION", "SUBJECT", "TIME", "DELIVERY_ID"
    )
    wage = t.wage_obs.where(F.col("Value").isNull()).select(
        F.lit("wages").alias("dataset"), "LOCATION",
        F.lit(None).cast("string").alias("SUBJECT"),
        F.col("TIME").cast("string").alias("TIME"), "DELIVERY_ID",
    )
    return housing.unionByName(wage)


MISSING_VALUE_AUDIT_SQL = """
SELECT 'housing' AS dataset, LOCATION, SUBJECT, TIME, DELIVERY_ID
FROM house_price_obs WHERE FREQUENCY = 'A' AND Value IS NULL
UNION ALL
SELECT 'wages', LOCATION, NULL, CAST(TIME AS VARCHAR), DELIVERY_ID FROM wage_obs WHERE Value IS NULL
"""


def location_domain_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Locations in only one cleaned dataset: wage locations the housing index cannot
    encode (``wages_only``) and housing locations that get no forecast (``housing_only``)."""
    t = Tables(spark, root)
    housing = annual_housing_rows(t.house_price_obs).select("LOCATION").distinct().withColumn("h", F.lit(True))
    wage = (
        wage_candidates(t.wage_obs).where(F.col("LOCATION").isNotNull())
        .select("LOCATION").distinct().withColumn("w", F.lit(True))
    )
    both = housing.join(wage, "LOCATION", "full_outer")
    return both.where(F.col("h").isNull() | F.col("w").isNull()).select(
        "LOCATION", F.when(F.col("h").isNull(), "wages_only").otherwise("housing_only").alias("side")
    )


LOCATION_DOMAIN_MISMATCH_SQL = POOLED_TREND_SQL + """
, wage_domain AS (
  SELECT DISTINCT LOCATION FROM wage_obs
  WHERE TIME BETWEEN 1950 AND 2100 AND NOT coalesce(isnan(Value), false) AND LOCATION IS NOT NULL
), housing_domain AS (SELECT DISTINCT LOCATION FROM valid_housing)
SELECT LOCATION, 'wages_only' AS side FROM wage_domain WHERE LOCATION NOT IN (SELECT LOCATION FROM housing_domain)
UNION ALL
SELECT LOCATION, 'housing_only' FROM housing_domain WHERE LOCATION NOT IN (SELECT LOCATION FROM wage_domain)
"""


def input_profile(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics per column of the raw housing and wage tables."""
    t = Tables(spark, root)
    return profile_columns(t.house_price_obs, "house_price_obs").unionByName(
        profile_columns(t.wage_obs, "wage_obs")
    )


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, dtype in columns:
        if dtype == "string":
            stats = "NULL::DOUBLE, NULL::DOUBLE, min({c}), max({c})"
        else:
            text = (
                "CASE WHEN {f}({c}) IS NULL THEN NULL WHEN isnan({f}({c})::DOUBLE) THEN 'NaN' "
                "ELSE CAST({f}({c}) AS VARCHAR) END"
            )
            stats = (
                "avg({c})::DOUBLE, stddev_samp({c})::DOUBLE, "
                + text.replace("{f}", "min") + ", " + text.replace("{f}", "max")
            )
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS dtype, "
            f"count({name}) AS n, " + stats.replace("{c}", name) + f" FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL of the column profile; the column list mirrors the declared schemas.
INPUT_PROFILE_SQL = (
    "SELECT table_name, column_name, dtype, n, mean, stddev, min_value, max_value FROM (\n"
    + _profile_sql("house_price_obs", [
        ("LOCATION", "string"), ("SUBJECT", "string"), ("MEASURE", "string"), ("FREQUENCY", "string"),
        ("TIME", "string"), ("Value", "double"), ("FLAG_CODES", "string"), ("DELIVERY_ID", "bigint"),
    ])
    + "\nUNION ALL\n"
    + _profile_sql("wage_obs", [
        ("LOCATION", "string"), ("MEASURE", "string"), ("TIME", "int"), ("Value", "double"),
        ("FLAG_CODES", "string"), ("DELIVERY_ID", "bigint"),
    ])
    + "\n) t(table_name, column_name, dtype, n, mean, stddev, min_value, max_value)"
)
