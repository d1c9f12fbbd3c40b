"""Pooled linear trend of a panel and its extension into future years.

A panel is a long table of categorical keys, an integer year ``TIME`` and one
measure ``Value``.  The recipe, shared by the housing (keys LOCATION, SUBJECT)
and wage (key LOCATION) panels:

1. impute a missing Value with the pooled mean of the present ones;
2. encode each key with a frequency-ordered dictionary (a distributed table);
3. standardize the features (key indexes, year) with statistics of all rows;
4. assign rows to train or test with a hash of the seed and the row's keys;
5. fit ordinary least squares with intercept on the training rows;
6. score a grid of key domains x future years and append it to the history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.keys import DEFAULT_SPLIT_SEED, is_training_row
from panelcast.operators.encoding import Dictionary, count_labels, fit_dictionaries, fit_dictionary
from panelcast.operators.regression import LinearModel, fit_linear, regression_metrics
from panelcast.plans.cleaning import annual_housing_rows, wage_candidates
from panelcast.runtime import materialize

HORIZON = (2022, 2030)
LOCATION_INDEX = "location_index"
SUBJECT_INDEX = "subject_index"


@dataclass
class PanelData:
    """Valid rows of a panel, imputed and encoded, ready to fit."""

    rows: DataFrame  # keys, TIME, Value (imputed), key indexes, is_train
    keys: tuple[str, ...]
    dictionaries: tuple[Dictionary, ...]  # one per key, same order
    fill_value: float | None
    n_rows: int
    n_missing: int
    terms: tuple[str, ...]  # report names of the features, key indexes then year

    @property
    def features(self) -> list[str]:
        return [d.index for d in self.dictionaries] + ["TIME"]

    def persisted(self) -> "PanelData":
        """The same panel with its rows kept, in memory or on the executors' disks,
        for jobs that make several passes and release them at the end."""
        return PanelData(
            self.rows.persist(StorageLevel.MEMORY_AND_DISK), self.keys, self.dictionaries, self.fill_value,
            self.n_rows, self.n_missing, self.terms,
        )

    def fit(self, train: Column | None = None) -> "PanelFit":
        """Fit the pooled trend on the rows where ``train`` holds (default: the hash split)."""
        train = F.col("is_train") if train is None else train
        model = fit_linear(self.rows, self.features, "Value", train, list(self.terms))
        return PanelFit(self, model)


@dataclass
class PanelFit:
    """A fitted pooled trend and the encoded rows it was fitted on."""

    data: PanelData
    model: LinearModel

    @property
    def rows(self) -> DataFrame:
        return self.data.rows

    @property
    def keys(self) -> tuple[str, ...]:
        return self.data.keys

    @property
    def dictionaries(self) -> tuple[Dictionary, ...]:
        return self.data.dictionaries

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def scored(self) -> DataFrame:
        """Every history row with its fitted value in ``prediction``."""
        return self.rows.withColumn("prediction", self.model.predict())

    def test_residuals(self) -> DataFrame:
        return (
            self.scored()
            .where(~F.col("is_train"))
            .select(
                *self.keys, "TIME",
                F.col("Value").alias("label"),
                "prediction",
                (F.col("Value") - F.col("prediction")).alias("residual"),
            )
        )

    def test_metrics(self) -> DataFrame:
        return regression_metrics(self.test_residuals(), "label", "prediction")

    def grid(self, domains: list[DataFrame], horizon: tuple[int, int] = HORIZON) -> DataFrame:
        """Score every combination of the key ``domains`` (one per key, in key order,
        each a distinct one-column table) with every year of ``horizon``.

        The first domain stays distributed.  Spark knows the size of the others, which
        are dictionaries, and chooses the join.
        """
        years = self.spark.range(horizon[0], horizon[1] + 1).select(
            F.col("id").cast("int").alias("TIME")
        )
        small = years
        for domain in domains[1:]:
            small = domain.crossJoin(small)
        grid = domains[0].crossJoin(small)
        for key, dictionary in zip(self.keys, self.dictionaries):
            grid = dictionary.attach(grid, key, how="inner")
        return grid.withColumn("prediction", self.model.predict())

    def panel(self, grid: DataFrame, value_name: str) -> DataFrame:
        """History (imputed values) followed by the scored grid, one value column.

        A key and year present in both appears twice; ``is_forecast`` tells them apart.
        """
        history = self.rows.select(
            *self.keys, "TIME", F.col("Value").alias(value_name), F.lit(False).alias("is_forecast")
        )
        forecast = grid.select(
            *self.keys, "TIME", F.col("prediction").alias(value_name), F.lit(True).alias("is_forecast")
        )
        return history.unionByName(forecast)


def panel_order(keys: tuple[str, ...], value_name: str) -> list[Column]:
    """Keys and year ascending, history before forecast, then value: a total order."""
    return [F.col(k).asc() for k in keys] + [
        F.col("TIME").asc(), F.col("is_forecast").asc(), F.col(value_name).asc()
    ]


def _prepare(
    valid: DataFrame,
    keys: tuple[str, ...],
    dictionaries: tuple[Dictionary, ...],
    fill_value: float | None,
    n_rows: int,
    n_missing: int,
    seed: int,
    terms: tuple[str, ...],
) -> PanelData:
    rows = valid.withColumn("Value", F.coalesce(F.col("Value"), F.lit(fill_value).cast("double")))
    for key, dictionary in zip(keys, dictionaries):
        rows = dictionary.attach(rows, key, how="inner")
    rows = rows.withColumn("is_train", is_training_row(seed, *keys, "TIME"))
    return PanelData(rows, keys, dictionaries, fill_value, n_rows, n_missing, terms)


def housing_dictionaries(valid: DataFrame) -> tuple[Dictionary, Dictionary, int, int, float | None]:
    """Location and subject dictionaries plus row count, missing count and pooled
    mean of the valid housing rows, all from one pass (grouping sets)."""
    stats = materialize(
        valid.groupingSets([["LOCATION"], ["SUBJECT"], []], "LOCATION", "SUBJECT").agg(
            F.grouping_id().alias("_set"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count("Value").alias("_present"),
            F.avg("Value").alias("_mean"),
        )
    )
    total = stats.where(F.col("_set") == 3).select("n_rows", "_present", "_mean").first()
    n_rows, present, mean = (total[0], total[1], total[2]) if total else (0, 0, None)
    locations, subjects = fit_dictionaries(
        stats, [(1, "LOCATION", LOCATION_INDEX), (2, "SUBJECT", SUBJECT_INDEX)]
    )
    return locations, subjects, n_rows, n_rows - present, mean


def location_dictionary_of(housing_obs: DataFrame) -> Dictionary:
    """The housing location dictionary, fitted on valid annual housing rows."""
    counts = count_labels(annual_housing_rows(housing_obs), "LOCATION")
    return fit_dictionary(counts, "LOCATION", LOCATION_INDEX)


def prepare_housing(housing_obs: DataFrame, seed: int = DEFAULT_SPLIT_SEED) -> PanelData:
    """Valid annual housing rows, imputed, with location and subject indexes."""
    valid = annual_housing_rows(housing_obs)
    locations, subjects, n_rows, n_missing, mean = housing_dictionaries(valid)
    return _prepare(
        valid, ("LOCATION", "SUBJECT"), (locations, subjects), mean, n_rows, n_missing, seed,
        ("location", "subject", "year"),
    )


def valid_wage_rows(wage_obs: DataFrame, locations: Dictionary) -> DataFrame:
    """Wage rows with a valid year and value and a location the dictionary knows."""
    candidates = wage_candidates(wage_obs).select("LOCATION", "TIME", "Value")
    return candidates.join(locations.table.select("LOCATION"), "LOCATION", "left_semi")


def prepare_wages(
    wage_obs: DataFrame, housing_obs: DataFrame, seed: int = DEFAULT_SPLIT_SEED, locations: Dictionary | None = None
) -> PanelData:
    """Valid wage rows, imputed, with the housing location index.

    ``locations`` is the fitted dictionary of ``housing_obs``, if there is one already.
    """
    locations = locations or location_dictionary_of(housing_obs)
    valid = valid_wage_rows(wage_obs, locations)
    n_rows, present, mean = valid.agg(
        F.count(F.lit(1)), F.count("Value"), F.avg("Value")
    ).first()
    return _prepare(
        valid, ("LOCATION",), (locations,), mean, n_rows, n_rows - present, seed,
        ("location", "year"),
    )


def wage_location_domain(wage_obs: DataFrame, locations: Dictionary) -> DataFrame:
    """Distinct locations of valid wage rows: the locations that get a forecast."""
    return valid_wage_rows(wage_obs, locations).select("LOCATION").distinct()


def fit_housing(housing_obs: DataFrame, seed: int = DEFAULT_SPLIT_SEED) -> PanelFit:
    """Pooled housing trend: Value on (location index, subject index, year)."""
    return prepare_housing(housing_obs, seed).fit()


def fit_wages(
    wage_obs: DataFrame, housing_obs: DataFrame, seed: int = DEFAULT_SPLIT_SEED, locations: Dictionary | None = None
) -> PanelFit:
    """Pooled wage trend: Value on (housing location index, year)."""
    return prepare_wages(wage_obs, housing_obs, seed, locations).fit()


def housing_grid(fit: PanelFit, wage_obs: DataFrame, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """Wage locations x housing subjects x horizon years, scored by the housing fit.

    Locations come from the wage panel, so a housing-only location keeps its
    history but gets no forecast, and pairs never observed together are scored.
    """
    locations, subjects = fit.dictionaries
    return fit.grid(
        [wage_location_domain(wage_obs, locations), subjects.table.select("SUBJECT")],
        horizon,
    )


def wages_grid(fit: PanelFit, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """Valid wage locations x horizon years, scored by the wage fit."""
    return fit.grid([fit.rows.select("LOCATION").distinct()], horizon)


# Reference SQL of the pooled trends, for DuckDB over the raw tables.  It states
# the same recipe in plain SQL: dictionaries by row_number over counts, scaling
# statistics over all valid rows, and the normal equations on the training rows
# solved by Cramer's rule.  Queries append their final SELECT to this prefix.
def pooled_trend_sql(
    first: int = HORIZON[0],
    last: int = HORIZON[1],
    seed: int = DEFAULT_SPLIT_SEED,
    housing_fit_rows: str = "is_train",
) -> str:
    """The reference SQL prefix for a forecast horizon and split seed;
    ``housing_fit_rows`` is the SQL condition choosing the housing rows to fit on."""
    return (
        _POOLED_TREND_TEMPLATE.replace("range(2022, 2031)", f"range({first}, {last + 1})")
        .replace("{housing_fit_rows}", housing_fit_rows)
        .replace("'42'", f"'{seed}'")
    )


_POOLED_TREND_TEMPLATE = """
WITH valid_housing AS (
  SELECT LOCATION, SUBJECT, TRY_CAST(trim(TIME) AS INTEGER) AS TIME, Value
  FROM house_price_obs
  WHERE FREQUENCY = 'A'
    AND regexp_matches(trim(TIME), '^[+-]?[0-9]+$')
    AND TRY_CAST(trim(TIME) AS INTEGER) BETWEEN 1950 AND 2100
    AND LOCATION IS NOT NULL AND SUBJECT IS NOT NULL
    AND NOT coalesce(isnan(Value), false)
), location_dictionary AS (
  SELECT LOCATION, count(*) AS n_rows,
         CAST(row_number() OVER (ORDER BY count(*) DESC, LOCATION) - 1 AS DOUBLE) AS location_index
  FROM valid_housing GROUP BY LOCATION
), subject_dictionary AS (
  SELECT SUBJECT, count(*) AS n_rows,
         CAST(row_number() OVER (ORDER BY count(*) DESC, SUBJECT) - 1 AS DOUBLE) AS subject_index
  FROM valid_housing GROUP BY SUBJECT
), housing_rows AS (
  SELECT h.LOCATION, h.SUBJECT, h.TIME,
         coalesce(h.Value, (SELECT avg(Value) FROM valid_housing)) AS Value,
         l.location_index, s.subject_index,
         substr(md5(concat_ws('|', '42', h.LOCATION, h.SUBJECT, CAST(h.TIME AS VARCHAR))), 1, 8)
           < 'b3333333' AS is_train
  FROM valid_housing h
  JOIN location_dictionary l ON h.LOCATION = l.LOCATION
  JOIN subject_dictionary s ON h.SUBJECT = s.SUBJECT
), housing_scaling AS (
  SELECT avg(location_index) AS m1, coalesce(stddev_samp(location_index), 0) AS s1,
         avg(subject_index) AS m2, coalesce(stddev_samp(subject_index), 0) AS s2,
         avg(TIME) AS m3, coalesce(stddev_samp(TIME), 0) AS s3
  FROM housing_rows
), housing_z AS (
  SELECT r.*,
         CASE WHEN s1 > 0 THEN (location_index - m1) / s1 ELSE 0 END AS z1,
         CASE WHEN s2 > 0 THEN (subject_index - m2) / s2 ELSE 0 END AS z2,
         CASE WHEN s3 > 0 THEN (TIME - m3) / s3 ELSE 0 END AS z3
  FROM housing_rows r, housing_scaling
), housing_moments AS (
  SELECT covar_pop(z1, z1) AS a11, covar_pop(z1, z2) AS a12, covar_pop(z1, z3) AS a13,
         covar_pop(z2, z2) AS a22, covar_pop(z2, z3) AS a23, covar_pop(z3, z3) AS a33,
         covar_pop(z1, Value) AS b1, covar_pop(z2, Value) AS b2, covar_pop(z3, Value) AS b3,
         avg(z1) AS mz1, avg(z2) AS mz2, avg(z3) AS mz3, avg(Value) AS my
  FROM housing_z WHERE {housing_fit_rows}
), housing_det AS (
  SELECT *, a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13)
            + a13 * (a12 * a23 - a22 * a13) AS d
  FROM housing_moments
), housing_coef AS (
  SELECT c1, c2, c3, my - c1 * mz1 - c2 * mz2 - c3 * mz3 AS c0
  FROM (
    SELECT my, mz1, mz2, mz3,
      (b1 * (a22 * a33 - a23 * a23) - a12 * (b2 * a33 - a23 * b3) + a13 * (b2 * a23 - a22 * b3)) / d AS c1,
      (a11 * (b2 * a33 - a23 * b3) - b1 * (a12 * a33 - a23 * a13) + a13 * (a12 * b3 - b2 * a13)) / d AS c2,
      (a11 * (a22 * b3 - b2 * a23) - a12 * (a12 * b3 - b2 * a13) + b1 * (a12 * a23 - a22 * a13)) / d AS c3
    FROM housing_det
  )
), housing_scored AS (
  SELECT z.*, c0 + c1 * z1 + c2 * z2 + c3 * z3 AS prediction
  FROM housing_z z, housing_coef
), valid_wages AS (
  SELECT LOCATION, TIME, Value FROM wage_obs
  WHERE TIME BETWEEN 1950 AND 2100 AND NOT coalesce(isnan(Value), false)
    AND LOCATION IN (SELECT LOCATION FROM location_dictionary)
), housing_grid AS (
  SELECT g.LOCATION, g.SUBJECT, g.TIME,
         c0 + c1 * CASE WHEN s1 > 0 THEN (g.location_index - m1) / s1 ELSE 0 END
            + c2 * CASE WHEN s2 > 0 THEN (g.subject_index - m2) / s2 ELSE 0 END
            + c3 * CASE WHEN s3 > 0 THEN (g.TIME - m3) / s3 ELSE 0 END AS prediction
  FROM (
    SELECT w.LOCATION, s.SUBJECT, CAST(y.range AS INTEGER) AS TIME, l.location_index, s.subject_index
    FROM (SELECT DISTINCT LOCATION FROM valid_wages) w
    JOIN location_dictionary l ON w.LOCATION = l.LOCATION
    CROSS JOIN subject_dictionary s
    CROSS JOIN range(2022, 2031) y
  ) g, housing_scaling, housing_coef
), wage_rows AS (
  SELECT w.LOCATION, w.TIME,
         coalesce(w.Value, (SELECT avg(Value) FROM valid_wages)) AS Value,
         l.location_index,
         substr(md5(concat_ws('|', '42', w.LOCATION, CAST(w.TIME AS VARCHAR))), 1, 8)
           < 'b3333333' AS is_train
  FROM valid_wages w JOIN location_dictionary l ON w.LOCATION = l.LOCATION
), wage_scaling AS (
  SELECT avg(location_index) AS m1, coalesce(stddev_samp(location_index), 0) AS s1,
         avg(TIME) AS m2, coalesce(stddev_samp(TIME), 0) AS s2
  FROM wage_rows
), wage_z AS (
  SELECT r.*,
         CASE WHEN s1 > 0 THEN (location_index - m1) / s1 ELSE 0 END AS z1,
         CASE WHEN s2 > 0 THEN (TIME - m2) / s2 ELSE 0 END AS z2
  FROM wage_rows r, wage_scaling
), wage_coef AS (
  SELECT c1, c2, my - c1 * mz1 - c2 * mz2 AS c0
  FROM (
    SELECT my, mz1, mz2,
           (b1 * a22 - a12 * b2) / (a11 * a22 - a12 * a12) AS c1,
           (a11 * b2 - a12 * b1) / (a11 * a22 - a12 * a12) AS c2
    FROM (
      SELECT covar_pop(z1, z1) AS a11, covar_pop(z1, z2) AS a12, covar_pop(z2, z2) AS a22,
             covar_pop(z1, Value) AS b1, covar_pop(z2, Value) AS b2,
             avg(z1) AS mz1, avg(z2) AS mz2, avg(Value) AS my
      FROM wage_z WHERE is_train
    )
  )
), wage_scored AS (
  SELECT z.*, c0 + c1 * z1 + c2 * z2 AS prediction
  FROM wage_z z, wage_coef
), wage_grid AS (
  SELECT g.LOCATION, g.TIME,
         c0 + c1 * CASE WHEN s1 > 0 THEN (g.location_index - m1) / s1 ELSE 0 END
            + c2 * CASE WHEN s2 > 0 THEN (g.TIME - m2) / s2 ELSE 0 END AS prediction
  FROM (
    SELECT w.LOCATION, CAST(y.range AS INTEGER) AS TIME, l.location_index
    FROM (SELECT DISTINCT LOCATION FROM valid_wages) w
    JOIN location_dictionary l ON w.LOCATION = l.LOCATION
    CROSS JOIN range(2022, 2031) y
  ) g, wage_scaling, wage_coef
)
"""

POOLED_TREND_SQL = pooled_trend_sql()
