"""From CSV files to CSV files: forecast both measures and publish where the caller says."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.plans.housing import run_housing_job
from panelcast.plans.wages import run_wages_job
from panelcast.runtime import run_path, stored
from panelcast.sources.csv_io import read_named_columns
from panelcast.sources.schemas import HOUSING_VALUE, WAGES_VALUE

WAGE_COLUMNS = "LOCATION string, TIME int, Value double"
HOUSING_COLUMNS = "LOCATION string, SUBJECT string, FREQUENCY string, TIME string, Value double"


def forecast_files(
    spark: SparkSession, wages_csv: str, housing_csv: str, wages_out: str, housing_out: str, reports: str | None = None
) -> DataFrame:
    """Read a wages and a housing CSV, forecast both and publish two sorted CSV folders.

    Columns are found by header name; earlier output is replaced.  Rejected rows and
    model reports go below ``reports``, by default a new folder in the shared one.
    Returns the published records of both: ``dataset, LOCATION, SUBJECT, TIME, value``.
    """
    reports = reports or run_path(spark, "forecast_files")
    # The jobs read their input several times, and text is slow to parse.
    wage_obs = stored(read_named_columns(spark, wages_csv, WAGE_COLUMNS), "wages_csv")
    housing_obs = stored(read_named_columns(spark, housing_csv, HOUSING_COLUMNS), "housing_csv")
    housing = run_housing_job(spark, housing_obs, wage_obs, f"{reports}/housing", panel_path=housing_out)
    wages = run_wages_job(
        spark, wage_obs, housing_obs, f"{reports}/wages", panel_path=wages_out, locations=housing.fit.dictionaries[0])
    return housing.panel.select(
        F.lit("housing").alias("dataset"), "LOCATION", "SUBJECT", "TIME", F.col(HOUSING_VALUE).alias("value")
    ).unionByName(wages.panel.select(
        F.lit("wages").alias("dataset"), "LOCATION", F.lit(None).cast("string").alias("SUBJECT"), "TIME",
        F.col(WAGES_VALUE).alias("value")))
