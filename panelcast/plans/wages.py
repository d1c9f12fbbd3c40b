"""The wages job and its reports.

Wages are encoded with the *housing* location dictionary, so a wage location that
the housing panel does not know cannot be scored; such rows are quarantined with
the reason ``unknown_location`` instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.keys import DEFAULT_SPLIT_SEED
from panelcast.operators.encoding import Dictionary
from panelcast.plans.cleaning import wage_reject_reason
from panelcast.plans.forecast import (
    HORIZON,
    POOLED_TREND_SQL,
    PanelFit,
    fit_wages,
    prepare_wages,
    panel_order,
    wages_grid,
)
from panelcast.plans.housing import TEST_METRICS_SELECT, JobResult
from panelcast.runtime import output_path
from panelcast.sources.csv_io import read_csv, write_csv
from panelcast.sources.schemas import WAGES_PANEL, WAGES_VALUE, WAGES_VALUE_HEADER
from panelcast.sources.tables import Tables

KEYS = ("LOCATION",)


def wages_output(fit: PanelFit, horizon=HORIZON) -> DataFrame:
    """History plus forecast with ``is_forecast``, value column ``value_average_usd``."""
    return fit.panel(wages_grid(fit, horizon), WAGES_VALUE)


def wage_rejects(wage_obs: DataFrame, fit: PanelFit) -> DataFrame:
    """Wage rows the job does not use, with the first rule each breaks."""
    locations = fit.dictionaries[0]
    marked = locations.attach(wage_obs, "LOCATION", how="left")
    return (
        marked.withColumn("reason", wage_reject_reason(F.col(locations.index).isNotNull()))
        .where(F.col("reason").isNotNull())
        .drop(locations.index)
    )


def run_wages_job(
    spark: SparkSession,
    wage_obs: DataFrame,
    housing_obs: DataFrame,
    out_dir: str,
    seed: int = DEFAULT_SPLIT_SEED,
    horizon: tuple[int, int] = HORIZON,
    panel_path: str | None = None,
    locations: Dictionary | None = None,
) -> JobResult:
    """Clean, fit, forecast and publish the wage panel under ``out_dir``.

    Same layout as the housing job: ``panel/`` (CSV, header
    ``LOCATION,TIME,Value (Average - USD)``), ``quarantine/`` and ``report/``.
    ``panel_path`` names another place for the CSV files; ``locations`` is the fitted
    dictionary of ``housing_obs``, if there is one already.
    """
    from panelcast.plans.housing import model_report

    fit = prepare_wages(wage_obs, housing_obs, seed, locations).persisted().fit()
    quarantine_path = f"{out_dir}/quarantine"
    wage_rejects(wage_obs, fit).write.mode("overwrite").parquet(quarantine_path)
    report_path = f"{out_dir}/report"
    model_report(fit).write.mode("overwrite").parquet(report_path)
    panel_path = panel_path or f"{out_dir}/panel"
    write_csv(
        wages_output(fit, horizon).select(
            *KEYS, "TIME", F.col(WAGES_VALUE).alias(WAGES_VALUE_HEADER), "is_forecast"
        ),
        panel_path,
        order=panel_order(KEYS, WAGES_VALUE_HEADER),
        columns=[*KEYS, "TIME", WAGES_VALUE_HEADER],
    )
    published = read_csv(spark, panel_path, WAGES_PANEL).withColumnRenamed(
        WAGES_VALUE_HEADER, WAGES_VALUE
    )
    fit.rows.unpersist()
    return JobResult(fit, published, panel_path, quarantine_path, report_path)


# -- queries over a folder of tables ------------------------------------------------


def wages_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the wages job on the tables under ``root``; return the published rows."""
    t = Tables(spark, root)
    result = run_wages_job(spark, t.wage_obs, t.house_price_obs, output_path(spark, root, "wages_forecast_job"))
    return result.panel


WAGES_OUTPUT_SQL = POOLED_TREND_SQL + """
SELECT LOCATION, TIME, Value AS value_average_usd FROM wage_rows
UNION ALL
SELECT LOCATION, TIME, prediction FROM wage_grid
"""


def wages_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient per standardized feature (location, year) and intercept."""
    t = Tables(spark, root)
    return fit_wages(t.wage_obs, t.house_price_obs).model.report(spark)


WAGES_MODEL_REPORT_SQL = POOLED_TREND_SQL + """
SELECT * FROM (VALUES ('location', (SELECT c1 FROM wage_coef)),
                      ('year', (SELECT c2 FROM wage_coef)),
                      ('intercept', (SELECT c0 FROM wage_coef))) t(term, estimate)
"""


def wages_test_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE and R2 of the wage model on its test rows."""
    t = Tables(spark, root)
    return fit_wages(t.wage_obs, t.house_price_obs).test_metrics()


WAGES_TEST_METRICS_SQL = POOLED_TREND_SQL + TEST_METRICS_SELECT.format(table="wage_scored")


def wages_test_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Label, prediction and residual of every wage test row."""
    t = Tables(spark, root)
    return fit_wages(t.wage_obs, t.house_price_obs).test_residuals()


WAGES_TEST_RESIDUALS_SQL = POOLED_TREND_SQL + """
SELECT LOCATION, TIME, Value AS label, prediction, Value - prediction AS residual
FROM wage_scored WHERE NOT is_train
"""


def wages_forecast_grid(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows only: valid wage locations x 2022-2030."""
    t = Tables(spark, root)
    fit = fit_wages(t.wage_obs, t.house_price_obs)
    return wages_grid(fit).select(*KEYS, "TIME", "prediction")


WAGES_FORECAST_GRID_SQL = POOLED_TREND_SQL + """
SELECT LOCATION, TIME, prediction FROM wage_grid
"""

