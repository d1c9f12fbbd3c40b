"""The housing job and its reports.

``run_housing_job`` is the end-to-end batch job: read the raw tables with their
declared schemas, quarantine rejected annual rows, fit the pooled trend, score
the wage-location x subject x year grid and publish history plus forecast as one
sorted CSV folder, with the model report and test metrics beside it.

The other functions of ``(spark, root)`` are the job's reports; each refits the
model from the tables under ``root`` (the fit is deterministic).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.keys import DEFAULT_SPLIT_SEED
from panelcast.plans.cleaning import housing_rejects
from panelcast.plans.forecast import (
    HORIZON,
    POOLED_TREND_SQL,
    PanelFit,
    pooled_trend_sql,
    fit_housing,
    housing_grid,
    panel_order,
    prepare_housing,
)
from panelcast.runtime import output_path
from panelcast.sources.csv_io import read_csv, write_csv
from panelcast.sources.schemas import HOUSING_PANEL, HOUSING_VALUE, HOUSING_VALUE_HEADER
from panelcast.sources.tables import Tables

KEYS = ("LOCATION", "SUBJECT")


@dataclass
class JobResult:
    """What a forecast job published, and where."""

    fit: PanelFit
    panel: DataFrame  # the published rows, read back from the CSV folder
    panel_path: str
    quarantine_path: str
    report_path: str


def housing_output(fit: PanelFit, wage_obs: DataFrame, horizon=HORIZON) -> DataFrame:
    """History plus forecast with ``is_forecast``, value column ``value_housing_idx2015``."""
    return fit.panel(housing_grid(fit, wage_obs, horizon), HOUSING_VALUE)


def run_housing_job(
    spark: SparkSession,
    housing_obs: DataFrame,
    wage_obs: DataFrame,
    out_dir: str,
    seed: int = DEFAULT_SPLIT_SEED,
    horizon: tuple[int, int] = HORIZON,
    panel_path: str | None = None,
) -> JobResult:
    """Clean, fit, forecast and publish the housing panel under ``out_dir``.

    Writes ``panel/`` (CSV, header ``LOCATION,SUBJECT,TIME,Value (Housing - IDX2015)``,
    sorted by keys and year), ``quarantine/`` (rejected annual rows with a
    reason, Parquet) and ``report/`` (coefficients, intercept and test metrics,
    Parquet).  ``panel_path`` names another place for the CSV files.  Every folder is replaced; the output depends only on the input,
    so a rerun after a stop publishes the same rows.
    """
    quarantine_path = f"{out_dir}/quarantine"
    housing_rejects(housing_obs).write.mode("overwrite").parquet(quarantine_path)
    fit = prepare_housing(housing_obs, seed).persisted().fit()
    report_path = f"{out_dir}/report"
    model_report(fit).write.mode("overwrite").parquet(report_path)
    panel = housing_output(fit, wage_obs, horizon)
    panel_path = panel_path or f"{out_dir}/panel"
    write_csv(
        panel.select(*KEYS, "TIME", F.col(HOUSING_VALUE).alias(HOUSING_VALUE_HEADER), "is_forecast"),
        panel_path,
        order=panel_order(KEYS, HOUSING_VALUE_HEADER),
        columns=[*KEYS, "TIME", HOUSING_VALUE_HEADER],
    )
    published = read_csv(spark, panel_path, HOUSING_PANEL).withColumnRenamed(
        HOUSING_VALUE_HEADER, HOUSING_VALUE
    )
    fit.rows.unpersist()
    return JobResult(fit, published, panel_path, quarantine_path, report_path)


def model_report(fit: PanelFit) -> DataFrame:
    """Coefficients, intercept and test metrics in one long table ``(item, value)``."""
    spark = fit.spark
    coefficients = fit.model.report(spark).select(
        F.concat(F.lit("coef_"), "term").alias("item"), F.col("estimate").alias("value")
    )
    metrics = fit.test_metrics().select(
        F.expr(
            "stack(4, 'n_test', CAST(n_test AS DOUBLE), 'mse', mse, 'rmse', rmse, 'r2', r2)"
        ).alias("item", "value")
    )
    return coefficients.unionByName(metrics)


# -- queries over a folder of tables ------------------------------------------------


def housing_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the housing job on the tables under ``root``; return the published rows."""
    t = Tables(spark, root)
    result = run_housing_job(
        spark, t.house_price_obs, t.wage_obs, output_path(spark, root, "housing_forecast_job")
    )
    return result.panel


HOUSING_OUTPUT_SQL = POOLED_TREND_SQL + """
SELECT LOCATION, SUBJECT, TIME, Value AS value_housing_idx2015 FROM housing_rows
UNION ALL
SELECT LOCATION, SUBJECT, TIME, prediction FROM housing_grid
"""


def housing_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient per standardized feature (location, subject, year) and intercept."""
    return fit_housing(Tables(spark, root).house_price_obs).model.report(spark)


HOUSING_MODEL_REPORT_SQL = POOLED_TREND_SQL + """
SELECT * FROM (VALUES ('location', (SELECT c1 FROM housing_coef)),
                      ('subject', (SELECT c2 FROM housing_coef)),
                      ('year', (SELECT c3 FROM housing_coef)),
                      ('intercept', (SELECT c0 FROM housing_coef))) t(term, estimate)
"""


def housing_test_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE and R2 of the housing model on its test rows."""
    return fit_housing(Tables(spark, root).house_price_obs).test_metrics()


TEST_METRICS_SELECT = """
SELECT count(*) AS n_test, avg((Value - prediction) * (Value - prediction)) AS mse,
       sqrt(avg((Value - prediction) * (Value - prediction))) AS rmse,
       CASE WHEN var_pop(Value) > 0
            THEN 1 - avg((Value - prediction) * (Value - prediction)) / var_pop(Value) END AS r2
FROM {table} WHERE NOT is_train
"""
HOUSING_TEST_METRICS_SQL = POOLED_TREND_SQL + TEST_METRICS_SELECT.format(table="housing_scored")


def housing_test_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Label, prediction and residual of every housing test row, with its keys."""
    return fit_housing(Tables(spark, root).house_price_obs).test_residuals()


HOUSING_TEST_RESIDUALS_SQL = POOLED_TREND_SQL + """
SELECT LOCATION, SUBJECT, TIME, Value AS label, prediction, Value - prediction AS residual
FROM housing_scored WHERE NOT is_train
"""


def housing_history_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Fitted value of every valid annual row, training and test alike."""
    fit = fit_housing(Tables(spark, root).house_price_obs)
    return fit.scored().select(
        *KEYS, "TIME", F.col("Value").alias("value"), "prediction", "is_train"
    )


HOUSING_HISTORY_PREDICTIONS_SQL = POOLED_TREND_SQL + """
SELECT LOCATION, SUBJECT, TIME, Value AS value, prediction, is_train FROM housing_scored
"""


def housing_forecast_grid(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows only: wage locations x housing subjects x 2022-2030."""
    t = Tables(spark, root)
    fit = fit_housing(t.house_price_obs)
    return housing_grid(fit, t.wage_obs).select(*KEYS, "TIME", "prediction")


HOUSING_FORECAST_GRID_SQL = POOLED_TREND_SQL + """
SELECT LOCATION, SUBJECT, TIME, prediction FROM housing_grid
"""


def housing_output_top_rows(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The first ``k`` rows of the housing output in key order, numbered from 1.

    Planned as a top-k (each partition keeps its best ``k``), so only ``k`` rows
    per partition ever move.
    """
    t = Tables(spark, root)
    fit = fit_housing(t.house_price_obs)
    order = panel_order(KEYS, HOUSING_VALUE)
    top = housing_output(fit, t.wage_obs).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        *KEYS, "TIME", HOUSING_VALUE,
    )


HOUSING_OUTPUT_TOP_ROWS_SQL = POOLED_TREND_SQL + """
SELECT CAST(row_number() OVER (ORDER BY LOCATION, SUBJECT, TIME, f, v) AS INTEGER) AS position,
       LOCATION, SUBJECT, TIME, v AS value_housing_idx2015
FROM (
  SELECT LOCATION, SUBJECT, TIME, false AS f, Value AS v FROM housing_rows
  UNION ALL SELECT LOCATION, SUBJECT, TIME, true, prediction FROM housing_grid
)
ORDER BY position LIMIT 100
"""


def forecast_history_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the housing output present both as history and as forecast."""
    t = Tables(spark, root)
    fit = fit_housing(t.house_price_obs)
    first, last = HORIZON
    history = (
        fit.rows.where(F.col("TIME").between(first, last))
        .groupBy(*KEYS, "TIME")
        .agg(F.count(F.lit(1)).alias("history_rows"), F.avg("Value").alias("history_mean"))
    )
    grid = housing_grid(fit, t.wage_obs).select(*KEYS, "TIME", F.col("prediction").alias("forecast"))
    return history.join(grid, [*KEYS, "TIME"]).select(
        *KEYS, "TIME", "history_rows", "history_mean", "forecast"
    )


FORECAST_HISTORY_OVERLAP_SQL = POOLED_TREND_SQL + """
SELECT h.LOCATION, h.SUBJECT, h.TIME, h.history_rows, h.history_mean, g.prediction AS forecast
FROM (SELECT LOCATION, SUBJECT, TIME, count(*) AS history_rows, avg(Value) AS history_mean
      FROM housing_rows GROUP BY ALL) h
JOIN housing_grid g ON h.LOCATION = g.LOCATION AND h.SUBJECT = g.SUBJECT AND h.TIME = g.TIME
"""


def scaled_housing_features(spark: SparkSession, root: str) -> DataFrame:
    """z-scores of location index, subject index and year for every valid row."""
    data = prepare_housing(Tables(spark, root).house_price_obs)
    scaler = data.fit().model.scaler
    return data.rows.select(
        *KEYS, "TIME",
        scaler.z(0).alias("z_location"),
        scaler.z(1).alias("z_subject"),
        scaler.z(2).alias("z_year"),
        F.col("Value").alias("value"),
    )


SCALED_HOUSING_FEATURES_SQL = POOLED_TREND_SQL + """
SELECT LOCATION, SUBJECT, TIME, z1 AS z_location, z2 AS z_subject, z3 AS z_year, Value AS value
FROM housing_z
"""


def housing_backtest(spark: SparkSession, root: str, last_train_year: int = 2017) -> DataFrame:
    """Time-ordered holdout: fit on years up to ``last_train_year``, score later years."""
    data = prepare_housing(Tables(spark, root).house_price_obs)
    fit = data.fit(F.col("TIME") <= last_train_year)
    e = F.col("Value") - F.col("prediction")
    return (
        fit.scored()
        .where(F.col("TIME") > last_train_year)
        .groupBy(F.col("TIME").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(e * e).alias("mse"),
            F.avg(F.when(F.col("Value") != 0, F.abs(e) / F.abs(F.col("Value")))).alias(
                "mean_abs_pct_error"
            ),
        )
        .select("year", "n_rows", "mse", F.sqrt("mse").alias("rmse"), "mean_abs_pct_error")
    )


HOUSING_BACKTEST_SQL = pooled_trend_sql(housing_fit_rows="TIME <= 2017") + """
SELECT TIME AS year, count(*) AS n_rows, avg((Value - prediction) * (Value - prediction)) AS mse,
       sqrt(avg((Value - prediction) * (Value - prediction))) AS rmse,
       avg(CASE WHEN Value <> 0 THEN abs(Value - prediction) / abs(Value) END) AS mean_abs_pct_error
FROM housing_scored WHERE TIME > 2017 GROUP BY TIME
"""


def export_panel_csv(spark: SparkSession, root: str) -> DataFrame:
    """Publish the housing and wage outputs as CSV and return the housing file read back."""
    from panelcast.plans.wages import run_wages_job

    t = Tables(spark, root)
    base = output_path(spark, root, "export_panel_csv")
    housing = run_housing_job(spark, t.house_price_obs, t.wage_obs, f"{base}/housing")
    run_wages_job(spark, t.wage_obs, t.house_price_obs, f"{base}/wages", locations=housing.fit.dictionaries[0])
    return housing.panel
