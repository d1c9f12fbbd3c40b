"""Score files that are not loaded yet with a saved housing model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.saved_models import SavedModel, load_model, save_model
from panelcast.plans.cleaning import annual_housing_rows
from panelcast.plans.feeds import FEED_PIECES_SQL, pending_lines
from panelcast.plans.forecast import POOLED_TREND_SQL, fit_housing
from panelcast.runtime import output_path
from panelcast.sources.feeds import HOUSING_LAYOUT, parse_lines, typed_rows
from panelcast.sources.tables import Tables


def save_housing_model(housing_obs: DataFrame, folder: str) -> None:
    """Fit the pooled housing trend and save it with its dictionaries below ``folder``."""
    fit = fit_housing(housing_obs)
    save_model(fit.model, fit.dictionaries, folder)


def score_observations(model: SavedModel, obs: DataFrame) -> DataFrame:
    """Prediction and residual of every valid annual row of parsed housing lines."""
    rows = annual_housing_rows(obs, ("DELIVERY_ID", "LINE_NO"))
    return model.score(rows).select(
        "DELIVERY_ID", "LINE_NO", "LOCATION", "SUBJECT", "TIME", F.col("Value").alias("value"), "prediction",
        (F.col("Value") - F.col("prediction")).alias("residual"))


def score_pending_feeds(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """How far the annual housing rows of pending files lie off the model's predictions.

    ``model_dir`` names a model saved before, which is used as it is.  By default the
    model is fitted on the loaded observations, saved, and read back.
    """
    t = Tables(spark, root)
    if model_dir is None:
        model_dir = output_path(spark, root, "housing_model")
        save_housing_model(t.house_price_obs, model_dir)
    parsed = typed_rows(parse_lines(pending_lines(t, "housing"), HOUSING_LAYOUT), HOUSING_LAYOUT)
    return score_observations(load_model(spark, model_dir), parsed)


SCORE_PENDING_FEEDS_SQL = POOLED_TREND_SQL + "," + FEED_PIECES_SQL.lstrip().removeprefix("WITH") + """
, pending AS (
  SELECT DELIVERY_ID, LINE_NO, f1 AS LOCATION, f2 AS SUBJECT, TRY_CAST(trim(f5) AS INTEGER) AS TIME, CAST(f6 AS DOUBLE) AS value
  FROM judged WHERE DATASET = 'housing' AND reason IS NULL AND f4 = 'A' AND regexp_matches(trim(f5), '^[+-]?[0-9]+$')
)
SELECT p.*, value - prediction AS residual FROM (
  SELECT p.*, c0 + c1 * CASE WHEN s1 > 0 THEN (l.location_index - m1) / s1 ELSE 0 END
                 + c2 * CASE WHEN s2 > 0 THEN (s.subject_index - m2) / s2 ELSE 0 END
                 + c3 * CASE WHEN s3 > 0 THEN (p.TIME - m3) / s3 ELSE 0 END AS prediction
  FROM pending p LEFT JOIN location_dictionary l ON p.LOCATION = l.LOCATION
    LEFT JOIN subject_dictionary s ON p.SUBJECT = s.SUBJECT, housing_scaling, housing_coef
  WHERE p.TIME BETWEEN 1950 AND 2100 AND p.LOCATION IS NOT NULL AND p.SUBJECT IS NOT NULL AND NOT coalesce(isnan(value), false)
) p
"""
