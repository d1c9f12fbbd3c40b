"""The best of three models for every housing series, chosen on years it had not seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.encoding import count_labels, fit_dictionary
from panelcast.operators.regression import fit_linear
from panelcast.operators.saved_models import SavedModel
from panelcast.plans.forecast import HORIZON, LOCATION_INDEX, SUBJECT_INDEX
from panelcast.plans.panels import SERIES, annual_index_rows
from panelcast.runtime import stored
from panelcast.sources.tables import Tables

LAST_TRAIN_YEAR = 2017
# In this order models win ties; errors this close to each other, relatively, are a tie.
MODELS = ("last", "trend", "pooled")
TIE = 1e-9


def fit_pooled(rows: DataFrame) -> SavedModel | None:
    """One trend for all series on location index, subject index and year; None without rows."""
    if rows.isEmpty():
        return None
    dictionaries = (
        fit_dictionary(count_labels(rows, "LOCATION"), "LOCATION", LOCATION_INDEX),
        fit_dictionary(count_labels(rows, "SUBJECT"), "SUBJECT", SUBJECT_INDEX),
    )
    encoded = rows
    for d in dictionaries:
        encoded = d.attach(encoded, how="inner")
    return SavedModel(fit_linear(encoded, [LOCATION_INDEX, SUBJECT_INDEX, "year"], "value", F.lit(True)), dictionaries)


def _fitted(name: str, train: Column) -> list[Column]:
    """Last value and least-squares line of a series over the rows where ``train`` holds."""
    value = F.when(train, F.col("value"))
    return [
        F.max(F.when(train, F.struct("year", "value")))["value"].alias(f"{name}_last"),
        F.regr_slope(value, F.col("year")).alias(f"{name}_slope"),
        F.regr_intercept(value, F.col("year")).alias(f"{name}_intercept"),
    ]


def _with_pooled(series: DataFrame, pooled: SavedModel | None, name: str) -> DataFrame:
    """Add the pooled model's line of each series: its value in year 0 and its yearly step."""
    if pooled is None:
        return series.withColumns({f"{name}_base": F.lit(None).cast("double"), f"{name}_step": F.lit(None).cast("double")})
    at = pooled.score(series.withColumn("year", F.lit(0))).withColumnRenamed("prediction", f"{name}_base")
    step = pooled.model.coefficients[2] / (pooled.model.scaler.stds[2] or 1.0)
    return at.drop("year").withColumn(f"{name}_step", F.lit(step))


def _prediction(name: str, model: str, year: Column) -> Column:
    if model == "last":
        return F.col(f"{name}_last")
    base, step = ("intercept", "slope") if model == "trend" else ("base", "step")
    return F.col(f"{name}_{base}") + F.col(f"{name}_{step}") * year


def _mean_error(model: str) -> Column:
    """Mean absolute error over a series' later years, NULL if there are none or the model has no prediction."""
    total = F.aggregate("later", F.lit(0.0), lambda total, at: total + F.abs(at.value - _prediction("early", model, at.year)))
    return total / F.when(F.size("later") > 0, F.size("later"))


def best_models(rows: DataFrame, last_train_year: int = LAST_TRAIN_YEAR, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """Forecast of each series by the model with the smallest mean absolute error on later years.

    ``rows`` holds one ``value`` per LOCATION, SUBJECT and ``year``.  The models are fitted
    on years up to ``last_train_year`` and the winner again on all.  A series without later
    years, or that no model can predict, repeats its last value and has no ``mae``.
    """
    early = F.col("year") <= last_train_year
    later = F.collect_list(F.when(~early, F.struct("year", "value"))).alias("later")
    series = rows.groupBy(*SERIES).agg(*_fitted("early", early), *_fitted("all", F.lit(True)), later)
    series = _with_pooled(series, fit_pooled(rows.where(early)), "early")
    series = _with_pooled(series, fit_pooled(rows), "all")
    judged = series.select("*", F.array(*[_mean_error(m) for m in MODELS]).alias("errors")).withColumn("least", F.array_min("errors"))
    place = F.coalesce(F.array_position(F.transform("errors", lambda e: F.coalesce(e <= F.col("least") * (1 + TIE), F.lit(False))), True), F.lit(0))
    chosen = judged.withColumn("place", F.greatest(place, F.lit(1)).cast("int")).withColumns({
        "model": F.element_at(F.array(*[F.lit(m) for m in MODELS]), F.col("place")),
        "mae": F.when(F.col("least").isNotNull(), F.element_at("errors", F.col("place"))),
        "year": F.explode(F.sequence(F.lit(horizon[0]), F.lit(horizon[1])))})
    value = F.element_at(F.array(*[_prediction("all", m, F.col("year")) for m in MODELS]), F.col("place"))
    return chosen.select(*SERIES, "year", "model", "mae", value.alias("value"))


def best_model_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast every current annual housing series with the model that predicts it best."""
    rows = annual_index_rows(Tables(spark, root)).where("LOCATION IS NOT NULL AND SUBJECT IS NOT NULL")
    return best_models(stored(rows, "annual_series"))
