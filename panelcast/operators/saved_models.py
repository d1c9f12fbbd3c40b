"""Fitted panel models as tables, so that a later session can score without fitting.

Below its folder a model has one table per dictionary and one of coefficients with the
frozen scaling of their features.  Each save writes new dictionaries first and then
appends its coefficients in one commit, which makes the model count; the last one saved
is loaded.  A stop in between leaves the earlier model in place.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.encoding import Dictionary
from panelcast.operators.regression import LinearModel, Scaler

_MODEL = """saved_at timestamp, version string, intercept double, n_train long,
terms array<struct<term: string, feature: string, coefficient: double, mean: double, stddev: double>>,
dictionaries array<struct<label: string, feature: string>>"""


@dataclass(frozen=True)
class SavedModel:
    """A linear model with the dictionaries that encode its keys."""

    model: LinearModel
    dictionaries: tuple[Dictionary, ...]

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``, NULL where a dictionary does not know the label."""
        known = F.lit(True)
        for d in self.dictionaries:
            rows = d.attach(rows)
            known = known & F.col(d.index).isNotNull()
        return rows.withColumn("prediction", F.when(known, self.model.predict())).drop(*[d.index for d in self.dictionaries])


def save_model(model: LinearModel, dictionaries: tuple[Dictionary, ...], folder: str) -> None:
    """Save a fitted model and its dictionaries below ``folder``."""
    spark = dictionaries[0].table.sparkSession
    version = uuid.uuid4().hex
    for d in dictionaries:
        d.table.write.parquet(f"{folder}/dictionaries/{version}/{d.label}")
    s = model.scaler
    terms = list(zip(model.terms, s.features, model.coefficients, s.means, s.stds, strict=True))
    row = (None, version, model.intercept, model.n_train, terms, [(d.label, d.index) for d in dictionaries])
    spark.createDataFrame([row], _MODEL).withColumn("saved_at", F.current_timestamp()).coalesce(1).write.mode(
        "append").parquet(f"{folder}/models")


def load_model(spark: SparkSession, folder: str) -> SavedModel:
    """The model saved last below ``folder``."""
    row = spark.read.schema(_MODEL).parquet(f"{folder}/models").orderBy(F.desc("saved_at"), "version").first()
    terms, features, coefficients, means, stds = zip(*row.terms, strict=True)
    model = LinearModel(Scaler(features, means, stds), terms, coefficients, row.intercept, row.n_train)
    return SavedModel(model, tuple(
        Dictionary(spark.read.parquet(f"{folder}/dictionaries/{row.version}/{d.label}"), d.label, d.feature)
        for d in row.dictionaries))
