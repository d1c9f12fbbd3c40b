"""Pooled ordinary least squares on standardized features.

The fit is one aggregate over the table: per-feature mean and sample standard
deviation over all rows (the frozen scaling statistics), and over the training
rows the means and population covariances of features and label.  Spark merges
these moments with numerically stable partial aggregates, so years near 2000 and
huge row counts lose no precision.  Only the k x k covariance matrix reaches the
driver, where the normal equations are solved; predictions are plain column
arithmetic with the coefficients as literals, so scoring stays in generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaler:
    """Frozen per-feature mean and sample standard deviation."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]  # 0.0 for a constant (or single-row) feature

    def z(self, i: int, df_col: Column | None = None) -> Column:
        """Standardized value of feature ``i``; 0 when the feature is constant."""
        c = df_col if df_col is not None else F.col(self.features[i])
        if self.stds[i] == 0.0:
            return F.lit(0.0)
        return (c.cast("double") - F.lit(self.means[i])) / F.lit(self.stds[i])


@dataclass(frozen=True)
class LinearModel:
    """``label ~ intercept + sum(coef_i * z_i)`` with ``z`` from ``scaler``."""

    scaler: Scaler
    terms: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    n_train: int

    def predict(self, **values: Column) -> Column:
        """The fitted value; ``values`` stand in for features that are not columns of that name."""
        expr = F.lit(self.intercept)
        for i, b in enumerate(self.coefficients):
            if b != 0.0:
                expr = expr + F.lit(b) * self.scaler.z(i, values.get(self.scaler.features[i]))
        return expr

    def report(self, spark) -> DataFrame:
        rows = [(t, float(b)) for t, b in zip(self.terms, self.coefficients)]
        rows.append(("intercept", float(self.intercept)))
        return spark.createDataFrame(rows, "term string, estimate double")


class EmptyTrainingSet(ValueError):
    """Raised when no row is left to fit on."""


def fit_linear(
    df: DataFrame,
    features: list[str],
    label: str,
    train: Column,
    terms: list[str] | None = None,
) -> LinearModel:
    """Fit OLS with intercept of ``label`` on standardized ``features``.

    Scaling statistics come from all rows of ``df``; the fit uses rows where
    ``train`` holds.  Labels must be numbers: a NULL or NaN label in the training
    rows is an error, not silently skipped.
    """
    k = len(features)
    x = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    t = train
    xt = [F.when(t, c) for c in x]
    yt = F.when(t, y)
    aggs = [F.avg(c) for c in x] + [F.stddev_samp(c) for c in x]
    aggs += [
        F.count(F.when(t, F.lit(1))),
        F.count(F.when(t & (y.isNull() | F.isnan(y)), F.lit(1))),
        F.avg(yt),
    ]
    aggs += [F.avg(c) for c in xt]
    aggs += [F.covar_pop(xt[i], xt[j]) for i in range(k) for j in range(i, k)]
    aggs += [F.covar_pop(xt[i], yt) for i in range(k)]
    row = df.agg(*aggs).first()
    vals = list(row)
    means, stds = vals[:k], vals[k:2 * k]
    n_train, n_bad, y_mean = vals[2 * k], vals[2 * k + 1], vals[2 * k + 2]
    x_mean = vals[2 * k + 3:3 * k + 3]
    pos = 3 * k + 3
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = vals[pos] or 0.0
            pos += 1
    cxy = np.array([v or 0.0 for v in vals[pos:pos + k]])
    if not n_train:
        raise EmptyTrainingSet("no training rows: cannot fit the regression")
    if n_bad:
        raise ValueError(f"{n_bad} training rows have a NULL or NaN label '{label}'")

    stds = [float(s) if s is not None and s > 0 else 0.0 for s in stds]
    means = [float(m) if m is not None else 0.0 for m in means]
    scaler = Scaler(tuple(features), tuple(means), tuple(stds))
    live = [i for i in range(k) if stds[i] > 0.0]
    coef = np.zeros(k)
    if live:
        s = np.array([stds[i] for i in live])
        cz = cov[np.ix_(live, live)] / np.outer(s, s)
        czy = cxy[live] / s
        # Least squares with the minimum-norm answer: exact for full-rank input,
        # and still gives the fitted values when features are collinear.
        beta, *_ = np.linalg.lstsq(cz, czy, rcond=None)
        coef[live] = beta
    zbar = np.array([
        (x_mean[i] - means[i]) / stds[i] if stds[i] > 0.0 else 0.0 for i in range(k)
    ])
    intercept = float(y_mean - coef @ zbar)
    return LinearModel(
        scaler, tuple(terms or features), tuple(float(b) for b in coef), intercept, int(n_train)
    )


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``n_test, mse, rmse, r2`` over the rows of ``scored``.

    ``r2 = 1 - mse / var_pop(label)`` may be negative; it is NULL when the labels
    are constant, and all metrics are NULL when there is no row.
    """
    e = F.col(label) - F.col(prediction)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(e * e).alias("mse"),
        F.var_pop(label).alias("_var"),
    )
    return stats.select(
        "n_test",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var")).alias("r2"),
    )
