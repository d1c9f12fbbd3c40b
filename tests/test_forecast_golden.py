"""The pooled trend recipe on two tiny hand-made panels with known answers.

Values below were worked out independently with NumPy for a fit and evaluation
on all rows (no split) and a 2022-2030 horizon.  Location ``AAA`` is the most
frequent wage location but ties in housing, which catches a dictionary fitted on
the wrong table; ``CCC`` exists only in housing, so it gets no forecast.
"""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from panelcast.functions.stats import pearson
from panelcast.operators.regression import regression_metrics
from panelcast.plans import forecast as fc
from panelcast.plans.housing import housing_output
from panelcast.plans.wages import wages_output
from panelcast.sources.schemas import HOUSE_PRICE_OBS, WAGE_OBS
from panelcast.sources.tables import Tables

TOL = 1e-6

WAGES = [
    ("AAA", 2019, 100.0), ("AAA", 2020, 110.0), ("AAA", 2021, None), ("AAA", 2022, 130.0),
    ("BBB", 2019, 200.0), ("BBB", 2020, 215.0), ("BBB", 2021, 235.0),
]
HOUSING = [
    ("AAA", "REAL", "A", "2020", 100.0), ("AAA", "REAL", "A", "2021", 104.0),
    ("AAA", "NOMINAL", "A", "2021", None), ("BBB", "REAL", "A", "2020", 110.0),
    ("BBB", "REAL", "A", "2021", 115.0), ("BBB", "REAL", "A", "2022", 121.0),
    ("BBB", "NOMINAL", "A", "2022", 130.0), ("CCC", "REAL", "A", "2020", 90.0),
    ("CCC", "NOMINAL", "A", "2020", 97.0), ("CCC", "NOMINAL", "A", "2021", 105.0),
    ("CCC", "REAL", "Q", "2020-Q1", 500.0), ("CCC", "REAL", "Q", "2020-Q2", 600.0),
]


@pytest.fixture(scope="module")
def tables(spark):
    wage_rows = [(loc, "USD", t, v, None, 1) for loc, t, v in WAGES]
    house_rows = [(loc, s, "IDX2015", f, t, v, None, 2) for loc, s, f, t, v in HOUSING]
    return spark.createDataFrame(wage_rows, WAGE_OBS), spark.createDataFrame(house_rows, HOUSE_PRICE_OBS)


@pytest.fixture(scope="module")
def wage_fit(tables):
    wage_obs, house_obs = tables
    return fc.prepare_wages(wage_obs, house_obs).fit(F.lit(True))


@pytest.fixture(scope="module")
def house_fit(tables):
    _, house_obs = tables
    return fc.prepare_housing(house_obs).fit(F.lit(True))


def _close(a, b):
    return a == pytest.approx(b, abs=TOL)


def test_cleaning_and_imputation(wage_fit, house_fit):
    assert wage_fit.data.n_rows == 7 and _close(wage_fit.data.fill_value, 165.0)
    assert house_fit.data.n_rows == 10 and _close(house_fit.data.fill_value, 108.0)


def test_dictionaries_come_from_annual_housing(wage_fit, house_fit):
    locations = {r["LOCATION"]: r["location_index"] for r in house_fit.dictionaries[0].table.collect()}
    subjects = {r["SUBJECT"]: r["subject_index"] for r in house_fit.dictionaries[1].table.collect()}
    assert locations == {"BBB": 0.0, "AAA": 1.0, "CCC": 2.0}
    assert subjects == {"REAL": 0.0, "NOMINAL": 1.0}
    wage_locations = {r["LOCATION"]: r["location_index"] for r in wage_fit.dictionaries[0].table.collect()}
    assert wage_locations == locations


def test_scaling_statistics(wage_fit, house_fit):
    s = wage_fit.model.scaler
    assert all(map(_close, s.means, [0.571429, 2020.285714]))
    assert all(map(_close, s.stds, [0.534522, 1.112697]))
    s = house_fit.model.scaler
    assert all(map(_close, s.means, [0.9, 0.4, 2020.8]))
    assert all(map(_close, s.stds, [0.875595, 0.516398, 0.788811]))


def test_correlations(wage_fit, house_fit):
    for fit, year_corr, loc_corr in [(wage_fit, 0.084173, -0.905299), (house_fit, 0.840027, -0.821634)]:
        row = fit.rows.agg(pearson("Value", "TIME"), pearson("Value", "location_index")).first()
        assert _close(row[0], year_corr) and _close(row[1], loc_corr)


def test_coefficients(wage_fit, house_fit):
    assert all(map(_close, wage_fit.model.coefficients, [-52.434110, 17.087851]))
    assert _close(wage_fit.model.intercept, 165.0)
    assert all(map(_close, house_fit.model.coefficients, [-8.448724, 3.596665, 4.725944]))
    assert _close(house_fit.model.intercept, 108.0)


def test_residuals_and_metrics(wage_fit, house_fit):
    for fit, first_key, residual, mse, rmse, r2 in [
        (wage_fit, ("AAA", 2019), -3.214286, 204.931973, 14.315445, 0.916110),
        (house_fit, ("AAA", "REAL", 2020), 0.543860, 3.156140, 1.776553, 0.974547),
    ]:
        scored = fit.scored()
        cond = F.lit(True)
        for col, value in zip(list(fit.keys) + ["TIME"], first_key):
            cond = cond & (F.col(col) == value)
        row = scored.where(cond).select((F.col("Value") - F.col("prediction")).alias("e")).first()
        assert _close(row["e"], residual)
        m = regression_metrics(scored, "Value", "prediction").first()
        assert m["n_test"] == fit.data.n_rows
        assert _close(m["mse"], mse) and _close(m["rmse"], rmse) and _close(m["r2"], r2)
        assert _close(m["rmse"] ** 2, m["mse"])


def test_wage_forecast_and_output(wage_fit):
    grid = fc.wages_grid(wage_fit)
    assert grid.count() == 18
    value = {(r["LOCATION"], r["TIME"]): r["prediction"] for r in grid.collect()}
    assert _close(value[("AAA", 2022)], 149.285714)
    assert _close(value[("BBB", 2030)], 370.238095)
    out = wages_output(wage_fit)
    assert out.count() == 25
    twice = out.groupBy("LOCATION", "TIME").count().where("count > 1").collect()
    assert [(r["LOCATION"], r["TIME"]) for r in twice] == [("AAA", 2022)]


def test_housing_forecast_and_output(tables, house_fit):
    wage_obs, _ = tables
    grid = fc.housing_grid(house_fit, wage_obs)
    assert grid.count() == 36
    assert grid.where(F.col("LOCATION") == "CCC").count() == 0
    value = {(r["LOCATION"], r["SUBJECT"], r["TIME"]): r["prediction"] for r in grid.collect()}
    assert _close(value[("BBB", "REAL", 2022)], 121.087719)
    assert _close(value[("AAA", "NOMINAL", 2030)], 166.333333)
    out = housing_output(house_fit, wage_obs)
    assert out.count() == 46
    twice = sorted(
        (r["LOCATION"], r["SUBJECT"], r["TIME"])
        for r in out.groupBy("LOCATION", "SUBJECT", "TIME").count().where("count > 1").collect()
    )
    assert twice == [("BBB", "NOMINAL", 2022), ("BBB", "REAL", 2022)]


def test_fit_agrees_with_mllib_on_the_housing_panel(spark, small_root):
    """The one-aggregate fit gives MLlib's answer for the same scaled features and rows."""
    data = fc.prepare_housing(Tables(spark, small_root).house_price_obs)
    fit = data.fit()
    features = ["location_index", "subject_index", "TIME"]
    rows = data.rows.withColumn("TIME", F.col("TIME").cast("double"))
    scaling = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="z", withMean=True, withStd=True),
    ]).fit(rows)
    scaled = scaling.transform(rows)
    model = LinearRegression(featuresCol="z", labelCol="Value", solver="normal").fit(scaled.where("is_train"))
    assert list(model.coefficients) == pytest.approx(list(fit.model.coefficients), rel=1e-6, abs=1e-6)
    assert model.intercept == pytest.approx(fit.model.intercept, rel=1e-9)
