"""Properties the pooled recipe must keep on real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcast.plans import forecast as fc
from panelcast.plans.housing import housing_output
from panelcast.plans.wages import wages_output
from panelcast.sources.tables import Tables


@pytest.fixture(scope="module")
def fits(spark, small_root):
    t = Tables(spark, small_root)
    return t, fc.fit_housing(t.house_price_obs), fc.fit_wages(t.wage_obs, t.house_price_obs)


def test_imputation_keeps_the_mean(fits):
    _, housing, wages = fits
    for fit in (housing, wages):
        mean = fit.rows.agg(F.avg("Value")).first()[0]
        assert mean == pytest.approx(fit.data.fill_value, rel=1e-12)
        assert fit.rows.where(F.col("Value").isNull()).count() == 0


def test_scaled_features_have_mean_zero_and_unit_deviation(fits):
    _, housing, wages = fits
    for fit in (housing, wages):
        scaler = fit.model.scaler
        zs = [scaler.z(i).alias(f"z{i}") for i in range(len(scaler.features))]
        scaled = fit.rows.select(*zs)
        for i, std in enumerate(scaler.stds):
            mean, dev = scaled.agg(F.avg(f"z{i}"), F.stddev_samp(f"z{i}")).first()
            assert mean == pytest.approx(0.0, abs=1e-9)
            assert dev == pytest.approx(1.0 if std > 0 else 0.0, abs=1e-9)


def test_training_residuals_sum_to_zero(fits):
    _, housing, wages = fits
    for fit in (housing, wages):
        scored = fit.scored().where("is_train")
        total, scale = scored.agg(F.sum(F.col("Value") - F.col("prediction")), F.sum(F.abs("Value"))).first()
        assert abs(total) <= 1e-9 * scale


def test_output_rows_are_history_plus_grid(fits):
    t, housing, wages = fits
    grid = fc.housing_grid(housing, t.wage_obs).count()
    assert housing_output(housing, t.wage_obs).count() == housing.data.n_rows + grid
    assert wages_output(wages).count() == wages.data.n_rows + fc.wages_grid(wages).count()


def test_split_is_disjoint_and_complete(fits):
    _, housing, _ = fits
    sides = {r[0]: r[1] for r in housing.rows.groupBy("is_train").count().collect()}
    assert set(sides) <= {True, False} and sum(sides.values()) == housing.data.n_rows
