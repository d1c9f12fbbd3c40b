"""Results do not depend on ANSI mode: casts and divisions are written to be safe."""

from __future__ import annotations

import pytest

from panelcast.plans import deliveries, feeds, housing, panels, preparation, quality
from tests.oracle import assert_same

CASES = [
    (housing.housing_forecast_job, housing.HOUSING_OUTPUT_SQL),
    (preparation.measure_correlations, preparation.MEASURE_CORRELATIONS_SQL),
    (preparation.input_profile, preparation.INPUT_PROFILE_SQL),
    (feeds.parse_feed_housing, feeds.PARSE_FEED_HOUSING_SQL),
    (feeds.feed_line_rejects, feeds.FEED_LINE_REJECTS_SQL),
    (panels.parse_periods, panels.PARSE_PERIODS_SQL),
    (panels.house_yoy_growth, panels.HOUSE_YOY_GROWTH_SQL),
    (quality.quarantine_house_obs, quality.QUARANTINE_HOUSE_OBS_SQL),
    (deliveries.late_observations, deliveries.LATE_OBSERVATIONS_SQL),
]


@pytest.fixture
def ansi_off(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", previous)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_same_rows_with_ansi_off(ansi_off, odd_root, query, sql):
    assert_same(query(ansi_off, odd_root), odd_root, sql)
