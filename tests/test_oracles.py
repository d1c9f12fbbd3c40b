"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Run on the smallest scale and on the copy of the tables with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from panelcast.plans import currency, deliveries, feeds, housing, incremental, panels, preparation, quality, scoring, snapshots, wages
from tests.oracle import assert_same

CASES = [
    (housing.housing_forecast_job, housing.HOUSING_OUTPUT_SQL),
    (wages.wages_forecast_job, wages.WAGES_OUTPUT_SQL),
    (housing.housing_model_report, housing.HOUSING_MODEL_REPORT_SQL),
    (wages.wages_model_report, wages.WAGES_MODEL_REPORT_SQL),
    (housing.housing_test_metrics, housing.HOUSING_TEST_METRICS_SQL),
    (wages.wages_test_metrics, wages.WAGES_TEST_METRICS_SQL),
    (housing.housing_test_residuals, housing.HOUSING_TEST_RESIDUALS_SQL),
    (wages.wages_test_residuals, wages.WAGES_TEST_RESIDUALS_SQL),
    (housing.housing_history_predictions, housing.HOUSING_HISTORY_PREDICTIONS_SQL),
    (housing.housing_forecast_grid, housing.HOUSING_FORECAST_GRID_SQL),
    (wages.wages_forecast_grid, wages.WAGES_FORECAST_GRID_SQL),
    (housing.housing_output_top_rows, housing.HOUSING_OUTPUT_TOP_ROWS_SQL),
    (housing.forecast_history_overlap, housing.FORECAST_HISTORY_OVERLAP_SQL),
    (housing.scaled_housing_features, housing.SCALED_HOUSING_FEATURES_SQL),
    (housing.export_panel_csv, housing.HOUSING_OUTPUT_SQL),
    (housing.housing_backtest, housing.HOUSING_BACKTEST_SQL),
    (currency.wage_measure_conversion, currency.WAGE_MEASURE_CONVERSION_SQL),
    (currency.affordability_forecast, currency.AFFORDABILITY_FORECAST_SQL),
    (scoring.score_pending_feeds, scoring.SCORE_PENDING_FEEDS_SQL),
    (preparation.input_profile, preparation.INPUT_PROFILE_SQL),
    (preparation.location_dictionary, preparation.LOCATION_DICTIONARY_SQL),
    (preparation.subject_dictionary, preparation.SUBJECT_DICTIONARY_SQL),
    (preparation.imputation_values, preparation.IMPUTATION_VALUES_SQL),
    (preparation.measure_correlations, preparation.MEASURE_CORRELATIONS_SQL),
    (preparation.feature_statistics, preparation.FEATURE_STATISTICS_SQL),
    (preparation.split_assignment, preparation.SPLIT_ASSIGNMENT_SQL),
    (preparation.encoded_wages, preparation.ENCODED_WAGES_SQL),
    (preparation.missing_value_audit, preparation.MISSING_VALUE_AUDIT_SQL),
    (preparation.location_domain_mismatch, preparation.LOCATION_DOMAIN_MISMATCH_SQL),
    (snapshots.latest_house_snapshot, snapshots.LATEST_HOUSE_SNAPSHOT_SQL),
    (snapshots.latest_wage_snapshot, snapshots.LATEST_WAGE_SNAPSHOT_SQL),
    (snapshots.as_of_house_snapshot, snapshots.AS_OF_HOUSE_SNAPSHOT_SQL),
    (snapshots.revision_summary, snapshots.REVISION_SUMMARY_SQL),
    (snapshots.observation_history, snapshots.OBSERVATION_HISTORY_SQL),
    (snapshots.dedupe_house_obs, snapshots.DEDUPE_HOUSE_OBS_SQL),
    (snapshots.exact_duplicate_rows, snapshots.EXACT_DUPLICATE_ROWS_SQL),
    (incremental.incremental_house_upsert, snapshots.CURRENT_HOUSE_PANEL_SQL),
    (deliveries.resent_files, deliveries.RESENT_FILES_SQL),
    (deliveries.out_of_order_deliveries, deliveries.OUT_OF_ORDER_DELIVERIES_SQL),
    (deliveries.delivery_row_count_check, deliveries.DELIVERY_ROW_COUNT_CHECK_SQL),
    (deliveries.late_observations, deliveries.LATE_OBSERVATIONS_SQL),
    (feeds.parse_feed_housing, feeds.PARSE_FEED_HOUSING_SQL),
    (feeds.parse_feed_wages, feeds.PARSE_FEED_WAGES_SQL),
    (feeds.feed_line_rejects, feeds.FEED_LINE_REJECTS_SQL),
    (panels.parse_periods, panels.PARSE_PERIODS_SQL),
    (panels.annual_from_subannual, panels.ANNUAL_FROM_SUBANNUAL_SQL),
    (panels.annual_vs_subannual_gap, panels.ANNUAL_VS_SUBANNUAL_GAP_SQL),
    (panels.series_coverage, panels.SERIES_COVERAGE_SQL),
    (panels.annual_panel_gap_fill, panels.ANNUAL_PANEL_GAP_FILL_SQL),
    (panels.house_yoy_growth, panels.HOUSE_YOY_GROWTH_SQL),
    (panels.wage_yoy_growth, panels.WAGE_YOY_GROWTH_SQL),
    (panels.rolling_three_year_mean, panels.ROLLING_THREE_YEAR_MEAN_SQL),
    (panels.price_to_wage_panel, panels.PRICE_TO_WAGE_PANEL_SQL),
    (panels.affordability_top_locations, panels.AFFORDABILITY_TOP_LOCATIONS_SQL),
    (panels.index_rebase, panels.INDEX_REBASE_SQL),
    (panels.country_rollup, panels.COUNTRY_ROLLUP_SQL),
    (panels.per_series_trend, panels.PER_SERIES_TREND_SQL),
    (panels.per_series_forecast, panels.PER_SERIES_FORECAST_SQL),
    (panels.wage_trend_by_location, panels.WAGE_TREND_BY_LOCATION_SQL),
    (panels.growth_correlation_by_location, panels.GROWTH_CORRELATION_BY_LOCATION_SQL),
    (panels.value_outliers, panels.VALUE_OUTLIERS_SQL),
    (panels.per_series_backtest, panels.PER_SERIES_BACKTEST_SQL),
    (quality.normalize_location_codes, quality.NORMALIZE_LOCATION_CODES_SQL),
    (quality.unknown_locations, quality.UNKNOWN_LOCATIONS_SQL),
    (quality.location_row_share, quality.LOCATION_ROW_SHARE_SQL),
    (quality.flag_code_summary, quality.FLAG_CODE_SUMMARY_SQL),
    (quality.quarantine_house_obs, quality.QUARANTINE_HOUSE_OBS_SQL),
    (quality.approx_distinct_locations, quality.APPROX_DISTINCT_LOCATIONS_EXACT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_small_scale_matches_sql(spark, small_root, query, sql):
    assert_same(query(spark, small_root), small_root, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_rows_match_sql(spark, odd_root, query, sql):
    assert_same(query(spark, odd_root), odd_root, sql)
