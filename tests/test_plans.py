"""Physical plans: filters reach the scan, no Python UDF, no Cartesian product."""

from __future__ import annotations

import glob
import re

import pytest

from panelcast.plans import forecast as fc
from panelcast.plans import housing, panels, snapshots
from panelcast.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fit_scan_is_pruned_and_filtered(spark, small_root):
    fit = fc.fit_housing(Tables(spark, small_root).house_price_obs)
    plan = plan_text(fit.test_metrics())
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(FREQUENCY,A)" in pushed and "IsNotNull(LOCATION)" in pushed
    assert "ReadSchema: struct<LOCATION:string,SUBJECT:string,FREQUENCY:string,TIME:string,Value:double>" in plan
    assert "BroadcastHashJoin" in plan


def test_grid_is_a_broadcast_nested_loop_without_cartesian_product(spark, small_root):
    t = Tables(spark, small_root)
    fit = fc.fit_housing(t.house_price_obs)
    plan = plan_text(housing.housing_output(fit, t.wage_obs))
    assert "BroadcastNestedLoopJoin" in plan
    assert "CartesianProduct" not in plan


def test_no_python_evaluation_anywhere(spark, small_root):
    t = Tables(spark, small_root)
    fit = fc.fit_housing(t.house_price_obs)
    for df in (
        housing.housing_output(fit, t.wage_obs),
        snapshots.house_snapshot(t.house_price_obs, t.deliveries),
        panels.annual_panel_gap_fill(spark, small_root),
    ):
        plan = plan_text(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_snapshot_combines_before_the_shuffle(spark, small_root):
    t = Tables(spark, small_root)
    plan = plan_text(snapshots.house_snapshot(t.house_price_obs, t.deliveries))
    assert "partial_max" in plan and "partial_count" in plan


def test_revision_summary_needs_no_task_with_all_versions_of_a_key(spark, small_root):
    plan = plan_text(snapshots.revision_summary(spark, small_root))
    windows = [line for line in plan.splitlines() if "Window [" in line and "lag(Value" in line]
    assert windows and all("[_part#" in line for line in windows)


@pytest.mark.parametrize("report", [snapshots.observation_history, snapshots.revision_summary])
def test_reports_on_versions_write_no_checkpoints(spark, small_root, report):
    # A checkpoint holds its rows uncompressed, many times the size of the table.
    folder = f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/rdd-*"
    before = set(glob.glob(folder))
    assert report(spark, small_root).count() > 0
    assert set(glob.glob(folder)) <= before


def test_no_task_looks_for_copies_in_all_it_reads(spark, small_root):
    plan = plan_text(snapshots.exact_duplicate_rows(spark, small_root))
    # An aggregate between an exchange and the scan below it would hold every row read.
    assert "Exchange" in plan and not re.search("Exchange(?:(?!FileScan).)*HashAggregate", plan, re.DOTALL)
