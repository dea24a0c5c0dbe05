"""Physical plans: filters reach the scan, no Python in the hot path, no
cartesian products."""

import pytest

from conftest import data_dir
from loadclock.plans import queries as jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["turnaround_fact", "ola_report", "frequency_summary", "repair_outputs"])
def test_no_python_or_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_period_filters_are_pushed_to_the_scan(spark):
    for name, column in (("prepare_inventory", "created_at"), ("collapse_loads", "load_start"),
                         ("prepare_steps", "started_at"), ("prepare_jobs", "started_at")):
        text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
        pushed = [line for line in text.splitlines() if "PushedFilters" in line]
        assert pushed and any(column in line for line in pushed), name


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.prepare_jobs(spark, data_dir("sf0.001")))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "file_name" in schema and "started_at" in schema
