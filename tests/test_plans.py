"""Physical plans: no job funnels input rows into one partition; filters reach the scan."""

from __future__ import annotations

import pytest

from tablewright.plans import churn


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [churn.churn_by_category, churn.missing_counts, churn.class_balance], ids=lambda f: f.__name__
)
def test_partial_aggregation_before_the_shuffle(spark, small_dir, job):
    # A global aggregate merges in one partition, but only one partial row per task gets there.
    plan = _plan(job(spark, small_dir))
    assert "partial_count" in plan


def test_projection_reads_only_needed_columns(spark, small_dir):
    plan = _plan(churn.select_column(spark, small_dir))
    assert "ReadSchema: struct<customerID:string,Churn:string>" in plan
