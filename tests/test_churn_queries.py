"""Churn-table jobs against their SQL statements, run in DuckDB over the same files."""

from __future__ import annotations

import pytest

from tablewright.plans import churn
from tests.helpers import assert_same_rows, duck

CASES = [
    (churn.payment_churn, churn.PAYMENT_CHURN_SQL),
    (churn.select_all, churn.SELECT_ALL_SQL),
    (churn.filter_equals, churn.FILTER_EQUALS_SQL),
    (churn.select_column, churn.SELECT_COLUMN_SQL),
    (churn.drop_columns, churn.DROP_COLUMNS_SQL),
    (churn.head, churn.HEAD_SQL),
    (churn.cast_double, churn.CAST_DOUBLE_SQL),
    (churn.binary_label_job, churn.BINARY_LABEL_SQL),
    (churn.indicator_job, churn.INDICATOR_SQL),
    (churn.distinct_classes, churn.DISTINCT_CLASSES_SQL),
    (churn.total_charges_cast_failures, churn.TOTAL_CHARGES_CAST_FAILURES_SQL),
    (churn.row_count, churn.ROW_COUNT_SQL),
    (churn.table_shape, churn.TABLE_SHAPE_SQL),
    (churn.filtered_count, churn.FILTERED_COUNT_SQL),
    (churn.conditional_sum, churn.CONDITIONAL_SUM_SQL),
    (churn.class_balance, churn.CLASS_BALANCE_SQL),
    (churn.value_counts, churn.VALUE_COUNTS_SQL),
    (churn.frequency_table, churn.FREQUENCY_TABLE_SQL),
    (churn.missing_counts, churn.MISSING_COUNTS_SQL),
    (churn.churn_by_category, churn.CHURN_BY_CATEGORY_SQL),
    (churn.duplicate_customer_ids, churn.DUPLICATE_CUSTOMER_IDS_SQL),
    (churn.column_profile, churn.COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir, sql))


def test_drop_columns_rejects_unknown_name(spark, small_dir):
    from tablewright.operators.projections import drop_columns
    from tablewright.plans.tables import churn_accounts

    df = churn_accounts(spark, small_dir)
    with pytest.raises(ValueError):
        drop_columns(df, ["customerID", "NoSuchColumn"])
    assert len(drop_columns(df, ["CUSTOMERID", "churn"]).columns) == 19


def test_payment_churn_sums_to_churned_rows(spark, odd_dir):
    total = churn.payment_churn(spark, odd_dir).agg({"payment_churn": "sum"}).first()[0]
    assert total == churn.filtered_count(spark, odd_dir).first()["n"]


def test_flagship_plan_prunes_and_pushes_down(spark, small_dir):
    plan = churn.payment_churn(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Churn), EqualTo(Churn,Yes)]" in plan
    assert "ReadSchema: struct<PaymentMethod:string,Churn:string>" in plan


def _more_cases():
    from tablewright.plans import catalog_jobs, modeling

    return [
        (churn.select_categorical, churn.SELECT_CATEGORICAL_SQL),
        (churn.select_numeric, churn.SELECT_NUMERIC_SQL),
        (modeling.fill_categorical, modeling.FILL_CATEGORICAL_SQL),
        (modeling.fill_numeric, modeling.FILL_NUMERIC_SQL),
        (modeling.minmax_scale, modeling.MINMAX_SCALE_SQL),
        (modeling.standard_scale, modeling.STANDARD_SCALE_SQL),
        (modeling.missing_after_fill, modeling.MISSING_AFTER_FILL_SQL),
        (catalog_jobs.repartition_compact, catalog_jobs.REPARTITION_COMPACT_SQL),
        (catalog_jobs.drop_table, catalog_jobs.DROP_TABLE_SQL),
    ]


@pytest.mark.parametrize("job,sql", _more_cases(), ids=[c[0].__name__ for c in _more_cases()])
def test_more_jobs_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir, sql))


def _feature_cases():
    from tablewright.plans import modeling

    return [
        (modeling.feature_layout, modeling.FEATURE_LAYOUT_SQL),
        (modeling.one_hot, modeling.ONE_HOT_SQL),
        (modeling.assemble_vector, modeling.ASSEMBLE_VECTOR_SQL),
        (modeling.prepare_features, modeling.PREPARE_FEATURES_SQL),
    ]


@pytest.mark.parametrize("job,sql", _feature_cases(), ids=[c[0].__name__ for c in _feature_cases()])
def test_feature_jobs_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir, sql))


@pytest.mark.parametrize(
    "job,sql",
    [(churn.histogram, churn.HISTOGRAM_SQL), (churn.numeric_histograms, churn.NUMERIC_HISTOGRAMS_SQL)],
    ids=["histogram", "numeric_histograms"],
)
def test_histograms_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir, sql))
