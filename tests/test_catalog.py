"""Views, catalog tables, parameterised SQL and Parquet round trips."""

from __future__ import annotations

import os

import pytest

from tablewright.plans import catalog_jobs, churn
from tablewright.sources import catalog, files
from tests.helpers import assert_same_rows, duck


def test_views_and_tables_return_every_row(spark, odd_dir):
    expected = duck(odd_dir, churn.SELECT_ALL_SQL)
    for job in (catalog_jobs.temp_view, catalog_jobs.table_scan, catalog_jobs.parquet_view_scan, catalog_jobs.parquet_sink):
        assert_same_rows(job(spark, odd_dir), expected)


def test_parameterised_sql_matches_flagship(spark, odd_dir):
    assert_same_rows(catalog_jobs.sql_query(spark, odd_dir), duck(odd_dir, churn.PAYMENT_CHURN_SQL))
    no = duck(odd_dir, churn.PAYMENT_CHURN_SQL.replace("'Yes'", "'No'"))
    assert_same_rows(catalog_jobs.sql_query(spark, odd_dir, "No"), no)
    # A quote inside the value is compared as text, never executed.
    assert catalog_jobs.sql_query(spark, odd_dir, "x' OR '1'='1").count() == 0


def test_describe_schema(spark, small_dir):
    assert_same_rows(catalog_jobs.describe_schema(spark, small_dir), duck(small_dir, catalog_jobs.DESCRIBE_SCHEMA_SQL))


def test_temp_view_not_seen_by_other_session(spark, small_dir):
    catalog_jobs.temp_view(spark, small_dir)
    catalog_jobs.table_scan(spark, small_dir)
    other = spark.newSession()
    assert not other.catalog.tableExists(catalog_jobs.CHURN_VIEW)
    assert other.catalog.tableExists(catalog_jobs.CHURN_TABLE.lower())


def test_parquet_sink_refuses_existing_folder(spark, small_dir, tmp_dir):
    target = os.path.join(tmp_dir, "copy")
    catalog_jobs.parquet_sink(spark, small_dir, target)
    before = sorted(os.listdir(target))
    with pytest.raises(Exception):
        catalog_jobs.parquet_sink(spark, small_dir, target)
    assert sorted(os.listdir(target)) == before


@pytest.mark.parametrize("n", [1, 3])
def test_repartition_compact_writes_n_files(spark, small_dir, tmp_dir, n):
    target = os.path.join(tmp_dir, f"compact{n}")
    per_file = catalog_jobs.repartition_compact(spark, small_dir, n, target).collect()
    assert sorted(r["file_index"] for r in per_file) == list(range(n))
    assert all(r["n_rows"] > 0 for r in per_file)
    assert sum(r["n_rows"] for r in per_file) == churn.row_count(spark, small_dir).first()[0]
    assert len([f for f in os.listdir(target) if f.endswith(".parquet")]) == n


def test_drop_table_keeps_files(spark, small_dir):
    row = catalog_jobs.drop_table(spark, small_dir).first()
    assert (row["existed_before"], row["exists_after"]) == (True, False)
    assert row["rows_in_folder"] == churn.row_count(spark, small_dir).first()[0]


def test_database_comment_kept_on_repeat(spark):
    catalog.create_database(spark, "tw_demo", "first comment")
    catalog.create_database(spark, "tw_demo", "second comment")
    assert catalog.database_comment(spark, "tw_demo") == "first comment"
    assert spark.catalog.currentDatabase() == "default"


def test_write_parquet_modes(spark, tmp_dir):
    df = spark.range(5)
    target = os.path.join(tmp_dir, "modes")
    files.write_parquet(df, target)
    files.write_parquet(df, target, mode="append")
    assert spark.read.parquet(target).count() == 10
