"""Edge cases of file counts, text forms, empty tables, class grids and stored predictions."""

import pytest
from tablewright.operators import  profiling
from tablewright.operators.ordering import with_total_before
from tablewright.plans import churn, streams
from tablewright.sources import files


def test_every_requested_file_gets_rows(spark, tmp_dir):
    files.write_parquet(spark.range(24).repartition(7), f"{tmp_dir}/out", files=20)
    counts = [r.n_rows for r in files.rows_per_file(spark, f"{tmp_dir}/out").collect()]
    assert len(counts) == 20 and sum(counts) == 24 and max(counts) == 2


def test_stream_over_a_folder_of_part_files(spark, tmp_dir, small_dir):
    spark.read.parquet(f"{small_dir}/churn_accounts.parquet").repartition(3).write.parquet(f"{tmp_dir}/churn_accounts.parquet")
    assert sorted(streams.payment_churn_stream(spark, tmp_dir).collect(), key=str) == sorted(churn.payment_churn(spark, small_dir).collect(), key=str)


def test_profile_of_an_empty_table_and_of_large_numbers(spark):
    df = spark.createDataFrame([(12500000.0,), (12500000.0,)], "x double")
    assert profiling.column_profile(df).first().top_value == "12500000.0"
    row = profiling.column_profile(df.limit(0)).first()
    assert (row.column_name, row.n_rows, row.n_distinct, row.top_value) == ("x", 0, 0, None)


def test_running_count_of_one_model_is_spread_over_tasks(spark):
    scored = spark.range(4000).selectExpr("'m' model_name", "id / 4000 score", "1L ones", "id % 3 zeros")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        rows = with_total_before(scored, "model_name", "score", "zeros", "zeros_below").selectExpr("*", "spark_partition_id() task").collect()
    finally:
        spark.conf.set(name, before)
    assert len({r.task for r in rows}) > 1
    running = 0
    for r in sorted(rows, key=lambda r: r.score):
        assert r.zeros_below == running
        running += r.zeros
    assert len(rows) == 4000
