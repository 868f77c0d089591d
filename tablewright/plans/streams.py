"""Streaming jobs over the churn table itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import new_run_dir, table_path
from tablewright.streaming import ingest as streams


def payment_churn_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """The flagship count maintained by a stateful stream over the churn table's files."""
    base = new_run_dir(spark, "payment-churn-stream")
    table = table_path(table_dir, "churn_accounts")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    # Spark writes a table as a folder of part files; a single file is picked from its folder by name.
    folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    source, name = (table, None) if folder else (table_dir, "churn_accounts.parquet")
    query = streams.start_payment_churn(spark, source, f"{base}/out", f"{base}/checkpoint", path_glob=name)
    query.awaitTermination()
    return streams.latest_snapshot(spark, f"{base}/out")
