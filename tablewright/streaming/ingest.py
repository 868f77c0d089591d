"""Structured Streaming jobs: landing-folder ingest and running churn counts.

Progress lives in a checkpoint folder, so a stopped query restarted on the same
checkpoint continues where it stopped: the file source records which files each batch
took, the Parquet sink commits each batch once, and aggregates keep their running state
in the state store. Aggregates are published with ``foreachBatch`` as one snapshot folder
per batch id; rewriting a batch after a failure overwrites that same folder, so the
published result is exactly-once as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.tables import CHURN_SCHEMA_DDL, POSITIVE, TARGET


def _churned():
    return F.col(TARGET) == F.lit(POSITIVE)


def export_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Export files as they land, parsed with the declared schema, with their file name.

    A batch is bounded by a number of files or by their size, in bytes. A size suits folders
    where many small files arrive, since every batch has a fixed cost.
    """
    reader = spark.readStream.schema(CHURN_SCHEMA_DDL).option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    records = reader.csv(landing_dir)
    return records.select(F.col("_metadata.file_name").alias("file_name"), *records.columns)


def start_export_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append landed records to a Parquet table exactly once."""
    writer = (
        export_stream(spark, landing_dir, max_files_per_trigger, max_bytes_per_trigger)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _snapshot_writer(out_dir: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")

    return publish


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result published by the most recent batch."""
    snaps = spark.read.parquet(out_dir)
    last = snaps.agg(F.max("batch")).first()[0]
    return snaps.where(F.col("batch") == last).drop("batch")


def _start_snapshots(
    aggregate: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool
) -> StreamingQuery:
    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_class_balance(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running records / churned / other counts over landed export files."""
    records = export_stream(spark, landing_dir, max_files_per_trigger, max_bytes_per_trigger)
    agg = records.agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(_churned()).cast("long").alias("n_churned")
    ).withColumn("n_other", F.col("n_records") - F.col("n_churned"))
    return _start_snapshots(agg, out_dir, checkpoint_dir, available_now)


def start_payment_churn(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
) -> StreamingQuery:
    """Running churned-customer counts per payment method over arriving Parquet churn records."""
    reader = spark.readStream.schema(CHURN_SCHEMA_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    records = reader.parquet(source)
    counts = records.where(_churned()).groupBy("PaymentMethod").agg(F.count(F.lit(1)).alias("payment_churn"))
    return _start_snapshots(counts, out_dir, checkpoint_dir, available_now)
