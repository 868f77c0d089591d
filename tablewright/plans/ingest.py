"""Ingest of the CSV export files: inferred and declared reads, the Parquet copy, the table.

Every job here takes the folder the export files land in. The files are read in parallel
(one task per file split); nothing about their names or extensions is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.profiling import class_balance, filtered_group_count
from tablewright.plans.tables import CHURN_SCHEMA_DDL, POSITIVE, TARGET
from tablewright.session import new_run_dir
from tablewright.sources import catalog, files

DATABASE = "churn_db"
DATABASE_COMMENT = "Subscriber churn records ingested from the CSV exports"
TABLE = "churn_records"


def _churned():
    return F.col(TARGET) == F.lit(POSITIVE)


def csv_scan_inferred(spark: SparkSession, landing_dir: str) -> DataFrame:
    return files.read_csv_inferred(spark, landing_dir)


def csv_scan_raw(spark: SparkSession, landing_dir: str) -> DataFrame:
    return files.read_csv_raw(spark, landing_dir)


def export_to_parquet(spark: SparkSession, landing_dir: str, target: str | None = None) -> DataFrame:
    """Read every export with header and inferred types; keep one Parquet file; read it back.

    Fails without writing when ``target`` exists.
    """
    out = target or new_run_dir(spark, "exports-parquet")
    files.write_parquet(files.read_csv_inferred(spark, landing_dir), out, files=1)
    return spark.read.parquet(out)


def export_class_balance(records: DataFrame) -> DataFrame:
    """Records, churned and other records of the ingested exports, in one pass."""
    return class_balance(records, _churned(), ("n_records", "n_churned", "n_other"))


def csv_external_table(spark: SparkSession, landing_dir: str, name: str = "Churn_Exports") -> DataFrame:
    """A catalog table with the declared schema over the files (no copy), read by name."""
    catalog.drop_table(spark, name)
    catalog.create_external_table(spark, name, landing_dir, "csv", CHURN_SCHEMA_DDL, header="true")
    return spark.table(name.upper())


def churn_table_setup(spark: SparkSession, landing_dir: str, database: str = DATABASE, table: str = TABLE) -> DataFrame:
    """Commented database, then the declared churn table over the exports, replaced if present."""
    catalog.create_database(spark, database, DATABASE_COMMENT)
    qualified = f"{database}.{table}"
    catalog.drop_table(spark, qualified)
    catalog.create_external_table(spark, qualified, landing_dir, "csv", CHURN_SCHEMA_DDL, header="true")
    return spark.table(qualified)


def payment_churn_all_sources(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The flagship count over the exports read three ways, named by source.

    The Parquet copy is written first, then each source is registered under a session
    name and counted by the same SQL; the three answers must agree.
    """
    copy = export_to_parquet(spark, landing_dir)
    catalog.temp_view(files.read_csv_inferred(spark, landing_dir), "exports_inferred")
    declared = churn_table_setup(spark, landing_dir)
    catalog.temp_view(declared, "exports_declared")
    catalog.temp_view(copy, "exports_parquet")
    parts = []
    for source, view in (("csv_inferred", "exports_inferred"), ("csv_declared", "exports_declared"), ("parquet", "exports_parquet")):
        counts = filtered_group_count(spark.table(view), _churned(), "PaymentMethod", "payment_churn")
        parts.append(counts.select(F.lit(source).alias("source"), "PaymentMethod", "payment_churn"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
