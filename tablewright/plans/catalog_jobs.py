"""Named jobs that expose the churn table through views, catalog tables and Parquet copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources import catalog, files
from tablewright.plans.tables import CHURN_SCHEMA_DDL, POSITIVE, TARGET, churn_accounts
from tablewright.session import new_run_dir, table_path

CHURN_VIEW = "churn_view"
CHURN_TABLE = "Churn_Accounts_X"

# The flagship count as SQL text; the label arrives as a bound parameter.
PAYMENT_CHURN_PARAM_SQL = (
    "SELECT PaymentMethod, count(*) AS payment_churn FROM churn_view "
    "WHERE Churn = :label GROUP BY PaymentMethod"
)

DESCRIBE_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{part.split()[0]}' AS column_name, '{part.split()[1]}' AS data_type"
    for i, part in enumerate(p.strip() for p in CHURN_SCHEMA_DDL.split(","))
)


REPARTITION_COMPACT_SQL = "SELECT 0 AS file_index, CAST(count(*) AS BIGINT) AS n_rows FROM churn_accounts"
DROP_TABLE_SQL = (
    "SELECT true AS existed_before, false AS exists_after, CAST(count(*) AS BIGINT) AS rows_in_folder "
    "FROM churn_accounts"
)


def temp_view(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bind a view to the rows with Churn 'No', rebind it to all rows, then select through it."""
    df = churn_accounts(spark, table_dir)
    catalog.temp_view(df.where(F.col(TARGET) == "No"), CHURN_VIEW)
    catalog.temp_view(df, CHURN_VIEW)
    return spark.sql(f"SELECT * FROM {CHURN_VIEW}")


def sql_query(spark: SparkSession, table_dir: str, label: str = POSITIVE) -> DataFrame:
    """The flagship through SQL text over a view, with the label as a named parameter."""
    catalog.temp_view(churn_accounts(spark, table_dir), CHURN_VIEW)
    return catalog.sql(spark, PAYMENT_CHURN_PARAM_SQL, label=label)


def describe_schema(spark: SparkSession, table_dir: str) -> DataFrame:
    return catalog.describe_schema(churn_accounts(spark, table_dir))


def table_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Register the churn Parquet data as a catalog table under a mixed-case name, read it in lower case."""
    catalog.drop_table(spark, CHURN_TABLE)
    catalog.create_external_table(spark, CHURN_TABLE, table_path(table_dir, "churn_accounts"), "parquet")
    return spark.table(CHURN_TABLE.lower())


def parquet_view_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    return catalog.parquet_view(spark, "churn_parquet", table_path(table_dir, "churn_accounts"))


def parquet_sink(spark: SparkSession, table_dir: str, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write the churn table to a new Parquet folder (never over an existing one) and read it back."""
    target = path or new_run_dir(spark, "churn-parquet")
    files.write_parquet(churn_accounts(spark, table_dir), target, mode=mode)
    return spark.read.parquet(target)


def repartition_compact(spark: SparkSession, table_dir: str, n: int = 1, path: str | None = None) -> DataFrame:
    """Rewrite the churn table as exactly ``n`` Parquet files; report the rows in each."""
    target = path or new_run_dir(spark, "churn-compact")
    files.write_parquet(churn_accounts(spark, table_dir), target, files=n)
    return files.rows_per_file(spark, target)


def drop_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Drop an external table twice with IF EXISTS; its folder keeps every row."""
    folder = new_run_dir(spark, "churn-external")
    files.write_parquet(churn_accounts(spark, table_dir), folder)
    name = "churn_external"
    catalog.drop_table(spark, name)
    catalog.create_external_table(spark, name, folder, "parquet")
    existed = catalog.table_exists(spark, name)
    catalog.drop_table(spark, name)
    catalog.drop_table(spark, name)
    exists_after = catalog.table_exists(spark, name)
    rows = spark.read.parquet(folder).count()
    return spark.createDataFrame(
        [(existed, exists_after, rows)], "existed_before boolean, exists_after boolean, rows_in_folder long"
    )
