"""Session views, catalog tables and databases.

Temporary views are scoped to one session; catalog tables and databases are visible to
every session of the application (and beyond it when the cluster has a metastore).
External tables point at files without copying them, so dropping one leaves the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote_ident(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Bind ``name`` to ``df`` for SQL in this session, replacing an earlier binding."""
    df.createOrReplaceTempView(name)
    return df


def parquet_view(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Bind a session-scoped name to a Parquet folder; rerunnable in the same session."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {_quote_ident(name)} USING parquet OPTIONS (path {_quote_text(path)})")
    return spark.table(name)


def sql(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run SQL with named parameters (``:name``) bound as values, never spliced into text."""
    return spark.sql(text, args=params) if params else spark.sql(text)


def create_database(spark: SparkSession, name: str, comment: str) -> None:
    """Create a commented database if absent; a repeat keeps the first comment."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_ident(name)} COMMENT {_quote_text(comment)}")


def database_comment(spark: SparkSession, name: str) -> str | None:
    return spark.catalog.getDatabase(name).description


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if present; an external table's files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote_ident(name)}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    source: str,
    schema: str | T.StructType | None = None,
    **options: str,
) -> DataFrame:
    """Register a table over existing files (no copy); CSV tables take a declared schema."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    return spark.catalog.createTable(name, path=path, source=source, schema=schema, **options)


def describe_schema(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type`` of a frame's columns, without reading rows."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")
