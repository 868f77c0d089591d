"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("churn_accounts", "export_lines", "classifier_specs")


class DuckResult:
    """Column names and raw rows of a DuckDB query (NULL and NaN kept apart)."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duck(table_dir: str, sql: str) -> DuckResult:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return DuckResult([d[0] for d in cur.description], cur.fetchall())


def _norm(v):
    if v is None:
        return ("\0null",)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return ("\0nan",)
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return ("\0null",)
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return _norm(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of(expected) -> list[tuple]:
    if isinstance(expected, DuckResult):
        raw = expected.rows
    elif isinstance(expected, pd.DataFrame):
        raw = expected.itertuples(index=False, name=None)
    else:
        raw = expected
    return sorted((tuple(_norm(x) for x in r) for r in raw), key=repr)


def assert_same_rows(spark_df, expected) -> None:
    if hasattr(expected, "columns"):
        assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    left, right = rows_of_spark(spark_df), rows_of(expected)
    assert len(left) == len(right), (len(left), len(right))
    diff = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diff, diff[:5]
