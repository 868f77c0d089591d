"""Projections, filters and previews.

These are thin, column-name-driven operators; Catalyst pushes their filters and column
choices into the Parquet scan (``PushedFilters`` / a narrowed ``ReadSchema``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_all(df: DataFrame) -> DataFrame:
    """Every row and column, unchanged."""
    return df.select("*")


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def select_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Isolate a few columns, such as a key and a target."""
    return df.select(*columns)


def _resolve(df: DataFrame, name: str) -> str:
    case_sensitive = df.sparkSession.conf.get("spark.sql.caseSensitive", "false") == "true"
    for field in df.columns:
        if field == name or (not case_sensitive and field.lower() == name.lower()):
            return field
    raise ValueError(f"cannot drop unknown column {name!r}; columns are {df.columns}")


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns by name, failing on a name that is not a column.

    ``DataFrame.drop`` silently ignores unknown names; a misspelt identifier would then
    leak into the features, so each name is resolved first.
    """
    resolved = {_resolve(df, n) for n in names}
    return df.select(*[F.col(c) for c in df.columns if c not in resolved])


def columns_of_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the ``'categorical'`` (string) or ``'numeric'`` columns, in table order.

    Booleans, timestamps and nested types belong to neither kind.
    """
    skip = {c.lower() for c in exclude}
    out = []
    for field in df.schema.fields:
        if field.name.lower() in skip:
            continue
        if kind == "categorical" and isinstance(field.dataType, T.StringType):
            out.append(field.name)
        elif kind == "numeric" and isinstance(field.dataType, T.NumericType):
            out.append(field.name)
    return out


def head(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a total order over the given columns (all columns by default).

    Ordering by every column makes the preview independent of storage and partitioning;
    Spark plans this as a per-partition top-n followed by a small merge.
    """
    keys = list(order_by) if order_by else list(df.columns)
    rest = [c for c in df.columns if c not in keys]
    ordering = [F.col(c).asc_nulls_first() for c in keys + rest]
    return df.orderBy(*ordering).limit(n)
