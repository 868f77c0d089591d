"""Written intermediate tables for the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    The plan ends here: a lost executor costs no recomputation, steps that use the table twice
    compute it once, and the planner knows its size.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_spread(rows: DataFrame, lookup: DataFrame, keys: list[str], n: str, frequent: float = 1e-4) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which holds one row per key, without one task per hot key.

    ``n`` is a column of ``lookup`` with at least the number of the key's rows. Keys that may hold the share ``frequent`` of
    the sum of ``n`` are joined where their rows lie; there are at most ``1 / frequent`` of them, so
    that part of ``lookup`` is small enough to broadcast. All other keys are shuffled. Both tables should be stored.
    """
    total = lookup.agg(F.sum(n)).first()[0] or 0
    hot = F.col(n) >= frequent * total
    often = F.broadcast(lookup.where(hot))
    rest = rows.join(F.broadcast(lookup.where(hot).select(keys)), keys, "left_anti").join(lookup.where(~hot), keys)
    return rows.join(often, keys).unionByName(rest)
