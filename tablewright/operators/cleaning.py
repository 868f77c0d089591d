"""Cleaning of keyed tables: one spelling per category and one row per key."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import new_run_dir


def _spelling_keys():
    """A function from texts to what all spellings of a value share.

    That is the text without accents, compatibility forms, capitals and outer white space. As an inner function it
    travels to the executors by value, which therefore need no copy of this package.
    """
    def keys(texts: pd.Series) -> pd.Series:
        marks = ("Mn", "Mc", "Me")
        plain = (unicodedata.normalize("NFKD", text) for text in texts)
        return pd.Series(["".join(c for c in text if unicodedata.category(c) not in marks).lower().strip() for text in plain], dtype=object)

    return keys


def unify_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each text of ``columns`` by the most frequent spelling of its value in that column.

    Ties go to the smallest spelling. Only distinct values are normalised in Python. The replacements are a written
    table that rows are joined with, so a column may have any number of values; NULL stays.
    """
    spark = df.sparkSession
    value = F.posexplode(F.array(*[F.col(c) for c in columns])).alias("column", "value")
    counts = df.select(value).where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    keyed = counts.withColumn("key", F.pandas_udf(_spelling_keys(), "string")("value"))
    best = keyed.groupBy("column", "key").agg(F.min(F.struct((-F.col("n")).alias("n"), "value")).alias("best"))
    changed = keyed.join(best, ["column", "key"]).select("column", "value", F.col("best.value").alias("spelling"))
    path = new_run_dir(spark, "spellings")
    changed.where(F.col("value") != F.col("spelling")).write.parquet(path)
    spellings = spark.read.parquet(path)
    # At most one number per column reaches the driver.
    for j in sorted(r["column"] for r in spellings.select("column").distinct().collect()):
        other = spellings.where(F.col("column") == j).select(F.col("value").alias("_value"), F.col("spelling").alias("_spelling"))
        df = df.join(other, F.col(columns[j]) == F.col("_value"), "left")
        df = df.withColumn(columns[j], F.coalesce("_spelling", columns[j])).drop("_value", "_spelling")
    return df


def split_conflicts(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of keys whose rows are all equal, once each, and the distinct rows of all other keys.

    A key's rows are all equal if its least row is its greatest; both are kept per task before the shuffle, so a
    hot key costs one row per task. NULL equals NULL and NaN equals NaN.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    ends = df.groupBy(F.col(key).alias("_key")).agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
    same = F.col("least") == F.col("greatest")
    disputed = ends.where(~same).select(F.col("_key").alias(key))
    return ends.where(same).select("least.*"), df.join(disputed, key, "left_semi").select(df.columns).distinct()
