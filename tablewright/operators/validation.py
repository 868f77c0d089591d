"""Cross-validation folds: repeatable assignment, splits and out-of-fold prediction.

Folds come from a seeded MD5 of the row key rather than ``rand()``, whose values depend
on how the input happens to be partitioned. The plain assignment is a pure column
expression (no shuffle). The balanced assignment ranks keys by hash without a global
single-partition sort: keys are bucketed by the top 16 bits of the hash, bucket sizes
(at most 65,536 numbers) give each bucket's offset, and ranks are numbered inside buckets.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 16


def key_hash(key: str | Column, seed: int) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key>')`` as an unsigned 32-bit integer."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def hash_fold(key: str | Column, k: int = 5, seed: int = 42) -> Column:
    return (key_hash(key, seed) % F.lit(k)).cast("int")


def kfold_assign(df: DataFrame, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """One row per distinct key with its fold; sizes are only roughly equal."""
    return df.select(key).distinct().select(key, hash_fold(key, k, seed).alias("fold"))


def kfold_assign_balanced(df: DataFrame, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Folds whose sizes differ by at most one: rank keys by (hash, key), fold = (rank-1) mod k."""
    spark = df.sparkSession
    keys = df.select(key).distinct().withColumn("_h", key_hash(key, seed))
    keys = keys.withColumn("_b", F.shiftright(F.col("_h"), 32 - _BUCKET_BITS).cast("int"))
    sizes = keys.groupBy("_b").count().collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_b"]):
        offsets.append((row["_b"], running))
        running += row["count"]
    offset_df = spark.createDataFrame(offsets, "_b int, _offset long")
    in_bucket = Window.partitionBy("_b").orderBy(F.col("_h"), F.col(key))
    ranked = keys.withColumn("_r", F.row_number().over(in_bucket))
    # At most 2^16 buckets: a bounded broadcast.
    return ranked.join(F.broadcast(offset_df), "_b").select(
        key, ((F.col("_offset") + F.col("_r") - 1) % F.lit(k)).cast("int").alias("fold")
    )


def fold_split(df: DataFrame, fold_col: str, i: int) -> DataFrame:
    return df.withColumn("split", F.when(F.col(fold_col) == F.lit(i), "test").otherwise("train"))


def cross_val_predict(
    df: DataFrame,
    fit_predict: Callable[[DataFrame, DataFrame], DataFrame],
    fold_col: str = "fold",
    k: int = 5,
    parallel_fits: int = 5,
) -> DataFrame:
    """Out-of-fold predictions: for each fold, fit on the other folds and predict this one.

    ``fit_predict(train, test)`` returns ``test`` with a ``prediction`` column. Each fit
    is its own distributed job; the held-out fold never reaches its model. Up to
    ``parallel_fits`` fits are submitted at once from driver threads.
    """
    def one_fold(f: int) -> DataFrame:
        train = df.where(F.col(fold_col) != F.lit(f))
        test = df.where(F.col(fold_col) == F.lit(f))
        return fit_predict(train, test)

    # Folds are independent: submit their fits together so small fits share the cluster.
    with ThreadPoolExecutor(max_workers=max(1, min(k, parallel_fits))) as pool:
        parts = list(pool.map(one_fold, range(k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
