"""The neighbour search against plain distances between all rows, on skewed tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tablewright.plans import modeling

K = 5
SCHEMA = "problem int, id long, key string, label int, fold int, codes array<int>, nums array<double>"


def skewed_rows(n=900, seed=1):
    """A third of the rows share one key and fold, half share one category combination, and rows repeat."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        hot = rng.random() < 0.5
        codes = [0, 1, 2] if hot else rng.choice([-1, 0, 1, 2, 3], 3, p=[0.05, 0.5, 0.25, 0.15, 0.05]).tolist()
        nums = [round(v, 1 if rng.random() < 0.3 else 6) for v in rng.random(2).tolist()]
        key = "hot" if i % 3 == 0 else f"k{i % 400}"
        fold = 0 if key == "hot" else int(key[1:]) % 4
        rows.append((i % 2, i, key, int(rng.integers(2)), fold, [int(c) for c in codes], nums))
    return rows


def sides(df):
    queries = df.select("problem", F.col("id").alias("qid"), "fold", "codes", "nums")
    return queries, df.withColumnRenamed("id", "cid")


def found(neighbours):
    out = {}
    for r in neighbours.orderBy("qid", "rank").collect():
        out.setdefault(r["qid"], []).append((r["dkey"], r["ckey"], r["clabel"]))
    return out


def test_recall_job(spark, small_dir):
    rows = modeling.knn_recall(spark, small_dir, blocking_columns=(2, 8)).collect()
    assert len(rows) == 10
    assert all(0.5 < r["recall"] <= 1 and r["n_found"] <= r["n_neighbours"] == 5 * r["n_rows"] for r in rows)
