"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pa.Table:
    """``text`` and ``label`` of at most ``per_class`` documents of each class, on the driver.

    Rows are taken in the order of a hash of ``doc_id``, so the sample is repeatable and
    independent of partitioning. Only chosen ids, never more than ``2 * per_class``, are
    joined with the texts. Null labels, ids and texts are left out, as are repeats of a text.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64(F.lit(label), "doc_id")
    chosen = [known.where(F.col("label") == c).dropDuplicates(["doc_id"]).orderBy(order, "doc_id").limit(per_class) for c in (0, 1)]
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.col("text").cast("string").alias("text"))
    found = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    return found.select("doc_id", "text", "label").toArrow().sort_by("doc_id").group_by("text", use_threads=False).aggregate([("label", "min")]).rename_columns({"label_min": "label"})
