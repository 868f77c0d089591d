"""The stages in sequence."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm.tables import stored
from tablewright.session import table_path


def test_stages_keep_the_columns_and_take_effect(spark, small_dir):
    # The smallest tables hold too few toxic documents to learn from.
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    docs = spark.read.parquet(table_path(folder, "documents"))
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
        sizes.append(docs.count())
        if name != "encoding":
            assert docs.columns == columns
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] and sizes[4] == sizes[5] > 0


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text), (1, text + " end"), (1, text + " end"), (7, "other words entirely"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept_id", F.lit("x"))
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 7]
