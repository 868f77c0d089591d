"""Both metrics of the model comparison read one predictions table."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.plans import modeling
from tablewright.plans.tables import classifier_specs


def test_metrics_share_one_predictions_table(spark, small_dir):
    specs = classifier_specs(spark, small_dir).select("model_name", "spec_id")
    # Made-up predictions: each model errs on another share of 60 rows.
    rows = specs.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(59))))
    label = (F.col("i") % 2).cast("int")
    wrong = F.col("i") % (F.col("spec_id") + 2) == 0
    preds = rows.select("model_name", label.alias("label"), F.when(wrong, 1 - label).otherwise(label).alias("prediction"))
    scores = {r["model_name"]: r for r in modeling.churn_model_tournament(spark, small_dir, preds).collect()}
    cells = modeling.churn_confusion_matrices(spark, small_dir, preds).collect()
    assert len(scores) == specs.count() and len(cells) == 4 * len(scores)
    for name, score in scores.items():
        diagonal = sum(c["n"] for c in cells if c["model_name"] == name and c["actual"] == c["predicted"])
        assert score["n"] == 60 and score["n_correct"] == diagonal and score["accuracy"] == diagonal / 60
