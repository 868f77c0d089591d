"""Folds, features, nearest neighbours, classifiers and metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.functions.casting import binary_label, indicator, strict_double
from tablewright.operators import features, profiling, validation
from tablewright.plans import modeling
from tests.helpers import assert_same_rows, duck

# A small hand-made table of awkward values: NULLs, blanks, junk numbers, variant labels.
EDGE_ROWS = [
    ("a", "B", "10.0", 7.0, "Yes"),
    ("b", "A", " ", 7.0, "No"),
    ("c", None, "40", 7.0, "Yes"),
    ("d", "x.y", "abc", 7.0, None),
    ("e", "A", "NaN", 7.0, "yes"),
    ("f", "B", " 20 ", 7.0, "No"),
]
EDGE_SCHEMA = "id string, plan string, amount string, flat double, Churn string"


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def _by_id(df, col):
    return [r[col] for r in df.orderBy("id").collect()]


def test_strict_cast_and_labels(edge):
    df = edge.select(
        "id",
        strict_double("amount").alias("x"),
        binary_label("Churn", "Yes").alias("y2"),
        indicator("Churn", "Yes").alias("y3"),
    )
    xs = _by_id(df, "x")
    assert xs[0] == 10.0 and xs[1] is None and xs[2] == 40.0 and xs[3] is None and xs[5] == 20.0
    assert xs[4] != xs[4]  # NaN
    assert _by_id(df, "y2") == [1, 0, 1, 0, 0, 0]
    assert _by_id(df, "y3") == [1.0, 0.0, 1.0, None, 0.0, 0.0]


def test_strict_cast_rejects_junk(spark):
    # Made-up junk strings of the kinds seen in exported charge columns.
    junk = ["n/a", "#VALUE!", "-", "1,204.50", "12.5.1", "−5", "", " ", "Infinity", "1d", "0x10", ".5"]
    good = {"+5": 5.0, "-2.5": -2.5, "1e3": 1000.0, "\t7.25\n": 7.25}
    df = spark.createDataFrame([(s,) for s in junk + list(good)], "s string")
    got = {r["s"]: r["x"] for r in df.select("s", strict_double("s").alias("x")).collect()}
    assert all(got[s] is None for s in junk)
    assert all(got[s] == v for s, v in good.items())


def test_edge_missing_fill_scale_and_encode(edge):
    typed = edge.withColumn("amount", strict_double("amount"))
    missing = {r["column_name"]: r["n_missing"] for r in profiling.missing_counts(
        typed, {"plan": "categorical", "amount": "numeric", "flat": "numeric"}).collect()}
    assert missing == {"plan": 1, "amount": 3, "flat": 0}
    filled = features.fill_features(typed, ["plan"], ["amount", "flat"])
    ranges = features.fit_ranges(filled, ["amount", "flat"])
    scaled = filled.select("id", *[features.minmax_expr(c, *ranges[c]).alias(c) for c in ["amount", "flat"]])
    assert _by_id(scaled, "amount") == [0.25, 0.0, 1.0, 0.0, 0.0, 0.5]
    assert _by_id(scaled, "flat") == [0.0] * 6
    fitted = features.fit_features(filled, ["plan"], ["amount"])
    names = [r["feature"] for r in fitted.layout().orderBy("position").collect()]
    assert names == ["plan_A", "plan_B", "plan_U", "plan_x.y", "amount"]
    dummies = fitted.encode(filled).select("id", fitted.dummies().alias("d"))
    assert all(sum(d) == 1 for d in _by_id(dummies, "d"))


def test_edge_counts(edge):
    yes = F.col("Churn") == "Yes"
    cs = profiling.conditional_sum(edge, yes).first()
    assert (cs["n_yes"], cs["n_yes_skip_nulls"]) == (None, 2)
    cb = profiling.class_balance(edge, yes).first()
    assert tuple(cb) == (6, 2, 4)
    vc = {r["value"]: (r["rank"], r["n"]) for r in profiling.value_counts(edge, "Churn").collect()}
    assert vc == {"No": (1, 2), "Yes": (2, 2), "yes": (3, 1)}
    by_plan = {r["plan"]: r["n"] for r in profiling.filtered_group_count(edge, yes, "plan", "n").collect()}
    assert by_plan == {"B": 1, None: 1}


def test_histogram_right_closed_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (0.5,), (1.0,), (None,)], "x double")
    # Explicit breaks: values on a break fall in the bin to its left, the first bin is closed.
    bins = profiling._bin_expr(F.col("x"), [0.0, 0.25, 0.5, 0.75, 1.0])
    got = [r["b"] for r in df.where(F.col("x").isNotNull()).select(bins.alias("b")).collect()]
    assert sorted(got) == [1, 2, 2, 4]
    assert profiling.histogram_breaks(0.0, 1.0, 16000)[:3] == [0.0, 0.05, 0.1]
    one = profiling.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x").collect()
    assert [(r["lower"], r["upper"], r["n"]) for r in one] == [(3.0, 3.0, 2)]
    assert profiling.histogram(spark.createDataFrame([(None,)], "x double"), "x").count() == 0


def test_balanced_folds_small(spark):
    ids = spark.createDataFrame([(str(i),) for i in range(12)], "id string")
    folds = validation.kfold_assign_balanced(ids, "id", 5, 42)
    sizes = sorted((r["count"] for r in folds.groupBy("fold").count().collect()), reverse=True)
    assert sizes == [3, 3, 2, 2, 2]
    lower_first = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}
    assert lower_first[0] == 3 and lower_first[1] == 3


@pytest.mark.parametrize(
    "job,sql",
    [
        (modeling.kfold_assign, modeling.KFOLD_ASSIGN_SQL),
        (modeling.kfold_assign_balanced, modeling.KFOLD_ASSIGN_BALANCED_SQL),
        (modeling.fold_split, modeling.FOLD_SPLIT_SQL),
    ],
)
def test_folds_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir, sql))


def test_prepared_features_follow_layout(spark, small_dir):
    prepared = modeling.prepare(spark, small_dir, persist=False)
    layout = prepared.fitted.layout().collect()
    rows = prepared.table.select("features").collect()
    n_dummies = sum(1 for r in layout if r["kind"] == "categorical")
    assert all(len(r["features"]) == len(layout) for r in rows)
    assert all(0.0 <= v <= 1.0 for r in rows for v in r["features"])
    assert all(sum(r["features"][:n_dummies]) == 15 for r in rows)


def test_knn_matches_brute_force_sql(spark, small_dir):
    assert_same_rows(modeling.knn_classifier(spark, small_dir), duck(small_dir, modeling.KNN_CLASSIFIER_SQL))


def _separable(spark):
    rows = [(i, str(i), i % 2, (i * 7) % 5, [float(i % 2), 10.0 * (i % 2) / 10.0 * 0 + (i % 2), (i / 100.0)])
            for i in range(100)]
    df = spark.createDataFrame(rows, "row_id long, customerID string, label int, fold int, features array<double>")
    return df.withColumn("codes", F.array(F.col("label"))).withColumn("nums", F.array(F.col("features")[2]))


def test_features_rebuilt_from_codes_equal_direct_features(spark, small_dir):
    direct = modeling.prepare(spark, small_dir, persist=False).table.select("customerID", "features")
    stored = modeling.prepare(spark, small_dir, persist=True).table.select("customerID", "features")
    assert direct.exceptAll(stored).count() == 0 and stored.exceptAll(direct).count() == 0
