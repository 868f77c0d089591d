"""Named jobs for feature preparation, cross-validation and the classifier comparison.

The preparation recipe, in order: cast TotalCharges to a number, encode the label, set the
key and label aside, fill categorical NULLs with 'U' and numeric NULL/NaN with 0, one-hot
encode categories (sorted, none dropped), min-max scale numbers, and put the dummies
before the scaled numbers. Fitting uses all rows by default;
:func:`cross_val_predict_refit` refits per fold so held-out rows cannot leak.

Jobs that fit several models write the prepared table once to the shared folder and
read it back, so every fold and model reuses it and a lost executor cannot force the
preparation to rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.casting import binary_label, is_missing, strict_double
from tablewright.operators import classifiers, features, knn, metrics, validation
from tablewright.plans.churn import DUCK_TOTAL_CHARGES, typed_churn
from tablewright.plans.exports import customer_snapshot
from tablewright.plans.tables import (
    CATEGORICAL,
    KEY,
    NUMERIC,
    POSITIVE,
    TARGET,
    TEXT_NUMBER,
    churn_accounts,
    classifier_specs,
)
from tablewright.session import new_run_dir, table_path

FOLDS = 5
SEED = 42


def filled_churn(spark: SparkSession, table_dir: str) -> DataFrame:
    return features.fill_features(typed_churn(spark, table_dir), CATEGORICAL, NUMERIC)


@dataclass
class Prepared:
    table: DataFrame  # row_id, customerID, label, fold, features, codes, nums
    fitted: features.FittedFeatures


def prepare(spark: SparkSession, table_dir: str, persist: bool = True) -> Prepared:
    """Fit the recipe on all rows and (optionally) write the prepared rows once.

    The written copy holds the compact form (category codes and scaled numbers); the
    dense ``features`` array is rebuilt from it on read, which is cheaper than storing it.
    """
    filled = filled_churn(spark, table_dir)
    fitted = features.fit_features(filled, CATEGORICAL, NUMERIC)
    rows = fitted.encode(filled).select(
        F.monotonically_increasing_id().alias("row_id"),
        KEY,
        binary_label(TARGET, POSITIVE).alias("label"),
        validation.hash_fold(KEY, FOLDS, SEED).alias("fold"),
        "codes",
        "nums",
    )
    table = _written(spark, rows, "prepared") if persist else rows
    return Prepared(table.withColumn("features", fitted.features()), fitted)


# --- filling, encoding, scaling -------------------------------------------------------

_DUCK_FILLED_NUMBERS = ", ".join(
    [f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" for c in NUMERIC[:3]]
    + ["CASE WHEN tc IS NULL OR isnan(tc) THEN 0.0 ELSE tc END AS TotalCharges"]
)
FILL_CATEGORICAL_SQL = "SELECT customerID, " + ", ".join(f"coalesce({c}, 'U') AS {c}" for c in CATEGORICAL) + (
    " FROM churn_accounts"
)
FILL_NUMERIC_SQL = (
    f"SELECT customerID, {_DUCK_FILLED_NUMBERS} FROM (SELECT *, {{total_charges}} AS tc FROM churn_accounts)"
).replace("{total_charges}", DUCK_TOTAL_CHARGES)
MINMAX_SCALE_SQL = "SELECT customerID, " + ", ".join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
    f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}"
    for c in NUMERIC
) + f" FROM ({FILL_NUMERIC_SQL})"
STANDARD_SCALE_SQL = "SELECT customerID, " + ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in NUMERIC
) + f" FROM ({FILL_NUMERIC_SQL})"
_DUCK_MISSING_CAT = " + ".join(f"count_if({c} IS NULL)" for c in CATEGORICAL)
_DUCK_MISSING_NUM = " + ".join(f"count_if({c} IS NULL OR isnan({c}))" for c in NUMERIC[:3]) + (
    " + count_if(tc IS NULL OR isnan(tc))"
)
MISSING_AFTER_FILL_SQL = f"""
SELECT 'categorical' AS kind, CAST({_DUCK_MISSING_CAT} AS BIGINT) AS n_before, CAST(0 AS BIGINT) AS n_after
FROM (SELECT *, {{total_charges}} AS tc FROM churn_accounts)
UNION ALL
SELECT 'numeric', CAST({_DUCK_MISSING_NUM} AS BIGINT), CAST(0 AS BIGINT)
FROM (SELECT *, {{total_charges}} AS tc FROM churn_accounts)
""".replace("{total_charges}", DUCK_TOTAL_CHARGES)


def fill_categorical(spark: SparkSession, table_dir: str) -> DataFrame:
    df = typed_churn(spark, table_dir).select(KEY, *CATEGORICAL)
    return features.fill_categorical(df, CATEGORICAL)


def fill_numeric(spark: SparkSession, table_dir: str) -> DataFrame:
    df = typed_churn(spark, table_dir).select(KEY, *NUMERIC)
    return features.fill_numeric(df, NUMERIC)


def missing_after_fill(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing feature cells per kind before and after the fill operators."""
    typed = typed_churn(spark, table_dir)
    filled = features.fill_numeric(features.fill_categorical(typed, CATEGORICAL), NUMERIC)

    def missing(df: DataFrame, name: str) -> DataFrame:
        total = lambda cols, floating: sum((F.count_if(is_missing(c, floating)) for c in cols), F.lit(0)).cast("long")
        counts = df.agg(F.map_from_arrays(F.array(F.lit("categorical"), F.lit("numeric")), F.array(total(CATEGORICAL, False), total(NUMERIC, True))).alias("m"))
        return counts.select(F.explode("m").alias("kind", name))

    return missing(typed, "n_before").join(missing(filled, "n_after"), "kind")


def one_hot(spark: SparkSession, table_dir: str) -> DataFrame:
    filled = filled_churn(spark, table_dir)
    fitted = features.fit_features(filled, CATEGORICAL, NUMERIC)
    return fitted.encode(filled).select(KEY, fitted.dummies().alias("dummies"))


def minmax_scale(spark: SparkSession, table_dir: str) -> DataFrame:
    filled = filled_churn(spark, table_dir)
    ranges = features.fit_ranges(filled, NUMERIC)
    return filled.select(KEY, *[features.minmax_expr(c, *ranges[c]).alias(c) for c in NUMERIC])


def standard_scale(spark: SparkSession, table_dir: str) -> DataFrame:
    filled = filled_churn(spark, table_dir)
    moments = features.fit_moments(filled, NUMERIC)
    return filled.select(KEY, *[features.standard_expr(c, *moments[c]).alias(c) for c in NUMERIC])


def feature_layout(spark: SparkSession, table_dir: str) -> DataFrame:
    filled = filled_churn(spark, table_dir)
    fitted = features.fit_features(filled, CATEGORICAL, NUMERIC)
    return fitted.layout().drop("value")


def assemble_vector(spark: SparkSession, table_dir: str) -> DataFrame:
    prepared = prepare(spark, table_dir, persist=False)
    return prepared.table.select(KEY, "features")


def prepare_features(spark: SparkSession, table_dir: str) -> DataFrame:
    prepared = prepare(spark, table_dir, persist=False)
    return prepared.table.select(KEY, "label", "features")


_DUCK_CATEGORY_LISTS = ", ".join(
    f"(SELECT list(DISTINCT coalesce({c}, 'U') ORDER BY coalesce({c}, 'U')) FROM churn_accounts) AS k{i}"
    for i, c in enumerate(CATEGORICAL)
)
_DUCK_DUMMIES = "list_concat(" + ", ".join(
    f"list_transform(k{i}, lambda x: CASE WHEN x = coalesce({c}, 'U') THEN 1 ELSE 0 END)"
    for i, c in enumerate(CATEGORICAL)
) + ")"
ONE_HOT_SQL = f"SELECT customerID, {_DUCK_DUMMIES} AS dummies FROM churn_accounts, (SELECT {_DUCK_CATEGORY_LISTS})"
_DUCK_SCALED = ", ".join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
    f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END"
    for c in NUMERIC
)
PREPARE_FEATURES_SQL = f"""
SELECT customerID, CAST(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS label,
       list_concat(list_transform({_DUCK_DUMMIES}, lambda x: CAST(x AS DOUBLE)), [{_DUCK_SCALED}]) AS features
FROM (SELECT * EXCLUDE (SeniorCitizen, tenure, MonthlyCharges, TotalCharges, tc), {_DUCK_FILLED_NUMBERS}
      FROM (SELECT *, {{total_charges}} AS tc FROM churn_accounts)),
     (SELECT {_DUCK_CATEGORY_LISTS})
""".replace("{total_charges}", DUCK_TOTAL_CHARGES)
ASSEMBLE_VECTOR_SQL = f"SELECT customerID, features FROM ({PREPARE_FEATURES_SQL})"
FEATURE_LAYOUT_SQL = """
WITH d AS (
""" + "\n  UNION\n".join(
    f"  SELECT DISTINCT {i} AS cpos, '{c}' AS c, coalesce({c}, 'U') AS v FROM churn_accounts"
    for i, c in enumerate(CATEGORICAL)
) + """
), cats AS (
  SELECT CAST(row_number() OVER (ORDER BY cpos, v) AS INTEGER) AS position, c || '_' || v AS feature,
         c AS source_column, 'categorical' AS kind FROM d
)
SELECT * FROM cats
UNION ALL
""" + "\nUNION ALL\n".join(
    f"SELECT CAST((SELECT count(*) FROM cats) + {i + 1} AS INTEGER), '{c}', '{c}', 'numeric'"
    for i, c in enumerate(NUMERIC)
)


# --- folds ----------------------------------------------------------------------------


def kfold_assign(spark: SparkSession, table_dir: str) -> DataFrame:
    return validation.kfold_assign(churn_accounts(spark, table_dir), KEY, FOLDS, SEED)


def kfold_assign_balanced(spark: SparkSession, table_dir: str) -> DataFrame:
    return validation.kfold_assign_balanced(churn_accounts(spark, table_dir), KEY, FOLDS, SEED)


def fold_split(spark: SparkSession, table_dir: str, i: int = 0) -> DataFrame:
    df = churn_accounts(spark, table_dir).select(KEY, validation.hash_fold(KEY, FOLDS, SEED).alias("fold"))
    return validation.fold_split(df, "fold", i)


KFOLD_ASSIGN_SQL = """
SELECT customerID,
       CAST(CAST('0x' || substr(md5('42:' || customerID), 1, 8) AS BIGINT) % 5 AS INTEGER) AS fold
FROM (SELECT DISTINCT customerID FROM churn_accounts)
"""
KFOLD_ASSIGN_BALANCED_SQL = """
SELECT customerID,
       CAST((row_number() OVER (ORDER BY CAST('0x' || substr(md5('42:' || customerID), 1, 8) AS BIGINT),
                                customerID) - 1) % 5 AS INTEGER) AS fold
FROM (SELECT DISTINCT customerID FROM churn_accounts)
"""
FOLD_SPLIT_SQL = """
SELECT customerID, fold, CASE WHEN fold = 0 THEN 'test' ELSE 'train' END AS split
FROM (SELECT customerID,
             CAST(CAST('0x' || substr(md5('42:' || customerID), 1, 8) AS BIGINT) % 5 AS INTEGER) AS fold
      FROM churn_accounts)
"""


# --- predictions ----------------------------------------------------------------------


def _with_rows(prepared: DataFrame, preds: DataFrame) -> DataFrame:
    return prepared.join(preds, "row_id").select(KEY, "label", "fold", "prediction")


def _spec(spark: SparkSession, table_dir: str, name: str) -> classifiers.ClassifierSpec:
    specs = classifiers.read_specs(classifier_specs(spark, table_dir))
    for s in specs:
        if s.model_name == name:
            return s
    raise KeyError(f"no classifier spec named {name!r}")


def predictions_for_spec(spark: SparkSession, table_dir: str, model_name: str) -> DataFrame:
    """Out-of-fold ``customerID, label, fold, prediction`` under one named spec."""
    spec = _spec(spark, table_dir, model_name)
    prepared = prepare(spark, table_dir).table
    return _with_rows(prepared, classifiers.out_of_fold_predictions(prepared, spec, FOLDS))


def knn_classifier(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """Exact out-of-fold kNN: vote of the k nearest rows of the other folds."""
    spec = classifiers.ClassifierSpec(model_name=f"knn_{k}", algorithm="knn", neighbours=k)
    prepared = prepare(spark, table_dir).table
    return _with_rows(prepared, classifiers.out_of_fold_predictions(prepared, spec, FOLDS))


def _search_rows(table: DataFrame) -> DataFrame:
    """Every prepared row as a candidate of one search."""
    return table.select(
        F.lit(0).alias("problem"), F.col("row_id").alias("cid"), F.col(KEY).alias("key"), "label", "fold", "codes", "nums"
    )


def knn_classifier_approx(spark: SparkSession, table_dir: str, k: int = 5, blocking_columns: int = 8) -> DataFrame:
    """Out-of-fold kNN that compares each row only with the rows it is sorted next to."""
    table = prepare(spark, table_dir).table
    neighbours = knn.nearest_neighbours(None, _search_rows(table), k, approximate=True, blocking_columns=blocking_columns)
    return _with_rows(table, knn.vote(neighbours).withColumnRenamed("qid", "row_id"))


def knn_recall(spark: SparkSession, table_dir: str, k: int = 5, blocking_columns: Sequence[int] = (4, 6, 8)) -> DataFrame:
    """Share of the exact neighbours that the approximate search finds, per fold and number of blocking columns.

    A found row counts when it is no farther away than the farthest exact neighbour, so another
    row at the same distance is no miss.
    """
    table = prepare(spark, table_dir).table
    rows = _search_rows(table)
    exact = knn.nearest_neighbours(None, rows, k).groupBy("qid").agg(F.count(F.lit(1)).alias("n"), F.max("dkey").alias("farthest"))
    exact = _written(spark, table.select(F.col("row_id").alias("qid"), "fold").join(exact, "qid", "left"), "exact-neighbours")
    parts = []
    for columns in blocking_columns:
        found = knn.nearest_neighbours(None, rows, k, approximate=True, blocking_columns=columns)
        near = found.join(exact, "qid").where(F.col("dkey") <= F.col("farthest")).groupBy("fold").agg(F.count(F.lit(1)).alias("n_found"))
        counts = exact.groupBy("fold").agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_neighbours"))
        parts.append(counts.join(near, "fold", "left").fillna(0, ["n_found"]).withColumn("blocking_columns", F.lit(columns)))
    return reduce(DataFrame.unionByName, parts).select(
        "fold", "blocking_columns", "n_rows", "n_neighbours", "n_found", F.try_divide("n_found", "n_neighbours").alias("recall")
    )


def cross_val_predict(spark: SparkSession, table_dir: str) -> DataFrame:
    return predictions_for_spec(spark, table_dir, "knn_5")


def decision_tree(spark: SparkSession, table_dir: str) -> DataFrame:
    return predictions_for_spec(spark, table_dir, "tree_full")


def random_forest(spark: SparkSession, table_dir: str) -> DataFrame:
    return predictions_for_spec(spark, table_dir, "forest_10")


def linear_svm(spark: SparkSession, table_dir: str) -> DataFrame:
    return predictions_for_spec(spark, table_dir, "svm_linear")


def penalised_regression(penalty: float = 0.005) -> LogisticRegression:
    """Logistic regression that adds ``penalty`` times the squared weights to the mean log loss."""
    return LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-10)


def cross_val_own_classifier(spark: SparkSession, table_dir: str, classifier: Estimator | None = None) -> DataFrame:
    """Out-of-fold churn probabilities of a classifier of your own, by default a regularised logistic regression.

    The default minimises the mean log loss plus 0.005 times the squared weights, without a penalty on the intercept.
    """
    prepared = prepare(spark, table_dir).table
    scored = classifiers.cross_validate(prepared, classifier or penalised_regression(), FOLDS)
    return prepared.join(scored, "row_id").select(KEY, "label", "fold", "probability", "prediction")


def cross_val_predict_refit(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """Out-of-fold kNN where categories and ranges are learned from each fold's training rows."""
    filled = filled_churn(spark, table_dir).select(
        F.monotonically_increasing_id().alias("row_id"),
        KEY,
        binary_label(TARGET, POSITIVE).alias("label"),
        validation.hash_fold(KEY, FOLDS, SEED).alias("fold"),
        *CATEGORICAL,
        *NUMERIC,
    )
    filled = _written(spark, filled, "filled")
    # Which categories a fold's training rows lack is known from one pass; only the ranges are learned per fold.
    fitted = features.fit_features(filled, CATEGORICAL, NUMERIC, fold="fold")
    encoded = _written(spark, fitted.encode(filled), "encoded")
    queries, candidates = [], []
    for f in range(FOLDS):
        train = encoded.where(F.col("fold") != f)
        ranges = features.fit_ranges(train, NUMERIC)
        scaled = F.array(*[features.minmax_expr(c, *ranges[c]) for c in NUMERIC]).alias("nums")
        held_out = encoded.where(F.col("fold") == f)
        problem = F.lit(f).alias("problem")
        queries.append(held_out.select(problem, F.col("row_id").alias("qid"), "fold", F.col("held_out_codes").alias("codes"), scaled))
        candidates.append(train.select(problem, F.col("row_id").alias("cid"), F.col(KEY).alias("key"), "label", "fold", "codes", scaled))
    q, c = reduce(DataFrame.unionByName, queries), reduce(DataFrame.unionByName, candidates)
    pred = knn.knn_predict(q, c, k)
    return filled.join(pred.select(F.col("qid").alias("row_id"), "prediction"), "row_id").select(
        KEY, "label", "fold", "prediction"
    )


# --- the comparison -------------------------------------------------------------------


def tournament_predictions(spark: SparkSession, table_dir: str, max_training_rows: int | None = None) -> DataFrame:
    """Out-of-fold predictions of every spec on one fold assignment, written once.

    ``max_training_rows`` bounds the rows that each tree, forest or linear model learns from; by default it learns from all.
    """
    prepared = prepare(spark, table_dir).table
    parts = []
    for spec in classifiers.read_specs(classifier_specs(spark, table_dir)):
        preds = classifiers.out_of_fold_predictions(prepared, spec, FOLDS, max_training_rows=max_training_rows)
        parts.append(preds.select(F.lit(spec.model_name).alias("model_name"), "row_id", "prediction"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    path = new_run_dir(spark, "predictions")
    union.join(prepared.select("row_id", KEY, "label", "fold"), "row_id").select(
        "model_name", KEY, "label", "fold", "prediction"
    ).write.parquet(path)
    return spark.read.parquet(path)


def churn_model_tournament(spark: SparkSession, table_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """Accuracy per model. Pass the result of :func:`tournament_predictions` to train nothing again."""
    preds = predictions if predictions is not None else tournament_predictions(spark, table_dir)
    specs = classifier_specs(spark, table_dir).select("model_name", "algorithm")
    return metrics.accuracy(preds).join(F.broadcast(specs), "model_name").select(
        "model_name", "algorithm", "n", "n_correct", "accuracy"
    )


def churn_confusion_matrices(spark: SparkSession, table_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """Confusion matrix per model, from ``predictions`` if given (see :func:`churn_model_tournament`)."""
    preds = predictions if predictions is not None else tournament_predictions(spark, table_dir)
    return metrics.confusion_matrix(preds, classes=[0, 1])


def score_latest_customers(spark: SparkSession, table_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """Churn prediction for every customer's latest exported record, by the most accurate classifier of the comparison.

    The winner is fitted anew on the whole churn table. New records are encoded with that table's categories and
    ranges: an unknown category has no indicator. Pass stored ``predictions`` to skip the comparison's training.
    """
    ranked = churn_model_tournament(spark, table_dir, predictions).join(classifier_specs(spark, table_dir).select("model_name", "spec_id"), "model_name")
    winner = _spec(spark, table_dir, ranked.orderBy(F.desc("accuracy"), "spec_id").first()["model_name"])
    prepared = prepare(spark, table_dir)
    latest = customer_snapshot(spark, table_dir).withColumn(TEXT_NUMBER, strict_double(TEXT_NUMBER))
    encoded = prepared.fitted.encode(features.fill_features(latest, CATEGORICAL, NUMERIC))
    rows = _written(spark, encoded.select(F.monotonically_increasing_id().alias("row_id"), KEY, "codes", "nums"), "latest")
    scored = classifiers.fit_and_predict(prepared.table, winner, rows.withColumn("features", prepared.fitted.features()))
    return rows.join(scored, "row_id").select(KEY, F.lit(winner.model_name).alias("model_name"), "prediction")


def _written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    preds = knn_classifier(spark, table_dir).withColumn("model_name", F.lit("knn_5"))
    return metrics.accuracy(preds).select("model_name", "n", "n_correct", "accuracy")


def confusion_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    preds = _written(spark, knn_classifier(spark, table_dir), "knn-predictions")
    preds = preds.withColumn("model_name", F.lit("knn_5"))
    return metrics.confusion_matrix(preds)


# --- brute-force statement of the kNN answer ------------------------------------------

_CAT_FILLED = ",\n    ".join(f"coalesce({c}, 'U') AS c{i}" for i, c in enumerate(CATEGORICAL))
_NUM_FILLED = ",\n    ".join(
    [
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS n{i}"
        for i, c in enumerate(NUMERIC[:3])
    ]
    + ["coalesce(CASE WHEN isnan(tc) THEN NULL ELSE tc END, 0.0) AS n3"]
)
_RANGES = ", ".join(f"min(n{i}) AS lo{i}, max(n{i}) AS hi{i}" for i in range(4))
_SCALED = ", ".join(
    f"CASE WHEN hi{i} = lo{i} THEN 0.0 ELSE (n{i} - lo{i}) / (hi{i} - lo{i}) END AS s{i}" for i in range(4)
)
_DUMMY_D2 = " + ".join(f"CAST(q.c{i} <> t.c{i} AS INTEGER)" for i in range(len(CATEGORICAL)))
_NUM_D2 = " + ".join(f"(q.s{i} - t.s{i}) * (q.s{i} - t.s{i})" for i in range(4))

# Every query row against every other-fold row, in DuckDB; the distance is summed in the
# same order as the Spark job (dummy blocks first, then numbers in column order).
KNN_CLASSIFIER_SQL = f"""
WITH typed AS (
  SELECT *, {{total_charges}} AS tc FROM churn_accounts
), base AS (
  SELECT row_number() OVER () AS rid, customerID,
    CAST(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS label,
    CAST(CAST('0x' || substr(md5('42:' || customerID), 1, 8) AS BIGINT) % 5 AS INTEGER) AS fold,
    {_CAT_FILLED},
    {_NUM_FILLED}
  FROM typed
), rng AS (SELECT {_RANGES} FROM base),
scaled AS (SELECT base.*, {_SCALED} FROM base, rng),
pairs AS (
  SELECT q.rid, q.customerID, q.label, q.fold, t.customerID AS tkey, t.label AS tlabel,
         sqrt(CAST(2 * ({_DUMMY_D2}) AS DOUBLE) + {_NUM_D2}) AS d
  FROM scaled q JOIN scaled t ON q.fold <> t.fold
), keyed AS (
  SELECT *, CASE WHEN d = 0 THEN 0.0 ELSE round(d, 11 - CAST(floor(log10(d)) AS INTEGER)) END AS dk
  FROM pairs
), top AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY rid ORDER BY dk, tkey, tlabel) <= 5
)
SELECT customerID, label, fold,
       CAST(CASE WHEN 2 * sum(tlabel) > count(*) THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM top GROUP BY rid, customerID, label, fold
""".replace("{total_charges}", DUCK_TOTAL_CHARGES)
ACCURACY_SQL = f"""
SELECT 'knn_5' AS model_name, CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(label = prediction) AS BIGINT) AS n_correct,
       count_if(label = prediction) / count(*) AS accuracy
FROM ({KNN_CLASSIFIER_SQL})
"""
CONFUSION_MATRIX_SQL = f"""
WITH p AS ({KNN_CLASSIFIER_SQL}),
classes AS (SELECT label AS c FROM p UNION SELECT prediction FROM p)
SELECT 'knn_5' AS model_name, a.c AS actual, b.c AS predicted,
       CAST(count(p.label) AS BIGINT) AS n
FROM classes a CROSS JOIN classes b
LEFT JOIN p ON p.label = a.c AND p.prediction = b.c
GROUP BY a.c, b.c
"""


def stored_prediction_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare models by the predictions that earlier runs stored; nothing is trained."""
    return metrics.stored_metrics(spark.read.parquet(table_path(table_dir, "stored_predictions")))
