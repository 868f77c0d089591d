"""Encodings of columns with very many categories, against plain computations."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tablewright.operators import features
from tablewright.plans import modeling, profiles
from tablewright.plans.tables import CATEGORICAL


def fold_of(key):
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 5


def tables(spark, folder):
    churn = [r.asDict() for r in spark.read.parquet(f"{folder}/churn_accounts.parquet").collect()]
    details = [r.asDict() for r in spark.read.parquet(f"{folder}/account_profiles.parquet").collect()]
    return churn, details


def joined(churn, details):
    by_key = {r["customerID"]: r for r in details}
    return [r | {c: by_key.get(r["customerID"], {}).get(c) or ("U" if by_key.get(r["customerID"], {}).get(c) is None else "") for c in profiles.PROFILE} for r in churn]


def test_twenty_thousand_categories(spark):
    df = spark.range(40_000).selectExpr("id", "concat('v', id % 20000) AS c", "cast(id % 3 AS string) AS d", "cast(id AS double) AS x")
    fitted = features.fit_features(df, ["c", "d"], ["x"])
    assert fitted.sizes == [20_000, 3]
    order = {v: i + 1 for i, v in enumerate(sorted(f"v{i}" for i in range(20_000)))}
    for r in fitted.encode(df).select("c", "d", "x", fitted.sparse().alias("e")).collect():
        entries = [tuple(e) for e in r["e"]]
        assert entries[:2] == [(order[r["c"]], 1.0), (20_001 + int(r["d"]), 1.0)]
        assert entries[2:] == ([(20_004, r["x"] / 39_999)] if r["x"] else [])


def test_unseen_and_null_values_have_no_category(spark):
    fitted = features.fit_features(spark.createDataFrame([("a", None), ("b", None)], "c string, e string"), ["c", "e"], [])
    df = spark.createDataFrame([("a", "x"), ("z", None), (None, None)], "c string, e string")
    assert [r["codes"] for r in fitted.encode(df).collect()] == [[0, -1], [-1, -1], [-1, -1]]
    assert [r[0] for r in fitted.encode(df).select(fitted.dummies()).collect()] == [[1, 0], [0, 0], [0, 0]]


def test_sparse_features_extend_the_dense_ones(spark, small_dir, tmp_dir):
    rows = profiles.sparse_profile_features(spark, small_dir, f"{tmp_dir}/layout").collect()
    layout = {r["position"]: (r["column"], r["category"]) for r in spark.read.parquet(f"{tmp_dir}/layout").collect()}
    assert sorted(layout) == list(range(1, rows[0]["n_features"] + 1))
    churn = joined(*tables(spark, small_dir))
    expected = sorted((r["customerID"], *[(c, "U" if r[c] is None else r[c]) for c in CATEGORICAL + profiles.PROFILE]) for r in churn)
    assert sorted((r["customerID"], *[layout[p] for p in r["positions"][:18]]) for r in rows) == expected
    dense = modeling.prepare_features(spark, small_dir).collect()
    numbers = lambda r: [v for p, v in zip(r["positions"], r["entries"], strict=True) if layout[p][1] is None]
    assert sorted((r["customerID"], r["label"], numbers(r)) for r in rows) == sorted(
        (r["customerID"], r["label"], [v for v in r["features"][-4:] if v]) for r in dense
    )


def plain_rates(rows, column):
    counts, overall = defaultdict(lambda: [0, 0]), [0, 0]
    by_fold = defaultdict(lambda: [0, 0])
    for r in rows:
        label, fold = int(r["Churn"] == "Yes"), fold_of(r["customerID"])
        for cell in (counts[r[column]], counts[r[column], fold], by_fold[fold], overall):
            cell[0] += 1
            cell[1] += label
    for r in rows:
        fold = fold_of(r["customerID"])
        n, ones = (a - b for a, b in zip(counts[r[column]], counts[r[column], fold], strict=True))
        if not n:
            n, ones = (a - b for a, b in zip(overall, by_fold[fold], strict=True))
        yield ones / n


def test_churn_rates_of_other_folds(spark, odd_dir):
    rows = joined(*tables(spark, odd_dir))
    want = zip(*[plain_rates(rows, c) for c in profiles.PROFILE], strict=True)
    want = sorted((r["customerID"], int(r["Churn"] == "Yes"), fold_of(r["customerID"]), *rates) for r, rates in zip(rows, want, strict=True))
    assert sorted(tuple(r) for r in profiles.encode_by_churn_rate(spark, odd_dir).collect()) == want


def test_labels_of_a_fold_never_reach_its_rates(spark):
    df = spark.range(200).selectExpr("concat('t', id % 7) AS town", "cast(id % 5 AS int) AS fold", "cast(id % 3 = 0 AS int) AS label")
    rates = lambda d: sorted(tuple(r) for r in features.other_fold_rates(d, {"town": "rate"}, "label", "fold").where("fold = 2").select("town", "rate").collect())
    assert rates(df) == rates(df.withColumn("label", F.when(F.col("fold") == 2, 1 - F.col("label")).otherwise(F.col("label"))))


def test_categories_confined_to_one_fold(spark, odd_dir):
    want = {}
    for table, columns in zip(tables(spark, odd_dir), (CATEGORICAL, profiles.PROFILE), strict=True):
        for column in columns:
            seen = defaultdict(list)
            for r in table:
                seen["U" if r[column] is None else r[column]].append(fold_of(r["customerID"]))
            want |= {(f[0], column, v): len(f) for v, f in seen.items() if len(set(f)) == 1}
    assert {tuple(r)[:3]: r["n_rows"] for r in profiles.category_drift(spark, odd_dir).collect()} == want


def test_rows_of_a_frequent_category_are_not_sorted_into_one_task(spark):
    df = spark.range(1_000).selectExpr("if(id % 3 = 0, concat('t', id), 'U') AS town", "cast(id % 5 AS int) AS fold", "cast(id % 2 AS int) AS label")
    plan = features.other_fold_rates(df, {"town": "rate"}, "label", "fold")._jdf.queryExecution().optimizedPlan().toString()
    # The rates come from a table, so a join can split one value's rows or do without a shuffle.
    assert "Aggregate" not in plan and "parquet" in plan


def test_profiles_are_joined_once(spark, small_dir):
    files = profiles.sparse_profile_features(spark, small_dir).inputFiles()
    assert any("with-profiles" in file for file in files)
    assert not any("account_profiles" in file for file in files)
