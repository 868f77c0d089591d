"""Clean churn table, customer history, retention and segments, against SQL or plain Python over the same rows."""

from __future__ import annotations

import csv
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablewright.operators import cleaning, segments
from tablewright.plans import customers
from tablewright.plans.churn import typed_churn
from tablewright.plans.tables import CATEGORICAL, CHURN_COLUMNS
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize(
    "job,sql",
    [(customers.retention_curve, customers.RETENTION_CURVE_SQL), (customers.churn_segments, customers.CHURN_SEGMENTS_SQL)],
    ids=["retention_curve", "churn_segments"],
)
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir, sql))


def test_retention_never_rises_and_ends_at_zero_when_all_leave(spark, tmp_dir):
    rows = [(None, float(t), "Yes" if t % 3 or t == 60 else "No") for t in range(61)] + [("Annual", 5.0, "No"), ("Annual", float("nan"), "Yes"), ("Annual", None, "Yes")]
    spark.createDataFrame(rows, "Contract string, tenure double, Churn string").write.parquet(f"{tmp_dir}/churn_accounts.parquet")
    got = customers.retention_curve(spark, tmp_dir).orderBy("tenure").collect()
    curve = [r["retention"] for r in got if r["Contract"] is None]
    assert len(curve) == 61 and curve == sorted(curve, reverse=True) and curve[0] == 1 and curve[-1] == 0
    assert [tuple(r) for r in got if r["Contract"] == "Annual"] == [("Annual", 5.0, 1, 0, 1.0)]


def test_segments_need_every_condition(spark):
    # Only a=1 with b=1 has events; c is the same in all rows and d copies a, so neither adds anything.
    df = spark.range(400).selectExpr("cast(id % 2 as string) a", "cast(id div 2 % 2 as string) b", "'x' c", "cast(id % 2 as string) d")
    found = segments.rising_segments(df, ["a", "b", "c", "d"], F.expr("a = '1' AND b = '1'"), 0.25).collect()
    got = {tuple(r["conditions"]): (r["n_rows"], r["n_events"]) for r in found}
    assert got == {("a=1",): (200, 100), ("b=1",): (200, 100), ("d=1",): (200, 100), ("a=1", "b=1"): (100, 100), ("b=1", "d=1"): (100, 100)}
    assert segments.rising_segments(df.limit(0), ["a", "b"], F.lit(True)).isEmpty()


def plain(text):
    kept = [c for c in unicodedata.normalize("NFKD", text) if unicodedata.category(c)[0] != "M"]
    return "".join(kept).lower().strip()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clean_table_has_one_row_per_customer(spark, request, tmp_dir, folder):
    folder = request.getfixturevalue(folder)
    rows = [r.asDict() for r in typed_churn(spark, folder).collect()]
    for column in [*CATEGORICAL, "Churn"]:
        counts, best = Counter(r[column] for r in rows if r[column] is not None), {}
        for text in sorted(counts, key=lambda t: (-counts[t], t)):
            best.setdefault(plain(text), text)
        for r in rows:
            r[column] = best[plain(r[column])] if r[column] is not None else None
    versions = defaultdict(set)
    for r in rows:
        r["customerID"] = r["customerID"].strip(" ").upper()
        versions[r["customerID"]].add(repr([r[c] for c in CHURN_COLUMNS]))
    text = lambda df: sorted(repr(list(r)) for r in df.collect())
    clean = customers.clean_churn_table(spark, folder, f"{tmp_dir}/conflicts")
    assert clean.columns == CHURN_COLUMNS
    assert text(clean) == sorted(next(iter(v)) for v in versions.values() if len(v) == 1)
    assert text(spark.read.parquet(f"{tmp_dir}/conflicts")) == sorted(row for v in versions.values() if len(v) > 1 for row in v)


def test_spellings_and_conflicts_on_made_up_values(spark):
    # Invented spellings: a full-width and an accented form, outer white space and a tie.
    values = ["Crédit", "credit ", "Credit", "Credit", "ＣＲＥＤＩＴ", None, "b", "B", ""]
    df = spark.createDataFrame([(i, v, v) for i, v in enumerate(values)], "id int, kind string, other string")
    got = [r["kind"] for r in cleaning.unify_spellings(df, ["kind"]).orderBy("id").collect()]
    assert got == ["Credit"] * 5 + [None, "B", "B", ""]
    nan = float("nan")
    pairs = spark.createDataFrame([("a", nan, None), ("a", nan, None), ("b", 1.0, None), ("b", 1.0, "x"), ("c", 2.0, "y")], "k string, x double, s string")
    clean, conflicts = cleaning.split_conflicts(pairs, "k")
    assert sorted(r["k"] for r in clean.collect()) == ["a", "c"] and [r["k"] for r in conflicts.collect()] == ["b", "b"]
