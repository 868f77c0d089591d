"""The divergence audit against its SQL statement."""

from __future__ import annotations

import random

import duckdb
import numpy as np

from tablewright.llm.source_divergence import SOURCE_DIVERGENCE_SQL, compare_sources, weights

SCHEMA = "text string, lang string, source string"


def check(docs):
    rows = sorted(tuple(r) for r in compare_sources(docs).collect())
    con = duckdb.connect()
    con.register("documents", docs.select("text", "lang", "source").toArrow())
    assert rows == sorted(con.sql(SOURCE_DIVERGENCE_SQL).fetchall())
    return rows


def test_equals_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert check(spark.read.parquet(f"{folder}/documents.parquet"))


def test_terms_of_all_lengths(spark):
    rng = random.Random(1)
    letters = "abcdefghABÉß数"
    terms = ["".join(rng.choice(letters) for _ in range(n)) for n in (1, 2, 7, 8, 9, 15, 16, 17, 31, 33, 64, 65, 300)]
    terms += [t[:-1] + "z" for t in terms]
    docs = [(" 7-".join(rng.choices(terms, k=30)), rng.choice("xy"), rng.choice(["a", "b", None])) for _ in range(60)]
    docs += [("", "x", "empty"), (None, None, None), ("one", "alone", "only")] + docs[:5]
    assert check(spark.createDataFrame(docs, SCHEMA))


def test_very_long_text_and_extra_columns(spark):
    docs = [("ab " * 700_000 + "c" * 100_000, "x", "long")] + [("ab cd", "x", "short")] * 10
    table = spark.createDataFrame(docs, SCHEMA).selectExpr("*", "1 AS term", "2 AS n", "3 AS block")
    assert ("x", "short", "term", "cd") in [r[:4] for r in check(table)]


def test_no_rows(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_weights_do_not_overflow():
    counts, total = np.array([3, 10**13, 10**14 - 1]), np.array([10**14] * 3)
    assert weights(counts, total).tolist() == [1 + 10**9 * int(n) // 10**14 for n in counts]
