"""Properties that must hold for any input: folds, encodings, scaling and histograms."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.operators import features, profiling, validation

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.lists(st.text(min_size=0, max_size=6), min_size=1, max_size=40)
values = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", " b", "B", "U", ""])), min_size=1, max_size=30)
numbers = st.lists(
    st.one_of(
        st.none(),
        st.floats(min_value=-1e6, max_value=1e6),
        st.sampled_from([float("nan"), float("inf"), float("-inf")]),
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(keys, st.integers(min_value=1, max_value=4))
def test_folds_partition_keys_whatever_the_partitioning(spark, ks, parts):
    df = spark.createDataFrame([(k,) for k in ks], "id string")
    plain = {r["id"]: r["fold"] for r in validation.kfold_assign(df.repartition(parts), "id").collect()}
    again = {r["id"]: r["fold"] for r in validation.kfold_assign(df, "id").collect()}
    assert plain == again and set(plain) == set(ks)
    balanced = validation.kfold_assign_balanced(df.repartition(parts), "id").collect()
    sizes = [sum(1 for r in balanced if r["fold"] == f) for f in range(5)]
    assert sum(sizes) == len(set(ks)) and max(sizes) - min(sizes) <= 1
    assert sizes == sorted(sizes, reverse=True)


@SETTINGS
@given(values)
def test_filled_dummies_sum_to_one(spark, vs):
    df = features.fill_categorical(spark.createDataFrame([(v,) for v in vs], "c string"), ["c"])
    fitted = features.fit_features(df, ["c"], [])
    cats = [r["value"] for r in fitted.categories(0).orderBy("code").collect()]
    assert cats == sorted(set("U" if v is None else v for v in vs))
    sums = [sum(r["d"]) for r in fitted.encode(df).select(fitted.dummies().alias("d")).collect()]
    assert sums == [1] * len(vs)


@SETTINGS
@given(numbers)
def test_scaled_values_in_unit_interval(spark, xs):
    finite = [x if x is None or math.isfinite(x) else None for x in xs]
    df = features.fill_numeric(spark.createDataFrame([(x,) for x in finite], "x double"), ["x"])
    lo, hi = features.fit_ranges(df, ["x"])["x"]
    scaled = [r[0] for r in df.select(features.minmax_expr("x", lo, hi)).collect()]
    assert all(0.0 <= v <= 1.0 for v in scaled)
    if hi != lo:
        assert min(scaled) == 0.0 and max(scaled) == 1.0


@SETTINGS
@given(numbers)
def test_histogram_counts_every_finite_value(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    bins = profiling.histogram(df, "x").orderBy("bin").collect()
    n_finite = sum(1 for x in xs if x is not None and math.isfinite(x))
    assert sum(r["n"] for r in bins) == n_finite
    assert [r["bin"] for r in bins] == list(range(1, len(bins) + 1))
    assert all(a["upper"] == b["lower"] for a, b in zip(bins, bins[1:]))
