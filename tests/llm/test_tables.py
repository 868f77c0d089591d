"""Joins that keep hot keys out of one task."""

from tablewright.llm.tables import join_spread


def test_spread_join_equals_a_plain_join(spark):
    # Key 0 holds half of the rows, key 9 has no lookup row and NULL matches nothing.
    rows = spark.range(1000).selectExpr("if(id % 2 = 0, 0, nullif(id % 11, 10)) k", "id")
    lookup = spark.createDataFrame([(k, 500 if k == 0 else 60, f"v{k}") for k in (0, 1, 2, 3, 4, 5, 6, 7, 8, 77)], "k long, n long, v string")
    for frequent in (0.0, 0.2, 2.0):
        got = join_spread(rows, lookup, ["k"], "n", frequent)
        assert sorted(got.collect()) == sorted(rows.join(lookup, "k").collect())
    assert join_spread(rows, lookup.limit(0), ["k"], "n").isEmpty()
