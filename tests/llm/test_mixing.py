"""Repetition counts against the Poisson distribution, and target shares."""

import math

from pyspark.sql import functions as F

from tablewright.llm import mixing


def corpus(spark, n=6000):
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, "mid").otherwise(F.lit(None))
    return spark.range(n).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 20).alias("text"), source.alias("source"), F.lit(7).alias("copy"), F.lit(1).alias("mix_steps"))


def test_counts_follow_the_poisson_distribution(spark):
    docs = corpus(spark)
    mixed = mixing.mix_sources(docs, weights={"hot": 3.0, "mid": 1.0}, epochs=1.0)
    counts = {(r.source, r.n): r["count"] for r in mixed.groupBy("doc_id", "source").agg(F.count("*").alias("n")).groupBy("source", "n").count().collect()}
    assert all(source is not None for source, _ in counts)
    for source, rate in (("hot", 2.25), ("mid", 0.75)):
        for n in (1, 2, 3):
            expected = 2000 * math.exp(-rate) * rate**n / math.factorial(n)
            assert abs(counts[source, n] - expected) < 5 * math.sqrt(expected) + 1


def test_default_weights_keep_the_length_and_lift_small_sources(spark):
    docs = corpus(spark).where("source = 'hot' or doc_id < 600")
    mixed = mixing.mix_sources(docs)
    shares = {r.source: r["count"] / mixed.count() for r in mixed.groupBy("source").count().collect()}
    assert abs(mixed.count() / docs.count() - 1) < 0.1 and shares["hot"] < docs.where("source = 'hot'").count() / docs.count()


def test_same_draw_every_time_and_odd_tables(spark):
    docs = corpus(spark, 300)
    a, b = (sorted(map(tuple, mixing.mix_sources(docs.repartition(n), seed=3).select("doc_id", "copy").collect())) for n in (2, 5))
    assert a == b
    assert mixing.mix_sources(docs.limit(0)).collect() == [] and mixing.mix_sources(docs, weights={}).collect() == []
    odd = spark.createDataFrame([(None, None, None), (1, "", "a"), (1, "", "a")], "doc_id long, text string, source string")
    assert mixing.mix_sources(odd, epochs=800.0).count() > 1000


def test_main_path_is_native(spark):
    plan = mixing.mix_sources(corpus(spark, 30))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
