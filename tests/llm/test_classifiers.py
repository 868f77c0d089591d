"""Held-out accuracy of both classifiers on small made-up corpora."""

import random

import numpy as np
from pyspark.sql import functions as F

from tablewright.llm import quality_neighbours, toxicity


def corpus(spark, n=600):
    draw = random.Random(9)
    syllables = ["ka", "lo", "mi", "ter", "sun", "ve", "dor", "pi"]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(draw.randint(20, 120))]
        toxic, good = int(i % 5 == 0), int(i % 4 != 0)
        if toxic:
            # Made-up insults: fixed words, or a fixed beginning with a free end.
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(["grumbok", "Frizzle", "zorgl" + word()]))
        if not good:
            words = draw.choice([[w + "%%%" for w in words], [w.upper() + "!!" for w in words], words[:5] * 15])
        rows.append((i, " ".join(words), good, toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic"), {r[0]: r for r in rows}


def test_held_out_accuracy(spark):
    docs, labels, rows = corpus(spark)
    known = labels.where("doc_id % 3 > 0")
    for fit, score, column, cut in (
        (toxicity.fit_toxicity, toxicity.score_toxicity, 3, 0.3),
        (quality_neighbours.fit_quality, quality_neighbours.score_quality, 2, 0.7),
    ):
        scored = score(docs, fit(docs, known), "score").where("doc_id % 3 = 0").collect()
        right = sum((r.score >= cut) == bool(rows[r.doc_id][column]) for r in scored)
        assert right >= 0.97 * len(scored)


def test_odd_tables(spark):
    docs, labels, _ = corpus(spark, 120)
    odd = spark.createDataFrame([(None, None, 1.0), (1, "", None), (1, "", None), (2, "x" * 50_000, 2.0)], "doc_id long, text string, score double")
    for fit, score in ((toxicity.fit_toxicity, toxicity.score_toxicity), (quality_neighbours.fit_quality, quality_neighbours.score_quality)):
        for known in (labels, labels.limit(0), labels.withColumn("toxic", F.lit(None)).withColumn("quality", F.lit(None))):
            model = fit(docs, known)
            assert all(0 <= r.score <= 1 for r in score(odd, model, "score").collect())
            assert score(odd, model, "score").columns == ["doc_id", "text", "score"]
            assert score(odd.limit(0), model, "other").collect() == []


def test_correlated_voters_share_their_weight():
    draw = np.random.default_rng(0)
    truth = draw.random(4000) < 0.4
    honest = [np.where(draw.random(4000) < 0.8, truth, ~truth) for _ in range(3)]
    noisy = np.where(draw.random(4000) < 0.6, truth, ~truth)
    votes = np.stack([*honest, *[noisy] * 6], axis=1).astype(float)
    posterior = toxicity.label_posteriors(votes, np.mean(honest, axis=0))
    assert ((posterior > 0.5) == truth).mean() > 0.85
