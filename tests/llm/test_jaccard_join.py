"""The join against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm import components, jaccard_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def brute(rows, size, percent):
    sets = []
    for _, text in rows:
        words = WORD.findall(fold(text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    parent, links = list(range(len(rows))), [0] * len(rows)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            parent[max(root(i), root(j))] = min(root(i), root(j))
    return {rows[i][0]: (len(sets[i]), rows[root(i)][0], links[i]) for i in range(len(rows))}


def copies(draw, n_bases, n_copies, words, longest):
    rows = []
    for _ in range(n_bases):
        base = draw.choices(words, k=draw.randint(1, longest))
        for _ in range(draw.randint(1, n_copies)):
            text = list(base)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 8])):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append(" ".join(text) if draw.random() < 0.8 else " ".join(text).upper())
    draw.shuffle(rows)
    return list(enumerate([*rows, None, "", " \n", "one", "One", "é É"]))


@pytest.mark.parametrize(("size", "percent", "frequent", "chunk"), [(4, 85, 24, 384), (5, 80, 2, 384), (3, 70, 1, 7)])
def test_equals_brute_force(spark, monkeypatch, size, percent, frequent, chunk):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    monkeypatch.setattr(jaccard_join, "CHUNK_SETS", chunk)
    draw = random.Random(size)
    words = ["w%d" % i for i in range(300)]
    rows = copies(draw, 12, 6, words, 400) + []
    rows += [(len(rows) + i, t) for i, (_, t) in enumerate(copies(draw, 2, 60, words, 120)[:-6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as set_id")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard_join.join_similar(docs, size, percent).collect()}
    assert got == brute(rows, size, percent)


@pytest.mark.parametrize(("size", "percent", "frequent"), [(4, 85, 24), (5, 80, 24), (5, 80, 1)])
def test_short_texts_with_a_word_added(spark, monkeypatch, size, percent, frequent):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    texts = []
    for n in range(5, 13):
        base = " ".join(f"w{n}x{i}" for i in range(n))
        texts += [base, base + " more"]
        other = " ".join(f"v{n}x{i}" for i in range(n))
        texts += ["more " + other, other]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard_join.join_similar(docs, size, percent).collect()}
    assert got == brute(rows, size, percent)


def test_links_count_once_when_few_long_texts_fill_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK_SHINGLES", 60)
    texts = []
    for n in range(16):
        base = [f"w{n}x{i}" for i in range(80)]
        texts += [" ".join(base), " ".join([*base, "more"])]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard_join.join_similar(docs).collect()}
    assert got == brute(rows, 5, 80)


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(3)
    for trial in range(400):
        percent = int(draw.choice([70, 80, 85, 90]))
        frequent = draw.random(jaccard_join.BUCKETS) < draw.choice([0.0, 0.5, 0.97, 1.0])
        n = int(draw.integers(1, 400))
        a = np.unique(draw.integers(0, 2**63, n, dtype=np.uint64))
        b = a[draw.random(len(a)) > draw.choice([0.02, 0.08])]
        b = np.unique(np.append(b, draw.integers(0, 2**63, int(draw.integers(0, 1 + n // 12)), dtype=np.uint64)))
        common = len(np.intersect1d(a, b))
        if 100 * common >= percent * (len(a) + len(b) - common) and not np.array_equal(a, b):
            (mine, least), (yours, other) = (jaccard_join.signatures(x, frequent, percent) for x in (a, b))
            assert len(np.intersect1d(mine, yours)) >= max(least, other), trial


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (4, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.n_links) for r in jaccard_join.join_similar(docs).collect())
    assert got == [(0, 5, 2), (4, 4, 0), (5, 5, 2), (5, 5, 2)]
    assert jaccard_join.join_similar(docs.limit(0)).collect() == []


def test_components_of_a_long_path(spark):
    order = random.Random(1).sample(range(200), 200)
    edges = spark.createDataFrame([*zip(order[:99], order[1:100]), *zip(order[100:], order[101:]), (500, 500)], "a long, b long")
    roots = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert roots == {n: min(part) for part in (order[:100], order[100:]) for n in part}
