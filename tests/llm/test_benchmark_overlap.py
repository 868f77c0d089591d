"""Benchmark passages in documents against a search of every passage in every text."""

from __future__ import annotations

import random
import re

from tablewright.llm.benchmark_overlap import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_search(docs, items, size=10):
    passages = {}
    for item_id, text in items:
        item = words(text)
        n = min(size, len(item))
        for i in range(len(item) - n + 1 if n else 0):
            passages.setdefault(tuple(item[i : i + n]), set()).add(item_id)
    out = []
    for doc_id, text in docs:
        doc, spans, found = words(text), [], set()
        for n in {len(p) for p in passages}:
            for i in range(len(doc) - n + 1):
                if tuple(doc[i : i + n]) in passages:
                    spans.append((i, i + n - 1))
                    found |= passages[tuple(doc[i : i + n])]
        hit = {w for first, last in spans for w in range(first, last + 1)}
        out.append((doc_id, len(doc), len(hit), sorted(spans), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


def check(docs, items):
    found = find_benchmark_passages(docs, items).collect()
    rows = [(r["doc_id"], r["n_words"], r["n_hit"], [tuple(p) for p in r["passages"]], r["items"]) for r in found]
    want = plain_search(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert sorted(rows, key=str) == want
    return want


def test_equals_plain_search(spark, odd_dir):
    docs, items = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    assert any(hit for _, _, hit, _, _ in check(docs, items))


def test_repetitive_texts_and_short_items(spark):
    rng = random.Random(2)
    text = lambda n, of: " ".join(rng.choice(of) for _ in range(n))
    items = [(i, text(rng.choice([1, 4, 9, 10, 11, 25]), "ab")) for i in range(6)] + [(None, "É é 数 7"), (7, ""), (8, None), (3, "A-b;a")]
    docs = [(i, text(rng.choice([0, 3, 9, 10, 30, 60]), "abc")) for i in range(60)] + [(None, None), (None, "x é É 数 7"), (60, "É é 数 7")]
    check(spark.createDataFrame(docs + docs[:9], DOCS), spark.createDataFrame(items, ITEMS))


def test_shared_span_at_every_offset(spark):
    span = " ".join(f"w{i}" for i in range(10))
    docs = [(i, f"{'x ' * i}{span} {'y ' * (20 - i)}") for i in range(20)] + [(20, span[:-3])]
    rows = check(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, f"before {span} after")], ITEMS))
    assert [hit for _, _, hit, _, _ in rows].count(10) == 20


def test_long_text_extra_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word " * 100_000 + "a b c d e f g h i j")], DOCS).selectExpr("*", "1 AS size", "2 AS items")
    items = spark.createDataFrame([(5, "A b c d e f g h i j k")], ITEMS).selectExpr("*", "3 AS doc_id")
    assert check(docs, items)[0][2] == 10
    assert check(docs, items.limit(0))[0][2] == 0
    assert find_benchmark_passages(docs.limit(0), items).isEmpty()
