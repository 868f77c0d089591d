"""Removed passages against a comparison of every string of the given length."""

import hashlib
import random
from collections import Counter

import pytest

from tablewright.llm import repeated_passages as rp


def brute(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    often = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts, strict=True):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if often[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        out.append((doc_id or 0, len(t), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(t, gone, strict=True) if not g)).hexdigest()))
    return sorted(out)


def corpus(seed):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(500)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passages = [prose(draw.randint(5, 60)) for _ in range(6)]
    rows = []
    for _ in range(60):
        parts = [prose(draw.randint(1, 40)) for _ in range(draw.randint(1, 5))]
        for p in draw.sample(passages, draw.choice([0, 0, 1, 2])):
            cut = draw.randint(0, 20)
            parts.insert(draw.randrange(len(parts) + 1), p[cut:])
        rows.append(draw.choice(["", " "]).join(parts))
    base = prose(200)
    for _ in range(15):
        edited = list(base)
        for _ in range(draw.randint(0, 5)):
            edited[draw.randrange(len(edited))] = "#"
        rows.append("".join(edited))
    rows += ["a" * 500, "ab" * 130, "xyz" * 40 + "q", None, "", "short", rows[0], rows[0]]
    return list(enumerate(rows)) + [(None, rows[1])]


@pytest.mark.parametrize(("length", "part"), [(100, 4096), (60, 3), (401, 4096)])
def test_equals_brute_force(spark, monkeypatch, length, part):
    monkeypatch.setattr(rp, "PART_PHRASES", part)
    rows = corpus(length)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as text_id")
    got = rp.remove_repeats(docs, length).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == brute(rows, length)


def test_empty_table(spark):
    assert rp.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
