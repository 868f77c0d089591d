"""Counts against plain Python, and the robust estimate on planted outliers."""

import random
import re
from collections import Counter

import numpy as np

from tablewright.llm import quality_rules as qr

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [s for s in text.split("\n") if WORD.search(s)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark):
    draw = random.Random(2)
    parts = ["a", "b", "é", "c|", "#", "\n", "\n", " ", " ", "\t", " ", "word", "🙂", "\u000b"]
    texts = [None, "", " ", "a b", "a b c", "a a a a"] + ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' lang", "'s' source", "1 words")
    for r in qr.text_counts(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(texts[r.doc_id]), repr(texts[r.doc_id])


def test_outliers_are_rejected_and_clean_texts_kept(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 8))) for _ in range(3000)]
    rows = []
    for i in range(900):
        chosen = draw.choices(words, k=draw.randint(60, 200))
        junk = i % 5 == 0
        rows.append((i, " ".join(w + "%%%" if junk else w for w in chosen), None if i % 2 else "en", "s"))
    rows += [(900, None, None, None), (901, "short", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in qr.judge_quality(docs).collect()}
    assert len(kept) == 902 and not kept[900] and not kept[901]
    assert all(kept[i] == (i % 5 != 0) for i in range(900))
    assert qr.judge_quality(docs.limit(0)).collect() == []


def test_repeated_words_alone_reject_a_text(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 8))) for _ in range(3000)]
    texts = [draw.sample(words, 100) for _ in range(300)]
    repeats = draw.sample(words, 78)
    texts.append(repeats + repeats[:22])
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in qr.judge_quality(docs).collect()}
    assert got[300].n_repeat_words == 44 and got[300].n_words == 100 and not got[300].base_failed
    assert [i for i, r in got.items() if not r.kept] == [300]


def made_up_texts(draw, n, junk):
    """Invented texts; those whose number is in ``junk`` carry many symbols."""
    words = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 8))) for _ in range(3000)]
    return [" ".join(w + "%%%" if i in junk else w for w in draw.choices(words, k=draw.randint(60, 200))) for i in range(n)]


def test_a_small_group_is_judged_by_its_surroundings(spark):
    texts = made_up_texts(random.Random(8), 410, {400, 405, 409})
    # Rows 400 to 408 share a source of their own, and row 409 is alone in its language.
    place = lambda i: ("en", "large") if i < 400 else ("en", "small") if i < 409 else ("xx", "one")
    docs = spark.createDataFrame([(i, t, *place(i)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in qr.judge_quality(docs).collect() if not r.kept) == [400, 405, 409]


def test_repeated_rows_and_a_very_long_text(spark):
    texts = made_up_texts(random.Random(9), 60, set())
    rows = [(i % 60, texts[i % 60], "en", "s", 1) for i in range(120)] + [(99, " ".join(texts) * 30, "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance int")
    got = qr.judge_quality(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert all(r.kept for r in got if r.doc_id < 60) and [r.base_failed for r in got if r.doc_id == 99] == [True]


def test_estimate_has_the_smallest_determinant(spark):
    """Against plain concentration steps from 200 random starts, with a third of the rows far away."""
    draw = np.random.default_rng(3)
    x = np.r_[draw.normal(0, 1, (300, 5)), draw.normal(9, 0.5, (90, 5))]
    floors = np.diag(np.square(qr.FLOORS))
    best = (np.inf, None)
    for _ in range(200):
        core = x[draw.choice(len(x), 6, replace=False)]
        for _ in range(20):
            away = x - core.mean(0)
            distance = np.einsum("ni,ij,nj->n", away, np.linalg.inv(np.cov(core.T, bias=True) + floors), away)
            core = x[np.argsort(distance)[: int(qr.CORE_SHARE * len(x))]]
        best = min(best, (np.linalg.det(np.cov(core.T, bias=True) + floors), tuple(core.mean(0))))
    rows = spark.createDataFrame([(i, "g", *map(float, r)) for i, r in enumerate(x)], "doc_id long, group string, x0 double, x1 double, x2 double, x3 double, x4 double")
    got = qr.robust_moments(rows).first()
    covariance = np.array([[got[f"c{max(i, j)}{min(i, j)}"] for j in range(5)] for i in range(5)])
    assert got.n == 390 and np.linalg.det(covariance + floors) < 1.1 * best[0]
    assert np.allclose([got[f"m{i}"] for i in range(5)], best[1], atol=0.1)


def test_main_path_is_native(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "s")], "doc_id long, text string, lang string, source string")
    plan = qr.text_counts(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
