"""Fingerprints of equal, edited and unrelated texts, and the order of neighbours."""

import hashlib
import random

import numpy as np

from tablewright.llm import fingerprints as fp


def corpus(n=300):
    draw = random.Random(5)
    words = ["w%d" % i for i in range(400)]
    return [(i, " ".join(draw.choices(words, k=draw.randint(5, 300)))) for i in range(n)]


def test_neighbours_and_edits_against_a_plain_loop(spark):
    rows = corpus() + [(300, None), (301, ""), (302, "w1"), (303, corpus()[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    lexicon = fp.build_lexicon(docs, 0.002, 0.9)
    got = {r.doc_id: r for r in fp.edit_sensitivity(docs, lexicon).collect()}
    assert len(got) == len(rows)
    ordered = [t or "" for _, t in sorted(rows, reverse=True)]
    for k, (doc_id, _) in enumerate(sorted(rows, reverse=True)):
        text, following = ordered[k], ordered[(k + 1) % len(rows)]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[doc_id].n_chars == len(text)
    assert got[303].fingerprint == got[0].fingerprint and got[300].fingerprint == got[301].fingerprint
    body = [got[i] for i in range(300)]
    assert sum(r.near_edited > r.near_next for r in body) > 0.95 * len(body)
    separate = {r.doc_id: r.fingerprint for r in fp.fingerprint_documents(docs, lexicon).collect()}
    assert all(separate[i] == r.fingerprint for i, r in got.items())


def test_every_term_of_a_subset_counts():
    lexicon, tried = fp.Lexicon(np.ones(fp.BUCKETS, dtype=bool)), 0
    for _, text in corpus():
        words = sorted(set(text.split()))
        terms = np.array([fp._terms(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w)]))[0][0] for w in words])
        ranks = fp.mix(terms[:, None] ^ fp._SEEDS)
        least = ranks.min(axis=0)
        for k in range(fp.REPLICAS):
            # Terms with as many leading zero bits as the least one form the subset.
            if sum(int(r).bit_length() == int(least[k]).bit_length() for r in ranks[:, k]) > 8:
                fewer = [w for w, r in zip(words, ranks[:, k], strict=True) if r != least[k]]
                whole, cut = lexicon.fingerprints([" ".join(words).encode(), " ".join(fewer).encode()])
                assert whole[k] != cut[k]
                tried += 1
    assert tried


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    lexicon = fp.build_lexicon(docs)
    assert [r.near_next for r in fp.edit_sensitivity(docs, lexicon).collect()] == [1.0, 1.0, 1.0]
    empty = docs.limit(0)
    assert fp.edit_sensitivity(empty, fp.build_lexicon(empty)).collect() == []
