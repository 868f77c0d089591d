"""Exact round trips of the packed format, and files against the tokenizers library."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import token_files as tf

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=700))
def test_pack_round_trip(ids):
    words, table = tf.pack(np.array(ids, dtype=np.uint64))
    assert tf.unpack(words, table, len(ids)).tolist() == ids


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=60))
def test_wordwise_ids_equal_the_library(text):
    own = tf._tokenizer(PATH)
    assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_encoding_does_not_walk_through_known_words():
    class Known(dict):
        def keys(self):
            raise AssertionError("the cost of a text must not grow with the words seen before")

    own = tf.WordwiseTokenizer(PATH)
    own.known = Known(own.known)
    for text in ("one (two) three", "two four", "naïve 漢字 one"):
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_files_in_order(spark, tmp_dir):
    texts = ["Some  text\nhere", None, "", "one", "naïve \x01 mark", "word " * 900] * 40
    rows = [(None if i == 7 else (i * 37) % 211, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    folder = f"{tmp_dir}/ids"
    files = [(r.file, r.n_ids) for r in tf.write_token_files(docs, folder, PATH).collect()]
    got = sorted(tf.read_token_files(spark, folder, files).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(PATH)
    left = {}
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        left.setdefault(doc_id, []).append((len(ids), zlib.crc32(ids.tobytes())))
    at = 0
    for r in got:
        assert r.start == at
        left[r.doc_id].remove((r.n_tokens, r.ids_crc32))
        at += r.n_tokens
    assert not any(left.values()) and [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)


def test_empty_table(spark, tmp_dir):
    written = tf.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_dir}/none", PATH).collect()
    assert written == [] and tf.read_token_files(spark, f"{tmp_dir}/none", []).collect() == []


def test_corpus_texts_and_special_names(spark, odd_dir):
    own = tf.WordwiseTokenizer(PATH, keep=500)
    texts = [r["text"] or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()]
    texts += ["before <|endoftext|> after", "it's O'Neil's (well-known) 12,5% ÀÉÎ ΑΣ ẞ İstanbul", "a\tb\x0cc d e"]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(own.tokenizer.encode("<|endoftext|>", add_special_tokens=False).ids) > 1


def test_files_of_bounded_size_and_extra_columns(spark, tmp_dir):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('word ', 50) AS text", "1 AS n_ids", "2 AS start")
    files = [(r.file, r.n_ids) for r in tf.write_token_files(docs.coalesce(1), f"{tmp_dir}/ids", PATH, file_ids=30_000).collect()]
    assert len(files) == 3 and max(n for _, n in files) < 60_000
    rows = sorted(tf.read_token_files(spark, f"{tmp_dir}/ids", files).collect())
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(i, 51 * i, 51) for i in range(3000)]
