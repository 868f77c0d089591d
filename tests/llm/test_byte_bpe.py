"""The matrix encoder against the tiktoken library, and an exact round trip."""

import base64
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def codecs():
    lines = open(RANKS, "rb").read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return byte_bpe.ByteBpe(lines), library


def same(codecs, text: str) -> None:
    own, library = codecs
    ids = np.frombuffer(own.encode([text])[0], "<u4")
    assert ids.tolist() == library.encode_ordinary(text)
    assert own.decode(ids).decode() == text


@pytest.mark.parametrize(
    "text",
    ["", " ", "a", "The theatre's  closed\n\n now", "a" * 700, " " * 900 + "x", "=-" * 400, "naïve café 日本語 🙂👍🏽", "12345 6789", "ab" * 130, "\u0000\u0001"],
)
def test_known_texts(codecs, text):
    same(codecs, text)


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=80))
def test_any_text(codecs, text):
    same(codecs, text)


def test_documents_round_trip(spark):
    rows = [(1, "some text, twice", "x"), (1, "some text, twice", "x"), (2, None, "y"), (None, "", None), (3, "é" * 500, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = byte_bpe.encode_documents(docs, RANKS)
    back = sorted((r.doc_id or 0, r.text) for r in byte_bpe.decode_documents(encoded, RANKS).collect())
    assert back == sorted((i or 0, t or "") for i, t, _ in rows)
    assert byte_bpe.round_trip_digests(docs.limit(0), RANKS).collect() == []
    counts = {r.doc_id: r.n_tokens for r in byte_bpe.round_trip_digests(docs, RANKS).collect()}
    assert counts[2] == 0 and counts[None] == 0 and counts[1] == 4
