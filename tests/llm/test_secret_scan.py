"""Keyword-anchored scans against plain regular expressions. All credentials here are made up for the test."""

import base64
import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import secret_scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def plain(text):
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


PARTS = ["password", "PassWd", "secret", "token", "api_key", "ApiKey", "=", ": ", '"', "'", " ", "abc", "abcdef123", "AKIA", "A1B2C3D4E5F6G7H8", "0a" * 13, "İ", "ſ", "K", "\n", "é", "x"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=25).map("".join))
def test_base_kinds_equal_plain_patterns(text):
    assert [s for s in secret_scan.find_secrets(text) if s[0] in ("assign", "access", "hex")] == plain(text)


def made_up_token(prefix: str, body: str) -> str:
    check, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        check, d = divmod(check, 62)
        digits = BASE62[d] + digits
    return f"{prefix}_{body}{digits}"


def test_checksums_decide():
    good = made_up_token("ghp", "MadeUpForThisTest0123456789abc")
    bad = good[:-1] + ("0" if good[-1] != "0" else "1")
    assert [s[0] for s in secret_scan.find_secrets(f"x {good} y")] == ["code_host"]
    assert secret_scan.find_secrets(f"x {bad} y") == []
    header = base64.urlsafe_b64encode(b'{"alg":"none","made":"up"}').decode().rstrip("=")
    assert [s[0] for s in secret_scan.find_secrets(f"{header}.{'a1' * 8}.sig")] == ["web_token"]


def test_tables(spark):
    rows = [(1, "token=abcdef1", "k"), (1, "token=abcdef1", "k"), (2, None, None), (None, "", "k"), (3, "clean text", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = {r.doc_id: r for r in secret_scan.span_digests(docs).collect()}
    assert got[1].n_assign == 1 and got[1].spans == "assign:0:13" and got[2].spans == "" and got[3].n_hex == 0
    assert secret_scan.span_digests(docs).count() == 5 and secret_scan.span_digests(docs.limit(0)).count() == 0
    redacted = sorted((r.doc_id or 0, r.text or "") for r in secret_scan.redact_documents(docs).collect())
    assert redacted == [(0, ""), (1, "[secret]"), (1, "[secret]"), (2, ""), (3, "clean text")]
