"""Secret scans: keyword prefilter, anchored patterns near hits, checksum validation.

One Aho-Corasick pass over the case-folded text finds the fixed words that every secret kind
except bare hex strings begins with. A kind's regular expression then runs only anchored at its
hits. Kinds whose format carries a checksum or a decodable header are kept only if that
holds. Hex strings have no keyword, so their runs are matched directly.

Spans are code-point positions, end exclusive, leftmost and non-overlapping within a kind.

Defined results for odd rows: a null or empty text has no spans; repeated rows each give a
row; an empty table gives no rows; extra input columns pass through ``redact_documents``
and are ignored by ``scan_documents``.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _crc_token(match: re.Match) -> bool:
    """The last six characters are the base-62 CRC-32 of the part after the prefix."""
    body, check = match[1][:-6], match[1][-6:]
    value = 0
    for c in check:
        value = value * 62 + _BASE62.index(c)
    return value == zlib.crc32(body.encode())


def _web_token(match: re.Match) -> bool:
    """The first part of a JSON web token is a JSON object that names its algorithm."""
    part = match[1]
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, binascii.Error):
        return False
    return isinstance(header, dict) and "alg" in header


def _always(match: re.Match) -> bool:
    return True


#: kind: (folded keywords that a match starts with, pattern, validation)
KEYWORD_KINDS: dict[str, tuple[tuple[str, ...], str, Callable[[re.Match], bool]]] = {
    "assign": (
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[1]) >= 6,
    ),
    "access": (("akia",), r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "code_host": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), r"(?:gh[pousr]|npm)_([0-9A-Za-z]{36})(?![0-9A-Za-z])", _crc_token),
    "web_token": (("eyj",), r"(eyJ[\w-]{10,})\.[\w-]{10,}\.[\w-]+", _web_token),
    "private_key": (
        ("-----begin",),
        r"-----BEGIN (?:[A-Z]+ ){0,2}PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}-----END (?:[A-Z]+ ){0,2}PRIVATE KEY-----",
        _always,
    ),
}
HEX = re.compile(r"[0-9a-f]{24,}")
#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "code_host", "web_token", "private_key")
_PATTERNS = {kind: (re.compile(pattern), valid) for kind, (_, pattern, valid) in KEYWORD_KINDS.items()}
_automaton = None


def _keywords():
    """The keyword automaton, built once per Python worker."""
    global _automaton
    if _automaton is None:
        import ahocorasick

        _automaton = ahocorasick.Automaton()
        for kind, (words, _, _) in KEYWORD_KINDS.items():
            for word in words:
                _automaton.add_word(word, (kind, len(word)))
        _automaton.make_automaton()
    return _automaton


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, ordered by start and then by kind."""
    # U+0130 is the one character whose lower case is longer; without it positions stay put.
    folded = text.replace("İ", "i").lower()
    spans, done = [], dict.fromkeys(_PATTERNS, 0)
    for last, (kind, length) in _keywords().iter(folded):
        start = last + 1 - length
        if start < done[kind]:
            continue
        pattern, valid = _PATTERNS[kind]
        if match := pattern.match(text, start):
            done[kind] = match.end()
            if valid(match):
                spans.append((kind, start, match.end()))
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


def redact_text(text: str | None, mark: str) -> str | None:
    if not text:
        return text
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact_documents(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other columns are unchanged."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([redact_text(t, mark) for t in texts], dtype=object)

    return docs.withColumn("text", redacted(F.col("text").cast("string")))


def span_digests(docs: DataFrame) -> DataFrame:
    """Counts per base kind and the spans as text, from ``scan_documents``.

    ``base_sha256`` covers the kinds assign, access and hex; ``spans`` lists every kind.
    """
    found = scan_documents(docs)
    written = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(F.array_join(F.transform(base, written), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", written), ",").alias("spans"),
    )
