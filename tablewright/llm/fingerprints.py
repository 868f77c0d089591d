"""Document fingerprints from randomised lexicon subsets (I-Match).

A term belongs to the lexicon if the share of documents that contain it lies in a chosen band:
neither function words nor one-off strings say what a text is about. ``REPLICAS`` random
orders of the lexicon each define nested subsets, every one half as dense as the one before.
For each order a text takes the sparsest subset that still holds any of its terms, and the
sorted terms in it are hashed. Texts of any length thus yield the same number of hashes, and the
share of equal hashes measures how alike two texts are.

Document frequencies cover all documents. They are counted by hashed term in ``BUCKETS``
buckets, so the table that reaches every task has the same size for any corpus.

Defined results for odd rows: null and empty texts share one fingerprint; a text without lexicon
terms is fingerprinted as a whole, so it is alike only to equal texts; repeated rows each
give a row; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import stored
from tablewright.llm.text_arrays import FOLDED_VALUES, mix, prefix_sums, string_hashes, text_chunks, word_bounds

BUCKETS = 1 << 18
REPLICAS = 48
_SEEDS = mix(np.arange(1, REPLICAS + 1, dtype=np.uint64))
_ROWS = 200


def _terms(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct word hashes of each row, ASCII case folded."""
    starts, ends, bounds = word_bounds(data, offsets)
    words = string_hashes(prefix_sums(data, FOLDED_VALUES), starts, ends)
    return [np.unique(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@dataclass(frozen=True)
class Lexicon:
    """Which hashed terms lie in the band of document frequency."""

    inside: np.ndarray

    def fingerprints(self, texts: list[bytes]) -> np.ndarray:
        """One row of ``REPLICAS`` 32-bit hashes per text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.cumsum([0, *map(len, texts)])
        out = np.zeros((len(texts), REPLICAS), dtype=np.uint32)
        for i, terms in enumerate(_terms(data, offsets)):
            chosen = terms[self.inside[terms & np.uint64(BUCKETS - 1)]]
            if len(chosen):
                ranks = mix(chosen[:, None] ^ _SEEDS)
                # The sparsest non-empty subset: ranks with as many leading zero bits as the least one.
                least = ranks.min(axis=0)
                limit = np.exp2(np.floor(np.log2(least.astype(np.float64) + 1.0)) + 1)
                inside = ranks < limit
                kept = np.sort(np.where(inside, ranks, 0), axis=0)[-inside.sum(axis=0).max() :]
                sums = np.zeros(REPLICAS, dtype=np.uint64)
                for row in kept:
                    sums = mix(sums ^ row) if row.any() else sums
                out[i] = (sums >> np.uint64(32)).astype(np.uint32)
            elif texts[i]:
                whole = np.frombuffer(hashlib.sha256(texts[i]).digest()[:8], np.uint64)
                out[i] = (mix(whole ^ _SEEDS) >> np.uint64(32)).astype(np.uint32)
        return out


def build_lexicon(docs: DataFrame, least: float = 0.002, most: float = 0.2) -> Lexicon:
    """The band of terms found in ``least`` to ``most`` of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for part, data, offsets in text_chunks(batch):
                rows += part.num_rows
                for terms in _terms(data, offsets):
                    found[np.unique(terms & np.uint64(BUCKETS - 1)).astype(np.int64)] += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(found[used], rows))], ["bucket", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    buckets, n = table["bucket"].to_numpy(), table["n"].to_numpy()
    total = int(n[buckets == -1].sum())
    frequency = np.zeros(BUCKETS, dtype=np.int64)
    frequency[buckets[buckets >= 0]] = n[buckets >= 0]
    return Lexicon((frequency >= least * total) & (frequency <= most * total))


def fingerprint_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hexadecimal, eight digits per random order) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(k, _ROWS)
                prints = shared.value.fingerprints([(t or "").encode() for t in rows.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([p.astype(">u4").tobytes().hex() for p in prints])], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint string")


def splice(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of ``following``."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


_COLUMNS = "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _compare(ids: list, texts: list[str], lexicon: Lexicon) -> pa.RecordBatch:
    """Results for all but the last text, which is only the last row's successor."""
    edited = [splice(a, b).encode() for a, b in zip(texts, texts[1:], strict=False)]
    prints = lexicon.fingerprints([t.encode() for t in texts])
    changed = lexicon.fingerprints(edited)
    written = [p.astype(">u4").tobytes() for p in prints]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids[:-1], pa.int64()),
            pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()),
            pa.array(written[:-1], pa.binary()),
            pa.array([p.astype(">u4").tobytes() for p in changed], pa.binary()),
            pa.array((prints[:-1] == changed).mean(axis=1)),
            pa.array((prints[:-1] == prints[1:]).mean(axis=1)),
        ],
        [c.split()[0] for c in _COLUMNS.split(", ")],
    )


def edit_sensitivity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """How far fingerprints survive an edit, and how far they tell neighbours apart.

    Documents stand in descending ``doc_id`` order, nulls last, and equal ids by their text's
    hash; the first follows the last. Every text is compared with its ``splice`` of the next
    text and with the next text itself.

    The texts are range-partitioned once. A partition's last document needs the next
    partition's first, so these two per partition are written apart and compared afterwards.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, texts, first = TaskContext.get().partitionId(), [], [], None

        def edge(kind: str, doc_id: int | None, text: str) -> pa.RecordBatch:
            empty = [pa.nulls(1, f.type) for f in compared.schema]
            return pa.RecordBatch.from_arrays([pa.array([doc_id], pa.int64()), *empty[1:], pa.array([part]), pa.array([kind]), pa.array([text])], names)

        compared = _compare([None], [""], shared.value)
        names = [*compared.schema.names, "part", "edge", "text"]
        for batch in batches:
            for k in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(k, _ROWS)
                ids += rows.column(0).to_pylist()
                texts += [t or "" for t in rows.column(1).to_pylist()]
                if first is None:
                    first = True
                    yield edge("first", ids[0], texts[0])
                if len(texts) > 1:
                    out = _compare(ids, texts, shared.value)
                    n = out.num_rows
                    yield pa.RecordBatch.from_arrays([*out.columns, pa.array([part] * n), pa.nulls(n, pa.string()), pa.nulls(n, pa.string())], names)
                    ids, texts = ids[-1:], texts[-1:]
        if texts:
            yield edge("last", ids[0], texts[0])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = F.col("doc_id").desc_nulls_last()
    ordered = rows.repartitionByRange(order).sortWithinPartitions(order, F.xxhash64("text"))
    done = stored(ordered.mapInArrow(run, f"{_COLUMNS}, part long, edge string, text string"), "fingerprints")

    parts = sorted(r.part for r in done.where("edge = 'first'").select("part").collect())
    after = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1], strict=True)), "part long, next_part long")
    last = done.where("edge = 'last'").select("doc_id", "text", "part").join(after, "part")
    first = done.where("edge = 'first'").select(F.col("text").alias("next_text"), F.col("part").alias("next_part"))

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield _compare([doc_id, None], [text, following], shared.value)

    edges = last.join(first, "next_part").select("doc_id", "text", "next_text").mapInArrow(join_edges, _COLUMNS)
    results = done.where("edge is null").drop("part", "edge", "text").unionByName(edges)
    return results.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})
