"""Byte-level BPE encoding and decoding with NumPy, exact to a rank file.

A text is cut by the split pattern; each distinct piece is merged once. Pieces of similar
length form a padded matrix of token ids. In each round every row merges its leftmost pair of
minimum rank: a hash table gives the ranks of neighbouring pairs, and rows close up after a
merge and leave the matrix when nothing merges. Pieces above ``LONG_PIECE`` bytes, which are
rare and would make the matrix quadratic, take the same merges from a heap.

Defined results for odd rows: a null or empty text has no ids and decodes to an empty text;
repeated rows each give a row; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_PIECE = 256
_NONE = np.int32(2**31 - 1)


class ByteTable:
    """Byte strings by id; ``join`` concatenates the strings of many ids without a loop."""

    def __init__(self, strings: list[bytes]):
        self.content = np.frombuffer(b"".join(strings), np.uint8)
        self.lengths = np.array([len(s) for s in strings], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        before = np.cumsum(lengths) - lengths
        where = np.repeat(self.starts[ids] - before, lengths)
        return self.content[where + np.arange(len(where))].tobytes()


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN, keep: int = 600_000):
        import regex

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.find = regex.compile(pattern).findall
        self.keep, self.known = keep, {}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        pairs = {}
        for token, rank in ranks.items():
            tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.tokens = ByteTable(tokens)
        self.numbers = ByteTable([b" %d" % i for i in range(len(tokens))])
        self._build(np.array(list(pairs), dtype=np.int64), np.array(list(pairs.values()), dtype=np.int32))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _build(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Open addressing with linear probes; a key lies at most ``probes`` slots from its own."""
        self.bits = max(4, int(len(keys)).bit_length() + 2)
        self.slots = np.full((1 << self.bits) + 64, -1, dtype=np.int64)
        self.values = np.full(len(self.slots), _NONE, dtype=np.int32)
        left, at, self.probes = np.arange(len(keys)), self._slot(keys), 0
        while len(left):
            if self.probes == 64:
                raise ValueError("the rank file's pairs do not fit the hash table")
            free = self.slots[at] == -1
            self.slots[at[free]] = keys[left[free]]
            placed = self.slots[at] == keys[left]
            self.values[at[placed]] = values[left[placed]]
            left, at, self.probes = left[~placed], at[~placed] + 1, self.probes + 1

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank (and id) of the token that two neighbours merge into, or a value above all ranks."""
        keys = left.astype(np.int64) << 32 | right
        at = self._slot(keys)
        out = np.where(self.slots[at] == keys, self.values[at], _NONE)
        open_ = np.flatnonzero((self.slots[at] != keys) & (self.slots[at] != -1))
        for step in range(1, self.probes):
            if not len(open_):
                break
            here = at[open_] + step
            found = self.slots[here] == keys[open_]
            out[open_[found]] = self.values[here[found]]
            open_ = open_[~found & (self.slots[here] != -1)]
        return out

    def _merge_rows(self, rows: list[bytes]) -> list[bytes]:
        """Merge pieces of similar length as one padded matrix; returns their ids as bytes."""
        sizes = np.array([len(r) for r in rows])
        width = int(sizes.max())
        column = np.arange(width)
        ids = np.zeros((len(rows), width), dtype=np.int32)
        ids[column < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(rows), np.uint8)]
        ranks = np.full((len(rows), width), _NONE, dtype=np.int32)
        inside = column[1:] < sizes[:, None]
        ranks[:, :-1][inside] = self.pair_ranks(ids[:, :-1][inside], ids[:, 1:][inside])
        out, live = [b""] * len(rows), np.arange(len(rows))
        while len(live):
            best = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(live)), best]
            done = rank == _NONE
            for i in np.flatnonzero(done):
                out[live[i]] = ids[i, : sizes[i]].astype("<u4").tobytes()
            go = ~done
            live, ids, ranks, sizes, best, rank = live[go], ids[go], ranks[go], sizes[go], best[go], rank[go]
            if not len(live):
                break
            row = np.arange(len(live))
            sizes -= 1
            width = int(sizes.max())
            source = column[:width] + (column[:width] > best[:, None])
            ids[row, best] = rank
            ids = np.take_along_axis(ids, source, axis=1)
            # The merged pair's own rank sits where the new token's right-hand pair belongs.
            ranks = np.take_along_axis(ranks, source, axis=1)
            for at in (best - 1, best):
                pair = (at >= 0) & (at + 1 < sizes)
                ranks[row[(at >= 0) & ~pair], at[(at >= 0) & ~pair].clip(max=width - 1)] = _NONE
                r, c = row[pair], at[pair]
                ranks[r, c] = self.pair_ranks(ids[r, c], ids[r, c + 1])
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        get = self.pairs.get
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:], strict=False)) if (r := get(a << 32 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (r := get(ids[left] << 32 | ids[right])) is not None:
                    heapq.heappush(heap, (r, left, ids[left], ids[right]))
        return np.array([i for i in ids if i >= 0], dtype="<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        content = [p.encode() for p in pieces]
        order = sorted(range(len(content)), key=lambda i: len(content[i]))
        k = 0
        while k < len(order):
            shortest = len(content[order[k]])
            if shortest > LONG_PIECE:
                self.known[pieces[order[k]]] = self._merge_long(content[order[k]])
                k += 1
                continue
            last = k
            while last < len(order) and last < k + 20_000 and len(content[order[last]]) <= min(shortest * 5 // 4, LONG_PIECE):
                last += 1
            group = order[k:last]
            merged = self._merge_rows([content[i] for i in group])
            self.known.update((pieces[i], m) for i, m in zip(group, merged, strict=True))
            k = last

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        parts = [self.find(t) for t in texts]
        if len(self.known) > self.keep:
            self.known = {}
        missing = set().union(*parts) - self.known.keys()
        if missing:
            self._learn(list(missing))
        get = self.known.__getitem__
        out = [b"".join(map(get, p)) for p in parts]
        for piece in [p for p in missing if len(p) > LONG_PIECE]:
            del self.known[piece]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        return self.tokens.join(ids)


_encoders: dict[tuple[int, str], ByteBpe] = {}


def _encoder(rank_lines: bytes, pattern: str) -> ByteBpe:
    """One encoder per Python worker, reused by its later tasks."""
    key = (hash(rank_lines), pattern)
    if key not in _encoders:
        _encoders[key] = ByteBpe(rank_lines, pattern)
    return _encoders[key]


def _encoded(batches: Iterator[pa.RecordBatch], bpe: ByteBpe) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            rows = batch.slice(k, 500)
            yield rows, bpe.encode([t or "" for t in rows.column(1).to_pylist()])


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode_documents(docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every document."""
    with open(rank_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, encoded in _encoded(batches, _encoder(shared.value, pattern)):
            ends = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "token_ids"])

    return _rows(docs).mapInArrow(run, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id`` and ``text`` from the rows of ``encode_documents``; null ids give an empty text."""
    with open(rank_path, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(shared.value, SPLIT_PATTERN)
        for batch in batches:
            texts = [bpe.decode(np.array(ids or [], dtype=np.int64)).decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (decimal ids joined by spaces) and decoded_sha256.
    Encoding and decoding share a task, so ids are never shuffled or stored.
    """
    with open(rank_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(shared.value, pattern)
        for rows, encoded in _encoded(batches, bpe):
            ids = [np.frombuffer(e, "<u4") for e in encoded]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([hashlib.sha256(bpe.numbers.join(i)[1:]).hexdigest() for i in ids], pa.string()),
                    pa.array([hashlib.sha256(bpe.decode(i)).hexdigest() for i in ids], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return _rows(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
