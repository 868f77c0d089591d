"""Token-id files: Simple-8b words, a block table for parallel decoding, one file per shard.

``write_token_files`` tokenizes a document table in ascending ``doc_id`` order and writes the
ids as shards that a trainer can read without Spark; ``read_token_files`` reads them back as
one row per document.

File layout (little-endian)::

    8-byte words      packed ids, block after block (BLOCK ids each, the last one shorter)
    uint32[blocks]    first word of each block; the top bit marks an escaped block
    int64[docs]       doc_id (NULL_ID for null)
    int64[docs]       first id of each document within the file
    int64[4]          number of ids, of words, of documents, and the format's magic number

A word holds a 4-bit selector and as many equal-width ids as fit in 60 bits. A block with an
id of 2**60 or more is escaped: its ids stand as plain 64-bit words. Blocks pack and unpack
in lockstep as NumPy arrays.

Defined results for odd rows: a null or empty text is just the end id; a null ``doc_id``
sorts first; rows that repeat a ``doc_id`` are each written, ordered by their text's hash;
an empty table gives no files and no rows; extra input columns are ignored.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 240
#: Ids per file, about: at two to four bytes each, a file is read back as one value of some 100 MB.
FILE_IDS = 40_000_000
MAGIC = 0x53_38_42_31
NULL_ID = -(2**63)
_ESCAPED = 1 << 31
#: Ids per word by selector; the width is 60 // count.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_WIDTHS = 60 // COUNTS


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of all blocks, and the block table."""
    ids = np.ascontiguousarray(ids, dtype=np.uint64)
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, dtype=np.uint64)
    padded[: len(ids)] = ids
    # How many ids may share a word with this one, judged by its own width; padding fits anywhere.
    limits = np.uint64(1) << _WIDTHS.astype(np.uint64)
    fits = COUNTS[np.minimum(np.searchsorted(limits, padded, "right"), len(COUNTS) - 1)].astype(np.int8)
    # selector[i]: the densest one whose whole run from i on fits.
    selector = np.full(len(padded), len(COUNTS) - 1, dtype=np.int8)
    run, length = np.concatenate([fits, np.full(60, 60, np.int8)]), 1
    for s in range(len(COUNTS) - 2, -1, -1):
        n = int(COUNTS[s])
        if fits.max(initial=0) < n:
            break
        run = np.minimum(run[: len(run) - (n - length)], run[n - length :])
        length = n
        selector[run[: len(padded)] >= n] = s
    ends = np.minimum(np.arange(1, blocks + 1) * BLOCK, len(ids))
    at = np.arange(blocks) * BLOCK
    escaped = (padded.reshape(-1, BLOCK) >= np.uint64(1 << 60)).any(axis=1)
    steps, live = [], np.flatnonzero(~escaped)
    while len(live):
        here = at[live]
        steps.append((live, here))
        at[live] += COUNTS[selector[here]]
        live = live[at[live] < ends[live]]
    block_of = np.concatenate([b for b, _ in steps]) if steps else np.zeros(0, np.int64)
    start = np.concatenate([h for _, h in steps]) if steps else np.zeros(0, np.int64)
    order = np.argsort(start, kind="stable")
    block_of, start = block_of[order], start[order]
    chosen = selector[start]
    packed = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        for j in range(int(COUNTS[s])):
            where = start[rows] + j
            inside = where < ends[block_of[rows]]
            packed[rows[inside]] |= padded[where[inside]] << np.uint64(j * int(_WIDTHS[s]))
    sizes = np.bincount(block_of, minlength=blocks)
    sizes[escaped] = (ends - np.arange(blocks) * BLOCK)[escaped]
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    words = np.zeros(int(firsts[-1]), dtype=np.uint64)
    words[np.repeat(~escaped, sizes)] = packed
    for b in np.flatnonzero(escaped):
        words[firsts[b] : firsts[b + 1]] = padded[b * BLOCK : ends[b]]
    return words, (firsts[:-1] | np.where(escaped, _ESCAPED, 0)).astype(np.uint32)


def unpack(words: np.ndarray, table: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids of ``pack``; any run of whole blocks can be decoded alone."""
    escaped = (table & np.uint32(_ESCAPED)) != 0
    firsts = (table & np.uint32(_ESCAPED - 1)).astype(np.int64)
    sizes = np.diff(np.concatenate([firsts, [len(words)]]))
    block_of = np.repeat(np.arange(len(table)), sizes)
    plain = escaped[block_of]
    selectors = np.where(plain, len(COUNTS) - 1, (words >> np.uint64(60)).astype(np.int64))
    counts = COUNTS[selectors]
    before = np.cumsum(counts) - counts
    at = before - before[firsts[block_of]] + block_of * BLOCK if len(words) else before
    out = np.zeros(len(table) * BLOCK + 60, dtype=np.uint64)
    # Later words win, so the padding of a block's last word is overwritten by the next block.
    for s in range(len(COUNTS)):
        rows = np.flatnonzero((selectors == s) & ~plain)
        mask = np.uint64((1 << int(_WIDTHS[s])) - 1)
        for j in range(int(COUNTS[s])):
            where = at[rows] + j
            inside = where < (block_of[rows] + 1) * BLOCK
            out[where[inside]] = (words[rows[inside]] >> np.uint64(j * int(_WIDTHS[s]))) & mask
    out[at[plain]] = words[plain]
    return out[:n_ids]


class WordwiseTokenizer:
    """A tokenizer whose pre-tokenizer drops white space, applied to each distinct piece of a word once.

    Such a tokenizer gives a text the ids of its space-separated words in sequence, so the ids of words are
    kept (at most ``keep`` of them) as little-endian 32-bit bytes. An unknown word is first cut into pieces by the
    tokenizer's own split pattern: ``word``, ``word,`` and ``(word`` share one. Unknown pieces are encoded
    together and told apart by the tokens that end a piece. Texts with characters beyond extended Latin, whose
    normal form is not their lower case, have their words encoded whole.

    Names of special tokens inside a text are ordinary text.
    """

    LATIN = re.compile("[\t\n\r -~\u00a1-\u024f]*")

    def __init__(self, path: str, keep: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        model = json.loads(self.tokenizer.to_str())
        self.split = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        suffix, vocabulary = model["model"]["end_of_word_suffix"], self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.keep, self.known = keep, {"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn_pieces(self, pieces: list[str]) -> None:
        for k in range(0, len(pieces), 4000):
            part = pieces[k : k + 4000]
            ids = self._ids(" ".join(part))
            ends = ((np.flatnonzero(self.is_end[ids]) + 1) * 4).tolist()
            content = ids.tobytes()
            self.known.update(zip(part, [content[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))

    def _learn(self, words: set[str]) -> None:
        """Keep the ids of lower-case Latin words."""
        letters = {w for w in words if w.isalpha()}
        cut = {w: (w[:-1], w[-1]) if w[-1] in ".,;:!?" and w[:-1].isalpha() else self.split.findall(w) for w in words - letters}
        self._learn_pieces(list(letters.union(chain.from_iterable(cut.values())).difference(self.known)))
        get = self.known.__getitem__
        self.known.update({w: b"".join(map(get, pieces)) for w, pieces in cut.items()})

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.keep:
            # Words with punctuation are quickly put together again from their pieces.
            letters = {w: ids for w, ids in self.known.items() if w.isalpha()}
            self.known = {"": b""} | (letters if len(letters) < 0.7 * self.keep else {})
        parts, latin, others = [], set(), set()
        for text in texts:
            plain = self.LATIN.fullmatch(text)
            words = (text.lower() if plain else text).replace("\n", " ").split(" ")
            parts.append(words)
            (latin if plain else others).update(words)
        # Unlike a difference from ``known.keys()``, this looks up the new words only and does not walk through all known ones.
        for word in others.difference(self.known):
            self.known[word] = self._ids(word).tobytes()
        self._learn(latin.difference(self.known))
        get = self.known.__getitem__
        return [b"".join(map(get, p)) for p in parts]


_tokenizers: dict[str, WordwiseTokenizer] = {}


def _tokenizer(path: str) -> WordwiseTokenizer:
    """One tokenizer per Python worker, reused by its later tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = WordwiseTokenizer(path)
    return _tokenizers[path]


def _open(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_shard(folder: str, name: str, parts: Iterator[tuple[list[int | None], list[bytes]]], file_ids: int = FILE_IDS) -> tuple[int, int]:
    """Write documents' ids as one file; a retried task replaces the file by an equal one.

    Takes no more parts once the file holds ``file_ids`` ids.
    """
    filesystem, base = _open(folder)
    filesystem.create_dir(base, recursive=True)
    target, draft = posixpath.join(base, name), posixpath.join(base, f"_draft-{uuid.uuid4().hex}")
    doc_ids, lengths, tables, rest, n_words, n_ids = [], [], [], np.zeros(0, "<u4"), 0, 0
    with filesystem.open_output_stream(draft) as out:

        def put(ids: np.ndarray) -> None:
            nonlocal n_words
            words, table = pack(ids)
            tables.append(table + np.uint32(n_words))
            n_words += len(words)
            out.write(words.astype("<u8").tobytes())

        for ids, encoded in parts:
            doc_ids += [NULL_ID if i is None else i for i in ids]
            lengths += [len(e) // 4 for e in encoded]
            rest = np.concatenate([rest, np.frombuffer(b"".join(encoded), "<u4")])
            whole = len(rest) // BLOCK * BLOCK
            if whole:
                put(rest[:whole])
                n_ids, rest = n_ids + whole, rest[whole:]
            if n_ids >= file_ids:
                break
        if len(rest):
            put(rest)
            n_ids += len(rest)
        starts = np.cumsum([0, *lengths])[:-1]
        out.write(np.concatenate([np.zeros(0, np.uint32), *tables]).astype("<u4").tobytes())
        out.write(np.array(doc_ids, "<i8").tobytes() + starts.astype("<i8").tobytes())
        out.write(np.array([n_ids, n_words, len(doc_ids), MAGIC], "<i8").tobytes())
    filesystem.move(draft, target)
    return n_ids, len(doc_ids)


def read_shard(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of a file, its doc_ids, and the documents' first ids (with the end appended)."""
    n_ids, n_words, n_docs, magic = np.frombuffer(content[-32:], "<i8").tolist()
    if magic != MAGIC:
        raise ValueError("not a token-id file")
    blocks = -(-n_ids // BLOCK)
    words = np.frombuffer(content, "<u8", n_words)
    table = np.frombuffer(content, "<u4", blocks, n_words * 8)
    docs = np.frombuffer(content, "<i8", 2 * n_docs, n_words * 8 + blocks * 4)
    return unpack(words, table, n_ids), docs[:n_docs], np.append(docs[n_docs:], n_ids)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, file_ids: int = FILE_IDS) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` into files below ``folder``; returns one row per file.

    ``end_id`` closes every document, and a file is closed after about ``file_ids`` ids. Files are named in ascending ``doc_id`` order. The
    result is lazy: collect or write it to run the job.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _tokenizer(tokenizer_path), TaskContext.get().partitionId()

        def encoded(first: pa.RecordBatch) -> Iterator[tuple[list[int | None], list[bytes]]]:
            for batch in (b for source in ([first], batches) for b in source):
                for k in range(0, batch.num_rows, 500):
                    rows = batch.slice(k, 500)
                    texts = [t or "" for t in rows.column(1).to_pylist()]
                    yield rows.column(0).to_pylist(), [e + end for e in tokenizer.encode(texts)]

        first = next((b for b in batches if b.num_rows), None)
        parts = iter(()) if first is None else encoded(first)
        for number, head in enumerate(parts):
            name = f"part-{part:07d}-{number:05d}.ids"
            n_ids, n_docs = write_shard(folder, name, chain([head], parts), file_ids)
            yield pa.RecordBatch.from_pylist([{"file": name, "n_ids": n_ids, "n_docs": n_docs}])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return ordered.mapInArrow(write, "file string, n_ids long, n_docs long")


def read_token_files(spark, folder: str, files: list[tuple[str, int]]) -> DataFrame:
    """One row per document of the written files: doc_id, start, n_tokens and ids_crc32.

    ``files`` lists (name, number of ids), one entry per file; ``start`` counts the ids of
    all documents before this one over all files.
    """
    before, total = {}, 0
    for name, n_ids in sorted(files):
        before[name], total = total, total + n_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, doc_ids, starts = read_shard(content)
                ids, offset = ids.astype("<u4"), before[posixpath.basename(path)]
                sums = [zlib.crc32(ids[a:b].data) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, mask=doc_ids == NULL_ID),
                        pa.array(starts[:-1] + offset),
                        pa.array(np.diff(starts)),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not files:
        return spark.createDataFrame([], schema)
    shards = spark.read.format("binaryFile").option("pathGlobFilter", "part-*.ids").load(folder)
    return shards.select("path", "content").mapInArrow(read, schema)
