"""Exact Jaccard self-join of documents on word shingles, with token-combination prefixes.

All shingles stand in one global order: rare ones first, frequent ones last. Two sets that are
similar enough must share shingles among their first ones, so only a prefix is indexed. A rare
shingle is a signature by itself. A frequent one would bring together far too many sets;
frequent shingles are therefore dealt to small classes and indexed as pairs within a class, and
the prefix is extended until any similar set must share a rare shingle or a pair.

Sets that share enough signatures are compared exactly, but never as a table of pairs: they are
gathered into chunks of bounded size, and two chunks (or one) are compared in a task as matrix
products. What leaves the task is a link count per set and a spanning star per group, so a group
of thousands of near copies yields rows in proportion to its size. Equal sets are joined once.

A shingle's frequency is counted over all documents in hashed buckets. It decides only how a
shingle is indexed; any frequency gives the same result.

Defined results for odd rows: null texts and texts without words have no shingles and no links;
a text with fewer words than a shingle has its whole sequence as one; repeated rows are linked
copies; a null ``doc_id`` never names a component unless all its members are null; an empty
table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.tables import stored
from tablewright.llm.text_arrays import FOLDED_VALUES, mix, prefix_sums, shingle_hashes, string_hashes, text_chunks, word_bounds

BUCKETS = 1 << 22
#: A shingle is frequent if its bucket holds this many documents beyond the average bucket.
FREQUENT = 24
CHUNK_SETS = 384
CHUNK_SHINGLES = 300_000
#: How often groups of candidates are merged into the group of their least member; any number gives the same links.
GROUPING_STEPS = 2
_COLUMNS_AT_ONCE = 4096


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    starts, ends, bounds = word_bounds(data, offsets)
    return shingle_hashes(string_hashes(prefix_sums(data, FOLDED_VALUES), starts, ends), bounds, size)


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def _frequent_buckets(docs: DataFrame, size: int) -> np.ndarray:
    """Which hash buckets hold frequent shingles: one flag per bucket, whatever the corpus size.

    Tasks report only buckets that stand out, so nearly unique shingles cost no shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, dtype=np.int32)
        for batch in batches:
            for _, data, offsets in text_chunks(batch):
                every = np.concatenate([np.zeros(0, np.uint64), *_shingles(data, offsets, size)])
                buckets, n = np.unique(every & np.uint64(BUCKETS - 1), return_counts=True)
                found[buckets.astype(np.int64)] += n.astype(np.int32)
        mean = found.mean()
        out = np.flatnonzero(found > mean + 3 * np.sqrt(mean) + 1)
        yield pa.RecordBatch.from_arrays([pa.array(out), pa.array((found[out] - mean).astype(np.int64))], ["bucket", "n"])

    counts = docs.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    frequent = np.zeros(BUCKETS, dtype=bool)
    frequent[counts.where(F.col("n") >= FREQUENT).select("bucket").toArrow()["bucket"].to_numpy()] = True
    return frequent


def _levels(n: int, percent: int) -> set[int]:
    """Numbers of classes for frequent shingles that a set of this size must use.

    The number follows the size, and sets near a step use both sides of it, so that two
    similar sets always have one in common.
    """
    return {max(1, (1 << (m.bit_length() - 1)) // 8) for m in (n, n * 100 // percent)}


def _margin(n: int) -> int:
    """How many signatures beyond the first two similar sets of ``n`` rare shingles must share."""
    return n // 16


def signatures(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Signatures of a set, and how many of them any similar but unequal set shares at least.

    A set of ``n`` shingles misses at most ``misses`` of them in a similar set. Of its first
    ``misses + 1 + margin`` rare shingles, ``1 + margin`` are therefore shared; the longer prefix
    lets sets be dropped that share a few shingles only, such as a common sentence.
    """
    n = len(shingles)
    misses = n - -(-n * percent // 100)
    if n * 100 // percent == n:
        # Not even a set with one shingle more is similar, so only an equal one is.
        return np.zeros(0, dtype=np.uint64), 1
    often = frequent[shingles & np.uint64(BUCKETS - 1)]
    rare = shingles[~often][: misses + 1 + _margin(n)]
    if len(rare) > misses + _margin(n):
        # The partner may be smaller, with a smaller margin.
        return rare, 1 + _margin(-(-n * percent // 100))
    if len(rare) > misses:
        return rare, 1
    out, common = [rare], shingles[often]
    for classes in _levels(n, percent):
        # The low bits chose the bucket, so the class comes from the high ones, mixed.
        of = mix(common) % np.uint64(classes)
        order = np.argsort(of, kind="stable")
        first = np.zeros(len(common), dtype=bool)
        first[order[np.flatnonzero(np.append(True, np.diff(of[order]) != 0)[: len(order)])]] = True
        # Every member of a class but its first one counts towards the misses to be outnumbered.
        enough = np.searchsorted(np.cumsum(~first), misses + 1 - len(rare)) + 1
        prefix, of = common[:enough], of[:enough]
        for c in np.unique(of):
            members = prefix[of == c]
            i, j = np.triu_indices(len(members), 1)
            out.append(mix(members[i] * np.uint64(3) + members[j] + np.uint64(classes)))
    return np.unique(np.concatenate(out)), 1


def _packed(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of each shingle, which suffice to tell the shingles of two sets apart."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def _unpacked(content: bytes) -> np.ndarray:
    wide = np.zeros((len(content) // 5, 8), dtype=np.uint8)
    wide[:, 3:] = np.frombuffer(content, np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


def _compare(meeting: int, sets: list[dict], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link counts and group roots of a chunk's sets at its own meeting, else between two chunks.

    A meeting of two chunks may lack one, as a chunk can be empty; the other's inner links are not its to count.
    """
    sets = list({s["set_id"]: s for s in sets}.values())
    chunk = np.array([s["chunk"] for s in sets])
    arrays = [_unpacked(s["shingles"]) for s in sets]
    sizes = np.array([len(a) for a in arrays])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, often = np.unique(np.concatenate(arrays), return_inverse=True, return_counts=True)
    shared = often > 1
    column = np.cumsum(shared) - 1
    keep = shared[token]
    owner, token = owner[keep], column[token[keep]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for k in range(0, int(shared.sum()), _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(token, [k, k + _COLUMNS_AT_ONCE])
        block = np.zeros((len(sets), min(_COLUMNS_AT_ONCE, int(shared.sum()) - k)), dtype=np.float32)
        block[owner[a:b], token[a:b] - k] = 1
        common += block @ block.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, False)
    if (chunk != meeting).any():
        linked &= chunk[:, None] != chunk
    ids = np.array([s["set_id"] for s in sets])
    copies = np.array([s["copies"] for s in sets])
    root = np.arange(len(sets))
    while True:
        least = np.minimum(root, np.where(linked, root, len(sets)).min(axis=1, initial=len(sets)))
        least = least[least]
        if (least == root).all():
            break
        root = least
    some = linked.any(axis=1)
    return ids[some], ids[root[some]], (linked @ copies)[some]


def join_similar(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable by links, its own included) and ``n_links`` (documents linked directly).
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequent = spark.sparkContext.broadcast(_frequent_buckets(texts.select("text"), shingle_words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                sets = _shingles(data, offsets, shingle_words)
                columns = [rows.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_id(s) for s in sets], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                sets = _shingles(data, offsets, shingle_words)
                found = [signatures(s, frequent.value, percent) for s in sets]
                ends = np.cumsum([0, *(len(f) for f, _ in found)]).astype(np.int32)
                signed = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([f for f, _ in found]).view(np.int64)))
                sizes, least = pa.array([len(s) for s in sets], pa.int64()), pa.array([k for _, k in found], pa.int64())
                columns = [rows.column(0), sizes, pa.array([_set_id(s) for s in sets], pa.int64()), least, signed]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "set_id", "least", "signatures"])

    described = stored(texts.mapInArrow(describe, "doc_id long, n_shingles long, set_id long"), "described-sets")
    sets = stored(
        texts.mapInArrow(index, "doc_id long, n long, set_id long, least long, signatures array<long>")
        .where("n > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("n", "least", "signatures")]),
        "distinct-sets",
    )

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                found = _shingles(data, offsets, shingle_words)
                # Another text with the same doc_id may have come along.
                same = np.array([_set_id(s) for s in found]) == rows.column(1).to_numpy()
                rows = rows.filter(pa.array(same)).drop_columns(["text"])
                yield rows.append_column("shingles", pa.array([_packed(s) for s, ok in zip(found, same, strict=True) if ok], pa.binary()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, roots, links = _compare(**batch.slice(k, 1).to_pylist()[0], percent=percent)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(roots, pa.int64()), pa.array(links, pa.int64())], ["a", "b", "links"])

    members = _meetings(sets).join(sets, "set_id").select("first_doc", "set_id", "copies", "chunk", "meetings")
    loaded = texts.join(members, texts["doc_id"].eqNullSafe(members["first_doc"])).select("text", "set_id", "copies", "chunk", "meetings")
    gathered = (
        loaded.mapInArrow(load, "set_id long, copies long, chunk long, meetings array<long>, shingles binary")
        .select(F.explode("meetings").alias("meeting"), F.struct("set_id", "copies", "chunk", "shingles").alias("one"))
        .groupBy("meeting")
        .agg(F.collect_list("one").alias("sets"))
    )
    links = stored(gathered.select("meeting", "sets").mapInArrow(compare, "a long, b long, links long"), "links")

    roots = connected_components(links)
    groups = sets.join(roots, sets["set_id"] == roots["node"], "left").select("set_id", "first_doc", "copies", F.coalesce("root", "set_id").alias("root"))
    least = groups.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    counts = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    results = groups.join(least, "root").join(counts, "set_id", "left").select("set_id", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    # Documents without shingles link to nothing; a null key keeps them out of the join's hot groups.
    keyed = described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    return keyed.join(results, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Rows (key, signature) whose signature another key has too, with ``low``, the least such key."""
    held = rows.groupBy("signature").agg(F.min(key).alias("low"), F.max(key).alias("high"))
    return rows.join(held.where("low != high").select("signature", "low"), "signature")


def _meetings(sets: DataFrame) -> DataFrame:
    """For every set that may have a similar one: its ``chunk``, and the ``meetings`` at which it is compared.

    A chunk's own meeting, where its sets are compared with each other, has the chunk's number.

    Sets that share enough signatures with one of their number form a group. Most groups are a few
    copies and one chunk; a large group is dealt to as many chunks as its size demands. All chunks
    of a group meet, and so do those of two groups that share as many signatures as any two
    similar sets in them must. The grouping only saves comparisons; it loses no similar pair.
    """
    hits = stored(_shared(sets.select("set_id", F.explode("signatures").alias("signature")), "set_id"), "shared-signatures").drop("low")
    found = hits.groupBy("set_id").agg(F.count(F.lit(1)).alias("found"))
    hits = hits.join(found.join(sets.select("set_id", "least"), "set_id").where("found >= least").select("set_id"), "set_id")
    hits = stored(_shared(hits, "set_id"), "shared-signatures")

    known = stored(hits.select("set_id").distinct().join(sets.select("set_id", "n", "least"), "set_id"), "candidates")
    close = hits.groupBy("set_id", "low").agg(F.count(F.lit(1)).alias("found")).join(known, "set_id").where("found >= least")
    # A set joins the least set close to it, and that one's least, and so on for a few steps.
    nearest = known.join(close.groupBy("set_id").agg(F.min("low").alias("low")), "set_id", "left")
    groups = stored(nearest.select("set_id", "n", "least", F.coalesce("low", "set_id").alias("root")), "groups")
    for _ in range(GROUPING_STEPS):
        above = groups.select(F.col("set_id").alias("root"), F.col("root").alias("next"))
        groups = stored(groups.join(above, "root").select("set_id", "n", "least", F.col("next").alias("root")), "groups")
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / CHUNK_SETS, F.sum("n") / CHUNK_SHINGLES))
    sizes = stored(groups.groupBy("root").agg(parts.alias("parts"), F.min("least").alias("least")), "group-sizes")

    signed = stored(_shared(hits.join(groups, "set_id").select("root", "signature").distinct(), "root").drop("low"), "group-signatures")
    other = sizes.select(F.col("root").alias("other"), F.col("parts").alias("other_parts"), F.col("least").alias("other_least"))
    pairs = signed.join(signed.select("signature", F.col("root").alias("other")), "signature").where("root != other")
    near = pairs.groupBy("root", "other").agg(F.count(F.lit(1)).alias("found")).join(sizes, "root").join(other, "other")
    near = near.where(F.col("found") >= F.greatest("least", "other_least")).select("root", "other", "other_parts")
    own = sizes.select("root", F.col("root").alias("other"), F.col("parts").alias("other_parts"))
    partners = own.unionByName(near).groupBy("root").agg(F.collect_list(F.struct("other", "other_parts")).alias("partners"))

    def meeting(group: Column, part: Column) -> Column:
        mine, theirs = F.struct(F.col("root").alias("group"), F.col("part").alias("part")), F.struct(group.alias("group"), part.alias("part"))
        return F.xxhash64(F.least(mine, theirs), F.greatest(mine, theirs))

    every = F.transform("partners", lambda p: F.transform(F.sequence(F.lit(0).cast("long"), p["other_parts"] - 1), lambda i: meeting(p["other"], i)))
    placed = groups.join(sizes.select("root", "parts"), "root").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")))
    return placed.join(partners, "root").select("set_id", meeting(F.col("root"), F.col("part")).alias("chunk"), F.flatten(every).alias("meetings"))


def keep_one_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each linked group the document with the smallest ``doc_id`` stays.

    Of rows equal in ``doc_id`` and text one stays. Rows without a ``doc_id`` stay if any such row
    is linked to no document that has one.
    """
    groups = join_similar(docs, shingle_words, percent)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    # The row travels as one value, so its column names cannot clash with those of the join.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_text"))
    same = Window.partitionBy("row_id", "row_text").orderBy("row_text")
    found = rows.join(kept, rows["row_id"].eqNullSafe(kept["kept_id"])).withColumn("copy", F.row_number().over(same))
    return found.where("copy = 1").select("row.*")
