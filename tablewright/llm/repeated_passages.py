"""Remove passages that repeat anywhere in the corpus, by content-triggered parsing.

Every byte covered by a ``length``-byte string that also starts elsewhere is removed. Comparing all
such strings would cost one row per byte. Instead, rolling hashes cut every text into overlapping
phrases at triggers that depend on content alone: the trigger of a ``length``-byte window is the
least hash among its ``TRIGGER_BYTES``-byte substrings, and a phrase is the stretch of all
consecutive windows with the same trigger. Equal windows have equal triggers, so

* a phrase whose trigger occurs once in the corpus repeats nothing;
* a phrase that occurs twice as a whole repeats everywhere;
* only the distinct remaining phrases with equal triggers are compared window by window. All
  windows of a phrase contain its trigger, so what repeats in it is one interval.

This dictionary of distinct phrases is small where text is repetitive. Its windows are ordered by
hash rather than lexicographically, because only equality matters here. A trigger shared by very
many distinct phrases is compared in pairs of bounded parts, never in one task.

Defined results for odd rows: null texts count as empty; texts shorter than ``length`` keep
everything; repeated rows remove each other; an empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import join_spread, stored
from tablewright.llm.text_arrays import prefix_sums, string_hashes, text_chunks

PART_PHRASES = 4096
_POSITION_BITS = 28
_PHRASE = "struct<trigger:long,phrase:long,start:int,stop:int>"


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, start, end, trigger hash and phrase hash of all phrases, in text order."""
    trigger_bytes = length // 2
    span = length - trigger_bytes + 1
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = prefix_sums(data)
    at = np.arange(len(data) - trigger_bytes + 1)
    hashes = string_hashes(sums, at, at + trigger_bytes)
    # Position in the low bits: the leftmost of equal hashes wins, and the minimum tells where it is.
    low = np.uint64((1 << _POSITION_BITS) - 1)
    least, covered = (hashes & ~low) | at.astype(np.uint64), 1
    while covered < span:
        step = min(covered, span - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    usable = np.arange(len(least)) + length <= offsets[row + 1]
    start = np.flatnonzero(usable)
    if not len(start):
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    trigger, row = (least[start] & low).astype(np.int64), row[start]
    first = np.flatnonzero(np.append(True, (np.diff(trigger) != 0) | (np.diff(row) != 0)))
    last = np.append(first[1:], len(start)) - 1
    begin, end = start[first], start[last] + length
    return row[first], begin - offsets[row[first]], end - offsets[row[first]], hashes[trigger[first]], string_hashes(sums, begin, end)


def _repeated_intervals(group: list[dict], length: int) -> list[tuple[int, int, int]]:
    """(phrase, first byte, end) of what repeats within a group of phrases with one trigger."""
    group = list({p["phrase"]: p for p in group}.values())
    sizes = np.array([len(p["content"]) for p in group])
    ends = np.cumsum(sizes)
    sums = prefix_sums(np.frombuffer(b"".join(p["content"] for p in group), np.uint8))
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(group)), counts)
    index = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = (ends - sizes)[owner] + index
    _, same, often = np.unique(string_hashes(sums, start, start + length), return_inverse=True, return_counts=True)
    hit = (often[same] > 1) | np.array([p["n"] > 1 for p in group])[owner]
    if not hit.any():
        return []
    owner, index = owner[hit], index[hit]
    edges = np.flatnonzero(np.append(True, np.diff(owner) != 0))
    return [
        (group[owner[a]]["phrase"], int(index[a]), int(index[b - 1]) + length)
        for a, b in zip(edges, np.append(edges[1:], len(owner)), strict=True)
    ]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by the spans; touching spans form one run."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _without(text: bytes, runs: list[tuple[int, int]]) -> str:
    """SHA-256 of the text's bytes outside the runs."""
    kept, at = hashlib.sha256(), 0
    for start, end in runs:
        kept.update(text[at:start])
        at = end
    kept.update(text[at:])
    return kept.hexdigest()


def _phrase_table(texts: DataFrame, length: int) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                row, start, end, trigger, phrase = phrases(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0).take(pa.array(row)),
                        pa.array(trigger.view(np.int64)),
                        pa.array(phrase.view(np.int64)),
                        pa.array(start.astype(np.int32)),
                        pa.array(end.astype(np.int32)),
                    ],
                    ["text_id", "trigger", "phrase", "start", "stop"],
                )

    return texts.select("text_id", "text").mapInArrow(parse, "text_id long, trigger long, phrase long, start int, stop int")


def _intervals(distinct: DataFrame, contents: DataFrame, length: int) -> DataFrame:
    """``low`` and ``high``, the repeated interval of every distinct phrase that has one."""
    sizes = stored(distinct.groupBy("trigger").agg(F.count(F.lit(1)).alias("n_phrases")), "trigger-sizes")
    parts = sizes.withColumn("parts", F.ceil(F.col("n_phrases") / PART_PHRASES).cast("int"))
    own = F.pmod(F.xxhash64("phrase"), F.col("parts")).cast("int")
    # Every pair of parts meets once; with one part, that is the part itself.
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    groups = (
        join_spread(distinct, parts, ["trigger"], "n_phrases")
        .join(contents, ["trigger", "phrase"])
        .select("trigger", "phrase", "n", "content", F.explode(meetings).alias("meeting"))
        .groupBy("trigger", "meeting")
        .agg(F.collect_list(F.struct("phrase", "n", "content")).alias("group"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            triggers, found = [], []
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                new = _repeated_intervals(row["group"], length)
                triggers += [row["trigger"]] * len(new)
                found += new
            columns = list(zip(*found, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(triggers, pa.int64()), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())],
                ["trigger", "phrase", "low", "high"],
            )

    found = groups.select("trigger", "group").mapInArrow(compare, "trigger long, phrase long, low int, high int")
    return found.groupBy("trigger", "phrase").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """What is left of every document without its repeated passages.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), the
    removed ``spans`` (start and end byte) and ``kept_sha256`` of the remaining bytes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("text_id", F.xxhash64("text"))
    parsed = stored(_phrase_table(texts, length), "phrases")

    seen = parsed.groupBy("trigger").agg(F.count(F.lit(1)).alias("n_trigger"), (F.min("phrase") == F.max("phrase")).alias("whole"))
    found = join_spread(parsed, stored(seen.where("n_trigger > 1"), "repeated-triggers"), ["trigger"], "n_trigger")
    repeated = stored(
        found.groupBy("text_id", "trigger", "phrase", "start", "stop", "whole").agg(F.count(F.lit(1)).alias("n")), "repeated-phrases"
    )
    # One text supplies the content of each distinct phrase that must be compared.
    open_ = repeated.where("not whole")
    place = F.struct("text_id", "start", "stop")
    distinct = stored(open_.groupBy("trigger", "phrase").agg(F.sum("n").alias("n"), F.min(place).alias("place")), "distinct-phrases")
    wanted = distinct.select("place.text_id", F.struct("trigger", "phrase", "place.start", "place.stop").alias("want"))
    plans = (
        repeated.select("text_id", F.lit(None).cast(_PHRASE).alias("want")).distinct().unionByName(wanted)
        .groupBy("text_id").agg(F.collect_list("want").alias("wants"))
    )

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish texts without repeated triggers; keep the others with the contents they supply."""
        content = pa.list_(pa.struct([("trigger", pa.int64()), ("phrase", pa.int64()), ("content", pa.binary())]))
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                rows = batch.slice(k, 500)
                sizes, digests, supplied, kept = [], [], [], []
                for text, wants in zip(rows.column(2).to_pylist(), rows.column(3).to_pylist(), strict=True):
                    raw = text.encode()
                    sizes.append(len(raw))
                    digests.append(hashlib.sha256(raw).hexdigest() if wants is None else None)
                    kept.append(None if wants is None else text)
                    supplied.append([{"trigger": w["trigger"], "phrase": w["phrase"], "content": raw[w["start"] : w["stop"]]} for w in wants or []])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(supplied, content)],
                    ["doc_id", "text_id", "text", "n_bytes", "kept_sha256", "contents"],
                )

    divided = stored(
        texts.join(plans, "text_id", "left").select("doc_id", "text_id", "text", "wants").mapInArrow(
            divide,
            "doc_id long, text_id long, text string, n_bytes long, kept_sha256 string, contents array<struct<trigger:long,phrase:long,content:binary>>",
        ),
        "divided-texts",
    )
    contents = divided.where("size(contents) > 0").select(F.explode("contents").alias("c")).select("c.*").dropDuplicates(["trigger", "phrase"])
    intervals = _intervals(distinct.select("trigger", "phrase", "n"), contents, length)
    span = lambda start, end: F.struct(start.cast("long").alias("start"), end.cast("long").alias("end")).alias("span")
    intervals = stored(intervals.join(distinct.select("trigger", "phrase", F.col("n").alias("n_phrase")), ["trigger", "phrase"]), "repeated-intervals")
    partly = join_spread(open_, intervals, ["trigger", "phrase"], "n_phrase").select("text_id", span(F.col("start") + F.col("low"), F.col("start") + F.col("high")))
    spans = (
        repeated.where("whole").select("text_id", span(F.col("start"), F.col("stop"))).unionByName(partly)
        .groupBy("text_id").agg(F.collect_list("span").alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                rows = batch.slice(k, 500)
                merged = [merge_spans([(s["start"], s["end"]) for s in spans or []]) for spans in rows.column(3).to_pylist()]
                digests = [_without(t.encode(), m) for t, m in zip(rows.column(1).to_pylist(), merged, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        rows.column(2),
                        pa.array([sum(b - a for a, b in m) for m in merged], pa.int64()),
                        pa.array([len(m) for m in merged], pa.int64()),
                        pa.array([[{"start": a, "end": b} for a, b in m] for m in merged], kind),
                        pa.array(digests, pa.string()),
                    ],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "spans", "kept_sha256"],
                )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, spans array<struct<start:long,end:long>>, kept_sha256 string"
    changed = divided.where("text is not null").join(spans, "text_id", "left").select("doc_id", "text", "n_bytes", "spans").mapInArrow(cut, schema)
    nothing = F.array().cast("array<struct<start:long,end:long>>")
    same = divided.where("text is null").select(
        "doc_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), nothing.alias("spans"), "kept_sha256"
    )
    return changed.unionByName(same)
