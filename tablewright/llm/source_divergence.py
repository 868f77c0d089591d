"""How the vocabulary of each source differs from the other sources of its language, and by which terms.

Terms are runs of letters (ASCII letters in lower case, and everything outside ASCII). They are counted inside
tasks without making a Python object per term: a term of up to 8 bytes is one ``uint64`` and one of up to 16
bytes two, sorted by 16-bit digits and counted by runs; longer terms are sorted as byte strings in buckets of
similar length. Each task sends one row per distinct term and source of a few megabytes of text, so even the
most common term is a small share of any shuffle partition.

A language keeps the terms that occur in at least ``min_documents`` of its documents. With N the occurrences of all
V kept terms in a group (a source of a language, or the whole language), a term with ``count`` of them weighs
``1 + floor(10**9 * (count + 2) / (N + 2 * V))`` there. Two weights p and q differ by ``floor((p - q)**2 / (p + q))``.
Weights are exact up to 10**14 occurrences per group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.tables import stored
from tablewright.llm.text_arrays import LETTERS, text_chunks, word_bounds

CHUNK_BYTES = 16_000_000
BLOCK_ROWS = 200_000
TABLE_CELLS = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_COUNTS = "lang string, source string, term string, n long, docs long"
_ARROW_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
_PARTS = "lang string, source string, part string, item string, value long"


def _sort_by_digits(order: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Reorder ``order`` by ``key``, keeping the order of equal keys: a radix sort by 16-bit digits."""
    for shift in (0, 16, 32, 48):
        digits = (key >> np.uint64(shift)).astype(np.uint16)
        if len(digits) and (digits[0] != digits).any():
            order = order[np.argsort(digits[order], kind="stable")]
    return order


def _packed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to 8 bytes from each start as one big-endian integer, filled with zeros.

    ``data`` needs 8 bytes more than the last start.
    """
    windows = np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,))
    unused = (8 * (8 - np.clip(lengths, 0, 8))).astype(np.uint64)
    words = windows[starts].astype(np.uint64)
    return np.where(unused < 64, words >> (unused & np.uint64(63)) << (unused & np.uint64(63)), np.uint64(0))


def _runs(order: np.ndarray, keys: list[np.ndarray], group: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, ...]:
    """First member, size and number of distinct rows of each run of equal keys and group."""
    new = np.zeros(len(order), dtype=bool)
    new[0] = True
    for key in [*keys, group]:
        sorted_key = key[order]
        new[1:] |= sorted_key[1:] != sorted_key[:-1]
    new_row = new.copy()
    new_row[1:] |= row[order][1:] != row[order][:-1]
    first = np.flatnonzero(new)
    return order[first], np.diff(np.r_[first, len(order)]), np.add.reduceat(new_row.astype(np.int64), first)


def count_terms(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts and ends of one occurrence of each distinct (term, group), its count and its number of rows.

    ``data`` holds the lower-cased bytes of all rows, and ``groups`` a group number per row.
    """
    starts, ends, bounds = word_bounds(data, offsets, LETTERS)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    row = np.repeat(np.arange(len(groups)), np.diff(bounds))
    group, lengths = groups[row].astype(np.uint64), ends - starts
    # Terms in order of group and, as rows come in order, of row; the sorts below keep that order.
    by_group = _sort_by_digits(np.arange(len(starts)), group)
    size = lengths[by_group]
    found = []
    for least, most in ((1, 8), (9, 16)):
        order = by_group[(size >= least) & (size <= most)]
        if len(order):
            keys = [_packed(padded, starts + at, lengths - at) for at in range(0, most, 8)]
            for key in reversed(keys):
                order = _sort_by_digits(order, key)
            found.append(_runs(order, keys, group, row))
    width = 32
    while (size > width // 2).any():
        order = by_group[(size > width // 2) & (size <= width)]
        if len(order):
            at = np.repeat(starts[order] - np.r_[0, np.cumsum(lengths[order])[:-1]], lengths[order]) + np.arange(lengths[order].sum())
            table = np.zeros((len(order), width), np.uint8)
            table[np.arange(width) < lengths[order][:, None]] = data[at]
            terms = table.view(f"S{width}").ravel()
            inner = np.argsort(terms, kind="stable")
            first, n, rows = _runs(inner, [terms], group[order], row[order])
            found.append((order[first], n, rows))
        width *= 2
    first, n, rows = (np.concatenate(part) for part in zip(*found, strict=True))
    return starts[first], ends[first], groups[row[first]], n, rows


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_chunks(batch, chunk_bytes=CHUNK_BYTES):
            langs, sources = rows.column("lang").dictionary_encode(), rows.column("source").dictionary_encode()
            groups = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            folded = _LOWER[data]
            starts, ends, group, n, docs = count_terms(folded, offsets, groups)
            lengths = ends - starts
            where = np.r_[0, np.cumsum(lengths)]
            content = folded[np.repeat(starts - where[:-1], lengths) + np.arange(where[-1])]
            terms = pa.LargeStringArray.from_buffers(len(n), pa.py_buffer(where.astype(np.int64)), pa.py_buffer(content))
            columns = [
                pa.DictionaryArray.from_arrays(group // len(sources.dictionary), langs.dictionary),
                pa.DictionaryArray.from_arrays(group % len(sources.dictionary), sources.dictionary),
                terms, pa.array(n), pa.array(docs),
            ]
            yield pa.RecordBatch.from_arrays([c.cast(t.type) for c, t in zip(columns, _ARROW_COUNTS, strict=True)], schema=_ARROW_COUNTS)


def kept_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """``lang, source, term, n`` of all terms that occur in ``min_documents`` documents of their language.

    ``first`` marks one row per language and term.
    """
    counts = docs.mapInArrow(_count_batches, _COUNTS).repartition("lang", "term")
    by_source = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    rows = by_term.where(F.col("docs") >= min_documents).select("lang", "term", F.posexplode("sources").alias("i", "s"))
    return rows.select("lang", "s.source", "term", "s.n", (F.col("i") == 0).alias("first"))


def weights(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * counts / total)`` without overflow, as 10**9 is 31250 * 32000."""
    whole, rest = np.divmod(counts * 31250, total)
    return 1 + whole * 32000 + rest * 32000 // total


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare_block(n_terms: int):
    def compare(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        """Differences between the sources summed over one block of terms, and each source's leading terms there."""
        if terms.empty:
            return pd.DataFrame()
        groups = groups.sort_values("source", ignore_index=True)
        names, lang = groups["source"].to_numpy(), groups["lang"].iloc[0]
        totals = groups["n"].to_numpy() + 2 * groups["n_terms"].to_numpy()
        codes, distinct = pd.factorize(terms["term"])
        where = pd.Index(names).get_indexer(terms["source"])
        order = np.argsort(codes, kind="stable")
        codes, where, n = codes[order], where[order], terms["n"].to_numpy()[order]
        sums = np.zeros((len(names), len(names)), np.int64)
        leading = []
        step = max(1, TABLE_CELLS // len(names))
        for start in range(0, len(distinct), step):
            rows = slice(*np.searchsorted(codes, [start, start + step]))
            table = np.zeros((min(step, len(distinct) - start), len(names)), np.int64)
            table[codes[rows] - start, where[rows]] = n[rows]
            p = weights(table + 2, totals)
            for i in range(len(names) - 1):
                sums[i, i + 1 :] += _difference(p[:, i : i + 1], p[:, i + 1 :]).sum(axis=0)
            q = weights(table.sum(axis=1) + 2, groups["n"].sum() + 2 * groups["n_terms"].iloc[0])
            for i, name in enumerate(names):
                more = np.flatnonzero((table[:, i] > 0) & (p[:, i] > q))
                value = _difference(p[more, i], q[more])
                if len(more) > n_terms:
                    keep = value >= np.partition(value, -n_terms)[-n_terms]
                    more, value = more[keep], value[keep]
                leading.append(pd.DataFrame({"source": name, "item": distinct[start + more], "value": value}))
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        pairs = pd.DataFrame({"source": names[a], "item": names[b], "value": (sums + sums.T)[a, b], "part": "pair"})
        found = pd.concat([pairs, pd.concat(leading).assign(part="term")])
        return found.assign(lang=lang)[["lang", "source", "part", "item", "value"]]

    return compare


def compare_sources(docs: DataFrame, min_documents: int = 10, n_terms: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Part ``pair`` has a row for every other source of the language, with the difference summed over all kept terms.
    Part ``term`` has the ``n_terms`` terms that weigh most above their weight in the whole language. Ranks go by
    falling value and then by item.

    Null texts, languages and sources count as empty text. Every source of a language appears, without terms
    too; an only source without leading terms gives no row, and an empty table none at all. Repeated rows count
    each time. Columns other than ``text``, ``lang`` and ``source`` are ignored. A very long text is
    counted in one piece. Memory grows with the number of sources of a language, not with its terms.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = stored(kept_terms(docs, min_documents), "kept-terms")
    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    langs = terms.groupBy("lang").agg(F.count_if("first").alias("n_terms"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    groups = stored(groups, "source-sizes")
    blocks = max(1, math.ceil(terms.count() / BLOCK_ROWS))
    dealt = terms.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = dealt.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInPandas(_compare_block(n_terms), _PARTS)
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item")
    values = found.unionByName(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    values = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= n_terms))


#: The same audit over a view ``documents``, for ten documents and ten terms.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), t AS (SELECT id, lang, source, unnest(terms) AS term FROM d),
kept AS (SELECT lang, term FROM t GROUP BY ALL HAVING count(DISTINCT id) >= 10),
v AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS n FROM t JOIN kept USING (lang, term) GROUP BY ALL),
filled AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n
  FROM groups g JOIN kept k USING (lang) LEFT JOIN c USING (lang, source, term)
), weighed AS (
  SELECT f.*, CAST(1 + 1000000000::HUGEINT * (n + 2) // (sum(n) OVER (PARTITION BY f.lang, source) + 2 * v) AS HUGEINT) AS p,
         CAST(1 + 1000000000::HUGEINT * (sum(n) OVER (PARTITION BY f.lang, term) + 2)
              // (sum(n) OVER (PARTITION BY f.lang) + 2 * v) AS HUGEINT) AS q
  FROM filled f JOIN v USING (lang)
), pairs AS (
  SELECT a.lang, a.source, b.source AS item,
         coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) FROM weighed x JOIN weighed y USING (lang, term)
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
), parts AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM weighed WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""
