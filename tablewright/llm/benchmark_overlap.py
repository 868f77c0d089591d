"""Documents that contain passages of a benchmark, found by winnowing.

Words are runs of digits, ASCII letters in lower case, and characters outside ASCII. A passage counts when
``window_words`` consecutive words of an item occur in a document; a shorter item counts as a whole.

Winnowing hashes every run of ``gram_words`` words and keeps the least hash of each sliding window of runs. Two texts
that share ``window_words`` words share such a window and so its least hash, although about two in seven hashes are
kept. The kept hashes of documents and items are joined, each hit is extended to the passages around it, and those are
compared as text, so a chance match of hashes changes nothing. Items below ``window_words`` words have
no full window; for each of their lengths, every run of that many words is kept instead.

Everything is DataFrame functions. The benchmark's hashes and passages are written tables of known size, which Spark
broadcasts when small and joins by shuffle otherwise; a hash that very many documents share then meets a
single row, so Spark can split it. Only the lengths of short items, fewer than ``window_words`` numbers, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import stored

WINDOW_WORDS, GRAM_WORDS = 10, 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSITION_BITS = 30  # a text holds at most 2**31 bytes, so fewer than 2**30 words
_POSITION = (1 << _POSITION_BITS) - 1


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often and deep it is used."""
    return F.transform(F.array(value), use)[0]


def _folded(text: str) -> Column:
    return F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)


def _words(text: str) -> Column:
    return F.regexp_extract_all(_folded(text), F.lit(_WORD), F.lit(0))


def _runs(values: Column, size: int, make: Callable[[Column], Column]) -> Column:
    """``make(i)`` for the start ``i`` of every run of ``size`` values."""
    firsts = F.slice(values, F.lit(1), F.greatest(F.size(values) - F.lit(size - 1), F.lit(0)))
    return F.transform(firsts, lambda _, i: make(i))


def _grams(hashes: Column, size: int, seed: int) -> Column:
    """A hash of every run of ``size`` words, with the run's position in the low bits."""

    def packed(i: Column) -> Column:
        value = F.xxhash64(F.lit(seed), *[F.get(hashes, i + F.lit(j)) for j in range(size)])
        return value.bitwiseAND(F.lit(~_POSITION)).bitwiseOR(i.cast("long"))

    return _runs(hashes, size, packed)


def _fingerprints(text: str, window_words: int, gram_words: int, short: list[int]) -> Column:
    """The least gram of every window, and every run as long as a short item."""

    def least(grams: Column) -> Column:
        width = window_words - gram_words + 1
        return F.array_distinct(_runs(grams, width, lambda i: F.array_min(F.slice(grams, i + F.lit(1), F.lit(width)))))

    def kept(hashes: Column) -> Column:
        winnowed = _bound(_grams(hashes, gram_words, window_words), least)
        return F.concat(winnowed, *[_grams(hashes, size, size) for size in short])

    return _bound(F.transform(_words(text), lambda word: F.xxhash64(word)), kept)


def _passage(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start + F.lit(1), size), " ")


def _item_passages(benchmark: DataFrame, window_words: int) -> DataFrame:
    """``passage, size, items``: every passage of the items and the sorted ids of the items that hold it."""
    size = F.least(F.size("words"), F.lit(window_words))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words("text").alias("words")).where(F.size("words") > 0)
    starts = items.select("item_id", "words", size.alias("size"), F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("start"))
    passages = starts.select("item_id", "size", _passage(F.col("words"), F.col("start"), F.col("size")).alias("passage"))
    return passages.groupBy("passage", "size").agg(F.array_sort(F.collect_set("item_id")).alias("items"))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, gram_words: int = GRAM_WORDS
) -> DataFrame:
    """``doc_id, n_words, n_hit, passages, items`` for every document.

    ``passages`` are the first and last word numbers (from 0) of each occurrence, sorted; ``n_hit`` counts the
    words inside any of them; ``items`` are the ids, as sorted text, of the items they come from.

    Null and empty texts have no words, and items without words occur nowhere. An item without an id marks words but is
    not listed, and a repeated id is listed once. Repeated documents give one row each with equal results. Columns
    other than ``doc_id``, ``item_id`` and ``text`` are ignored. Without a benchmark nothing is hit. Very long
    texts are read whole.
    """
    # A struct with a null inside equals its like, so documents without an id can be joined too.
    docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text")
    benchmark = benchmark.select("item_id", "text")
    passages = stored(_item_passages(benchmark, window_words), "passages")
    short = sorted(r["size"] for r in passages.where(F.col("size") < window_words).select("size").distinct().collect())

    def marked(texts: DataFrame, key: str) -> DataFrame:
        marks = texts.select(key, F.explode(_fingerprints("text", window_words, gram_words, short)).alias("mark"))
        return marks.select(key, F.col("mark").bitwiseAND(F.lit(~_POSITION)).alias("gram"), F.col("mark").bitwiseAND(F.lit(_POSITION)).cast("int").alias("at"))

    # A passage of full length starts up to this many words before the gram; a short item starts with it.
    full = F.size(_words("text")) >= window_words
    sized = benchmark.select("text", F.when(full, F.lit(window_words)).otherwise(F.size(_words("text"))).alias("size"))
    item_grams = stored(marked(sized, "size").select("gram", "size").distinct(), "item-grams")
    reach = F.when(F.col("size") == window_words, F.lit(window_words - gram_words)).otherwise(F.lit(0))
    hits = marked(docs, "doc").join(item_grams, "gram")
    hits = hits.groupBy("doc").agg(F.collect_set(F.struct(F.greatest(F.col("at") - reach, F.lit(0)).alias("first"), F.col("at").alias("last"), "size")).alias("hits"))

    def extended(words: Column) -> Column:
        starts = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.transform(
            F.sequence(h["first"], h["last"]), lambda start: F.struct(start.alias("start"), h["size"].alias("size"))
        ))))
        whole = F.filter(starts, lambda s: s["start"] + s["size"] <= F.size(words))
        return F.transform(whole, lambda s: F.struct(s["start"].alias("start"), s["size"].alias("size"), _passage(words, s["start"], s["size"]).alias("passage")))

    near = docs.join(hits, "doc").select("doc", F.inline(_bound(_words("text"), extended)))
    found = near.join(passages, ["passage", "size"]).groupBy("doc").agg(
        F.array_sort(F.collect_set(F.struct(F.col("start").alias("first"), (F.col("start") + F.col("size") - 1).alias("last")))).alias("passages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    new_words = lambda seen, p: F.greatest(p["last"] - F.greatest(p["first"] - 1, seen["last"]), F.lit(0))
    n_hit = F.aggregate(
        "passages",
        F.struct(F.lit(0).alias("n"), F.lit(-1).alias("last")),
        lambda seen, p: F.struct((seen["n"] + new_words(seen, p)).alias("n"), F.greatest(seen["last"], p["last"]).alias("last")),
        lambda seen: seen["n"],
    )
    counted = docs.select("doc", F.regexp_count(_folded("text"), F.lit(_WORD)).cast("long").alias("n_words"))
    found = found.withColumn("n_hit", n_hit.cast("long"))
    return counted.join(found, "doc", "left").select(
        "doc.doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("passages", F.array().cast("array<struct<first:int,last:int>>")).alias("passages"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
