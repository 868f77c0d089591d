"""The text operators applied to a folder of tables, each ``job(spark, table_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``benchmark`` (item_id, text). Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (
    benchmark_overlap,
    byte_bpe,
    fingerprints,
    jaccard_join,
    mixing,
    quality_neighbours,
    quality_rules,
    repeated_passages,
    secret_scan,
    source_divergence,
    token_files,
    toxicity,
)
from tablewright.session import new_run_dir, table_path

TOXIC_FROM, GOOD_FROM = 0.3, 0.7


def _documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, "documents"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A quarter of the documents, by id, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, "labels")).where(~held_out())


def mix_corpus(spark: SparkSession, table_dir: str) -> DataFrame:
    """The corpus at its own length, with small sources repeated and large ones thinned out."""
    return mixing.mix_sources(_documents(spark, table_dir))


def link_similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 4-word shingles."""
    return jaccard_join.join_similar(_documents(spark, table_dir), shingle_words=4, percent=85)


def _scored(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """How likely each document is of good quality, by the votes of labelled neighbours."""
    docs = _documents(spark, table_dir)
    model = quality_neighbours.fit_quality(docs, training_labels(spark, table_dir))
    return _scored(quality_neighbours.score_quality(docs.select("doc_id", "text"), model, "score"), GOOD_FROM)


def remove_repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte passages that occur elsewhere too."""
    return repeated_passages.remove_repeats(_documents(spark, table_dir)).drop("spans")


def write_token_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tokenize the corpus into id files and describe every document as read back from them."""
    folder = new_run_dir(spark, "token-ids")
    written = token_files.write_token_files(_documents(spark, table_dir), folder, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder, [(r.file, r.n_ids) for r in written.collect()])


def score_document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """How likely each document is toxic, by a classifier trained on weak labels."""
    docs = _documents(spark, table_dir)
    model = toxicity.fit_toxicity(docs, training_labels(spark, table_dir))
    return _scored(toxicity.score_toxicity(docs.select("doc_id", "text"), model, "score"), TOXIC_FROM)


def encode_and_decode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(_documents(spark, table_dir), tokenizer_file("byte_bpe_50k.tiktoken"))


def find_document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, by kind and position."""
    return secret_scan.span_digests(_documents(spark, table_dir))


def compare_fingerprints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they react to an edit of a third of the text."""
    docs = _documents(spark, table_dir)
    return fingerprints.edit_sensitivity(docs, fingerprints.build_lexicon(docs))


def apply_quality_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text statistics of every document, and whether limits and outlier tests keep it."""
    return quality_rules.judge_quality(_documents(spark, table_dir))


def mark_benchmark_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how much of them, and of which items."""
    benchmark = spark.read.parquet(table_path(table_dir, "benchmark"))
    found = benchmark_overlap.find_benchmark_passages(_documents(spark, table_dir), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def audit_sources(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far the vocabularies of the sources lie apart within each language, and by which terms."""
    return source_divergence.compare_sources(_documents(spark, table_dir))
