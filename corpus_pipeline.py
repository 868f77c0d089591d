"""From raw documents to token ids: filter, deduplicate, redact, mix, encode.

Every stage is a function of (spark, docs, table_dir). Its result is written as Parquet and read again
as the next stage's documents, so a lost executor never repeats more than the running stage. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import byte_bpe, corpus_jobs, jaccard_join, mixing, secret_scan, toxicity
from tablewright.llm.tables import stored
from tablewright.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    labelled = spark.read.parquet(table_path(table_dir, "documents"))
    model = toxicity.fit_toxicity(labelled, corpus_jobs.training_labels(spark, table_dir))
    scored = toxicity.score_toxicity(docs, model, "toxicity_score")
    return scored.where(F.col("toxicity_score") < corpus_jobs.TOXIC_FROM).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.keep_one_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    redacted = secret_scan.redact_documents(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target shares."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document."""
    return byte_bpe.encode_documents(docs, corpus_jobs.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_to_weights),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns ``doc_id`` and ``token_ids``."""
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
