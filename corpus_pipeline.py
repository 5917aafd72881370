"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before it kept, and its result is written as Parquet
and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import bpe, decontaminate, near_duplicates, secrets, toxicity
from rivulet.llm.texts import read_documents
from rivulet.operators.broadcast import materialize


TEXTS_AT_ONCE = 500
#: Encoded pieces that a Python worker keeps. It holds them while other stages run on the next documents.
CACHED_PIECES = 100_000


def bound_batches(spark: SparkSession) -> None:
    """Hand at most TEXTS_AT_ONCE rows at a time to Python, for the rest of the session.

    Spark's usual 10,000 are too many for whole texts: a task would hold several copies of them.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_AT_ONCE:
        spark.conf.set(setting, str(TEXTS_AT_ONCE))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, fitted on ``labels``, don't reject."""
    bound_batches(spark)
    return toxicity.without_toxic_texts(docs, read_documents(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    bound_batches(spark)
    return near_duplicates.one_of_each_class(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    return decontaminate.without_benchmark_texts(docs, read_documents(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced and their length brought up to date."""
    bound_batches(spark)
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    bound_batches(spark)
    coded = bpe.encode_texts(docs, bpe.byte_bpe_path(), cached=CACHED_PIECES)
    return coded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("secrets", redact),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
