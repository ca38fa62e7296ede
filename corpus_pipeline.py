"""Prepare a corpus for training: one language filter, three kinds of deduplication and cleaning, packing.

Each stage takes the documents that the stage before it kept and returns documents with
the same columns; the last deals them to training batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.decontamination import remove_benchmark_passages
from lakeshift.llm.language_id import keep_identified, learn_languages
from lakeshift.llm.line_dedup import remove_repeated_lines
from lakeshift.llm.near_dedup import keep_one_of_each_group
from lakeshift.llm.packing import pack_tokens
from lakeshift.session import run_dir


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the stated length of changed texts up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be found."""
    return keep_identified(docs, learn_languages(docs))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of three lines or more that an earlier document has."""
    return _measured(remove_repeated_lines(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: 3-word shingles, 3 differing bits or fewer."""
    return keep_one_of_each_group(docs, shingle=3, radius=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark's items, and drop documents that mostly consist of them."""
    return _measured(remove_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def training_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents left to batches of similar length."""
    return pack_tokens(docs)


STAGES = [
    ("known language", known_language),
    ("distinct lines", distinct_lines),
    ("distinct documents", distinct_documents),
    ("without benchmark", without_benchmark),
    ("training batches", training_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` through all stages; each result is a table in the cluster's shared folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
