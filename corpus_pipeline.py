"""From raw documents to token ids, in five stages.

1. Documents that the quality classifier rejects go.
2. Of each group of near duplicates, the document with the smallest id stays.
3. Documents that contain a benchmark item go.
4. Secrets in the texts are replaced by a mark.
5. The texts are encoded as byte-level BPE tokens.

Every stage takes ``(spark, docs, root)``, where ``root`` holds the tables.  Its
result is written as Parquet and read again as the next stage's documents, so a
stage restarts from files.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import bpe_automaton, decontamination, quality_classifier, secret_scan, simhash_dedup
from gridcast.llm.jobs import byte_bpe_file
from gridcast.runtime import fresh_path
from gridcast.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that score under 0.7 for quality."""
    model = quality_classifier.train(docs, read_table(spark, root, "labels"), "quality")
    return quality_classifier.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.keep_one_of_each_group(docs, length=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, root, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret by a mark and bring ``n_chars`` up to date."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with its other columns in place of the text."""
    return bpe_automaton.encode_documents(docs, byte_bpe_file()).drop("text")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = fresh_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
