"""The corpus operators applied to the stored tables, with production settings.

Every job takes ``(spark, root)``, where ``root`` holds the tables as Parquet.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (bpe_automaton, decontamination, language_id, quality_classifier,
                          secret_scan, simhash_dedup, substring_dedup, token_files, toxicity, vector_graph)
from gridcast.llm import line_quality as line_quality_rules
from gridcast.llm.training import fold
from gridcast.runtime import fresh_path
from gridcast.sources.tables import read_table


def byte_bpe_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return bpe_automaton.encode_documents(docs, byte_bpe_file(), with_ids=False).drop("text")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files; give every document's place and checksum in them."""
    folder = fresh_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), folder, byte_bpe_file())
    return token_files.read_token_files(spark, folder)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_dedup.near_duplicates(read_table(spark, root, "documents"), length=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def _labels(spark: SparkSession, root: str, folds: int, held_out: int) -> DataFrame:
    """The labels without the held-out fold."""
    return read_table(spark, root, "labels").where(fold(F.col("doc_id"), folds) != held_out)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the examples nearest to it.  Fold 0 of 5 is held out."""
    docs = read_table(spark, root, "documents")
    model = toxicity.train(docs, _labels(spark, root, 5, 0), "toxic")
    found = toxicity.score(docs, model)
    return found.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document.  Fold 2 of 4 is held out."""
    docs = read_table(spark, root, "documents")
    model = quality_classifier.train(docs, _labels(spark, root, 4, 2), "quality")
    found = quality_classifier.score(docs, model)
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document.  Fold 2 of 4 is held out."""
    docs = read_table(spark, root, "documents")
    model = language_id.train(docs.where(fold(F.col("doc_id"), 4) != 2))
    found = language_id.predict(docs, model)
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its similarity and place."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = read_table(spark, root, "documents")
    model = line_quality_rules.train(docs, read_table(spark, root, "labels"), "quality")
    return line_quality_rules.judge(docs, model)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Places of secrets in every document, with counts and a digest of the known forms."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    counts = [secret_scan.count_kind("base_spans", k).alias(f"n_{name}")
              for k, name in enumerate(secret_scan.BASE)]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_text("base_spans"), 256).alias("base_sha256"),
                        secret_scan.span_text("spans").alias("spans"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document earlier documents already have, and a digest of the rest."""
    return substring_dedup.remove_repeated_passages(read_table(spark, root, "documents")).drop("kept")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched for among all."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return vector_graph.nearest(vector_graph.build_index(vectors), vectors.where("vec_id % 100 = 0"))
