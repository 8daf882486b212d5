"""The pipeline operations applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import (decontamination, katz, language_id, line_rules, near_duplicates, packing,
                          quality_classifier, repeated_passages, secret_scan, whitening, word_pieces)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2048 tokens."""
    return (packing.pack(table(spark, folder, "documents"), tokenizer_file())
            .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learned from the labelled ones."""
    scored = quality_classifier.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", F.expr(quality_classifier.HELD_OUT).alias("held_out"),
                         F.col("quality_score").alias("score"), F.expr("int(quality_score >= 0.5)").alias("predicted"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies or near copies of one another."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without passages that occur more than once."""
    return (repeated_passages.without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document was taken from benchmark items, and from which."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    listed = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, and the numbers behind it."""
    return line_rules.judged(table(spark, folder, "documents")).drop("text_key", "removed_lines")


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many word pieces each document has."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_pieces.with_piece_counts(table(spark, folder, "documents"), vocabulary).select("doc_id", "n_pieces")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, read from its text."""
    found = language_id.with_languages(table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return found.select("doc_id", F.expr(language_id.HELD_OUT).alias("held_out"), F.col("language.name").alias("lang_pred"),
                        "language.score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a language model of the others."""
    return katz.scored(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = secret_scan.secret_spans(table(spark, folder, "documents"), vocabulary)
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *map(count, secret_scan.KINDS[:3]),
                        F.sha2(listed(F.filter("spans", lambda s: s.kind != "guess")), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings' leading components, uncorrelated and of unit variance."""
    found = whitening.whitened(table(spark, folder, "embeddings"))
    return (found.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                    F.get("explained", "at").alias("explained"), "identity_error"))
