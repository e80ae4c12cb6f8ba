"""Named corpus jobs: each reads tables below ``data_dir`` and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import (fingerprints, infill, language, leaks, lines, mixing, packing, quality, secret_scan,
                           simhash, toxicity, vectors)
from scorelake.llm.training import fold


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind and their places."""
    return secret_scan.secret_report(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token pieces of each document and their places in training sequences of 1024 tokens."""
    return packing.packed_documents(_table(spark, data_dir, "documents"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprints of each document and of an edited version, and its near-duplicate group."""
    docs = _table(spark, data_dir, "documents")
    # rows that share a doc_id share a group
    groups = fingerprints.near_duplicate_groups(docs).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    digest = lambda name: F.lower(F.hex(name)).alias(name)
    return fingerprints.with_edited_neighbour(docs, groups).select(
        "doc_id", "n_chars", digest("edited_sha256"), digest("fingerprint"), digest("edited_fingerprint"),
        "near_edited", "near_next", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out of training."""
    docs = _table(spark, data_dir, "documents")
    known = docs.select("doc_id", "lang").where(fold("doc_id", 4) != 2)
    return language.identify_language(docs, known).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of the documents is held out of training."""
    labels = _table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    return quality.score_quality(_table(spark, data_dir, "documents"), labels).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes; better documents are likelier."""
    docs = _table(spark, data_dir, "documents")
    scores = quality.score_quality(docs, _table(spark, data_dir, "labels"))
    return mixing.mix(docs, quality=scores).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of each embedding."""
    return vectors.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines that repeat, exactly or nearly, anywhere in the corpus."""
    return lines.drop_repeated_lines(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the documents is held out of training."""
    docs = _table(spark, data_dir, "documents")
    labels = (_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
              .join(docs.select("doc_id", "lang"), "doc_id"))
    return toxicity.score_toxicity(docs, labels).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of each document, as digests of the new text and of the text restored from it."""
    made = infill.fill_in_middle(_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.restored("output", "form"), 256).alias("restored_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and which items those are."""
    found = leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
