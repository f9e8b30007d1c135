"""Queries that run the text operators with default settings, given a Spark session and a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, sha2

from spreadloom.llm import (
    decontamination,
    language,
    licences,
    mixing,
    quality,
    shards,
    simhash,
    substrings,
    wrappers,
)
from spreadloom.llm.corpus import read_corpus_table
from spreadloom.llm.tokenizer import Tokenizer
from spreadloom.session import new_scratch_path


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    articles = wrappers.extract_main_text(read_corpus_table(spark, folder, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the matched item and its position."""
    docs = read_corpus_table(spark, folder, "documents")
    return decontamination.flag_contaminated(
        docs, read_corpus_table(spark, folder, "benchmark")
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence families and paragraph-level notices detected in each document."""
    docs = read_corpus_table(spark, folder, "documents")
    return licences.with_licences(docs, licences.fit_licence_model(spark)).select(
        "doc_id", "licences", "notices"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with round-robin source weights of 1, 2 and 3."""
    docs = read_corpus_table(spark, folder, "documents")
    targets = mixing.with_targets(
        mixing.with_cyclic_weights(mixing.compute_source_sizes(docs))
    )
    mix_plan = mixing.with_copy_counts(docs, targets).withColumn(
        "size", mixing.word_count()
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out from training."""
    docs = read_corpus_table(spark, folder, "documents")
    split_df = docs.withColumn(
        "held_out", expr("crc32(cast(cast(doc_id AS string) AS binary)) % 4 <=> 2")
    )
    filters = language.fit_language_filters(split_df.where("NOT held_out"))
    return language.with_language(split_df, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages and return each document's removed word count and the SHA-256 of its remaining text."""
    cleaned = substrings.remove_repeated_spans(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in a new scratch folder, and return the sequence index."""
    docs = read_corpus_table(spark, folder, "documents")
    return shards.write_shards(
        docs, new_scratch_path(spark, "training-shards"), Tokenizer(spark)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    assessed = quality.assess_quality(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "labels"),
    )
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assessed.select(
        "doc_id", *base_columns, "base_failed", "kept", "anomaly_score"
    )
