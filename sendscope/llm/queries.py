"""Predefined queries that run the corpus operators on the full tables in a data directory."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from sendscope.llm import warc
from sendscope.llm.encoding import encode
from sendscope.llm.language import fit_language_model, identify_language
from sendscope.llm.lexical_search import search_documents
from sendscope.llm.mixing import MixConfig, plan_mix
from sendscope.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from sendscope.llm.nn_descent import SearchConfig, near_duplicate_vectors
from sendscope.llm.piece_model import PieceModel, load_piece_model
from sendscope.llm.pseudo_likelihood import fit_masked_model, score_documents
from sendscope.llm.quality import fit_quality_model, score_quality
from sendscope.llm.substrings import remove_repeated_passages
from sendscope.llm.text_statistics import with_statistics
from sendscope.llm.words import SEPARATORS
from sendscope.sources.scratch import materialize, new_scratch_path

# Pages have no capture timestamp, so use a fixed one to keep their WARC records deterministic.
CAPTURED_AT = datetime(2025, 6, 2)

TRAINING_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_repeats=2, exact=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece tokenizer model from `model_dir`, defaulting to $TOKENIZER_DIR."""
    return load_piece_model(
        Path(model_dir or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read their WARC records back, and return each record's metadata."""
    archive_path = new_scratch_path(spark)
    warc.archive_pages(read_table(spark, data_dir, "pages"), archive_path, CAPTURED_AT)
    return warc.read_archive(spark, archive_path).select(
        warc.parse_page_id(warc.get_header_field("record", "WARC-Record-ID")).alias(
            "page_id"
        ),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        warc.get_header_field("record", "WARC-Type").alias("record_type"),
        warc.parse_page_id(warc.get_header_field("record", "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on three quarters of the documents and apply it to all."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked model on all documents and return each document's pseudo-log-likelihood."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_documents(docs, fit_masked_model(docs)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, and to which shards."""
    usage = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors with cosine similarity >= 0.93 and add the recall audit metrics."""
    vectors = read_table(spark, data_dir, "embeddings")
    result = near_duplicate_vectors(vectors, SearchConfig(min_cosine=0.93))
    return result.groups.select(
        "*",
        lit(result.audited_links).cast("long").alias("audited_links"),
        lit(result.recall).cast("double").alias("recall"),
        lit(result.recall_floor).alias("recall_floor"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, load_default_piece_model(), verify=True).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 20+ words; return word counts and a remaining-text digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    whitespace_pattern = rf"[{SEPARATORS}]{{2,}}|[\x09-\x0D]"
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    return remove_repeated_passages(docs, window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on two thirds of the documents and score all of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    stats_df = materialize(with_statistics(docs).drop("text")).withColumn(
        "held_out", is_held_out
    )
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit_quality_model(stats_df.filter("NOT held_out").join(labels, "doc_id"))
    return score_quality(stats_df, model).select(
        "doc_id", "held_out", "score", "predicted", "ridge_score"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, as an initial contamination check."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search_documents(docs, items, k=10)
