"""The operators applied to whole tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.llm import (benchmark_overlap, fingerprint, language, licenses, line_dedup, main_text, mixing,
                             near_dedup, packing, quality, source_divergence, token_count)
from greenledger.sources.tables import table_path


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_dedup.near_duplicates(read_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 1.5 epochs with source weights 3, 1, 2 takes from every document."""
    return mixing.mix_sources(read_documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document, trusting those labelled good."""
    docs = read_documents(spark, tables_dir)
    model = quality.fit_wording(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return quality.judge_quality(docs, model)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    docs = read_documents(spark, tables_dir)
    return licenses.scan_licenses(docs, licenses.fit_license_model(spark, docs))


def _held_out():
    """Documents whose language is never learned from: a fixed quarter by id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the ids."""
    docs = read_documents(spark, tables_dir)
    model = language.fit_language_model(docs.where(~_held_out()))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, with their likeness."""
    return fingerprint.fingerprint_with_edits(read_documents(spark, tables_dir))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without lines that ten or more documents hold."""
    found = line_dedup.dedup_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped",
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and piece tokens of every document."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return token_count.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2,048."""
    return packing.pack_documents(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in ten or more consecutive words of a benchmark text."""
    found = benchmark_overlap.mark_benchmark_words(
        read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabulary of each source is from that of the others in its language."""
    return source_divergence.audit_sources(read_documents(spark, tables_dir))
