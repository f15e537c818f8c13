"""Build training sequences from raw documents, one written stage after another.

Run it with ``spark-submit --py-files greenledger.zip corpus_pipeline.py TABLES_DIR``; the
folder holds ``documents.parquet``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.llm import language, line_dedup, mixing, near_dedup, packing
from greenledger.llm.queries import read_documents, tokenizer_file
from greenledger.session import build_session, new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text has no identifiable language.

    Where no document names its language there is none to learn, and every text with letters stays.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.where(language.has_letters("text"))
    found = language.identify_languages(docs, model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents hold; ``n_chars`` follows the text."""
    found = line_dedup.dedup_lines(docs).select(docs.columns)
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_dedup.keep_one_of_each(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources meet their share of 1.5 epochs."""
    copies = (mixing.mix_sources(docs).where("copies > 0")
              .select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies")).distinct())
    return (docs.join(copies, F.col("doc_id") == F.col("_id"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 2,048."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before has written."""
    docs, folder = read_documents(spark, sf_dir), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).groupBy().count().show()
