"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

Because the threshold is the same for all texts, the sketch of a union is the union of the
sketches, and the share of a small text that a large one contains can be read off two
sketches of very different length.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenledger.llm.words import mix

SHINGLE_BYTES, FRACTION = 16, 8
DOCS_PER_RANGE = 50_000
UNNAMED = 0  # range of the rows without an id
_BLOCK = 1 << 20


def sketch(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's 16-byte shingles that lie in the lowest eighth.

    A text without any such hash keeps its smallest one; a shorter text is one shingle; an
    empty text has an empty sketch.
    """
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return np.zeros(0, np.uint32)
    data = np.frombuffer(data.ljust(SHINGLE_BYTES, b"\0"), np.uint8)
    kept, least = [], []
    for at in range(0, len(data) - SHINGLE_BYTES + 1, _BLOCK):
        block = data[at:at + _BLOCK + SHINGLE_BYTES - 1]
        eights = np.lib.stride_tricks.sliding_window_view(block, 8).copy().view("<u8")[:, 0]
        hashes = mix(mix(eights[:-8]) + eights[8:])
        kept.append(hashes[hashes < np.uint64((1 << 64) // FRACTION)])
        least.append(hashes.min())
    found = np.concatenate(kept)
    return np.unique((found if len(found) else np.array([min(least)])) >> np.uint64(29)).astype(np.uint32)


def to_text(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles found in the other; 1 for two empty texts."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def edited(text: str, following: str) -> str:
    """``text`` with its last half (rounded down) replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by range and place; the last row of a range only serves the one before it."""
    before = None
    for rows in batches:
        out = []
        for doc_id, text, reach, serves in zip(rows["doc_id"], rows["text"], rows["_range"], rows["_serves"],
                                               strict=True):
            text = text or ""
            now = (reach, doc_id, text, sketch(text))
            if before is not None and before[0] == reach:
                _, known, old, mark = before
                new = edited(old, text)
                changed = sketch(new)
                out.append((reach, known, len(old), hashlib.sha256(new.encode("utf-8", "replace")).hexdigest(), to_text(mark),
                            to_text(changed), likeness(mark, changed), likeness(mark, now[3])))
            before = None if serves else now
        yield pd.DataFrame(out, columns=["_range", "doc_id", "n_chars", "edited_sha256", "fingerprint",
                                         "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited version of it, and compare both with the next document.

    Needs ``doc_id`` (long) and ``text`` (null: empty); other columns are ignored.  The next
    document is the one with the next smaller doc_id; after the smallest comes the largest.
    Rows with equal ids follow each other in text order, and a single document follows itself.
    Rows without an id come after the smallest one.

    Ids are cut into as many ranges as there are tasks, one for at most about 50,000 documents,
    and rows with equal ids share one.  Each range also gets the first document of the range after
    it, so texts are shuffled once.  As in any sort, one id per task passes through the driver.
    """
    spark = docs.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.count() // DOCS_PER_RANGE)
    ends = (docs.select("doc_id").where("doc_id is not null").repartitionByRange(tasks, "doc_id")
            .groupBy(F.spark_partition_id()).agg(F.max("doc_id").alias("doc_id")).collect())
    shared = spark.sparkContext.broadcast(np.sort(np.array([r["doc_id"] for r in ends], np.int64)))

    @F.pandas_udf(T.IntegerType())
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, ids.to_numpy()) + 1)

    known = F.coalesce("doc_id", F.lit(0))  # keeps ids whole numbers in pandas
    ranged = docs.select(known.alias("doc_id"), "text", F.when(F.col("doc_id").isNull(), F.lit(UNNAMED)).otherwise(
        range_of(known)).alias("_range"))
    # The largest id of each range follows the range above it; that of the last range, the first.
    tops = ranged.groupBy("_range").agg(F.max("doc_id").alias("doc_id"))
    above = F.coalesce(F.lead("_range").over(Window.orderBy("_range")), F.min("_range").over(Window.partitionBy()))
    serving = tops.select("doc_id", F.col("_range").alias("_own"), above.alias("_range"))
    extra = (ranged.withColumnRenamed("_range", "_own").join(F.broadcast(serving), ["doc_id", "_own"])
             .groupBy("_range", "doc_id").agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))
             .select("doc_id", "text", "_range", F.lit(True).alias("_serves")))
    placed = ranged.withColumn("_serves", F.lit(False)).unionByName(extra)
    ordered = placed.repartitionById(tasks + 2, F.col("_range")).sortWithinPartitions("_range", "_serves", F.desc("doc_id"), "text")
    found = ordered.mapInPandas(_compare, "_range int, doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                          "edited_fingerprint string, near_edited double, near_next double")
    return found.withColumn("doc_id", F.when(F.col("_range") != UNNAMED, F.col("doc_id"))).drop("_range")
