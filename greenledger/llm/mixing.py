"""Mix sources to target weights with nested hash thresholds, without sorting documents.

Every document gets a fixed pseudo-random hash.  A histogram of words by source and
leading hash bits shows in which bucket a source's budget runs out; only the documents
of that bucket are counted again by their next bits, until the bucket holds one
document.  A document is then taken if its hash lies before that point, so the choice
is a filter that any later run repeats, and raising a budget only adds documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions.lookup import small_side
from greenledger.functions.numbering import with_row_number
from greenledger.llm.words import word_count
from greenledger.session import ensure_checkpoint_dir

HASH_BITS, LEVEL_BITS = 60, 12


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), epochs: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Share ``epochs`` times all words over the sources by weight: (source, source_size, target).

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null last, take the
    weights in turn.  No target exceeds ``most`` times its source's words; what a capped source
    cannot take is shared by weight among the others until none is above its cap.
    """
    sources = with_row_number(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                              [F.col("source").asc_nulls_last()])
    turn = (F.col("row_no") - 1) % len(weights) + 1
    sources = sources.select(
        "source", "source_size", (F.col("source_size") * float(most)).alias("cap"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight"),
    ).checkpoint()
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level > F.col("cap")
        row = sources.agg(
            F.sum("source_size").alias("words"), F.count_if(full).alias("capped"),
            F.sum(F.when(full, F.col("cap")).otherwise(0.0)).alias("used"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if row.capped == capped or not row.open:
            break
        capped, level = row.capped, ((row.words or 0) * epochs - row.used) / row.open
    return sources.select("source", "source_size", F.least(F.col("weight") * level, "cap").alias("target"))


def _digit(level: int) -> Column:
    """The hash bits that ``level`` looks at, as a bucket number."""
    shift = HASH_BITS - LEVEL_BITS * (level + 1)
    return F.shiftright("hash", shift).bitwiseAND(F.lit((1 << LEVEL_BITS) - 1))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: full passes over it, the hash where the last pass ends, and that bucket's share.

    Hashes from ``low`` up to ``high`` form the boundary bucket, of which ``share`` is taken.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = targets.select("source", "source_size", "target", passes.alias("passes"),
                           (F.col("target") - passes * F.col("source_size")).alias("left"),
                           F.lit(0).cast("long").alias("low"))
    for level in range(HASH_BITS // LEVEL_BITS):
        width = 1 << (HASH_BITS - LEVEL_BITS * level)
        edge = small_side(found.select(F.col("source").alias("_source"), "low"))
        at_edge = (sized.join(edge, F.col("source").eqNullSafe(F.col("_source")))
                   .where((F.col("hash") >= F.col("low")) & (F.col("hash") < F.col("low") + width)))
        buckets = (at_edge.groupBy(F.col("source").alias("_source"), _digit(level).alias("bucket"))
                   .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs")))
        order = Window.partitionBy("_source").orderBy("bucket")
        buckets = buckets.withColumn("before", F.sum("words").over(order) - F.col("words"))
        known = found.select("source", "source_size", "target", "passes", "left", "low")
        crossing = (buckets.join(known, F.col("source").eqNullSafe(F.col("_source")))
                    .where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("words"))))
        narrower = width >> LEVEL_BITS
        found = crossing.select("source", "source_size", "target", "passes",
                                (F.col("left") - F.col("before")).alias("left"),
                                (F.col("low") + F.col("bucket") * narrower).alias("low"),
                                "words", "docs", F.lit(narrower).cast("long").alias("width")).checkpoint()
        if (found.agg(F.max("docs")).first()[0] or 0) <= 1:
            break
    return found.select("source", "low", (F.col("low") + F.col("width")).alias("high"),
                        (F.col("left") / F.col("words")).alias("share"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), epochs: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """How often, and with how many words, each document enters the mix.

    Needs ``doc_id``, ``source`` and ``text``; other columns are ignored.  Returns doc_id,
    source, size, source_size, target, taken (words, repeats counted) and copies (``taken`` in
    whole documents, at least half a document counting as one).  At most one document of a
    source is taken in part, which makes the source's sum meet its target.

    A null or empty text has size 0 and takes nothing; null sources form one source; repeated
    rows count each time and are treated alike; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 64 - HASH_BITS).alias("hash")).checkpoint()
    targets = source_targets(sized, weights, epochs, most)
    plan = targets.join(_thresholds(sized, targets).withColumnRenamed("source", "_edge"),
                        F.col("source").eqNullSafe(F.col("_edge")), "left").drop("_edge")
    plan = small_side(plan.withColumnRenamed("source", "_source"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    part = (F.when(F.col("low").isNull(), 0.0).when(F.col("hash") < F.col("low"), 1.0)
            .when(F.col("hash") < F.col("high"), F.col("share")).otherwise(0.0))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("part", part)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * passes + F.round(F.col("size") * F.col("part"))).cast("long").alias("taken"),
                    (passes + F.round("part")).cast("int").alias("copies")))
