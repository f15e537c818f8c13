"""Keep documents whose wording is closer to trusted texts than to the raw corpus.

Words and word pairs are hashed into a fixed number of buckets.  The bucket shares in
trusted documents and in the whole corpus are two multinomial models; a document's score is
the mean log-likelihood ratio of its buckets, and one threshold decides for every document.
Plain rules on length and repetition come first.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenledger.llm.words import constant_array, gram_buckets, let, words_of

BUCKETS = 1 << 13
LABELLED_SAMPLE = 20_000
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50


@dataclass
class WordingModel:
    """Log-likelihood ratio per bucket (trusted over raw) and the lowest score that is kept."""

    ratios: np.ndarray
    threshold: float


def _bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all documents; a table of fixed size."""
    grams = docs.select(F.explode(gram_buckets(words_of(F.col("text")), BUCKETS)).alias("bucket"))
    counts = np.zeros(BUCKETS)
    for row in grams.groupBy("bucket").count().collect():
        counts[row["bucket"]] = row["count"]
    return counts


def wording_score(buckets: Column, ratios: np.ndarray) -> Column:
    """Mean log-likelihood ratio over a document's buckets; null without words."""
    table = constant_array(ratios)
    return let(buckets, lambda held: F.when(F.size(held) > 0, F.aggregate(
        held, F.lit(0.0), lambda sum_, b: sum_ + F.get(table, b)) / F.size(held)))


def _labelled_sample(labels: DataFrame) -> DataFrame:
    """About ``LABELLED_SAMPLE`` labelled documents of either kind, or all if there are fewer."""
    kinds = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    place = F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1 << 40)) / (1 << 40)
    chance = F.lit(0.0)
    for row in kinds.groupBy("quality").count().collect():
        chance = F.when(F.col("quality") == row["quality"], LABELLED_SAMPLE / row["count"]).otherwise(chance)
    return kinds.where(place < chance)


def fit_wording(docs: DataFrame, labels: DataFrame) -> WordingModel:
    """Learn both models: raw counts from all of ``docs``, trusted ones from documents labelled good.

    ``labels`` has ``doc_id`` and ``quality`` (1: trusted, 0: poor).  About ``LABELLED_SAMPLE``
    documents of either kind are used, chosen by a hash of their id.  Half of the good ones are
    counted; the threshold is the score that best parts the other half from the poor ones, in doubt
    the lower one, so it holds for documents that the model has not seen.  Buckets that few trusted
    documents fill lean on their share in the corpus.  Without trusted documents every text passes.
    """
    known = docs.select("doc_id", "text").join(F.broadcast(_labelled_sample(labels)), "doc_id")
    counted = (F.col("quality") == 1) & (F.pmod(F.xxhash64(F.lit("counted"), "doc_id"), F.lit(2)) == 0)
    good, raw = _bucket_counts(known.where(counted)), _bucket_counts(docs)
    usual = (raw + 1) / (raw.sum() + BUCKETS)
    ratios = np.log((good + BUCKETS * usual) / (good.sum() + BUCKETS)) - np.log(usual)
    rows = known.where(~counted).select("quality", wording_score(
        gram_buckets(words_of(F.col("text")), BUCKETS), ratios).alias("score"))
    # Spark would apply a filter on the score before the join, and so score the whole corpus.
    scored = sorted((r["score"], r["quality"]) for r in rows.collect() if r["score"] is not None)
    kinds = np.array([kind for _, kind in scored])
    if not kinds.any():
        return WordingModel(ratios, -np.inf)
    # Cutting before place k loses the good ones below it and lets the poor ones from it on through.
    lost = np.r_[0, np.cumsum(kinds == 1)] / (kinds == 1).sum()
    passed = 1 - np.r_[0, np.cumsum(kinds == 0)] / max((kinds == 0).sum(), 1)
    cut = int(np.argmin(lost + passed))
    return WordingModel(ratios, -np.inf if cut == 0 else (scored[cut - 1][0] + scored[min(cut, len(scored) - 1)][0]) / 2)


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur more than once in the text.

    Most texts have no such window, which their number of distinct windows tells.  In the others equal
    windows are neighbours when sorted by hash; the answer is the length of the union of the
    windows that have such a neighbour.
    """
    def hashes(held: Column) -> Column:
        return F.transform(F.slice(held, 1, F.greatest(F.size(held) - 2, F.lit(0))),
                           lambda w, i: F.xxhash64(w, F.get(held, i + 1), F.get(held, i + 2)))

    def starts(held: Column) -> Column:
        repeated = F.filter(held, lambda w, i: (w["hash"] == F.get(held, i - 1)["hash"])
                            | (w["hash"] == F.get(held, i + 1)["hash"]))
        return F.sort_array(F.transform(repeated, lambda w: w["at"]))

    def covered(windows: Column) -> Column:
        placed = F.arrays_zip(windows.alias("hash"), F.sequence(F.lit(0), F.size(windows) - 1).alias("at"))
        nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(let(F.sort_array(placed), starts), nothing, lambda done, at: F.struct(
            (done["n"] + at + 3 - F.greatest(at, done["end"])).alias("n"), (at + 3).alias("end")), lambda done: done["n"])

    return let(let(words, hashes), lambda windows: F.when(
        F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows)))


def judge_quality(docs: DataFrame, model: WordingModel) -> DataFrame:
    """Counts and verdict of every document.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, score and kept.  A text fails the plain
    rules with fewer than 50 words, or with more than half of its words in repeated three-word
    windows; so a null or empty text is never kept.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = docs.select("doc_id", text.alias("text"), words_of(F.col("text")).alias("words"))
    counted = found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda held: F.size(held) - F.size(F.array_distinct(held))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        wording_score(gram_buckets(F.col("words"), BUCKETS), model.ratios).alias("score"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= F.lit(float(model.threshold))))
