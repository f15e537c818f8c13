"""Audit how far the vocabulary of each source is from the other sources of its language.

A first pass over the corpus finds the terms that enough documents of a language hold.  They
are dealt into shards, each with a minimal perfect hash, and the second pass only adds up
numbers: every word finds its slot and increments it in the row of its document's source.
Which source a document has therefore never decides which task counts it.

Terms are longest runs of ASCII letters and characters beyond ASCII, with A-Z lower-cased.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenledger.llm.byte_words import in_parts, word_bytes, words_of_texts
from greenledger.llm.perfect_hash import PerfectHash
from greenledger.llm.words import mix
from greenledger.session import ensure_checkpoint_dir

MIN_DOCS, TOP_TERMS, UNIT = 3, 200, 1_000_000_000
SHARD_TERMS = 1 << 19
SHARDS_PER_PASS = 8
CELLS = 1 << 24  # counts that a task holds before it passes them on
_BYTES = word_bytes(digits=False)


def _term_keys(hashes: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """One key per word and language."""
    return mix(hashes ^ mix(lang.astype(np.uint64) + np.uint64(1)))


def _frequent_terms(docs: DataFrame, langs: dict[str, int], min_docs: int) -> DataFrame:
    """Terms (lang number, term) that at least ``min_docs`` documents of their language hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            words = words_of_texts(part["text"], _BYTES)
            if not len(words.hashes):
                continue
            lang, owner = np.array([langs[x] for x in part["lang"].to_pylist()]), words.owners()
            keys = _term_keys(words.hashes, lang[owner])
            # In a stable order the documents of a term follow each other, so each counts once.
            order = np.argsort(keys, kind="stable")
            new = np.r_[True, np.diff(keys[order]) != 0]
            other = new | np.r_[True, np.diff(owner[order]) != 0]
            starts = np.flatnonzero(new)
            yield pa.RecordBatch.from_pydict({
                "lang": lang[owner[order[starts]]], "term": [words.word(k) for k in order[starts]],
                "docs": np.add.reduceat(other.astype(np.int64), starts)})

    return (docs.select("text", "lang").mapInArrow(count, "lang long, term string, docs long")
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs"))


def _in_shards(terms: DataFrame, langs: int) -> tuple[DataFrame, np.ndarray]:
    """Terms with their slot (shard, slot), and for each shard a row with its perfect hash (table).

    A shard has terms of one language; those of language k are numbered from the k-th of the returned bounds on.
    """

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch["lang"].to_numpy()
            keys = _term_keys(words_of_texts(batch["term"], _BYTES).hashes, lang)
            shard = bounds[lang] + (keys % np.diff(bounds)[lang].astype(np.uint64)).astype(np.int64)
            yield batch.append_column("key", pa.array(keys.view(np.int64))).append_column("shard", pa.array(shard))

    def build(rows: pa.Table) -> pa.Table:
        keys = rows["key"].to_numpy().view(np.uint64)
        made = PerfectHash(keys)
        shard = rows["shard"][0].as_py()
        out = {"shard": rows["shard"].to_pylist() + [shard], "slot": [*made.find(keys), -1],
               "lang": rows["lang"].to_pylist() + [None], "term": rows["term"].to_pylist() + [None],
               "table": [None] * len(keys) + [pickle.dumps(made)]}
        return pa.table(out, pa.schema({"shard": pa.int64(), "slot": pa.int64(), "lang": pa.int64(), "term": pa.string(),
                                        "table": pa.binary()}))

    terms = terms.checkpoint()
    many = np.zeros(langs, np.int64)
    for row in terms.groupBy("lang").count().collect():
        many[row["lang"]] = -(-row["count"] // SHARD_TERMS)
    bounds = np.r_[0, np.cumsum(many)]
    keyed = terms.mapInArrow(key, "lang long, term string, key long, shard long")
    return keyed.groupBy("shard").applyInArrow(build, "shard long, slot long, lang long, term string, table binary").checkpoint(), bounds


def _recount(docs: DataFrame, groups: dict[tuple[str, str], int], langs: dict[str, int], tables: DataFrame,
             bounds: np.ndarray) -> DataFrame:
    """How often each term occurs in each group of documents: shard, slot, group_no, n.

    A pass over the corpus looks up the terms of at most ``SHARDS_PER_PASS`` shards, which bounds what is broadcast.
    """
    counts, lang_of = None, {no: langs[lang] for (lang, _), no in groups.items()}
    for first in range(0, max(1, bounds[-1]), SHARDS_PER_PASS):
        held = tables.where(F.col("shard").between(first, first + SHARDS_PER_PASS - 1)).select("shard", "table").collect()
        shared = docs.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["table"]) for r in held})

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            hashes = {shard: pickle.loads(table) for shard, table in shared.value.items()}
            slots: dict[tuple[int, int], np.ndarray] = {}

            def counted() -> Iterator[pa.RecordBatch]:
                for (shard, group), own in slots.items():
                    used = np.flatnonzero(own)
                    yield pa.RecordBatch.from_pydict({"shard": np.full(len(used), shard), "slot": used,
                                                      "group_no": np.full(len(used), group), "n": own[used]})
                slots.clear()

            for part in in_parts(batches):
                words = words_of_texts(part["text"], _BYTES)
                named = list(zip(part["lang"].to_pylist(), part["source"].to_pylist(), strict=True))
                # Words in the order of their group, so each group's words are one slice.
                group = np.array([groups[x] for x in named])[words.owners()] if named else np.zeros(0, int)
                order = np.argsort(group, kind="stable")
                lang = np.array([langs[x] for x, _ in named])[words.owners()] if named else group
                keys = _term_keys(words.hashes, lang)[order]
                present, starts = np.unique(group[order], return_index=True)
                for no, own in zip(present, np.split(keys, starts[1:]), strict=True):
                    low, high = bounds[lang_of[no]:lang_of[no] + 2]
                    of = (own % np.uint64(max(high - low, 1))).astype(np.int64) + low
                    for shard in hashes.keys() & {*range(low, high)}:
                        found = hashes[shard].find(own[of == shard])
                        if (shard, no) not in slots:
                            slots[shard, no] = np.zeros(len(hashes[shard].keys), np.int64)
                        np.add.at(slots[shard, no], found[found >= 0], 1)
                        if sum(map(len, slots.values())) > CELLS:
                            yield from counted()
            yield from counted()

        found = docs.mapInArrow(count, "shard long, slot long, group_no long, n long")
        counts = found if counts is None else counts.unionByName(found)
    return counts.repartition("shard", "slot").groupBy("shard", "slot", "group_no").agg(F.sum("n").alias("n"))


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / (total + terms)), three digits at a time so that nothing overflows."""
    rest, out = counts + 1, np.zeros(np.broadcast(counts, totals).shape, np.int64)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, totals + terms)
        out = out * 1000 + more
    return out + 1


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each (lang, source) group of documents differs from others in its terms.

    Needs text, lang and source; null counts as ''.  Other columns are ignored.  Each language keeps the
    terms that at least ``min_docs`` of its documents hold, and each group gives each of them the share
    p = 1 + floor(10^9 * (count + 1) / (all counts + number of terms)).  The distance of p from q is
    floor((p - q)^2 / q).  Part ``pair`` has the sum of distances from every other source of the language
    (0 without terms); part ``term`` the ``top_terms`` terms that the group uses more than its language
    does.  Returns lang, source, part, item, value and rank; equal values go by item.

    The list of groups is held by the driver; the result has a row for each pair of them.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    found = docs.select("lang", "source").distinct()
    named = sorted(tuple(r) for r in found.collect())
    groups = {pair: no for no, pair in enumerate(named)}
    langs = {lang: no for no, lang in enumerate(sorted({lang for lang, _ in named}))}
    terms, bounds = _in_shards(_frequent_terms(docs, langs, min_docs), len(langs))
    kept = terms.where("table is null").drop("table")
    counts = _recount(docs, groups, langs, terms.where("table is not null"), bounds).checkpoint()
    totals = np.zeros(len(named), np.int64)
    for row in counts.groupBy("group_no").agg(F.sum("n").alias("n")).collect():
        totals[row["group_no"]] = row["n"]
    sizes = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    members = {no: np.array([groups[p] for p in named if langs[p[0]] == no]) for no in langs.values()}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {no: np.zeros((len(own), len(own)), np.int64) for no, own in members.items()}
        for batch in batches:
            for no, rows in batch.groupby("lang"):
                own, items = members[no], rows["term"].to_numpy()
                held = np.zeros((len(rows), len(own)), np.int64)
                at = np.repeat(np.arange(len(rows)), rows["groups"].map(len))
                held[at, np.searchsorted(own, np.concatenate(rows["groups"].to_list()))] = np.concatenate(rows["counts"].to_list())
                p = shares(held, totals[own], sizes[no])
                q = shares(held.sum(axis=1), totals[own].sum(), sizes[no])
                for k, group in enumerate(own):
                    sums[no][k] += ((p[:, [k]] - p) ** 2 // p).sum(axis=0)
                    more = np.flatnonzero((held[:, k] > 0) & (p[:, k] > q))
                    value = (p[more, k] - q[more]) ** 2 // q[more]
                    if len(value) > top_terms:  # equal values stay, for their order by item
                        best = value >= np.partition(value, -top_terms)[-top_terms]
                        more, value = more[best], value[best]
                    yield pd.DataFrame({"group_no": group, "part": "term", "item": items[more], "value": value})
        for no, own in members.items():
            for k, group in enumerate(own):
                yield pd.DataFrame({"group_no": group, "part": "pair", "item": [named[g][1] for g in own], "value": sums[no][k]})

    rows = (counts.groupBy("shard", "slot").agg(F.collect_list("group_no").alias("groups"), F.collect_list("n").alias("counts"))
            .join(kept, ["shard", "slot"]).select("lang", "term", "groups", "counts"))
    values = rows.mapInPandas(compare, "group_no long, part string, item string, value long")
    numbered = spark.createDataFrame([(no, *pair) for pair, no in groups.items()], "group_no long, lang string, source string")
    values = values.join(numbered, "group_no").drop("group_no")
    # A language without terms still has its pairs.
    other = found.select(F.col("lang").alias("_lang"), F.col("source").alias("item"))
    pairs = found.join(other, F.col("lang") == F.col("_lang")).select("lang", "source", F.lit("pair").alias("part"), "item",
                                                                     F.lit(0).cast("long").alias("value"))
    summed = (values.select(pairs.columns).unionByName(pairs).where("part = 'term' or item != source")
              .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
