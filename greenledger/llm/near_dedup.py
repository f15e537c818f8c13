"""Near-duplicate documents by order-sensitive MinHash and banded alignment.

A document is its sequence of five-word shingles, each labelled with how often it has
occurred before.  One sketch value keeps the two labelled shingles with the smallest
hashes, in text order, so two texts agree on it when they share shingles in the same
order.  Documents that agree on a pair of values (a band) become candidates, and an
alignment of their shingles inside a diagonal band confirms them.

Each band's documents are first compared with one of them, its leader, which joins most near
duplicates at little cost.  Documents of a band that are still apart are then compared with
each other, so no two that share a band stay unchecked.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenledger.llm.words import mix, shingle_hashes, text_key, word_hashes
from greenledger.session import ensure_checkpoint_dir

SHINGLE, SIMILARITY = 5, Fraction(4, 5)
BANDS, VALUES_PER_BAND = 16, 2
MEMBERS_PER_BLOCK = 128
_BLOCK = 1 << 18  # ranks held at once
_COLUMNS = 1 << 15  # shingles compared at once
# Thai and Lao, Burmese, Khmer, Japanese syllables, and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\U00020000-\U0003ffff]")
_SEEDS = mix(np.arange(1, BANDS * VALUES_PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)


def _words(text: str) -> np.ndarray:
    """One hash per word; in scripts written without spaces, one per character."""
    return word_hashes(text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text))


def _labelled(shingles: np.ndarray) -> np.ndarray:
    """Shingle hashes with their occurrence number mixed in, so repeats differ."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    nth = np.empty(len(ranked), np.uint64)
    nth[order] = np.arange(len(ranked)) - np.repeat(first, np.diff(np.r_[first, len(ranked)]))
    return mix(shingles + nth * np.uint64(0xD6E8FEB86659FD93))


def order_sketch(text: str | None) -> list[int] | None:
    """``BANDS`` band values of a text, or None for a text without words."""
    labelled = _labelled(shingle_hashes(_words(text or ""), SHINGLE))
    if not len(labelled):
        return None
    values = []
    seeds_at_once = max(1, _BLOCK // len(labelled))
    for at in range(0, len(_SEEDS), seeds_at_once):
        ranks = labelled * _SEEDS[at:at + seeds_at_once, None]
        a = ranks.argmin(axis=1)
        ranks[np.arange(len(ranks)), a] = np.uint64(0xFFFFFFFFFFFFFFFF)
        b = ranks.argmin(axis=1)
        values.append(mix(labelled[np.minimum(a, b)] * np.uint64(3) + labelled[np.maximum(a, b)]))
    pairs = np.concatenate(values).reshape(BANDS, VALUES_PER_BAND)
    return mix(pairs[:, 0] * np.uint64(5) + pairs[:, 1]).astype(np.int64).tolist()


@F.pandas_udf(T.ArrayType(T.LongType()))
def _sketches(texts: pd.Series) -> pd.Series:
    return texts.map(order_sketch)


def aligned_share(a: np.ndarray, b: np.ndarray, least: Fraction = SIMILARITY) -> float:
    """Share of shingles that an order-keeping alignment of two texts matches, 0 if under ``least``.

    Matched shingles count once in the union.  Only matches near the diagonal can belong to an
    alignment that reaches ``least``, so others are masked out.  The table of the alignment is
    kept as one bit per shingle of ``b``: a cleared bit is a step up in matched length.
    """
    same = min(len(a), len(b))
    head = int(np.argmin(np.r_[a[:same] == b[:same], False]))
    tail = int(np.argmin(np.r_[a[head:][::-1][:same - head] == b[head:][::-1][:same - head], False]))
    total, a, b = len(a) + len(b), a[head:len(a) - tail], b[head:len(b) - tail]
    enough = math.ceil(least * total / (1 + least))
    needed = enough - head - tail
    if needed > min(len(a), len(b)):
        return 0.0
    reach = max(len(a), len(b)) - needed + 1
    places: dict[int, int] = {}
    for j, shingle in enumerate(b.tolist()):
        places[shingle] = places.get(shingle, 0) | 1 << j
    everything = (1 << len(b)) - 1
    open_steps, diagonal = everything, (1 << (2 * reach + 1)) - 1
    for i, shingle in enumerate(a.tolist()):
        at = places.get(shingle, 0)
        if at:
            at &= diagonal << (i - reach) if i >= reach else diagonal >> (reach - i)
            hit = open_steps & at
            open_steps = ((open_steps + hit) | (open_steps - hit)) & everything
    matched = head + tail + len(b) - open_steps.bit_count()
    return matched / (total - matched) if matched >= enough else 0.0


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        texts = pd.concat([rows["left_text"], rows["right_text"]]).drop_duplicates()
        shingles = {t: shingle_hashes(_words(t), SHINGLE) for t in texts}
        near = [aligned_share(shingles[a], shingles[b]) > 0
                for a, b in zip(rows["left_text"], rows["right_text"], strict=True)]
        yield rows.loc[near, ["a", "b"]]


def _candidates(texts: DataFrame) -> DataFrame:
    """Pairs (a < b) of text ids that share a band: every member with its band's leaders.

    Each band orders ids in its own way and every member also meets the leader of the smaller
    group that agrees on the next band, so that few members are left for ``_links_between``.
    """
    bands = texts.select("id", "sketch", F.posexplode("sketch").alias("band", "value")).select(
        "id", "band", "value", F.xxhash64("value", F.get("sketch", (F.col("band") + 1) % BANDS)).alias("finer"))
    members = (bands.select("id", "band", F.col("value").alias("bucket"))
               .unionByName(bands.select("id", (F.col("band") + BANDS).alias("band"), F.col("finer").alias("bucket"))))
    scrambled = F.col("id").bitwiseXOR(F.xxhash64("band"))
    leaders = (members.groupBy("band", "bucket").agg(F.min(scrambled).alias("leader"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").select("band", "bucket", F.col("leader").bitwiseXOR(F.xxhash64("band")).alias("leader")))
    return (members.join(leaders, ["band", "bucket"]).where("id != leader")
            .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())


def _shared_shingles(marks: list[np.ndarray]) -> np.ndarray:
    """How many labelled shingles each two texts have in common, in whatever order."""
    owner = np.repeat(np.arange(len(marks)), [len(m) for m in marks])
    _, column, holders = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
    common = holders[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.diag([float(len(m)) for m in marks])
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        low, high = np.searchsorted(column, [start, start + _COLUMNS])
        held = np.zeros((len(marks), int(column[high - 1]) + 1 - start), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        shared += held @ held.T
    return shared


def _link_members(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a < b) between the groups of texts that share a band, from all pairs still apart.

    An alignment cannot match more shingles than two texts have in common, so only pairs with
    enough of them are aligned, the likeliest first: what these join needs no further look.
    """
    rows = rows.drop_duplicates(["root", "text"])
    shingles = [shingle_hashes(_words(t), SHINGLE) for t in rows["text"]]
    group, sizes = rows["root"].to_numpy().copy(), np.array([len(s) for s in shingles])
    shared, total = _shared_shingles([_labelled(s) for s in shingles]), sizes[:, None] + sizes
    share = shared / np.maximum(total - shared, 1)
    left, right = np.nonzero(np.triu((share >= float(SIMILARITY)) & (group[:, None] != group), 1))
    links = []
    for k in np.argsort(-share[left, right], kind="stable"):
        a, b = sorted((group[left[k]], group[right[k]]))
        if a != b and aligned_share(shingles[left[k]], shingles[right[k]]) > 0:
            links.append((a, b))
            group[group == b] = a
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links_between(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a < b) between groups, from members of a band that are in different ones.

    ``texts`` has id, root and sketch.  A band's members are dealt into blocks, and every two
    blocks meet in one task, so a large band spreads.  Bands with the same members count once.
    """
    members = texts.select("id", "root", F.posexplode("sketch").alias("band", "value"))
    apart = (members.groupBy("band", "value")
             .agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"),
                  F.bit_xor(F.xxhash64("id")).alias("s1"), F.bit_xor(F.xxhash64(F.lit(7), "id")).alias("s2"))
             .where("n > 2 and low < high").dropDuplicates(["n", "s1", "s2"])
             .select("band", "value", F.ceil(F.col("n") / MEMBERS_PER_BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("band", "id"), F.col("blocks")).cast("int")
    dealt = (members.join(apart, ["band", "value"]).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "root", "band", "value", F.least("block", "other").alias("first"),
                     F.greatest("block", "other").alias("second")))
    return (dealt.join(docs.select(F.col("doc_id").alias("id"), "text").where("text is not null"), "id")
            .groupBy("band", "value", "first", "second").applyInPandas(
        lambda rows: _link_members(rows[["root", "text"]]), "a long, b long").distinct())


def _components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: (id, root)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    roots = both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("root")).checkpoint()
    while True:
        near = (both.join(roots, F.col("b") == F.col("id")).groupBy(F.col("a").alias("id"))
                .agg(F.min("root").alias("near")))
        lower = roots.join(near, "id").select("id", "root", F.least("root", "near").alias("next"))
        jump = roots.select(F.col("id").alias("next"), F.col("root").alias("jump"))
        after = (lower.join(jump, "next", "left")
                 .select("id", F.least("next", F.coalesce("jump", "next")).alias("root"),
                         F.col("root").alias("before")).checkpoint())
        roots = after.select("id", "root")
        if not after.where("root != before").limit(1).count():
            return roots


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of every document: doc_id, group_id (smallest doc_id in it), exact_copies, group_size.

    Needs ``doc_id`` (long) and ``text``; other columns are ignored.  Equal texts are one group;
    different texts are linked when at least 0.8 of their five-word shingles align, and groups
    are what links connect.  Letter case and the kind of white space do not count.  In
    scripts written without spaces every character is a word.  A text
    without words is like no other; a text under five words is one shingle.  Repeated rows are
    exact copies, and different texts under one doc_id are one group.  An empty table gives an
    empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    k1, k2 = text_key(F.col("text"))
    sketched = docs.select("doc_id", k1.alias("k1"), k2.alias("k2"), _sketches("text").alias("sketch")).checkpoint()
    texts = (sketched.where(F.col("sketch").isNotNull()).groupBy("k1", "k2")
             .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("sketch").alias("sketch"))
             .checkpoint())
    pairs = _candidates(texts).checkpoint()
    wanted = pairs.select(F.col("a").alias("doc_id"), "a", "b").unionByName(
        pairs.select(F.col("b").alias("doc_id"), "a", "b"))
    sides = (wanted.join(docs.select("doc_id", "text"), "doc_id").groupBy("a", "b")
             .agg(
        F.min(F.when(F.col("doc_id") == F.col("a"), F.col("text"))).alias("left_text"),
        F.min(F.when(F.col("doc_id") == F.col("b"), F.col("text"))).alias("right_text")))
    links = sides.mapInPandas(_verify, "a long, b long").checkpoint()
    led = (texts.join(_components(links), "id", "left")
           .withColumn("root", F.coalesce("root", "id")).checkpoint())
    joined = _components(_links_between(led, docs)).select(F.col("id").alias("root"), F.col("root").alias("lower"))
    grouped = (led.join(joined, "root", "left")
               .select("k1", "k2", "copies", F.coalesce("lower", "root").alias("group_id")).checkpoint())
    sizes = grouped.groupBy("group_id").agg(F.sum("copies").alias("group_size"))
    grouped = grouped.join(sizes, "group_id")
    return (sketched.join(grouped, ["k1", "k2"], "left")
            .select("doc_id",
                    F.when(F.col("sketch").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
                    F.coalesce("copies", F.lit(1)).alias("exact_copies"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, that of the smallest doc_id, of every near-duplicate group; all columns kept."""
    first = (near_duplicates(docs).where("doc_id = group_id").select(F.col("doc_id").alias("_id")).distinct())
    return docs.join(first, F.col("doc_id") == F.col("_id"), "left_semi").dropDuplicates(["doc_id"])
