"""Find benchmark passages in training documents with suffix arrays, and drop those documents.

Every task turns its documents, a few megabytes at a time, into a suffix array: all places where
a word starts, ordered by the words that follow.  Each suffix of a benchmark text is then looked
up by binary search, which gives all places of its first words at once, or its longest verbatim
match.  Documents are never shuffled; only the benchmark travels, in blocks of bounded size.

Words are ASCII letters and digits and all characters beyond ASCII, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.llm.byte_words import Words, in_parts, word_bytes, words_of_texts
from greenledger.session import ensure_checkpoint_dir

WINDOW = 10
BLOCK_BYTES = 32 << 20
_BYTES = word_bytes(digits=True)


@dataclass
class TestTexts:
    """Words of some benchmark texts."""

    ids: list
    hashes: np.ndarray
    item: np.ndarray  # of each word
    ends: np.ndarray  # where the text of each word ends

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> TestTexts:
        words = words_of_texts(pa.array(texts, pa.large_string()), _BYTES)
        item = words.owners()
        return cls(ids, words.hashes, item, words.bounds[item + 1])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct windows of ``size`` words: where one starts, its length, then which windows and items go together.

        A text with fewer words is one window.
        """
        place = np.arange(len(self.hashes))
        begins = np.r_[True, self.item[1:] != self.item[:-1]] if len(place) else np.zeros(0, bool)
        starts = place[(self.ends - place >= size) | begins]
        lengths = np.minimum(self.ends[starts] - starts, size)
        steps = np.arange(size)
        taken = self.hashes[np.minimum(starts[:, None] + steps, len(place) - 1)] if len(place) else np.zeros((0, size))
        _, one, window = np.unique(np.where(steps < lengths[:, None], taken, 0), axis=0, return_index=True,
                                   return_inverse=True)
        pairs = np.unique(np.column_stack([window.ravel(), self.item[starts]]), axis=0)
        return starts[one], lengths[one], pairs[:, 0], pairs[:, 1]


class Shard:
    """Suffix array of some documents: where words start, ordered by the next ``depth`` words.

    No suffix goes past the end of its document.
    """

    def __init__(self, words: Words, depth: int):
        self.hashes, self.bounds, self.owner = words.hashes, words.bounds, words.owners()
        self.ends = words.bounds[self.owner + 1]
        self.order = np.argsort(self.hashes)
        place, rank, known = np.arange(len(self.order)), self._ranks(self.hashes[self.order]), 1
        # Suffixes ordered by k words are ordered by 2k when each also counts the rank of the place k words on.
        while known < depth and len(place) and rank.max() < len(place):
            on = np.minimum(place + known, len(place) - 1)
            keys = (rank << 32) | np.where(place + known < self.ends, rank[on], 0)
            self.order = np.argsort(keys)
            rank, known = self._ranks(keys[self.order]), 2 * known

    def _ranks(self, ordered: np.ndarray) -> np.ndarray:
        """For each place its number among the distinct keys, from 1."""
        ranks = np.empty(len(ordered), np.int64)
        ranks[self.order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])
        return ranks

    def common(self, at: np.ndarray, test: TestTexts, probe: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words the suffixes ``at`` share with the test suffixes ``probe``, at most ``most``."""
        most, shared, steps = np.minimum(most, self.ends[at] - at), np.zeros(len(at), np.int64), np.arange(16)
        active = np.flatnonzero(most > 0)
        while len(active):
            next_ = shared[active, None] + steps
            ours = self.hashes[np.minimum(at[active, None] + next_, len(self.hashes) - 1)]
            theirs = test.hashes[np.minimum(probe[active, None] + next_, len(test.hashes) - 1)]
            same = np.logical_and.accumulate((ours == theirs) & (next_ < most[active, None]), axis=1).sum(axis=1)
            shared[active] += same
            active = active[same == len(steps)]
        return shared

    def search(self, test: TestTexts, probe: np.ndarray, lengths: np.ndarray, after: bool) -> np.ndarray:
        """Binary search: the position in the order before (or ``after``) all suffixes that start like each probe."""
        low, high = np.zeros(len(probe), np.int64), np.full(len(probe), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            at, wanted, most = self.order[middle], probe[active], lengths[active]
            same = self.common(at, test, wanted, most)
            over, next_ = at + same == self.ends[at], np.minimum(same, most - 1)
            smaller = over | (self.hashes[np.minimum(at + same, len(self.hashes) - 1)] < test.hashes[wanted + next_])
            right = np.where(same == most, after, smaller)
            low[active], high[active] = np.where(right, middle + 1, low[active]), np.where(right, high[active], middle)
        return low


def _spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of ``counts`` numbers from ``first``: which range each number is of, and the number."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + first[which]


def _mark(words: Words, test: TestTexts, windows: tuple, earlier: pa.Array) -> tuple[np.ndarray, list, list]:
    """Per text: hit words, ids of items found, and the hit words as pairs of start and end."""
    shard, (probe, lengths, holder, items) = Shard(words, int(windows[1].max(initial=1))), windows
    first = shard.search(test, probe, lengths, False)
    window, place = _spread(first, shard.search(test, probe, lengths, True) - first)
    at = shard.order[place]
    before = earlier.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2) + np.repeat(
        words.bounds[:-1], np.diff(earlier.offsets.to_numpy()) // 2)[:, None]
    n = len(shard.hashes)
    change = (np.bincount(np.r_[at, before[:, 0]], minlength=n + 1)
              - np.bincount(np.r_[at + lengths[window], before[:, 1]], minlength=n + 1))
    hit = np.cumsum(change)[:n] > 0
    counts = np.diff(np.r_[0, np.cumsum(hit)][words.bounds])
    # Each document with each of its windows once, then with the items that hold those.
    found = np.unique(np.column_stack([shard.owner[at], window]), axis=0)
    start = np.searchsorted(holder, found[:, 1])
    pair, holding = _spread(start, np.searchsorted(holder, found[:, 1], "right") - start)
    named = [[] for _ in counts]
    for text, item in np.unique(np.column_stack([found[pair, 0], items[holding]]), axis=0):
        if test.ids[item] is not None:
            named[text].append(str(test.ids[item]))
    edges = [[] for _ in counts]
    for text in np.flatnonzero(counts):
        own = np.r_[False, hit[words.bounds[text]:words.bounds[text + 1]], False]
        edges[text] = np.flatnonzero(own[1:] != own[:-1])
    return counts, named, edges


def _blocks(benchmark: DataFrame) -> Iterator[TestTexts]:
    """The benchmark in blocks of about ``BLOCK_BYTES``, at least one; the driver holds one at a time."""
    ids, texts, size, any_ = [], [], 0, False
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"] or "")
        if size >= BLOCK_BYTES:
            yield TestTexts.of(ids, texts)
            ids, texts, size, any_ = [], [], 0, True
    if ids or not any_:
        yield TestTexts.of(ids, texts)


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document the words that lie in any ``window`` consecutive words of a benchmark text.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored.  Returns doc_id, n_words, n_hit and item_ids (the benchmark texts found, as
    sorted strings), one row per row of ``docs``.  A benchmark text with fewer words is a single window;
    a null or empty one has none, and a document without words has no hit.  Repeated item_ids
    count once; a text without an id marks words but isn't listed.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    # The benchmark is sent one block after the other, so its size is no limit.
    blocks = [spark.sparkContext.broadcast(block) for block in _blocks(benchmark)]
    pairs = F.array().cast("array<long>")
    found = docs.select("doc_id", "text", pairs.alias("hits"), F.array().cast("array<string>").alias("items"))
    kept = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_hit long, hits array<long>, items array<string>"

    def marking(block, last: bool):
        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            test = block.value
            windows = test.windows(window)
            for part in in_parts(batches):
                words = words_of_texts(part["text"], _BYTES)
                counts, named, edges = _mark(words, test, windows, part["hits"])
                known = [sorted({*old, *new}) for old, new in zip(part["items"].to_pylist(), named, strict=True)]
                columns = {"doc_id": part["doc_id"], "n_words": np.diff(words.bounds), "n_hit": counts,
                           "hits": pa.array([[] if last else e for e in edges], pa.list_(pa.int64())),
                           "items": pa.array(known, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_pydict(columns if last else columns | {"text": part["text"]})
        return mark

    for k, block in enumerate(blocks):
        if last := k + 1 == len(blocks):
            found = found.mapInArrow(marking(block, True), kept)
        else:
            found = found.mapInArrow(marking(block, False), f"{kept}, text string").checkpoint()
    return found.select("doc_id", "n_words", "n_hit", F.col("items").alias("item_ids"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose doc_id has no document with a benchmark passage; a null doc_id stays."""
    hit = mark_benchmark_words(docs, benchmark, window).where("n_hit > 0").select(F.col("doc_id").alias("_id"))
    return docs.join(hit, F.col("doc_id") == F.col("_id"), "left_anti")


def longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each benchmark text the longest run of its words that a document holds verbatim.

    Returns item_id, n_words, item_at, doc_id and doc_at (places counted in words from 0); of equally
    long ones the first by item_at, doc_id and doc_at.  Texts without any word of the documents have no row.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    results = []
    for block in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def look(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            test = shared.value
            probe = np.arange(len(test.hashes))
            room = test.ends - probe
            for part in in_parts(batches):
                words = words_of_texts(part["text"], _BYTES)
                if not len(words.hashes) or not len(probe):
                    continue
                # The longest match of a suffix stands next to where it would be in the order.
                shard = Shard(words, int(room.max()))
                place = shard.search(test, probe, room, False)
                for side in (place - 1, place):
                    at = shard.order[np.clip(side, 0, len(shard.order) - 1)]
                    same = shard.common(at, test, probe, room)
                    # Of each item the longest, then the first.
                    order = np.lexsort([probe, -same, test.item])
                    best = order[np.r_[True, np.diff(test.item[order]) > 0]]
                    best = best[same[best] > 0]
                    owner = shard.owner[at[best]]
                    yield pa.RecordBatch.from_pydict({
                        "item": test.item[best], "n_words": same[best], "item_at": probe[best] - np.searchsorted(test.item, test.item[best]),
                        "doc_id": part["doc_id"].take(pa.array(owner)), "doc_at": at[best] - words.bounds[owner]})

        found = (docs.select("doc_id", "text").mapInArrow(look, f"item long, n_words long, item_at long, doc_id {kind}, doc_at long")
                 .groupBy("item").agg(F.min(F.struct(-F.col("n_words"), "item_at", "doc_id", "doc_at", "n_words")).alias("best")))
        names = spark.createDataFrame(list(enumerate(block.ids)), f"item long, item_id {benchmark.schema['item_id'].dataType.simpleString()}")
        results.append(names.join(found, "item").select("item_id", "best.n_words", "best.item_at", "best.doc_id", "best.doc_at"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
