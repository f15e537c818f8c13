"""Pack tokenised documents into fixed-length training sequences by cutting-stock patterns.

A document longer than a sequence is cut into full sequences and a rest.  How many rests have
which length is a small histogram; a linear program over packing patterns says how often each
combination of lengths should occur, and a knapsack over its prices finds the patterns worth
adding.  The rests, ranked within their length, then take their places in the patterns by
arithmetic, so no task has to see more than its share of documents.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenledger.session import ensure_checkpoint_dir

SEQUENCE, GRID, END_ID = 2048, 8, 1
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


@lru_cache(maxsize=1)
def byte_encoder(path: str):
    """The byte-level vocabulary of a tokenizer's JSON file, run by the faster rank encoder.

    In that file printable bytes stand for themselves and the others for the characters from
    256 on, in byte order; an id is also the rank of its merge.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``sequence`` ids: doc_id, start, length, ids_crc32, doc_tokens (all long)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode_to_numpy(text.as_py() or "", allowed_special="all")
                ids = np.append(ids, end_id).astype("<u4")
                rows += [(doc_id, at, min(sequence, len(ids) - at), zlib.crc32(ids[at:at + sequence]), len(ids))
                         for at in range(0, len(ids), sequence)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Most valuable multiset of ``sizes`` that fits into ``room``: an unbounded knapsack."""
    value, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for at in range(1, room + 1):
        fits = sizes <= at
        gains = np.where(fits, prices + value[np.maximum(at - sizes, 0)], 0.0)
        best = int(gains.argmax())
        value[at] = value[at - 1]
        if gains[best] > value[at] + 1e-12:
            value[at], choice[at] = gains[best], best
    pattern, at = np.zeros(len(sizes)), room
    while at > 0:
        if choice[at] < 0:
            at -= 1
        else:
            pattern[choice[at]] += 1
            at -= sizes[choice[at]]
    return value[room], pattern


def cutting_patterns(demand: dict[int, int], room: int, gap: float = 1e-3) -> list[tuple[int, dict[int, int]]]:
    """Patterns and how often to use them so that every item of ``demand`` (size: count) is placed.

    Column generation ends when the program is within ``gap`` of its lower bound.  Patterns are
    used the whole number of times the program says, rounded down; what is left, less than one
    pattern per size, is placed by first fit in decreasing size.
    """
    sizes = np.array(sorted(demand), int)
    if not len(sizes):
        return []
    wanted = np.array([demand[s] for s in sizes], float)
    basis = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    uses = inverse @ wanted
    for _ in range(40 * len(sizes)):
        value, pattern = _best_pattern(sizes, inverse.sum(axis=0), room)
        if value <= 1 + gap:
            break
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, uses / np.maximum(step, 1e-9), np.inf)
        out = int(ratios.argmin())
        uses = np.maximum(uses - ratios[out] * step, 0)
        uses[out] = ratios[out]
        basis[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    found, left = [], Counter(demand)
    for k in np.argsort(-uses):
        items = {int(s): int(n) for s, n in zip(sizes, basis[:, k], strict=True) if n}
        times = min([int(uses[k] + 1e-6), *(left[s] // n for s, n in items.items())])
        if times:
            found.append((times, items))
            left.subtract({s: n * times for s, n in items.items()})
    bins: list[list[int]] = []
    for size in sorted(left.elements(), reverse=True):
        target = next((b for b in bins if sum(b) + size <= room), None)
        if target is None:
            bins.append(target := [])
        target.append(size)
    same = Counter(tuple(b) for b in bins)
    return found + [(times, dict(Counter(b))) for b, times in same.items()]


def _places(patterns: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int]]:
    """(size, first rank, end rank, first sequence, items in each sequence) for every use of a size."""
    rows, taken, sequence = [], Counter(), 0
    for times, items in patterns:
        for size, each in items.items():
            rows.append((size, taken[size], taken[size] + times * each, sequence, each))
            taken[size] += times * each
        sequence += times
    return rows


def pack_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Place every token id of every document in exactly one sequence.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per piece: doc_id,
    start, length, ids_crc32, doc_tokens, sequence_id, offset.  Every document ends with
    ``end_id``, so a null or empty text is one piece of one id.  Repeated rows are packed each
    time.  Documents up to ``sequence`` ids stay whole.  Lengths are rounded up to a multiple of
    8 for the program only; the pieces lie without gaps.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = (cut_documents(docs, tokenizer, sequence, end_id)
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    full = pieces.where(F.col("length") == sequence)
    rests = pieces.where(F.col("length") < sequence).withColumns({
        "size": F.ceil(F.col("length") / GRID).cast("int"), "part": F.shiftright("row", 33)})
    counts = rests.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    demand = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(_places(cutting_patterns(demand, sequence // GRID)),
                                   "size int, first long, end long, sequence long, each long")
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = (rests.withColumn("rank", F.row_number().over(Window.partitionBy("size", "part").orderBy("row")) - 1)
              .join(offsets, ["size", "part"]).withColumn("rank", F.col("rank") + F.col("before")))
    # One row for each size in each pattern: their number depends on the lengths, not on the documents.
    placed = (ranked.join(F.broadcast(places), "size").where("rank >= first and rank < end")
              .withColumn("sequence_id", 2 * (F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each")))))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row")
    placed = placed.withColumn("offset", F.sum("length").over(inside) - F.col("length"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return (placed.select(columns).unionByName(
        full.select(*columns[:5], (2 * F.col("row") + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))))
