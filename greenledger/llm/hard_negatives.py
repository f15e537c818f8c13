"""Mine hard negatives for embedding training by a vertical scan of the vectors.

For every anchor the closest vectors of its own label are its positives.  A hard negative has
another label and a score in a band just below the positive's.  Vectors are kept in blocks,
dimension by dimension.  An anchor reads a block's dimensions from its largest component to its
smallest; what the dimensions still to come can add at least and at most decides which vectors
stay candidates, so most are gone before all of their components are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.session import ensure_checkpoint_dir

BLOCK_ROWS, ANCHOR_ROWS, STEP = 8192, 256, 8
LARGEST = 1 << 27

_BLOCK = "block long, ids array<long>, labels array<long>, width long, parts array<long>, bands array<long>"
_PAIRS = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """One row per vec_id with whole-numbered components (parts)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    limited = F.transform("row.embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("long"))
    return one.select("vec_id", F.col("row.label").cast("long").alias("label"), limited.alias("parts"))


def _in_blocks(rows: DataFrame, size: int, bands: bool = False) -> tuple[DataFrame, int]:
    """The rows packed ``size`` or so to a block, each block one row, and the number of blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        parts = [x.values.to_numpy() for x in table["parts"]]
        matrix = np.zeros((max(1, *map(len, parts)), len(parts)), np.int64)
        for k, own in enumerate(parts):
            matrix[:len(own), k] = own
        held = [TaskContext.get().partitionId(), table["vec_id"].to_pylist(), table["label"].to_pylist(), len(matrix),
                matrix.ravel(), np.concatenate([x.values.to_numpy() for x in table["bands"]]) if bands else []]
        yield pa.RecordBatch.from_arrays([pa.array([v]) if np.isscalar(v) else pa.array([v], pa.list_(pa.int64())) for v in held],
                                         ["block", "ids", "labels", "width", "parts", "bands"])

    count = max(1, -(-rows.count() // size))
    return rows.repartition(count).mapInArrow(pack, _BLOCK).checkpoint(), count


class Vectors:
    """A block of vectors, one row of numbers per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, parts: np.ndarray):
        self.ids, self.labels, self.parts = ids, labels, parts
        self.least, self.most = parts.min(axis=1, initial=0), parts.max(axis=1, initial=0)

    def scan(self, query: np.ndarray, rows: np.ndarray,
             stay: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that remain candidates, with their inner product with ``query``.

        Every few dimensions ``stay`` gets the lowest and highest score each row can still reach.
        """
        order = np.argsort(-np.abs(query), kind="stable")
        ends = query * self.least, query * self.most
        lowest, highest = (np.r_[np.cumsum(f(*ends)[order][::-1])[::-1], 0] for f in (np.minimum, np.maximum))
        score = np.zeros(len(rows), query.dtype)
        for at in range(0, len(order), STEP):
            if not len(rows):
                break
            read = order[at:at + STEP]
            score = score + query[read] @ self.parts[read][:, rows]
            after = min(at + STEP, len(order))
            keep = stay(score + lowest[after], score + highest[after])
            rows, score = rows[keep], score[keep]
        return rows, score


def _reached(scores: np.ndarray, k: int) -> float:
    """The ``k``-th highest score; below all others if there are fewer."""
    return np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else -np.inf


def _top(vectors: Vectors, rows: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by id."""
    return np.lexsort([vectors.ids[rows], -score])[:k]


def _scored(pairs: DataFrame, search: Callable) -> DataFrame:
    """``search(anchor place, anchor's components, anchors, vectors)`` for all anchors of all pairs of blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {n: batch[n][k].values.to_numpy() if isinstance(batch[n][k], pa.ListScalar) else batch[n][k].as_py()
                       for n in batch.schema.names}
                width = max(row["width"], row["a_width"])
                held = []
                for mark in ("a_", ""):
                    parts = row[f"{mark}parts"].reshape(row[f"{mark}width"], -1)
                    held.append(np.pad(parts, ((0, width - len(parts)), (0, len(row[f"{mark}ids"]) - parts.shape[1]))))
                # Doubles are faster and as exact, as long as no sum can leave their whole numbers.
                exact = width * float(np.abs(held[0]).max()) * float(np.abs(held[1]).max()) < 2 ** 53
                kind = float if exact else np.int64
                anchors, vectors = (Vectors(row[f"{m}ids"], row[f"{m}labels"], x.astype(kind))
                                    for m, x in zip(("a_", ""), held, strict=True))
                bands = row["a_bands"].reshape(len(anchors.ids), -1, 4) if len(row["a_bands"]) else None
                out = [np.zeros((0, 5), np.int64)]
                for place in range(len(anchors.ids)):
                    out += search(place, anchors, vectors, bands)
                found = np.concatenate(out).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T],
                                                 ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    return pairs.mapInArrow(run, _PAIRS)


def _paired(anchors: tuple[DataFrame, int], vectors: tuple[DataFrame, int]) -> DataFrame:
    """Each block of anchors next to each block of vectors, every pair on its own key."""
    left = anchors[0].select([F.col(c).alias(f"a_{c}") for c in anchors[0].columns]).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(vectors[1] - 1))))
    right = vectors[0].drop("bands").withColumn(
        "a_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(anchors[1] - 1))))
    return left.join(right, ["a_block", "block"])


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """The best hard negatives of every anchor and positive.

    ``vectors`` has vec_id and label (whole numbers) and embedding (an array of numbers); ``anchor``
    is a condition on vec_id.  Components are scaled and rounded down to whole numbers, so scores
    (inner products) are exact.  An anchor's ``positives`` are its best other vectors of the same
    label; the negatives of a positive are the best of another label that reach ``low`` to ``high``
    percent of its score.  Equal scores go by vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.  Rows with a
    null id, label or vector, or with a component that is null or not finite, take no part.  Of rows with
    one vec_id the first by label and vector counts; missing components count as 0, and scaled ones beyond
    134 million as that.  A positive without negatives, such as one with a negative score, has no row.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = _usable(vectors, scale).checkpoint()
    blocks = _in_blocks(usable, BLOCK_ROWS)
    anchors = usable.where(anchor)

    def closest(place: int, own: Vectors, others: Vectors, bands) -> list[np.ndarray]:
        rows = np.flatnonzero((others.labels == own.labels[place]) & (others.ids != own.ids[place]))
        rows, score = others.scan(own.parts[:, place], rows, lambda least, most: most >= _reached(least, positives))
        best = _top(others, rows, score, positives)
        same = np.full(len(best), own.ids[place])
        return [np.column_stack([same, others.ids[rows[best]], score[best], others.ids[rows[best]], score[best]])]

    def banded(place: int, own: Vectors, others: Vectors, bands: np.ndarray) -> list[np.ndarray]:
        wanted = bands[place][bands[place][:, 2] <= bands[place][:, 3]]

        def stay(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            keep = np.zeros(len(least), bool)
            for _, _, start, end in wanted:
                sure = least[(least >= start) & (most <= end)]
                keep |= (most >= max(start, _reached(sure, negatives))) & (least <= end)
            return keep

        if not len(wanted):
            return []
        rows, score = others.scan(own.parts[:, place], np.flatnonzero(others.labels != own.labels[place]), stay)
        out = []
        for positive, reached, start, end in wanted:
            inside = (score >= start) & (score <= end)
            kept, scores = rows[inside], score[inside]
            best = _top(others, kept, scores, negatives)
            out.append(np.column_stack([np.tile([own.ids[place], positive, reached], (len(best), 1)),
                                        others.ids[kept[best]], scores[best]]))
        return out

    def first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    near = first(_scored(_paired(_in_blocks(anchors, ANCHOR_ROWS), blocks), closest), ["anchor_id"], positives).checkpoint()
    # Each anchor again, with the whole-numbered band of scores that each of its positives allows.
    reach = F.col("positive_score")
    band = F.array("positive_id", reach, F.ceil(reach * low / F.lit(100).cast("decimal(3)")).cast("long"),
                   F.floor(reach * high / F.lit(100).cast("decimal(3)")).cast("long"))
    nothing = F.array(*[F.lit(v).cast("long") for v in (0, 0, 1, 0)])
    listed = near.groupBy("anchor_id").agg(F.collect_list(band).alias("found")).select(
        F.col("anchor_id").alias("vec_id"),
        F.flatten(F.slice(F.concat("found", F.array_repeat(nothing, positives)), 1, positives)).alias("bands"))
    found = _scored(_paired(_in_blocks(anchors.join(listed, "vec_id"), ANCHOR_ROWS, bands=True), blocks), banded)
    return first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
