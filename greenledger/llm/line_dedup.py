"""Drop lines that many documents share, from levelled runs of line counts.

A store of runs grows with the corpus: every batch is anti-joined with the lines that the runs
already know to be shared, and adds one sorted run with the keys of its other lines and the number
of its documents that hold them.  When a level has ``fanout`` runs they are merged into one run of
the next level, so a key lies in few runs however many batches have come.  Lines are dropped by
joining a batch's lines with the keys that reach the limit over all runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.functions.lookup import small_side
from greenledger.llm.words import SPACE_CHARACTERS, text_key
from greenledger.session import new_run_dir, table_exists

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LOG = "level int, first int, last int, name string, limit int"


def lines_of(text: Column) -> Column:
    """The lines of a text, split at newlines; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines the same: ASCII white space stripped at both ends, A-Z lower-cased."""
    return F.translate(F.trim(line, F.lit(SPACE_CHARACTERS)), _UPPER, _LOWER)


def _keys(docs: DataFrame, *columns: str) -> DataFrame:
    """One row per document and distinct non-empty line key, the key as two hashes."""
    keys = F.filter(F.array_distinct(F.transform(lines_of(F.col("text")), line_key)), lambda k: k != "")
    high, low = text_key(F.col("_key"))
    return docs.select(*columns, F.explode(keys).alias("_key")).select(*columns, high.alias("k1"), low.alias("k2"))


class LineRuns:
    """Line counts of all batches so far, as sorted Parquet runs under one folder.

    Opening a folder that has runs continues with them, in this session or a later one.  A run
    counts once the folder's ``log`` names it, so a batch that was cut off can be added again.  One
    writer at a time may add batches.  ``limit`` is the number of documents from which on a line
    is shared; lines that have reached it are not counted further.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4, limit: int = 10):
        self.spark, self.folder, self.fanout, self.limit = spark, folder, fanout, limit
        log = self._log()
        if any(run["limit"] != limit for run in log):
            raise ValueError(f"{folder} was counted with another limit than {limit}")
        self.written = max((run["last"] + 1 for run in log), default=0)
        # A run is out of use once a run of a higher level covers its batches.
        live = [run for run in log if not any(
            o["level"] > run["level"] and o["first"] <= run["first"] and run["last"] <= o["last"] for o in log)]
        self.levels = [sorted((run["first"], run["last"], run["name"]) for run in live if run["level"] == level)
                       for level in range(max((run["level"] + 1 for run in live), default=0))]
        self._compact()

    def _log(self) -> list:
        path = f"{self.folder}/log"
        return self.spark.read.schema(_LOG).parquet(path).collect() if table_exists(self.spark, path) else []

    def _write(self, counts: DataFrame, level: int, first: int, last: int) -> None:
        name = f"run-{first}-{last}-{uuid.uuid4().hex[:8]}"
        counts.sortWithinPartitions("k1", "k2").write.parquet(f"{self.folder}/{name}")
        self.spark.createDataFrame([(level, first, last, name, self.limit)], _LOG).coalesce(1).write.mode(
            "append").parquet(f"{self.folder}/log")
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append((first, last, name))

    def _compact(self) -> None:
        """Merge every full level into one run of the next."""
        level = 0
        while level < len(self.levels):
            runs = self.levels[level]
            if len(runs) >= self.fanout:
                self._write(self._merge(runs), level + 1, runs[0][0], runs[-1][1])
                self.levels[level] = []
            level += 1

    def _read(self, runs: list[tuple[int, int, str]]) -> DataFrame:
        paths = [f"{self.folder}/{name}" for _, _, name in runs]
        return self.spark.read.schema("k1 long, k2 long, docs long").parquet(*paths)

    def _merge(self, runs: list[tuple[int, int, str]]) -> DataFrame:
        return self._read(runs).groupBy("k1", "k2").agg(F.sum("docs").alias("docs"))

    def _all(self) -> list[tuple[int, int, str]]:
        return [run for level in self.levels for run in level]

    def add(self, docs: DataFrame) -> None:
        """Count the lines of one batch of documents and store them as a new run."""
        counts = _keys(docs).groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("docs"))
        if self._all():
            known = self._read(self._all()).where(F.col("docs") >= self.limit).select("k1", "k2")
            counts = counts.join(known, ["k1", "k2"], "left_anti")
        self._write(counts, 0, self.written, self.written)
        self.written += 1
        self._compact()

    def shared(self, min_docs: int) -> DataFrame:
        """Keys found in at least ``min_docs`` documents, up to ``limit``, over all runs."""
        if min_docs > self.limit:
            raise ValueError(f"lines are only counted up to {self.limit} documents")
        if not self._all():
            return self.spark.createDataFrame([], "k1 long, k2 long")
        return self._merge(self._all()).where(F.col("docs") >= min_docs).select("k1", "k2")


def drop_shared_lines(docs: DataFrame, runs: LineRuns, min_docs: int = 10) -> DataFrame:
    """``docs`` with shared lines gone from ``text``, plus n_lines and n_dropped (long).

    Needs ``doc_id`` and ``text``; all other columns pass through, so none may be called
    n_lines, n_dropped or start with an underscore.  A document that loses no line keeps its
    text as it is, null included; one that loses all has an empty text.  Rows that repeat a
    doc_id lose the same lines, and empty lines are never dropped.
    """
    shared = small_side(runs.shared(min_docs).checkpoint())
    found = (_keys(docs, "doc_id").join(shared, ["k1", "k2"], "left_semi")
             .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("k1").alias("_gone")))
    lines = lines_of(F.col("text"))
    kept = F.filter(lines, lambda x: (line_key(x) == "") | ~F.array_contains("_gone", F.xxhash64(line_key(x))))
    return (docs.join(found, F.col("doc_id") == F.col("_id"), "left")
            .withColumn("_kept", F.when(F.col("_gone").isNotNull(), kept))
            .withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.when(F.col("_kept").isNull(), 0)
                        .otherwise(F.col("n_lines") - F.size("_kept")).cast("long"))
            .withColumn("text", F.when(F.col("_kept").isNull(), F.col("text"))
                        .otherwise(F.array_join("_kept", "\n")))
            .drop("_id", "_gone", "_kept"))


def dedup_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """Drop every line whose key at least ``min_docs`` documents of the whole table hold.

    The table enters the runs in ``batches`` parts by document, as a growing corpus would.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark, new_run_dir(spark, "line-runs"), limit=min_docs)
    for part in range(batches):
        runs.add(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == part))
    return drop_shared_lines(docs, runs, min_docs)
