"""Distributed global positions: row numbers and running totals in a total order.

``row_number()`` over a window without ``partitionBy`` pulls every row into one
task.  Here the rows are range-partitioned on the order columns and sorted inside
each partition instead; each partition then knows only its local positions, and a
tiny table of per-partition totals (one row per partition, so its size is bounded
by the partition count, not by the data) supplies the offset of each partition.

The sorted, tagged rows are checkpointed before the totals are taken so that the
range sampling cannot differ between the pass that counts and the pass that
numbers, and so a lost executor recomputes from the checkpoint, not from scratch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id() = partition index << 33 | row index


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_row_number(df: DataFrame, order: Sequence[str | Column], name: str = "row_no") -> DataFrame:
    """Add a 1-based position of each row in ``order`` (ascending, must be a total order)."""
    cols = _order_columns(order)
    return number_marked(mark_places(df.repartitionByRange(*cols).sortWithinPartitions(*cols)).checkpoint(eager=True), name)


def mark_places(df: DataFrame) -> DataFrame:
    """Tag rows that are range-partitioned and sorted already; persist or checkpoint them before numbering."""
    return df.withColumn("_mid", F.monotonically_increasing_id())


def number_marked(tagged: DataFrame, name: str = "row_no") -> DataFrame:
    """Add the 1-based position of each row of kept ``mark_places`` rows."""
    part = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    totals = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + local + 1)
            .drop("_mid", "_part", "_offset"))


def with_running_total(df: DataFrame, order: Sequence[str | Column], weight: str,
                       name: str = "running_total") -> DataFrame:
    """Add the sum of ``weight`` over all rows strictly before each row in ``order``.

    ``order`` must be a total order on the rows.  Each range partition computes its
    own running sums with a window over that partition only; the per-partition
    totals are again a table with one row per partition.
    """
    cols = _order_columns(order)
    tagged = (df.repartitionByRange(*cols)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = tagged.groupBy("_part").agg(F.sum(weight).alias("_part_total"))
    before_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_part_total").over(before_part),
                                                F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.withColumn("_local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_offset", "_local"))
