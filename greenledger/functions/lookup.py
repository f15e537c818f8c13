"""Joins against small reference tables, broadcast only behind a size check.

Reference tables (region catalogue, family pricing, plans, rate card, causes) are
fixed-size lists, but they are still files a user can grow.  ``small_side`` counts
the rows and hints a broadcast only when the count is within the bound; beyond it
the join is left to the planner (sort-merge or AQE's runtime choice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 100_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
