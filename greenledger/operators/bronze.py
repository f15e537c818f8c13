"""Bronze layer: the raw export as delivered, plus lineage metadata.

Nothing is cleaned or dropped here; repeats and dirty values stay so later layers
can be rebuilt from bronze alone.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.functions.columns import record_hash
from greenledger.schemas import raw_columns


def add_lineage(raw: DataFrame, batch_id: str | None = None,
                ingested_at: datetime | None = None) -> DataFrame:
    """The raw columns unchanged plus ingest time, batch id, source file and record hash.

    ``batch_id`` and ``ingested_at`` are fixed once per run (one value for all rows);
    the source file name comes from the scan's hidden ``_metadata`` column, so this
    must be applied directly on a file-based DataFrame.
    """
    batch_id = batch_id or uuid.uuid4().hex
    ingested_at = ingested_at or datetime.now(timezone.utc)
    return raw.select(
        *raw_columns(),
        F.lit(ingested_at).cast("timestamp").alias("_ingested_at"),
        F.lit(batch_id).alias("_batch_id"),
        F.col("_metadata.file_name").alias("_source_file"),
        record_hash(F.col("record_id"), F.col("usage_date"), F.col("resource_id"),
                    F.col("net_cost_usd")).alias("_record_hash"),
    )
