"""File copies of the raw export: a header CSV and a Parquet copy, both readable with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenledger.schemas import RAW_DDL, struct

# CSV text layout: RFC 4180 quoting, microsecond UTC timestamps, white space kept; a null is
# written as \N and an empty text as a quoted empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A text can hold line breaks, so one task reads a whole file; this many rows are some 60 MB.
CSV_FILE_ROWS = 100_000


def write_csv_copy(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path)


def read_csv_copy(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(struct(RAW_DDL)).options(**CSV_OPTIONS).csv(path)


def write_parquet_copy(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
