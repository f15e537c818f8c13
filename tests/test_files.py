"""File copies of the export."""

from pyspark.sql import functions as F

from greenledger.sources import files
from greenledger.sources.tables import Tables


def test_csv_copy_is_cut_into_files_of_bounded_length(spark, small_tables_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 100)
    export = Tables(spark, small_tables_dir).usage_export().coalesce(1)
    files.write_csv_copy(export, str(tmp_path / "csv"))
    copy = files.read_csv_copy(spark, str(tmp_path / "csv"))
    assert copy.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] == 100
    assert copy.exceptAll(export).isEmpty() and copy.count() == export.count()
