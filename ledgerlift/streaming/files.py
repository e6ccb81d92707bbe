"""A table's Parquet files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.settings import source_path
from ledgerlift.sinks import fs


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of ``<folder>/<table>.parquet``, present and to come, with the table's schema.

    The table may be one file or a folder of part files.  Files arrive in the
    order of their modification times, so consumers must not rely on any
    order of the rows.

    All files that wait are one batch, unless ``max_files_per_trigger`` says
    otherwise.  A batch joins whole tables and may touch any part of its target,
    so a batch for each file would cost files times table size.
    """
    path = source_path(folder, table)
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
