"""Streaming reads of recorded tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickframe.workspace import is_folder


def stream_table(
    spark: SparkSession, folder: str, file_glob: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder`` matching ``file_glob``,
    or over the table of that name, where it is stored as a folder of files.

    New files that appear in the folder are picked up by later triggers;
    progress is tracked by the query's checkpoint."""
    reader = spark.readStream.schema(schema)
    if is_folder(spark, f"{folder}/{file_glob}"):
        folder = f"{folder}/{file_glob}"
    else:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
