"""Continuous capture of recorded socket frames into typed landing tables.

One streaming query reads the frames, parses each once with the same
functions as the batch replay and appends the rows to their feed's folder
through Spark's file sink. The file sink commits each micro-batch, with all
its feeds, together with the checkpoint, so a query stopped at any point and
restarted from its checkpoint neither loses nor repeats frames."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickframe import schemas
from tickframe.sources import frames as fr
from tickframe.streaming.sources import stream_table


def start_capture(
    spark: SparkSession,
    frames_dir: str,
    landing_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the capture; returns the query so the caller can wait or stop."""
    frames = stream_table(spark, frames_dir, file_glob, schemas.FRAMES, max_files_per_trigger)
    writer = (
        fr.decode_feeds(frames).writeStream.format("parquet")
        .partitionBy("feed")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", landing_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_capture(spark: SparkSession, frames_dir: str, landing_dir: str, checkpoint_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> str:
    """Captures every frame currently recorded and returns ``landing_dir`` once all are landed."""
    query = start_capture(spark, frames_dir, landing_dir, checkpoint_dir, file_glob, True, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return landing_dir
