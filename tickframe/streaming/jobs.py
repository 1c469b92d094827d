"""Streaming jobs over the staged tables and recorded frames of a data folder.

Each job reads its table as a stream (a file source with a declared schema,
so files added later are picked up by later triggers), processes everything
available, and returns the maintained result. Checkpoints and sink logs go
to a fresh folder under the work folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators import minute as m
from tickframe.operators.ticks import check_depth_side, flags_to_boolean
from tickframe.plans.decode import feed_summary
from tickframe.streaming.capture import run_capture
from tickframe.streaming.incremental import IncrementalMinuteSink
from tickframe.streaming.sources import stream_table
from tickframe.workspace import fresh_dir


def run_incremental(
    spark: SparkSession,
    source_dir: str,
    file_glob: str,
    layout: str,
    keys,
    metric: Callable[[DataFrame], DataFrame] | None,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> IncrementalMinuteSink:
    """Streams ``source_dir/file_glob`` into an incremental sink at ``folder`` until caught up."""

    def prepare(batch: DataFrame) -> DataFrame:
        return check_depth_side(batch) if layout == "depth" else batch

    # Flags are read after the earliest copy of a key is chosen, as text, like in the batch load.
    on_flags = None if metric is None else lambda rows: metric(flags_to_boolean(rows))
    schema = schemas.STAGED[layout]
    sink = IncrementalMinuteSink(spark, f"{folder}/sink", keys, schema, prepare, on_flags)
    stream = stream_table(spark, source_dir, file_glob, schema, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sink


def _staged_stream(spark: SparkSession, data_dir: str, layout: str, keys, metric, name: str) -> IncrementalMinuteSink:
    glob = f"{schemas.STAGED_TABLE[layout]}.parquet"
    return run_incremental(spark, data_dir, glob, layout, keys, metric, fresh_dir(spark, name))


def stream_minute_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute trade metrics maintained over the streamed trade feed."""
    return _staged_stream(spark, data_dir, "trade", schemas.FEED_KEYS["trade"], m.minute_trades, "stream_minute_trades").minute_table()


def stream_taker_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged_stream(spark, data_dir, "trade", schemas.FEED_KEYS["trade"], m.taker_flow, "stream_taker_flow").minute_table()


def stream_minute_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = schemas.FEED_KEYS["bookTicker"]
    return _staged_stream(spark, data_dir, "bookTicker", keys, m.minute_spreads, "stream_minute_spreads").minute_table()


def stream_top_of_book_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = schemas.FEED_KEYS["bookTicker"]
    return _staged_stream(spark, data_dir, "bookTicker", keys, m.top_of_book_qty, "stream_top_of_book").minute_table()


def stream_minute_close(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = schemas.FEED_KEYS["ticker"]
    return _staged_stream(spark, data_dir, "ticker", keys, m.minute_close, "stream_minute_close").minute_table()


def stream_book_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = schemas.FEED_KEYS["depth"]
    return _staged_stream(spark, data_dir, "depth", keys, m.book_imbalance, "stream_book_imbalance").minute_table()


def stream_dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed trade table maintained over the streamed trade feed."""
    sink = _staged_stream(spark, data_dir, "trade", schemas.FEED_KEYS["trade"], None, "stream_dedup_trades")
    return sink.keyed_table()


def stream_dedup_within_watermark(spark: SparkSession, data_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Drops repeated trade keys that arrive within ``delay`` of each other, keeping bounded state.

    The delay counts from when the stream saw a key, so a trade received long
    ago but never seen passes. A copy arriving after the delay is kept again;
    in exchange the state holds only keys of the last ``delay``."""
    folder = fresh_dir(spark, "stream_dedup_watermark")
    stream = stream_table(spark, data_dir, "trades.parquet", schemas.STAGED["trade"])
    deduped = (
        flags_to_boolean(stream)
        .selectExpr("*", "timestamp_millis(CAST(recv_unix * 1000D AS BIGINT)) AS recv_time")
        .withColumn("seen_at", F.current_timestamp())
        .withWatermark("seen_at", delay)
        .dropDuplicatesWithinWatermark(list(schemas.FEED_KEYS["trade"]))
        .drop("seen_at")
    )
    query = (
        deduped.writeStream.format("parquet")
        .option("path", f"{folder}/trades")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(deduped.schema).parquet(f"{folder}/trades")


def capture_frames_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures the recorded frames as a stream into the eight landing tables; summarises them."""
    folder = fresh_dir(spark, "capture")
    paths = run_capture(spark, data_dir, f"{folder}/landing", f"{folder}/checkpoint", "feed_frames.parquet")
    return feed_summary(spark, paths)
