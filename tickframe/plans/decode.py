"""Decoding jobs over the recorded frames of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickframe import schemas
from tickframe.sources import frames as fr
from tickframe.sources.tables import read_frames
from tickframe.workspace import fresh_dir


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames that are valid envelopes with a stream name and a data object."""
    return fr.parse_envelopes(read_frames(spark, data_dir)).select("frame_offset", "recv_ts", "stream")


def stamp_receive_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receive-time columns of every valid envelope."""
    env = fr.parse_envelopes(read_frames(spark, data_dir))
    return fr.stamp_receive_time(env).select("frame_offset", "recv_unix", "recv_iso")


def route_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed of every valid envelope on a known channel."""
    env = fr.route_frames(fr.parse_envelopes(read_frames(spark, data_dir)))
    return env.select("frame_offset", "stream", "feed")


def decode_trade_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.decode_layout(read_frames(spark, data_dir), "trade")


def decode_agg_trade_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.decode_layout(read_frames(spark, data_dir), "agg_trade")


def decode_kline_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.decode_layout(read_frames(spark, data_dir), "kline")


def decode_ticker_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.decode_layout(read_frames(spark, data_dir), "ticker")


def decode_book_ticker_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.decode_layout(read_frames(spark, data_dir), "bookTicker")


def explode_depth_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.decode_layout(read_frames(spark, data_dir), "depth")


def write_feed_tables(frames: DataFrame, out_dir: str) -> str:
    """Decodes ``frames`` in one pass into one folder per feed under ``out_dir``; returns ``out_dir``.

    Spark sorts each task's rows by feed before writing them. With
    ``spark.sql.maxConcurrentOutputFileWriters`` at 8 or more it needn't."""
    fr.decode_feeds(frames).write.partitionBy("feed").parquet(out_dir)
    return out_dir


def read_feed_table(spark: SparkSession, feeds_dir: str, feed: str) -> DataFrame:
    """The table of one feed written by ``write_feed_tables`` or the stream capture."""
    schema = schemas.TYPED[schemas.layout(feed)]
    # Read at the root: a feed without rows has no folder, and the root holds the stream's commit log.
    tables = spark.read.schema(StructType([*schema.fields, StructField("feed", StringType())])).parquet(feeds_dir)
    return tables.where(F.col("feed") == feed).drop("feed")


def feed_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per feed and symbol: rows and the least and greatest ``recv_unix``."""
    rows = spark.read.schema("symbol string, recv_unix double, feed string").parquet(feeds_dir)
    return rows.groupBy("feed", "symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("recv_unix").alias("min_recv_unix"),
        F.max("recv_unix").alias("max_recv_unix"),
    )


def decode_frames_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays all frames into the eight typed feed tables and summarises them."""
    feeds = write_feed_tables(read_frames(spark, data_dir), fresh_dir(spark, "decoded_frames"))
    return feed_summary(spark, feeds)
