"""Read the staged feed tables and recorded frames with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe import schemas


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_staged(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    """A staged feed (``trade``, ``agg_trade``, ``kline``, ``ticker``,
    ``bookTicker`` or ``depth``) as landed: one row per received message or
    depth level, duplicates included, flags as text."""
    return spark.read.schema(schemas.STAGED[layout]).parquet(
        table_path(data_dir, schemas.STAGED_TABLE[layout])
    )


def read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded socket frames: ``frame_offset``, ``recv_ts``, ``value``."""
    return spark.read.schema(schemas.FRAMES).parquet(table_path(data_dir, "feed_frames"))
