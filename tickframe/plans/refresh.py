"""Incremental maintenance of stored tables when new or late rows arrive.

Stored tables are never rewritten in place; each step returns (or writes to
a new folder) the merged table. Work is restricted to what the new rows
touch: the minutes they fall in, the keys they repeat, and for rolling
frames the few rows before and after a changed close."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators import minute as m
from tickframe.operators.dedup import earliest_per_key
from tickframe.operators.ticks import with_receive_bucket
from tickframe.plans.decode import read_feed_table, write_feed_tables
from tickframe.plans.load import append_new_keys, load_feed, write_keyed_tables
from tickframe.plans.pipeline import upsert_minutes
from tickframe.sources import frames as fr
from tickframe.sources.tables import read_frames
from tickframe.workspace import fresh_dir, save_and_reload

K = list(schemas.MINUTE_KEY)


def replace_minutes(stored: DataFrame, touched: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored minute rows outside ``touched`` plus the recomputed rows.

    A touched minute without a recomputed row disappears."""
    return stored.join(touched.select(*K), K, "left_anti").unionByName(recomputed)


def merge_late_rows(
    stored_minutes: DataFrame,
    stored_rows: DataFrame,
    late_rows: DataFrame,
    keys: Sequence[str],
    metric: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merges a late batch of tick rows into a stored minute table.

    Touched minutes are those of the late rows and of stored rows whose key
    reappears in the late batch (its earliest copy may change). Only they
    are recomputed, from the earliest copy per key over both batches."""
    keys = list(keys)
    late_keys = late_rows.select(*keys).distinct()
    repeated = stored_rows.join(late_keys, keys, "left_semi")
    touched = (
        with_receive_bucket(late_rows).select(*K)
        .unionByName(with_receive_bucket(repeated).select(*K))
        .distinct()
    )
    both = stored_rows.unionByName(late_rows)
    keys_in_touched = with_receive_bucket(both).join(touched, K, "left_semi").select(*keys).distinct()
    winners = earliest_per_key(both.join(keys_in_touched, keys, "left_semi"), keys)
    in_touched = with_receive_bucket(winners).join(touched, K, "left_semi").drop("ts_ms", "bucket_ms")
    return replace_minutes(stored_minutes, touched, metric(in_touched))


def touched_closes(all_ticks: DataFrame, new_ticks: DataFrame) -> DataFrame:
    """Minute closes, recomputed from all snapshots, of the minutes new snapshots fall in."""
    touched = with_receive_bucket(new_ticks).select(*K).distinct()
    return m.minute_close(with_receive_bucket(all_ticks).join(touched, K, "left_semi").drop("ts_ms", "bucket_ms"))


def extend_rolling_vol(stored: DataFrame, changed_closes: DataFrame, rows: int = 5) -> DataFrame:
    """Updates a stored rolling-volatility table with new or changed minute closes.

    Per symbol, the closes from the earliest changed minute on are merged
    with the ``rows`` stored closes before it (the context the first frames
    need); return and ``vol5m`` are recomputed there, and only rows whose
    frame holds a changed close are rewritten. All other rows keep their
    stored values."""
    first_change = changed_closes.groupBy("symbol").agg(F.min("bucket_ms").alias("_first"))
    closes = stored.select(*K, "px_close").join(changed_closes.select(*K), K, "left_anti")
    closes = closes.selectExpr("*", "FALSE AS _changed").unionByName(changed_closes.selectExpr(*K, "px_close", "TRUE AS _changed"))
    with_first = closes.join(first_change, "symbol", "left")
    after = with_first.where("_first IS NOT NULL AND bucket_ms >= _first")
    before = with_first.where("_first IS NOT NULL AND bucket_ms < _first").selectExpr(
        "*", "row_number() OVER (PARTITION BY symbol ORDER BY bucket_ms DESC) AS _back"
    ).where(f"_back <= {rows}").drop("_back")
    region = before.unionByName(after)
    recomputed = m.rolling_vol_5m(region.select(*K, "px_close"), rows).join(
        region.selectExpr(*K, f"max(CAST(_changed AS INT)) OVER (PARTITION BY symbol ORDER BY bucket_ms ROWS BETWEEN {rows} PRECEDING AND CURRENT ROW) AS _hit"),
        K,
    ).where("_hit = 1").drop("_hit")
    return stored.join(recomputed.select(*K), K, "left_anti").unionByName(recomputed.select(*stored.columns))


# Jobs ------------------------------------------------------------------------


def load_trade_frames_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the staged trades into a keyed table, then appends trades decoded
    from the recorded frames whose key is not stored yet; returns the table."""
    table = f"{fresh_dir(spark, 'trade_table')}/trade"
    load_feed(spark, data_dir, "trade").write.parquet(table)
    decoded = fr.decode_layout(read_frames(spark, data_dir), "trade")
    append_new_keys(spark, table, decoded, "trade")
    return spark.read.parquet(table)


def frames_into_tick_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the staged feeds into keyed tables, then adds the rows of the
    recorded frames whose keys are new; reports keys before, added and after."""
    run = fresh_dir(spark, "tick_tables")
    stored = write_keyed_tables(spark, data_dir, f"{run}/keyed")
    before = {feed: spark.read.parquet(path).count() for feed, path in stored.items()}
    decoded = write_feed_tables(read_frames(spark, data_dir), f"{run}/decoded")
    added = {}
    for feed in schemas.FEEDS:
        rows = read_feed_table(spark, decoded, feed)
        added[feed] = append_new_keys(spark, stored[feed], rows, feed).count()
    report = [(feed, before[feed], added[feed], before[feed] + added[feed]) for feed in schemas.FEEDS]
    return spark.createDataFrame(report, "feed string, n_stored bigint, n_added bigint, n_after bigint")


def upsert_minute_trades(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh minute rows replace stored rows of the same minute; others stay."""
    return upsert_minutes(stored, fresh)


def save_minutes(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return save_and_reload(df, fresh_dir(spark, name))
