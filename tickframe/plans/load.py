"""Loading staged feeds into keyed tick tables.

Per key the earliest-received copy wins and rows with a null key part are
rejected; depth rows need a side of exactly ``bid`` or ``ask``; candle
updates are split into the 1, 3 and 5 minute tables by the first character
of their interval. Loading is insert-or-ignore: a stored key keeps its row,
so loading the same or overlapping input again appends nothing."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators.dedup import earliest_per_key, insert_ignore
from tickframe.operators.ticks import check_depth_side, flags_to_boolean
from tickframe.plans.tick_store import TickStore
from tickframe.sources import landing
from tickframe.sources.day_tables import DAY
from tickframe.sources.tables import read_staged, table_path
from tickframe.workspace import derived_path, fresh_dir, path_exists, save_and_reload, work_dir

CANDLE_FEEDS = ("klines1", "klines3", "klines5")


def candle_feed(interval: F.Column) -> F.Column:
    """``klines1``, ``klines3`` or ``klines5`` by the interval's first character; else null."""
    first = F.substring(interval, 1, 1)
    return F.when(first == "1", "klines1").when(first == "3", "klines3").when(first == "5", "klines5")


def staged_rows(staged: DataFrame, feed: str) -> DataFrame:
    """The staged rows that belong to one loaded feed, before any rejection."""
    if feed in CANDLE_FEEDS:
        return staged.where(candle_feed(F.col("interval")) == feed)
    return staged


def keyed_rows(staged: DataFrame, feed: str) -> DataFrame:
    """One row per key of ``feed``: the earliest-received copy, flags as booleans."""
    rows = staged_rows(staged, feed)
    if feed == "depth":
        rows = check_depth_side(rows)
    return flags_to_boolean(earliest_per_key(rows, schemas.FEED_KEYS[feed]))


def compute_keyed_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """A keyed tick table computed from the staged table of ``data_dir`` (lazy)."""
    return keyed_rows(read_staged(spark, data_dir, schemas.layout(feed)), feed)


def load_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The keyed tick table of ``feed`` for the staged table of ``data_dir``.

    It is loaded once per version of the staged file and stored under the
    work folder; analytics jobs then read the stored keyed table instead of
    deduplicating the staged rows again."""
    return spark.read.parquet(keyed_feed_path(spark, data_dir, feed))


def keyed_feed_path(spark: SparkSession, data_dir: str, feed: str) -> str:
    """The stored keyed tick table of ``feed``, loaded first if this version of
    the staged file has not been loaded yet."""
    staged_path = table_path(data_dir, schemas.STAGED_TABLE[schemas.layout(feed)])
    return derived_path(spark, f"keyed-{feed}", [staged_path], lambda: compute_keyed_feed(spark, data_dir, feed))


def load_candles(staged_candles: DataFrame) -> DataFrame:
    """The three candle tables as one, with ``feed`` first and key (feed, symbol, event_time)."""
    tagged = staged_candles.withColumn("feed", candle_feed(F.col("interval")))
    tagged = tagged.select("feed", *staged_candles.columns)
    return flags_to_boolean(earliest_per_key(tagged.where(F.col("feed").isNotNull()), ("feed", "symbol", "event_time")))


def append_new_keys(spark: SparkSession, table_dir: str, staged: DataFrame, feed: str) -> DataFrame:
    """Loads ``staged`` rows of ``feed`` into the keyed table at ``table_dir``.

    Only keys absent from the stored table are appended; the appended rows
    are returned (empty when the same input is loaded again)."""
    keys = schemas.FEED_KEYS[feed]
    rows = staged_rows(staged, feed)
    if feed == "depth":
        rows = check_depth_side(rows)
    stored = spark.read.parquet(table_dir) if path_exists(spark, table_dir) else None
    # The new rows are written aside first: once appended, the stored table
    # holds their keys, so recomputing them from lineage would find none.
    new_rows = save_and_reload(flags_to_boolean(insert_ignore(stored, rows, keys)), fresh_dir(spark, f"{feed}-batch"))
    new_rows.write.mode("append").parquet(table_dir)
    return new_rows


def write_keyed_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Writes the eight keyed tick tables under ``out_dir``; returns their paths."""
    paths = {}
    for feed in schemas.FEEDS:
        path = f"{out_dir}/{feed}"
        compute_keyed_feed(spark, data_dir, feed).write.parquet(path)
        paths[feed] = path
    return paths


def stage_files(store: TickStore, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Reads all nine landing files in place of what ``store`` had staged;
    returns the staged rows of each layout."""
    store.stage(landing.stage_from_landing(store.spark, paths))
    return {layout: store.staging(layout).read().drop(DAY) for layout in schemas.STAGED}


def import_landing_files(store: TickStore, paths: dict[str, str]) -> dict[str, list[str]]:
    """Imports the nine landing files at ``paths``: stages them, adds the rows
    whose keys aren't stored yet and refreshes the minutes of the days that got
    rows, which are returned by feed. The files may grow between imports."""
    staged = stage_files(store, paths)
    touched = store.load_all({feed: staged_rows(staged[schemas.layout(feed)], feed) for feed in schemas.FEEDS})
    store.refresh_minutes(touched)
    return touched


def staged_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The staged rows of each of the eight feeds."""
    return {feed: staged_rows(read_staged(spark, data_dir, schemas.layout(feed)), feed) for feed in schemas.FEEDS}


def standing_store(spark: SparkSession, data_dir: str) -> TickStore:
    """The store that the staged tables of ``data_dir`` are loaded into."""
    return TickStore(spark, f"{work_dir(spark)}/tick_store/{uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip('/')).hex}")


# Jobs ------------------------------------------------------------------------


def load_tick_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all eight staged feeds into the standing keyed tick tables of this
    data folder. Keys already stored keep their rows, so loading the same or
    overlapping tables again changes nothing. Reports, per feed, the rows staged
    now and the rows stored."""
    staged, store = staged_feeds(spark, data_dir), standing_store(spark, data_dir)
    store.load_all(staged)
    rows = [staged[feed].selectExpr(f"'{feed}' AS feed", "1 AS staged", "0 AS loaded") for feed in staged]
    rows += [store.ticks(feed).read().selectExpr(f"'{feed}' AS feed", "0 AS staged", "1 AS loaded") for feed in staged]
    return reduce(DataFrame.unionByName, rows).groupBy("feed").agg(F.sum("staged").alias("n_staged"), F.sum("loaded").alias("n_loaded"))


def keyed_tables_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all eight staged feeds into the standing store and refreshes the
    minute tables of the days that got rows; reports the rows stored by day."""
    store = standing_store(spark, data_dir)
    store.refresh_minutes(store.load_all(staged_feeds(spark, data_dir)))
    return store.summary()


def load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed trade table: one row per (symbol, trade_id), first received copy winning."""
    return load_feed(spark, data_dir, "trade")


def load_agg_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed aggregated-trade table, one row per (symbol, aggregate_trade_id)."""
    return load_feed(spark, data_dir, "agg_trade")


def load_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed 24-hour ticker table, one row per (symbol, event_time)."""
    return load_feed(spark, data_dir, "ticker")


def load_book_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed best bid/ask table, one row per (symbol, order_book_update_id)."""
    return load_feed(spark, data_dir, "bookTicker")


def load_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed depth table, one row per (symbol, final_update_id, price, side)."""
    return load_feed(spark, data_dir, "depth")


def load_candle_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The klines1, klines3 and klines5 tables, written separately, returned as one with ``feed``."""
    out = fresh_dir(spark, "candles")
    loaded = load_candles(read_staged(spark, data_dir, "kline"))
    loaded.write.partitionBy("feed").parquet(out)
    back = spark.read.parquet(out)
    return back.select(*loaded.columns)


def depth_with_valid_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged depth rows whose side is exactly ``bid`` or ``ask``; repeats kept."""
    return check_depth_side(read_staged(spark, data_dir, "depth"))


def stage_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the nine landing CSV files from the staged feeds, stages them all
    again in place of what was staged before, and returns the trade feed."""
    staged = {layout: read_staged(spark, data_dir, layout) for layout in schemas.STAGED}
    paths = landing.write_landing_files(staged, f"{fresh_dir(spark, 'landing')}/csvs")
    return flags_to_boolean(stage_files(standing_store(spark, data_dir), paths)["trade"])
