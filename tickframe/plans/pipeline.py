"""End-to-end jobs: the exported feature matrix from staged tables or from
raw frames, and the refresh of the stored minute tables."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators import minute as m
from tickframe.operators import panel as pn
from tickframe.operators.dedup import earliest_per_key
from tickframe.operators.features import feature_matrix
from tickframe.plans import export
from tickframe.plans.decode import read_feed_table, write_feed_tables
from tickframe.plans.minutes import MarketFeeds, market_feeds
from tickframe.sources.tables import read_frames
from tickframe.workspace import fresh_dir, path_exists, work_dir

K = list(schemas.MINUTE_KEY)
MINUTE_TABLES = ("minute_trades", "spreads", "book_imbalance", "rolling_vol_5m", "features_minute")


def matrix_from_feeds(feeds: MarketFeeds, exact_medians: bool = True) -> DataFrame:
    panel = pn.minute_panel(feeds.trades, feeds.quotes, feeds.depth, feeds.tickers)
    return feature_matrix(pn.labelled_panel(panel), exact_medians=exact_medians)


def export_with_manifest(spark: SparkSession, matrix: DataFrame, out_dir: str) -> dict:
    """Exports the matrix (Parquet, CSV) and writes ``feature_schema.json`` beside it."""
    paths = export.export_features(matrix, out_dir)
    source = spark.read.parquet(paths["parquet"]) if paths["parquet"] else export.read_exported_csv(spark, paths["csv"])
    manifest = export.manifest_for(source.select(*[F.col(f.name).cast(f.dataType) for f in schemas.FEATURE_MATRIX.fields]))
    paths["manifest"] = f"{out_dir}/feature_schema.json"
    export.write_manifest(spark, manifest, paths["manifest"])
    paths["manifest_content"] = manifest
    return paths


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds, exports and returns the labelled feature matrix (from the Parquet copy)."""
    out = fresh_dir(spark, "feature_matrix")
    paths = export_with_manifest(spark, matrix_from_feeds(market_feeds(spark, data_dir)), out)
    return spark.read.parquet(paths["parquet"]).orderBy(*K)


def export_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the matrix and returns the CSV copy read back with the declared schema."""
    out = fresh_dir(spark, "feature_export")
    paths = export.export_features(matrix_from_feeds(market_feeds(spark, data_dir)), out)
    return export.read_exported_csv(spark, paths["csv"]).orderBy(*K)


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the matrix with its manifest and returns the manifest as one row."""
    out = fresh_dir(spark, "feature_export")
    paths = export_with_manifest(spark, matrix_from_feeds(market_feeds(spark, data_dir)), out)
    return export.manifest_frame(spark, paths["manifest_content"])


def keyed_tables_from_decoded(spark: SparkSession, decoded: str, out_dir: str) -> dict[str, str]:
    """Deduplicates decoded feed tables into keyed tick tables (earliest receipt wins)."""
    keyed = {}
    for feed in schemas.FEEDS:
        rows = read_feed_table(spark, decoded, feed)
        if feed == "depth":
            rows = rows.where(F.col("side").isin("bid", "ask"))
        keyed[feed] = f"{out_dir}/{feed}"
        earliest_per_key(rows, schemas.FEED_KEYS[feed]).write.parquet(keyed[feed])
    return keyed


def write_minute_tables(spark: SparkSession, feeds: MarketFeeds, out_dir: str) -> dict[str, str]:
    """Writes the four minute metric tables and the joined minute panel."""
    tables = {
        "minute_trades": m.minute_trades(feeds.trades),
        "spreads": m.minute_spreads(feeds.quotes),
        "book_imbalance": m.book_imbalance(feeds.depth),
        "rolling_vol_5m": m.rolling_vol_5m(m.minute_close(feeds.tickers)),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out_dir}/{name}"
        df.write.parquet(paths[name])
    stored = {name: spark.read.parquet(p) for name, p in paths.items()}
    joined = m.features_minute(stored["minute_trades"], stored["book_imbalance"], stored["spreads"], stored["rolling_vol_5m"])
    paths["features_minute"] = f"{out_dir}/features_minute"
    joined.write.parquet(paths["features_minute"])
    return paths


def frames_to_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw frames to the exported matrix: decode, deduplicate, minute tables, features."""
    run = fresh_dir(spark, "frames_pipeline")
    decoded = write_feed_tables(read_frames(spark, data_dir), f"{run}/decoded")
    keyed = keyed_tables_from_decoded(spark, decoded, f"{run}/keyed")
    feeds = MarketFeeds(
        trades=spark.read.parquet(keyed["trade"]),
        quotes=spark.read.parquet(keyed["bookTicker"]),
        depth=spark.read.parquet(keyed["depth"]),
        tickers=spark.read.parquet(keyed["ticker"]),
    )
    write_minute_tables(spark, feeds, f"{run}/minutes")
    paths = export_with_manifest(spark, matrix_from_feeds(feeds), f"{run}/matrix")
    return spark.read.parquet(paths["parquet"]).orderBy(*K)


def upsert_minutes(stored: DataFrame | None, fresh: DataFrame, keys=tuple(K)) -> DataFrame:
    """Fresh rows replace stored rows with the same minute key; other stored rows stay."""
    if stored is None:
        return fresh
    return stored.join(fresh.select(*keys), list(keys), "left_anti").unionByName(fresh)


def refresh_minute_store(spark: SparkSession, feeds: MarketFeeds, store_dir: str | None, out_dir: str) -> dict[str, str]:
    """Recomputes the minute tables from ``feeds`` and upserts them into the
    store at ``store_dir`` (if any), writing the merged tables to ``out_dir``.

    The store is never overwritten in place: each refresh writes a new
    version that later refreshes read."""
    fresh_paths = write_minute_tables(spark, feeds, f"{out_dir}/fresh")
    merged = {}
    for name in MINUTE_TABLES:
        fresh = spark.read.parquet(fresh_paths[name])
        stored_path = f"{store_dir}/{name}" if store_dir else None
        stored = spark.read.parquet(stored_path) if stored_path and path_exists(spark, stored_path) else None
        merged[name] = f"{out_dir}/{name}"
        upsert_minutes(stored, fresh).write.parquet(merged[name])
    return merged


def latest_store_version(spark: SparkSession, store_root: str) -> str | None:
    """The newest complete version folder under ``store_root``, if any."""
    if not path_exists(spark, store_root):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(store_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(
        st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory() and st.getPath().getName().startswith("v-")
    )
    for name in reversed(versions):
        if path_exists(spark, f"{store_root}/{name}/features_minute/_SUCCESS"):
            return f"{store_root}/{name}"
    return None


def refresh_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputes the minute tables from the loaded tick tables and upserts
    them into the stored minute tables of this data folder; returns the
    stored features_minute.

    The store keeps versions: a refresh reads the newest complete version,
    replaces the minutes it recomputed, keeps all other stored minutes and
    writes the result as the next version."""
    store_root = f"{work_dir(spark)}/minute_store/{uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip('/')).hex}"
    previous = latest_store_version(spark, store_root)
    version = f"{store_root}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    merged = refresh_minute_store(spark, market_feeds(spark, data_dir), previous, version)
    return spark.read.parquet(merged["features_minute"])
