"""Minute-metric jobs over the keyed tick tables of a data folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import minute as m
from tickframe.operators.ticks import VALIDITY
from tickframe.plans.load import load_feed
from tickframe.workspace import fresh_dir, save_and_reload


@dataclass(frozen=True)
class MarketFeeds:
    """The four keyed feeds the analytics read (lazy DataFrames)."""

    trades: DataFrame
    quotes: DataFrame
    depth: DataFrame
    tickers: DataFrame


def market_feeds(spark: SparkSession, data_dir: str) -> MarketFeeds:
    return MarketFeeds(
        trades=load_feed(spark, data_dir, "trade"),
        quotes=load_feed(spark, data_dir, "bookTicker"),
        depth=load_feed(spark, data_dir, "depth"),
        tickers=load_feed(spark, data_dir, "ticker"),
    )


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return save_and_reload(df, fresh_dir(spark, name))


def valid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows in the keyed table and rows passing the feed's validity rule."""
    parts = []
    for feed, rule in VALIDITY.items():
        loaded = load_feed(spark, data_dir, feed)
        valid_ids = rule(loaded).select(F.lit(1).alias("_v"))
        parts.append(loaded.select(F.lit(feed).alias("feed"), F.lit(1).alias("n"), F.lit(0).alias("v")))
        parts.append(valid_ids.select(F.lit(feed).alias("feed"), F.lit(0).alias("n"), F.lit(1).alias("v")))
    return reduce(DataFrame.unionByName, parts).groupBy("feed").agg(
        F.sum("n").cast("long").alias("n_loaded"), F.sum("v").cast("long").alias("n_valid")
    )


def minute_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded trade with its receive millisecond and receive-time minute."""
    return m.minute_bucket(load_feed(spark, data_dir, "trade"))


def minute_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the minute_trades table."""
    return write_table(spark, m.minute_trades(load_feed(spark, data_dir, "trade")), "minute_trades")


def five_minute_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade metrics with five-minute buckets."""
    return m.minute_trades(load_feed(spark, data_dir, "trade"), width_ms=300_000)


def minute_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the spreads table."""
    return write_table(spark, m.minute_spreads(load_feed(spark, data_dir, "bookTicker")), "spreads")


def book_imbalance_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the book_imbalance table."""
    return write_table(spark, m.book_imbalance(load_feed(spark, data_dir, "depth")), "book_imbalance")


def depth_last_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid depth levels in each minute's last-second band."""
    return m.depth_last_second(load_feed(spark, data_dir, "depth"))


def minute_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.minute_close(load_feed(spark, data_dir, "ticker"))


def taker_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.taker_flow(load_feed(spark, data_dir, "trade"))


def top_of_book_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.top_of_book_qty(load_feed(spark, data_dir, "bookTicker"))


def minute_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.minute_returns(m.minute_close(load_feed(spark, data_dir, "ticker")))


def rolling_vol_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the rolling_vol_5m table."""
    closes = m.minute_close(load_feed(spark, data_dir, "ticker"))
    return write_table(spark, m.rolling_vol_5m(closes), "rolling_vol_5m")


def minute_tables(feeds: MarketFeeds) -> dict[str, DataFrame]:
    """The four minute metric tables (lazy)."""
    return {
        "minute_trades": m.minute_trades(feeds.trades),
        "spreads": m.minute_spreads(feeds.quotes),
        "book_imbalance": m.book_imbalance(feeds.depth),
        "rolling_vol_5m": m.rolling_vol_5m(m.minute_close(feeds.tickers)),
    }


def minute_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes with a trade, quote or close metric."""
    t = minute_tables(market_feeds(spark, data_dir))
    return m.minute_universe(t["minute_trades"], t["spreads"], t["rolling_vol_5m"])


def features_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the features_minute table."""
    t = minute_tables(market_feeds(spark, data_dir))
    joined = m.features_minute(t["minute_trades"], t["book_imbalance"], t["spreads"], t["rolling_vol_5m"])
    return write_table(spark, joined, "features_minute")
