"""The standing store of tick tables and minute tables, kept by receive day.

Loading is insert-or-ignore over all days: a stored key keeps its row, whatever
day a copy arrives. An index holds, for every block of neighbouring ids, the days
that have keys in it, so that a load only looks at those days, and only adds
files to the days of its new rows. A receive-time minute lies in one day, so the
minute tables are refreshed day by day too."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickframe import schemas
from tickframe.operators import minute as m
from tickframe.operators.dedup import insert_ignore
from tickframe.operators.ticks import check_depth_side, flags_to_boolean
from tickframe.sources.day_tables import DAY, DayTable, receive_day

#: Neighbouring ids that share an entry of the index: numbers, or milliseconds.
BLOCK_IDS = 10_000
BLOCK_MS = 600_000
#: Feeds loaded at the same time.
PARALLEL_FEEDS = 4

_INDEX = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("id_block", T.LongType())])

#: The minute tables kept by day: the feed each is made from, and how.
MINUTE_METRICS = {
    "minute_trades": ("trade", m.minute_trades),
    "spreads": ("bookTicker", m.minute_spreads),
    "book_imbalance": ("depth", m.book_imbalance),
    "minute_close": ("ticker", m.minute_close),
}


def id_block(feed: str) -> str:
    """The block of a row's id, the part of its key that follows the symbol."""
    column = schemas.FEED_KEYS[feed][1]
    return f"`{column}` div {BLOCK_MS if column == 'event_time' else BLOCK_IDS} AS id_block"


class TickStore:
    """Eight keyed tick tables and their minute tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def ticks(self, feed: str) -> DayTable:
        return DayTable(self.spark, f"{self.root}/ticks/{feed}", schemas.TYPED[schemas.layout(feed)])

    def _index(self, feed: str) -> DayTable:
        return DayTable(self.spark, f"{self.root}/index/{feed}", _INDEX)

    def days_of_keys(self, rows: DataFrame, feed: str) -> list[str]:
        """The stored days that may hold a key of ``rows``."""
        wanted = rows.selectExpr("symbol", id_block(feed)).distinct()
        days = self._index(feed).read().join(wanted, ["symbol", "id_block"], "left_semi").select(DAY).distinct()
        return sorted(str(row[0]) for row in days.collect())

    def load(self, feed: str, staged: DataFrame) -> list[str]:
        """Adds the staged rows of ``feed`` whose key isn't stored yet, the
        earliest-received copy of each; returns the days that got rows.

        ``staged`` is read for its keys first and then for its rows."""
        keys, table = schemas.FEED_KEYS[feed], self.ticks(feed)
        seen = table.version()
        rows = check_depth_side(staged) if feed == "depth" else staged
        stored = table.read(self.days_of_keys(rows, feed), seen) if seen.days else None
        fresh = flags_to_boolean(insert_ignore(stored, rows, keys))
        batch, days = table.add_batch(fresh.selectExpr("*", f"{receive_day()} AS {DAY}"))
        if not days:
            return []
        # The index goes first: an entry too many is harmless, one too few would hide a key.
        self._index(feed).write(table.read_batch(batch, days).selectExpr("symbol", id_block(feed), DAY).distinct())
        return table.publish(batch, days, seen)

    def load_all(self, staged: dict[str, DataFrame]) -> dict[str, list[str]]:
        """Loads the staged rows of each feed; returns the days that got rows, by feed."""
        with ThreadPoolExecutor(PARALLEL_FEEDS) as pool:
            return dict(zip(staged, pool.map(self.load, staged, staged.values())))

    def staging(self, layout: str) -> DayTable:
        """What was staged last, in the columns of ``layout``."""
        return DayTable(self.spark, f"{self.root}/staging/{layout}", schemas.STAGED[layout])

    def stage(self, staged: dict[str, DataFrame]) -> None:
        """Replaces what was staged, for each layout. It is only read whole, so
        it isn't split by day: rows are written as they are read."""

        def replace(layout: str) -> None:
            table = self.staging(layout)
            undated = staged[layout].selectExpr("*", f"CAST(NULL AS DATE) AS {DAY}")
            table.write(undated, replace=table.version().days, rebalance=False)

        with ThreadPoolExecutor(PARALLEL_FEEDS) as pool:
            list(pool.map(replace, staged))

    def minutes(self, name: str) -> DayTable:
        feed, metric = MINUTE_METRICS[name]
        return DayTable(self.spark, f"{self.root}/minutes/{name}", metric(self.ticks(feed).read([])).schema)

    def refresh_minutes(self, touched: dict[str, Iterable[str]]) -> None:
        """Recomputes the minute tables of the touched days of each feed."""

        def refresh(name: str) -> None:
            feed, metric = MINUTE_METRICS[name]
            if days := list(touched.get(feed, ())):
                fresh = metric(self.ticks(feed).read(days)).selectExpr("*", f"{receive_day('bucket_ms')} AS {DAY}")
                self.minutes(name).write(fresh, replace=days)

        with ThreadPoolExecutor(PARALLEL_FEEDS) as pool:
            list(pool.map(refresh, MINUTE_METRICS))

    def minute_panel(self) -> DataFrame:
        """One row per symbol and minute, from the stored minute tables."""
        trades, imbalance, spreads, closes = (self.minutes(name).read().drop(DAY) for name in ("minute_trades", "book_imbalance", "spreads", "minute_close"))
        return m.features_minute(trades, imbalance, spreads, m.rolling_vol_5m(closes))

    def summary(self) -> DataFrame:
        """Per feed and day: stored rows, first and last receive time."""
        parts = [self.ticks(feed).read().selectExpr(f"'{feed}' AS feed", DAY, "recv_unix") for feed in schemas.FEEDS]
        return self.spark.sql(
            f"SELECT feed, {DAY}, count(1) AS n_rows, min(recv_unix) AS min_recv_unix, max(recv_unix) AS max_recv_unix FROM {{ticks}} GROUP BY feed, {DAY}",
            ticks=reduce(DataFrame.unionByName, parts),
        )
