"""Landing CSV files: the recorder's append-only, header CSV copy of each feed.

Each feed is written in its fixed column order with a header row; flags are
the text ``True`` / ``False`` and nulls are empty fields. The text is
compressed with gzip; plain text is read as well. Depth goes to a bid file and
an ask file. Reading back is positional: the header is skipped
and each field is converted to its declared type, a field that does not
parse becoming null."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tickframe import schemas
from tickframe.functions.scalar import flag_from_text

# Landing file of each feed (candles by interval, depth by side).
LANDING_FILES = {
    "agg_trade": "aggTrade.csv",
    "trade": "trade.csv",
    "klines1": "kline1m.csv",
    "klines3": "kline3m.csv",
    "klines5": "kline5m.csv",
    "ticker": "ticker.csv",
    "bookTicker": "bookTicker.csv",
    "depth_bid": "events_bids.csv",
    "depth_ask": "events_asks.csv",
}


#: Keep spaces, quotes, line breaks and empty text (apart from null) as they are.
LOSSLESS_WRITE = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "compression": "gzip"}
LOSSLESS_READ = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\u0001null\u0001"}


def _text_flags(df: DataFrame) -> DataFrame:
    """Boolean flags back to ``True`` / ``False`` text (text flags are kept as they are)."""
    types = dict(df.dtypes)
    cols = []
    for c, t in types.items():
        if c in schemas.FLAG_COLUMNS and t == "boolean":
            cols.append(f"CASE WHEN `{c}` THEN 'True' WHEN NOT `{c}` THEN 'False' END AS `{c}`")
        else:
            cols.append(f"`{c}`")
    return df.selectExpr(*cols)


def write_landing(df: DataFrame, path: str, mode: str = "append") -> None:
    """Appends feed rows to a landing CSV with a header, in the feed's column order."""
    _text_flags(df).write.mode(mode).options(**LOSSLESS_WRITE).csv(path)


def write_landing_files(feeds: dict[str, DataFrame], landing_dir: str) -> dict[str, str]:
    """Writes the nine landing files from staged feeds keyed by layout
    (``trade``, ``agg_trade``, ``kline``, ``ticker``, ``bookTicker``, ``depth``)."""
    paths = {name: f"{landing_dir}/{file}" for name, file in LANDING_FILES.items()}
    write_landing(feeds["agg_trade"], paths["agg_trade"])
    write_landing(feeds["trade"], paths["trade"])
    for feed, first in (("klines1", "1"), ("klines3", "3"), ("klines5", "5")):
        write_landing(feeds["kline"].where(f"substring(interval, 1, 1) = '{first}'"), paths[feed])
    write_landing(feeds["ticker"], paths["ticker"])
    write_landing(feeds["bookTicker"], paths["bookTicker"])
    write_landing(feeds["depth"].where("side = 'bid'"), paths["depth_bid"])
    write_landing(feeds["depth"].where("side = 'ask'"), paths["depth_ask"])
    return paths


def read_landing(spark: SparkSession, path: str, layout: str, typed_flags: bool = False) -> DataFrame:
    """A landing CSV read by position into the staged types of ``layout``."""
    declared = schemas.STAGED[layout]
    as_text = StructType([StructField(f.name, StringType(), True) for f in declared.fields])
    raw = spark.read.schema(as_text).options(**LOSSLESS_READ).option("enforceSchema", True).csv(path)
    cols = []
    for f in declared.fields:
        if f.name in schemas.FLAG_COLUMNS and typed_flags:
            cols.append(f"{flag_from_text(f'`{f.name}`')} AS `{f.name}`")
        elif isinstance(f.dataType, StringType):
            cols.append(f"`{f.name}`")
        else:
            cols.append(f"try_cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`")
    return raw.selectExpr(*cols)


def stage_from_landing(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Staging contents loaded from landing files: one DataFrame per layout,
    the two depth files unioned (bids first). Each load replaces the previous staging."""
    candles = [read_landing(spark, paths[f], "kline") for f in ("klines1", "klines3", "klines5")]
    return {
        "agg_trade": read_landing(spark, paths["agg_trade"], "agg_trade"),
        "trade": read_landing(spark, paths["trade"], "trade"),
        "kline": reduce(DataFrame.unionByName, candles),
        "ticker": read_landing(spark, paths["ticker"], "ticker"),
        "bookTicker": read_landing(spark, paths["bookTicker"], "bookTicker"),
        "depth": read_landing(spark, paths["depth_bid"], "depth").unionByName(read_landing(spark, paths["depth_ask"], "depth")),
    }
