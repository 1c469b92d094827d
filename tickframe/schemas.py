"""Declared schemas of every feed and output table.

Nothing is inferred: files are read with these schemas so that a change in
the data surfaces as nulls or errors instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, D, B = StringType(), LongType(), DoubleType(), BooleanType()


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


RECV = (("recv_unix", D), ("recv_iso", S))

# Raw socket frames as recorded: position in the log, arrival time, JSON text.
FRAMES = StructType(
    [
        StructField("frame_offset", L, False),
        StructField("recv_ts", TimestampType(), False),
        StructField("value", S, False),
    ]
)

# Column layouts of the feeds; flags are text in staging and boolean once loaded.
_TRADE_COLS = (
    ("event_type", S), ("event_time", L), ("symbol", S), ("trade_id", L),
    ("price", D), ("quantity", D), ("buyer_order_id", L), ("seller_order_id", L),
    ("trade_time", L),
)
_AGG_TRADE_COLS = (
    ("event_type", S), ("event_time", L), ("symbol", S), ("aggregate_trade_id", L),
    ("price", D), ("quantity", D), ("first_trade_id", L), ("last_trade_id", L),
    ("trade_time", L),
)
_KLINE_HEAD = (
    ("event_type", S), ("event_time", L), ("symbol", S), ("kline_start_time", L),
    ("kline_close_time", L), ("symbol2", S), ("interval", S), ("first_trade_id", L),
    ("last_trade_id", L), ("open_price", D), ("close_price", D), ("high_price", D),
    ("low_price", D), ("base_asset_volume", D), ("number_of_trades", L),
)
_KLINE_TAIL = (
    ("quote_asset_volume", D), ("taker_buy_base_asset_volume", D),
    ("taker_buy_quote_asset_volume", D),
)
_TICKER_COLS = (
    ("event_type", S), ("event_time", L), ("symbol", S), ("price_change", D),
    ("price_change_percent", D), ("weighted_average_price", D), ("prev_close_price", D),
    ("last_price", D), ("last_quantity", D), ("best_bid_price", D),
    ("best_bid_quantity", D), ("best_ask_price", D), ("best_ask_quantity", D),
    ("open_price", D), ("high_price", D), ("low_price", D),
    ("total_traded_base_asset_volume", D), ("total_traded_quote_asset_volume", D),
    ("statistics_open_time", L), ("statistics_close_time", L), ("first_trade_id", L),
    ("last_trade_id", L), ("total_number_of_trades", L),
)
_BOOK_TICKER_COLS = (
    ("order_book_update_id", L), ("symbol", S), ("best_bid_price", D),
    ("best_bid_qty", D), ("best_ask_price", D), ("best_ask_qty", D),
)
_DEPTH_COLS = (
    ("event_type", S), ("event_time", L), ("symbol", S), ("first_update_id", L),
    ("final_update_id", L), ("price", D), ("qty", D), ("side", S),
)


def _feed(flag_type, *parts):
    cols = []
    for part in parts:
        if part == "FLAG_M":
            cols.append(("is_the_buyer_the_market_maker", flag_type))
        elif part == "FLAG_X":
            cols.append(("is_this_kline_closed", flag_type))
        else:
            cols.extend(part)
    return _struct(*cols, *RECV)


# Staged feeds: one row per received message (or depth level), flags as text.
STAGED = {
    "trade": _feed(S, _TRADE_COLS, "FLAG_M"),
    "agg_trade": _feed(S, _AGG_TRADE_COLS, "FLAG_M"),
    "kline": _feed(S, _KLINE_HEAD, "FLAG_X", _KLINE_TAIL),
    "ticker": _feed(S, _TICKER_COLS),
    "bookTicker": _feed(S, _BOOK_TICKER_COLS),
    "depth": _feed(S, _DEPTH_COLS),
}

# Typed feeds as decoded from frames or loaded into keyed tables: flags boolean.
TYPED = {
    "trade": _feed(B, _TRADE_COLS, "FLAG_M"),
    "agg_trade": _feed(B, _AGG_TRADE_COLS, "FLAG_M"),
    "kline": _feed(B, _KLINE_HEAD, "FLAG_X", _KLINE_TAIL),
    "ticker": _feed(B, _TICKER_COLS),
    "bookTicker": _feed(B, _BOOK_TICKER_COLS),
    "depth": _feed(B, _DEPTH_COLS),
}

# Staged table file names of each feed.
STAGED_TABLE = {
    "trade": "trades",
    "agg_trade": "agg_trades",
    "kline": "candles",
    "ticker": "tickers",
    "bookTicker": "book_tickers",
    "depth": "depth_levels",
}

# The eight loaded feeds and the natural key of each keyed tick table.
FEEDS = ("agg_trade", "trade", "klines1", "klines3", "klines5", "ticker", "bookTicker", "depth")
FEED_KEYS = {
    "trade": ("symbol", "trade_id"),
    "agg_trade": ("symbol", "aggregate_trade_id"),
    "klines1": ("symbol", "event_time"),
    "klines3": ("symbol", "event_time"),
    "klines5": ("symbol", "event_time"),
    "ticker": ("symbol", "event_time"),
    "bookTicker": ("symbol", "order_book_update_id"),
    "depth": ("symbol", "final_update_id", "price", "side"),
}


def layout(feed: str) -> str:
    """The column layout shared by a feed: the three candle feeds share one."""
    return "kline" if feed.startswith("klines") else feed


FLAG_COLUMNS = ("is_the_buyer_the_market_maker", "is_this_kline_closed")

# The minute key of every aggregated table.
MINUTE_KEY = ("symbol", "bucket_ms")

# The 30 feature columns of the labelled matrix, in output order.
FEATURE_COLS = (
    "n_trades", "qty_sum", "vwap", "imb", "spread", "mid", "vol5m", "last_price",
    "spread_bp", "d_spread_bp", "quote_staleness_ms",
    "ret_1m", "ret_2m", "ret_5m",
    "rv_3m", "rv_10m",
    "taker_imb", "taker_qty_tot", "taker_qty_z_30",
    "depth_imb_top1", "microprice_premium_bp", "vwap_premium_bp",
    "d_imb_1m", "imb_z_30", "spread_z_30", "qty_sum_z_30",
    "min_sin", "min_cos", "hour_sin", "hour_cos",
)
LABEL_COL = "direction_next_30s"
INDEX_COLS = MINUTE_KEY
INTEGER_FEATURES = ("quote_staleness_ms",)

FEATURE_MATRIX = _struct(
    ("symbol", S), ("bucket_ms", L),
    *[(c, L if c in INTEGER_FEATURES else D) for c in FEATURE_COLS],
    (LABEL_COL, ByteType()),
)
