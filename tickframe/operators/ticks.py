"""Validity rules and receive-time buckets of the tick feeds.

All analytics use receive time: ``ts_ms`` is ``recv_unix * 1000`` truncated
and ``bucket_ms`` the start of its minute. Exchange times play no part."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.functions.scalar import MINUTE_MS, bucket_start, flag_from_text, positive, receive_ms

SIDES = ("bid", "ask")
VALID_SIDE = "side IN ('bid', 'ask')"


def with_receive_bucket(df: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """Adds ``ts_ms`` and ``bucket_ms`` (bucket of ``width_ms``)."""
    ts = receive_ms()
    return df.selectExpr("*", f"{ts} AS ts_ms", f"{bucket_start(ts, width_ms)} AS bucket_ms")


def flags_to_boolean(df: DataFrame, columns=("is_the_buyer_the_market_maker", "is_this_kline_closed")) -> DataFrame:
    """Staged ``True`` / ``False`` text flags become booleans; other text null."""
    types = dict(df.dtypes)
    todo = [c for c in columns if types.get(c) == "string"]
    if not todo:
        return df
    return df.selectExpr(*[f"{flag_from_text(f'`{c}`')} AS `{c}`" if c in todo else f"`{c}`" for c in types])


def check_depth_side(depth: DataFrame) -> DataFrame:
    """Depth rows whose side is exactly ``bid`` or ``ask`` (case-sensitive)."""
    return depth.where(VALID_SIDE)


def valid_trades(trades: DataFrame) -> DataFrame:
    return trades.where(f"{positive('price')} AND {positive('quantity')}")


def valid_quotes(quotes: DataFrame) -> DataFrame:
    """Both prices positive; crossed and locked quotes pass."""
    return quotes.where(f"{positive('best_bid_price')} AND {positive('best_ask_price')}")


def valid_depth(depth: DataFrame) -> DataFrame:
    return depth.where(f"{positive('qty')} AND {VALID_SIDE}")


def valid_tickers(tickers: DataFrame) -> DataFrame:
    return tickers.where(positive("last_price"))


VALIDITY = {
    "trade": valid_trades,
    "bookTicker": valid_quotes,
    "depth": valid_depth,
    "ticker": valid_tickers,
}
