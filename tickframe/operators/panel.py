"""The minute panel: minute metrics, the horizon mid and the label.

The panel has one row per minute of the universe (minutes with a trade, a
quote or a close). All its sources are minute tables, merged with a single
shuffle (see ``merge_minute_tables``)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.functions.scalar import MINUTE_MS, direction, receive_ms
from tickframe.operators.minute import (
    K,
    VWAP,
    _agg,
    book_imbalance,
    last_quote,
    merge_minute_tables,
    minute_close,
    rolling_vol_5m,
    spread_columns,
    trade_stats,
)
from tickframe.operators.ticks import valid_quotes

FEATURES_MINUTE_COLS = ("n_trades", "qty_sum", "vwap", "imb", "spread", "mid", "vol5m")
BASE_PANEL_COLS = FEATURES_MINUTE_COLS + ("last_price", "src_ts_ms")
ENRICHED_PANEL_COLS = BASE_PANEL_COLS + (
    "mid_plus_30s", "taker_buy_qty", "taker_sell_qty", "bid_qty", "ask_qty",
)


def horizon_mid(
    quotes: DataFrame,
    horizon_ms: int = 30_000,
    start_offset_ms: int = 0,
    width_ms: int = MINUTE_MS,
    name: str = "mid_plus_30s",
) -> DataFrame:
    """As-of lookup of a future mid for every minute bucket.

    For bucket ``b`` the window is ``b + start_offset_ms < ts_ms <= b +
    start_offset_ms + horizon_ms``; the quote with the greatest ``ts_ms`` (ties
    to the greatest update id) gives the mid. Instead of a range join, every
    quote is keyed to the buckets whose window holds it: exactly one when the
    horizon is at most the bucket width, a short ``sequence`` otherwise. Then
    one aggregate per bucket picks the latest quote. Crossed quotes count."""
    q = valid_quotes(quotes).selectExpr(
        "symbol", "order_book_update_id", f"{receive_ms()} AS ts_ms",
        "(best_bid_price + best_ask_price) / 2D AS mid",
    )
    shifted = f"(ts_ms - {start_offset_ms + 1}L)"
    latest = f"({shifted} - pmod({shifted}, {width_ms}L))"
    if horizon_ms <= width_ms:
        keyed = q.selectExpr("*", f"{latest} AS bucket_ms").where(
            f"ts_ms - bucket_ms - {start_offset_ms}L <= {horizon_ms}L"
        )
    else:
        lowest = f"(ts_ms - {start_offset_ms + horizon_ms}L)"
        earliest = f"({lowest} + pmod(-{lowest}, {width_ms}L))"
        keyed = q.selectExpr("*", f"explode(sequence({earliest}, {latest}, {width_ms}L)) AS bucket_ms")
    chosen = _agg(keyed, K, "max(struct(ts_ms, order_book_update_id, mid)) AS h")
    return chosen.selectExpr(*K, f"h.mid AS {name}")


def minute_panel(
    trades: DataFrame,
    quotes: DataFrame,
    depth: DataFrame,
    tickers: DataFrame,
    horizon_ms: int = 30_000,
    enriched: bool = True,
) -> DataFrame:
    """The minute panel from the four keyed feeds.

    Columns: the features_minute metrics, ``last_price`` (the minute close)
    and ``src_ts_ms`` of the chosen quote; when ``enriched``, also the
    horizon mid, taker buy and sell volume and top-of-book sizes. Null where
    a source has no row."""
    trade_part = trade_stats(trades).selectExpr(
        *K, "n_trades", "qty_sum", VWAP, "taker_buy_qty", "taker_sell_qty"
    )
    quote_part = last_quote(quotes).selectExpr(
        *K, *spread_columns(), "best_bid_qty AS bid_qty", "best_ask_qty AS ask_qty"
    )
    close_part = rolling_vol_5m(minute_close(tickers)).selectExpr(*K, "vol5m", "px_close AS last_price")
    parts = [
        (trade_part, True),
        (book_imbalance(depth).select(*K, "imb"), False),
        (quote_part, True),
        (close_part, True),
    ]
    if not enriched:
        return merge_minute_tables(parts).select(*K, *BASE_PANEL_COLS)
    parts.append((horizon_mid(quotes, horizon_ms), False))
    return merge_minute_tables(parts).select(*K, *ENRICHED_PANEL_COLS)


def universe_with(
    trades: DataFrame, quotes: DataFrame, tickers: DataFrame, extra: DataFrame, quote_cols: tuple[str, ...] = ()
) -> DataFrame:
    """``extra`` (keyed by minute) on the minute universe: minutes with a
    valid trade, quote or close; null where ``extra`` has no row."""
    quote_part = last_quote(quotes).selectExpr(*K, *spread_columns()).select(*K, *quote_cols)
    parts = [
        (trade_stats(trades).select(*K), True),
        (quote_part, True),
        (minute_close(tickers).select(*K), True),
        (extra, False),
    ]
    return merge_minute_tables(parts)


def labelled_panel(panel: DataFrame, later: str = "mid_plus_30s", label: str = "direction_next_30s") -> DataFrame:
    """Minutes with both a mid and a horizon mid, labelled with the sign of the change.

    The label is computed before any lag, so later frames count these rows only."""
    kept = panel.where(f"mid IS NOT NULL AND {later} IS NOT NULL")
    return kept.selectExpr("*", f"{direction(later, 'mid')} AS {label}")
