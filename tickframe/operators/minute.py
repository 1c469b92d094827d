"""Per-minute metrics keyed by ``(symbol, bucket_ms)``.

Inputs are keyed (deduplicated) tick tables with typed flags. Each metric is
one aggregation over its feed, so one shuffle on the minute key; Spark
combines partial aggregates map-side, which keeps a hot symbol from
overloading a single task. "Last tick of the minute" is a ``max`` over a
struct that starts with the ordering fields, which replaces the
aggregate-then-self-join of a row store with a single aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.scalar import MINUTE_MS, safe_div
from tickframe.functions.windows import simple_return, trailing_mean_abs
from tickframe.operators.ticks import (
    valid_depth,
    valid_quotes,
    valid_tickers,
    valid_trades,
    with_receive_bucket,
)
from tickframe.schemas import MINUTE_KEY

K = list(MINUTE_KEY)
MAKER_FLAG = "is_the_buyer_the_market_maker"


def _agg(df: DataFrame, keys: list[str], *exprs: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.expr(e) for e in exprs])


def minute_bucket(trades: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """Each trade's receive millisecond and the receive-time bucket it falls in."""
    return with_receive_bucket(trades, width_ms).select("symbol", "trade_id", "ts_ms", "bucket_ms")


def trade_stats(trades: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """One aggregate over valid trades serving both the minute trade metrics
    and the taker flow: count, volume, price x volume, first and last receive
    time, and volume by aggressor side (buyer-is-maker false is a taker buy)."""
    t = with_receive_bucket(valid_trades(trades), width_ms)
    return _agg(
        t, K,
        "count(1) AS n_trades",
        "sum(quantity) AS qty_sum",
        "sum(price * quantity) AS notional",
        "min(ts_ms) AS first_ts_ms",
        "max(ts_ms) AS last_ts_ms",
        f"sum(CASE WHEN {MAKER_FLAG} = FALSE THEN quantity ELSE 0D END) AS taker_buy_qty",
        f"sum(CASE WHEN {MAKER_FLAG} = TRUE THEN quantity ELSE 0D END) AS taker_sell_qty",
    )


VWAP = f"{safe_div('notional', 'qty_sum')} AS vwap"


def minute_trades_from_stats(stats: DataFrame) -> DataFrame:
    return stats.selectExpr(*K, "n_trades", "qty_sum", VWAP, "first_ts_ms", "last_ts_ms")


def minute_trades(trades: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """Trade count, volume, VWAP and first/last receive time per bucket."""
    return minute_trades_from_stats(trade_stats(trades, width_ms))


def taker_flow_from_stats(stats: DataFrame) -> DataFrame:
    return stats.selectExpr(*K, "taker_buy_qty", "taker_sell_qty", "n_trades AS trade_count")


def taker_flow(trades: DataFrame) -> DataFrame:
    """Taker buy and sell volume and the count of valid trades per minute."""
    return taker_flow_from_stats(trade_stats(trades))


def last_quote(quotes: DataFrame) -> DataFrame:
    """The minute's last valid quote: greatest ``ts_ms``, ties to the greatest update id."""
    q = with_receive_bucket(valid_quotes(quotes))
    chosen = (
        "max(struct(ts_ms, order_book_update_id, best_bid_price, best_ask_price, "
        "best_bid_qty, best_ask_qty)) AS q"
    )
    return _agg(q, K, chosen).selectExpr(*K, "q.*")


def spread_columns() -> list[str]:
    """Spread, mid and source time of the chosen quote; spread and mid are
    null when it is crossed (ask below bid), with no fallback."""
    uncrossed = "best_ask_price >= best_bid_price"
    return [
        f"CASE WHEN {uncrossed} THEN best_ask_price - best_bid_price END AS spread",
        f"CASE WHEN {uncrossed} THEN (best_ask_price + best_bid_price) / 2D END AS mid",
        "ts_ms AS src_ts_ms",
    ]


def spreads_from_last_quote(last: DataFrame) -> DataFrame:
    return last.selectExpr(*K, "best_bid_price AS best_bid", "best_ask_price AS best_ask", *spread_columns())


def minute_spreads(quotes: DataFrame) -> DataFrame:
    return spreads_from_last_quote(last_quote(quotes))


def top_of_book_from_last_quote(last: DataFrame) -> DataFrame:
    return last.selectExpr(*K, "best_bid_qty AS bid_qty", "best_ask_qty AS ask_qty")


def top_of_book_qty(quotes: DataFrame) -> DataFrame:
    """Bid and ask sizes on the minute's last valid quote."""
    return top_of_book_from_last_quote(last_quote(quotes))


def minute_close(tickers: DataFrame) -> DataFrame:
    """The last positive ``last_price`` of the minute (ties to the greatest event time)."""
    t = with_receive_bucket(valid_tickers(tickers))
    return _agg(t, K, "max(struct(ts_ms, event_time, last_price)) AS c").selectExpr(*K, "c.last_price AS px_close")


def minute_returns(closes: DataFrame) -> DataFrame:
    """Simple return over the symbol's previous close row, however far back."""
    return closes.selectExpr(*K, "px_close", f"{simple_return('px_close')} AS ret")


def rolling_vol_5m(closes: DataFrame, rows: int = 5) -> DataFrame:
    """Close, simple return and the mean absolute return of the last ``rows`` rows."""
    return minute_returns(closes).selectExpr("*", f"{trailing_mean_abs('ret', rows)} AS vol5m")


def _valid_depth_bucketed(depth: DataFrame) -> DataFrame:
    return with_receive_bucket(valid_depth(depth))


def book_imbalance(depth: DataFrame, lookback_ms: int = 1000) -> DataFrame:
    """Bid versus ask update volume over the ``lookback_ms`` band ending at the
    minute's last valid depth update.

    Levels are first summed per receive millisecond (map-side combined), so
    the per-minute window sees at most one row per millisecond of the minute
    no matter how many levels a hot symbol sends."""
    d = _valid_depth_bucketed(depth)
    per_ms = _agg(
        d, K + ["ts_ms"],
        "sum(CASE WHEN side = 'bid' THEN qty ELSE 0D END) AS bid_qty",
        "sum(CASE WHEN side = 'ask' THEN qty ELSE 0D END) AS ask_qty",
    )
    band = per_ms.selectExpr("*", "max(ts_ms) OVER (PARTITION BY symbol, bucket_ms) AS last_ts_ms").where(
        f"ts_ms > last_ts_ms - {lookback_ms}"
    )
    sums = _agg(
        band, K,
        "sum(bid_qty) AS bid_qty_1s",
        "sum(ask_qty) AS ask_qty_1s",
        "max(last_ts_ms) AS last_ts_ms",
    )
    imb = safe_div("(bid_qty_1s - ask_qty_1s)", "(bid_qty_1s + ask_qty_1s)")
    return sums.selectExpr(*K, "bid_qty_1s", "ask_qty_1s", f"{imb} AS imb", "last_ts_ms")


def depth_last_second(depth: DataFrame, lookback_ms: int = 1000) -> DataFrame:
    """The valid depth rows inside each minute's last ``lookback_ms`` band."""
    d = _valid_depth_bucketed(depth)
    last = _agg(d, K, "max(ts_ms) AS last_ts_ms")
    return (
        d.join(last, K)
        .where(f"ts_ms > last_ts_ms - {lookback_ms}")
        .select("symbol", "final_update_id", "price", "side", "qty", "ts_ms", "bucket_ms", "last_ts_ms")
    )


def minute_universe(*keyed: DataFrame) -> DataFrame:
    """Distinct minute keys present in any of the given tables."""
    return reduce(DataFrame.unionByName, [t.select(*K) for t in keyed]).distinct()


def merge_minute_tables(parts: list[tuple[DataFrame, bool]]) -> DataFrame:
    """Outer-merge minute tables on ``(symbol, bucket_ms)`` with one shuffle.

    Each part holds at most one row per minute. Parts flagged True define
    the minute universe; the others only add columns to it. Instead of a
    chain of joins, the parts are aligned to one schema, unioned and reduced
    by a single hash aggregate."""
    part_types = [dict(df.dtypes) for df, _ in parts]
    types: dict[str, str] = {}
    for t in part_types:
        for name, dtype in t.items():
            if name not in K:
                types.setdefault(name, dtype)
    aligned = []
    for (df, defines), own in zip(parts, part_types):
        aligned.append(
            df.selectExpr(
                *K,
                *[f"`{c}`" if c in own else f"CAST(NULL AS {t}) AS `{c}`" for c, t in types.items()],
                f"{'TRUE' if defines else 'FALSE'} AS _in_universe",
            )
        )
    merged = _agg(
        reduce(DataFrame.unionByName, aligned), K,
        *[f"max(`{c}`) AS `{c}`" for c in types], "max(_in_universe) AS _in_universe",
    )
    return merged.where("_in_universe").drop("_in_universe")


def features_minute(
    trades_minute: DataFrame, imbalance: DataFrame, spreads: DataFrame, rolling_vol: DataFrame
) -> DataFrame:
    """The four minute metrics on the minute universe; absent metrics stay null."""
    merged = merge_minute_tables(
        [
            (trades_minute.select(*K, "n_trades", "qty_sum", "vwap"), True),
            (imbalance.select(*K, "imb"), False),
            (spreads.select(*K, "spread", "mid"), True),
            (rolling_vol.select(*K, "vol5m"), True),
        ]
    )
    return merged.select(*K, "n_trades", "qty_sum", "vwap", "imb", "spread", "mid", "vol5m")
