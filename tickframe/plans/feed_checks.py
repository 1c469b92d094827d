"""Checks of a recording: repeats, conflicts, gaps, delays and skipped ids of each feed, and candles against trades."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickframe import schemas
from tickframe.functions.scalar import receive_ms
from tickframe.operators import minute as m
from tickframe.operators.asof import SLICE_MS
from tickframe.operators.dedup import RECEIPT_ORDER, keys_present
from tickframe.operators.ticks import VALID_SIDE, valid_trades, with_receive_bucket
from tickframe.plans.duckdb_sql import LOADED_CANDLES, VALID_TRADES
from tickframe.plans.load import load_feed, staged_feeds
from tickframe.sources.tables import read_staged

#: The first and last id that a staged row of these feeds stands for.
ID_RANGES = {
    "trade": ("trade_id", "trade_id"),
    "agg_trade": ("aggregate_trade_id", "aggregate_trade_id"),
    "depth": ("first_update_id", "final_update_id"),
}
#: Ids of a symbol are put in order by tasks that cover this many ids each.
SLICE_IDS = 1_000_000

#: What ``candle_minute_check`` returns.
CANDLE_CHECK_SQL = f"""
WITH c AS (
    SELECT symbol, kline_start_time AS bucket_ms, close_price, number_of_trades, is_this_kline_closed,
           row_number() OVER (PARTITION BY symbol, kline_start_time ORDER BY event_time DESC) AS pick
    FROM ({LOADED_CANDLES}) WHERE feed = 'klines1' AND interval = '1m'
), t AS (SELECT symbol, bucket_ms, count(*) AS n, max(ROW(ts_ms, trade_id, price)) AS last FROM ({VALID_TRADES}) GROUP BY 1, 2)
SELECT symbol, bucket_ms, close_price AS candle_close, number_of_trades AS candle_trades, is_this_kline_closed AS candle_closed, coalesce(n, 0) AS n_trades,
       last[3] AS trade_close, close_price - last[3] AS close_diff, pick IS NULL OR number_of_trades > coalesce(n, 0) AS feed_gap
FROM (SELECT * FROM c WHERE pick = 1) FULL JOIN t USING (symbol, bucket_ms)
"""


_RECEIVED_IDS = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, symbol, {first} AS low, {last} AS high, CAST(trunc(recv_unix * 1000) AS BIGINT) AS ts_ms FROM {schemas.STAGED_TABLE[feed]} WHERE {first} <= {last}"
    for feed, (first, last) in ID_RANGES.items()
)
#: What ``missing_id_ranges`` returns.
MISSING_IDS_SQL = f"""
WITH received AS ({_RECEIVED_IDS}), reached AS (
    SELECT *, max(high) OVER (PARTITION BY feed, symbol ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far FROM received
), gaps AS (SELECT feed, symbol, so_far + 1 AS first_missing_id, low - 1 AS last_missing_id FROM reached WHERE low > so_far + 1)
SELECT *, (SELECT min(ts_ms) FROM received r WHERE r.feed = g.feed AND r.symbol = g.symbol AND high = first_missing_id - 1) AS before_ts_ms,
       (SELECT min(ts_ms) FROM received r WHERE r.feed = g.feed AND r.symbol = g.symbol AND low = last_missing_id + 1) AS after_ts_ms
FROM gaps g
"""


def _quality_sql(feed: str, table: str, where: str) -> str:
    """One feed's part of the report, with whole windows over each key and symbol."""
    keys = ", ".join(schemas.FEED_KEYS[feed])
    names = tuple(schemas.STAGED[schemas.layout(feed)].names)
    order = ", ".join(["recv_unix", "recv_iso", *(f"{c} NULLS FIRST" for c in names if c not in RECEIPT_ORDER)])
    content = ", ".join(c for c in names if c not in RECEIPT_ORDER)
    side = "coalesce(side IN ('bid', 'ask'), FALSE)" if feed == "depth" else "TRUE"
    event_time = "event_time" if "event_time" in names else "NULL::BIGINT"
    return f"""
    SELECT '{feed}' AS feed, symbol, any_value(n_staged) AS n_staged, any_value(n_rejected) AS n_rejected, count(ts_ms) AS n_loaded,
           any_value(n_staged) - any_value(n_rejected) - count(ts_ms) AS n_repeats, count(*) FILTER (WHERE n_contents > 1) AS n_conflicts,
           max(silence) AS max_silence_ms, avg(ts_ms - {event_time}) AS avg_delay_ms, max(ts_ms - {event_time}) AS max_delay_ms
    FROM (SELECT symbol, count(*) AS n_staged, count(*) FILTER (WHERE NOT {side}) AS n_rejected FROM {table} WHERE {where} GROUP BY 1)
    LEFT JOIN (
        SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY symbol ORDER BY ts_ms) AS silence FROM (
            SELECT *, CAST(trunc(recv_unix * 1000) AS BIGINT) AS ts_ms, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS pick,
                   count(DISTINCT ROW({content})) OVER (PARTITION BY {keys}) AS n_contents
            FROM {table} WHERE {where} AND {side}
        ) WHERE pick = 1
    ) USING (symbol) GROUP BY symbol"""


#: What ``feed_quality_report`` returns.
FEED_QUALITY_SQL = " UNION ALL ".join(
    _quality_sql(feed, schemas.STAGED_TABLE[schemas.layout(feed)], f"left(interval, 1) = '{feed[-1]}'" if feed.startswith("klines") else "TRUE") for feed in schemas.FEEDS
)


def feed_quality(staged: DataFrame, feed: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """One row per symbol of a staged feed.

    The longest silence is found within slices of time and between the edges of
    neighbouring slices, so a symbol's rows needn't meet in one task."""
    keys = ", ".join(f"`{k}`" for k in schemas.FEED_KEYS[feed])
    content = ", ".join(f"`{c}`" for c in staged.columns if c not in schemas.FEED_KEYS[feed] and c not in RECEIPT_ORDER)
    kept = VALID_SIDE if feed == "depth" else "TRUE"
    event_time = "event_time" if "event_time" in staged.columns else "CAST(NULL AS LONG)"
    first = "first.event_time" if "event_time" in staged.columns and "event_time" not in schemas.FEED_KEYS[feed] else event_time
    return staged.sparkSession.sql(
        f"""
        WITH counted AS (SELECT symbol, count(1) AS n_staged, count_if(NOT coalesce({kept}, FALSE)) AS n_rejected FROM {{staged}} GROUP BY symbol),
        loaded AS (
            SELECT {keys}, min(struct(recv_unix, recv_iso, {content})) AS first, NOT (min(struct({content})) <=> max(struct({content}))) AS differs
            FROM {{staged}} WHERE {kept} AND {keys_present(schemas.FEED_KEYS[feed])} GROUP BY {keys}
        ), timed AS (SELECT symbol, differs, {receive_ms('first.recv_unix')} AS ts_ms, {first} AS event_time FROM loaded),
        gaps AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY symbol, ts_ms div {slice_ms} ORDER BY ts_ms) AS gap FROM timed),
        slices AS (
            SELECT symbol, ts_ms div {slice_ms} AS slice, count(1) AS n, count_if(differs) AS n_conflicts, max(gap) AS gap, min(ts_ms) AS low, max(ts_ms) AS high,
                   sum(ts_ms - event_time) AS delay, count(event_time) AS n_delays, max(ts_ms - event_time) AS max_delay
            FROM gaps GROUP BY symbol, ts_ms div {slice_ms}
        ), joined AS (SELECT *, greatest(gap, low - lag(high) OVER (PARTITION BY symbol ORDER BY slice)) AS silence FROM slices),
        summed AS (
            SELECT symbol, sum(n) AS n_loaded, sum(n_conflicts) AS n_conflicts, max(silence) AS max_silence_ms,
                   CAST(sum(delay) AS DOUBLE) / nullif(sum(n_delays), 0) AS avg_delay_ms, max(max_delay) AS max_delay_ms
            FROM joined GROUP BY symbol
        )
        SELECT '{feed}' AS feed, c.symbol, n_staged, n_rejected, coalesce(n_loaded, 0L) AS n_loaded, n_staged - n_rejected - coalesce(n_loaded, 0L) AS n_repeats,
               coalesce(n_conflicts, 0L) AS n_conflicts, max_silence_ms, avg_delay_ms, max_delay_ms
        FROM counted c LEFT JOIN summed s ON c.symbol <=> s.symbol
        """,
        staged=staged,
    )


def candle_check(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """The last update of each one-minute candle beside the trades received in
    that minute. ``feed_gap`` marks minutes without a candle or with fewer
    trades than the candle counts."""
    last = candles.sparkSession.sql(
        """
        SELECT symbol, kline_start_time AS bucket_ms, TRUE AS has_candle, max(struct(event_time, close_price, number_of_trades, is_this_kline_closed)) AS c
        FROM {candles} WHERE interval = '1m' GROUP BY symbol, kline_start_time
        """,
        candles=candles,
    ).selectExpr("symbol", "bucket_ms", "has_candle", "c.close_price AS candle_close", "c.number_of_trades AS candle_trades", "c.is_this_kline_closed AS candle_closed")
    bucketed = with_receive_bucket(valid_trades(trades))
    traded = bucketed.sparkSession.sql(
        "SELECT symbol, bucket_ms, count(1) AS n_trades, max(struct(ts_ms, trade_id, price)).price AS trade_close FROM {trades} GROUP BY symbol, bucket_ms", trades=bucketed
    )
    return m.merge_minute_tables([(last, True), (traded, True)]).selectExpr(
        "symbol", "bucket_ms", "candle_close", "candle_trades", "candle_closed", "coalesce(n_trades, 0L) AS n_trades", "trade_close",
        "candle_close - trade_close AS close_diff", "has_candle IS NULL OR candle_trades > coalesce(n_trades, 0L) AS feed_gap",
    )


def missing_ids(staged: DataFrame, feed: str, slice_ids: int = SLICE_IDS) -> DataFrame:
    """Each unbroken run of ids that a staged feed skipped, per symbol, with the
    earliest receipt of the ids right before and after it.

    Ids are put in order within slices of ids. Each slice also gets the greatest
    id that earlier slices reach, so a symbol's rows needn't meet in one task."""
    first, last = ID_RANGES[feed]
    return staged.sparkSession.sql(
        f"""
        WITH starts AS (
            SELECT symbol, {first} AS low, {first} div {slice_ids} AS slice, max(struct({last} AS id, -{receive_ms()} AS earliest)) AS reach, min({receive_ms()}) AS ts_ms
            FROM {{staged}} WHERE {first} <= {last} GROUP BY symbol, {first}
        ), handed_on AS (
            SELECT symbol, slice, max(max(reach)) OVER (PARTITION BY symbol ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
            FROM starts GROUP BY symbol, slice
        ), ordered AS (
            SELECT *, max(reach) OVER (PARTITION BY symbol, slice ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS within FROM starts
        ), reached AS (
            SELECT o.symbol, low, ts_ms, greatest(within, earlier) AS before FROM ordered o JOIN handed_on h ON o.symbol <=> h.symbol AND o.slice = h.slice
        )
        SELECT '{feed}' AS feed, symbol, before.id + 1 AS first_missing_id, low - 1 AS last_missing_id, -before.earliest AS before_ts_ms, ts_ms AS after_ts_ms
        FROM reached WHERE low > before.id + 1
        """,
        staged=staged,
    )


# Jobs ------------------------------------------------------------------------


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, conflicts, the longest silence and delays of each feed and symbol."""
    return reduce(DataFrame.unionByName, [feed_quality(staged, feed) for feed, staged in staged_feeds(spark, data_dir).items()])


def candle_minute_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute candles compared with the received trades, per symbol and minute."""
    return candle_check(load_feed(spark, data_dir, "klines1"), load_feed(spark, data_dir, "trade"))


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade and order-book update ids that the recording skipped, to fetch them
    again and to distrust order books built across them."""
    return reduce(DataFrame.unionByName, [missing_ids(read_staged(spark, data_dir, feed), feed) for feed in ID_RANGES])
