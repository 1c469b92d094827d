"""Independent DuckDB statements of what the batch jobs return.

Each constant is one SQL query over the staged tables registered as views
under their table names (``trades``, ``book_tickers``, ``depth_levels``,
``tickers``, ``agg_trades``, ``candles``). They are written the way a
row store states the result (row_number, correlated ranges, window
frames), not the way the Spark jobs compute it, so agreement between the
two is a meaningful check. Doubles are compared with a tolerance.
"""

from __future__ import annotations

TRADE_COLS = (
    "event_type", "event_time", "symbol", "trade_id", "price", "quantity", "buyer_order_id",
    "seller_order_id", "trade_time", "is_the_buyer_the_market_maker", "recv_unix", "recv_iso",
)
AGG_TRADE_COLS = (
    "event_type", "event_time", "symbol", "aggregate_trade_id", "price", "quantity",
    "first_trade_id", "last_trade_id", "trade_time", "is_the_buyer_the_market_maker",
    "recv_unix", "recv_iso",
)
TICKER_COLS = (
    "event_type", "event_time", "symbol", "price_change", "price_change_percent",
    "weighted_average_price", "prev_close_price", "last_price", "last_quantity",
    "best_bid_price", "best_bid_quantity", "best_ask_price", "best_ask_quantity", "open_price",
    "high_price", "low_price", "total_traded_base_asset_volume",
    "total_traded_quote_asset_volume", "statistics_open_time", "statistics_close_time",
    "first_trade_id", "last_trade_id", "total_number_of_trades", "recv_unix", "recv_iso",
)
BOOK_TICKER_COLS = (
    "order_book_update_id", "symbol", "best_bid_price", "best_bid_qty", "best_ask_price",
    "best_ask_qty", "recv_unix", "recv_iso",
)
DEPTH_COLS = (
    "event_type", "event_time", "symbol", "first_update_id", "final_update_id", "price", "qty",
    "side", "recv_unix", "recv_iso",
)
CANDLE_COLS = (
    "event_type", "event_time", "symbol", "kline_start_time", "kline_close_time", "symbol2",
    "interval", "first_trade_id", "last_trade_id", "open_price", "close_price", "high_price",
    "low_price", "base_asset_volume", "number_of_trades", "is_this_kline_closed",
    "quote_asset_volume", "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume",
    "recv_unix", "recv_iso",
)


def _first_received(source: str, keys: tuple[str, ...], cols: tuple[str, ...], flag: str | None = None) -> str:
    order = ", ".join(["recv_unix", "recv_iso"] + [f"{c} ASC NULLS FIRST" for c in cols if c not in ("recv_unix", "recv_iso")])
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    select = ", ".join(
        f"CASE WHEN {c} = 'True' THEN TRUE WHEN {c} = 'False' THEN FALSE END AS {c}" if c == flag else c
        for c in cols
    )
    return (
        f"SELECT {select} FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} "
        f"ORDER BY {order}) AS rn FROM {source} WHERE {present}) WHERE rn = 1"
    )


LOADED_TRADES = _first_received("trades", ("symbol", "trade_id"), TRADE_COLS, "is_the_buyer_the_market_maker")
LOADED_AGG_TRADES = _first_received(
    "agg_trades", ("symbol", "aggregate_trade_id"), AGG_TRADE_COLS, "is_the_buyer_the_market_maker"
)
LOADED_TICKERS = _first_received("tickers", ("symbol", "event_time"), TICKER_COLS)
LOADED_BOOK_TICKERS = _first_received("book_tickers", ("symbol", "order_book_update_id"), BOOK_TICKER_COLS)
LOADED_DEPTH = _first_received(
    "(SELECT * FROM depth_levels WHERE side IN ('bid', 'ask'))",
    ("symbol", "final_update_id", "price", "side"),
    DEPTH_COLS,
)
LOADED_CANDLES = _first_received(
    "(SELECT CASE left(interval, 1) WHEN '1' THEN 'klines1' WHEN '3' THEN 'klines3' "
    "WHEN '5' THEN 'klines5' END AS feed, * FROM candles)",
    ("feed", "symbol", "event_time"),
    ("feed",) + CANDLE_COLS,
    "is_this_kline_closed",
)

KEYED_TABLES_BY_DAY = f"""
SELECT feed, CAST(make_timestamp(CAST(trunc(recv_unix * 1000) AS BIGINT) * 1000) AS DATE) AS recv_day,
       count(*) AS n_rows, min(recv_unix) AS min_recv_unix, max(recv_unix) AS max_recv_unix
FROM (
    SELECT 'trade' AS feed, recv_unix FROM ({LOADED_TRADES}) UNION ALL SELECT 'agg_trade', recv_unix FROM ({LOADED_AGG_TRADES})
    UNION ALL SELECT 'ticker', recv_unix FROM ({LOADED_TICKERS}) UNION ALL SELECT 'bookTicker', recv_unix FROM ({LOADED_BOOK_TICKERS})
    UNION ALL SELECT 'depth', recv_unix FROM ({LOADED_DEPTH}) UNION ALL SELECT feed, recv_unix FROM ({LOADED_CANDLES}) WHERE feed IS NOT NULL
) GROUP BY 1, 2
"""

CHECK_DEPTH_SIDE = "SELECT * FROM depth_levels WHERE side IN ('bid', 'ask')"


def _ts(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return f"CAST(trunc({p}recv_unix * 1000) AS BIGINT)"


def _bucket(ts: str, width: int = 60000) -> str:
    return f"(({ts}) // {width}) * {width}"


VALID_TRADES = (
    f"SELECT *, {_ts()} AS ts_ms, {_bucket(_ts())} AS bucket_ms FROM ({LOADED_TRADES}) "
    "WHERE price > 0 AND NOT isnan(price) AND quantity > 0 AND NOT isnan(quantity)"
)
VALID_QUOTES = (
    f"SELECT *, {_ts()} AS ts_ms, {_bucket(_ts())} AS bucket_ms FROM ({LOADED_BOOK_TICKERS}) "
    "WHERE best_bid_price > 0 AND NOT isnan(best_bid_price) AND best_ask_price > 0 AND NOT isnan(best_ask_price)"
)
VALID_DEPTH = (
    f"SELECT *, {_ts()} AS ts_ms, {_bucket(_ts())} AS bucket_ms FROM ({LOADED_DEPTH}) "
    "WHERE qty > 0 AND NOT isnan(qty)"
)
VALID_TICKERS = (
    f"SELECT *, {_ts()} AS ts_ms, {_bucket(_ts())} AS bucket_ms FROM ({LOADED_TICKERS}) "
    "WHERE last_price > 0 AND NOT isnan(last_price)"
)

VALID_TICKS = f"""
SELECT 'trade' AS feed, (SELECT count(*) FROM ({LOADED_TRADES})) AS n_loaded, (SELECT count(*) FROM ({VALID_TRADES})) AS n_valid
UNION ALL SELECT 'bookTicker', (SELECT count(*) FROM ({LOADED_BOOK_TICKERS})), (SELECT count(*) FROM ({VALID_QUOTES}))
UNION ALL SELECT 'depth', (SELECT count(*) FROM ({LOADED_DEPTH})), (SELECT count(*) FROM ({VALID_DEPTH}))
UNION ALL SELECT 'ticker', (SELECT count(*) FROM ({LOADED_TICKERS})), (SELECT count(*) FROM ({VALID_TICKERS}))
"""

MINUTE_BUCKET = f"SELECT symbol, trade_id, {_ts()} AS ts_ms, {_bucket(_ts())} AS bucket_ms FROM ({LOADED_TRADES})"


def _trade_minutes(width: int) -> str:
    return f"""
SELECT symbol, {_bucket('ts_ms', width)} AS bucket_ms, count(*) AS n_trades, sum(quantity) AS qty_sum,
       sum(price * quantity) / sum(quantity) AS vwap, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM ({VALID_TRADES}) GROUP BY 1, 2
"""


MINUTE_TRADES = _trade_minutes(60000)
FIVE_MINUTE_TRADES = _trade_minutes(300000)

TAKER_FLOW = f"""
SELECT symbol, bucket_ms,
       coalesce(sum(quantity) FILTER (WHERE is_the_buyer_the_market_maker = FALSE), 0.0) AS taker_buy_qty,
       coalesce(sum(quantity) FILTER (WHERE is_the_buyer_the_market_maker = TRUE), 0.0) AS taker_sell_qty,
       count(*) AS trade_count
FROM ({VALID_TRADES}) GROUP BY 1, 2
"""

LAST_QUOTE = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bucket_ms ORDER BY ts_ms DESC, order_book_update_id DESC) AS pick
FROM ({VALID_QUOTES})) WHERE pick = 1
"""

MINUTE_SPREADS = f"""
SELECT symbol, bucket_ms, best_bid_price AS best_bid, best_ask_price AS best_ask,
       CASE WHEN best_ask_price >= best_bid_price THEN best_ask_price - best_bid_price END AS spread,
       CASE WHEN best_ask_price >= best_bid_price THEN (best_ask_price + best_bid_price) / 2 END AS mid,
       ts_ms AS src_ts_ms
FROM ({LAST_QUOTE})
"""

TOP_OF_BOOK_QTY = f"SELECT symbol, bucket_ms, best_bid_qty AS bid_qty, best_ask_qty AS ask_qty FROM ({LAST_QUOTE})"

DEPTH_LAST_SECOND = f"""
SELECT symbol, final_update_id, price, side, qty, ts_ms, bucket_ms, last_ts_ms FROM (
  SELECT *, max(ts_ms) OVER (PARTITION BY symbol, bucket_ms) AS last_ts_ms FROM ({VALID_DEPTH}))
WHERE ts_ms > last_ts_ms - 1000
"""

BOOK_IMBALANCE_1S = f"""
SELECT symbol, bucket_ms, bid_qty_1s, ask_qty_1s,
       (bid_qty_1s - ask_qty_1s) / NULLIF(bid_qty_1s + ask_qty_1s, 0) AS imb, last_ts_ms
FROM (SELECT symbol, bucket_ms,
             coalesce(sum(qty) FILTER (WHERE side = 'bid'), 0.0) AS bid_qty_1s,
             coalesce(sum(qty) FILTER (WHERE side = 'ask'), 0.0) AS ask_qty_1s,
             max(last_ts_ms) AS last_ts_ms
      FROM ({DEPTH_LAST_SECOND}) GROUP BY 1, 2)
"""

MINUTE_CLOSE = f"""
SELECT symbol, bucket_ms, last_price AS px_close FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, bucket_ms ORDER BY ts_ms DESC, event_time DESC) AS pick
  FROM ({VALID_TICKERS})) WHERE pick = 1
"""

MINUTE_RETURNS = f"""
SELECT symbol, bucket_ms, px_close,
       px_close / NULLIF(lag(px_close) OVER (PARTITION BY symbol ORDER BY bucket_ms), 0) - 1 AS ret
FROM ({MINUTE_CLOSE})
"""

ROLLING_VOL_5M = f"""
SELECT symbol, bucket_ms, px_close, ret,
       avg(abs(ret)) OVER (PARTITION BY symbol ORDER BY bucket_ms ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS vol5m
FROM ({MINUTE_RETURNS})
"""

MINUTE_UNIVERSE = f"""
SELECT symbol, bucket_ms FROM ({MINUTE_TRADES})
UNION SELECT symbol, bucket_ms FROM ({MINUTE_SPREADS})
UNION SELECT symbol, bucket_ms FROM ({ROLLING_VOL_5M})
"""

FEATURES_MINUTE = f"""
SELECT u.symbol, u.bucket_ms, t.n_trades, t.qty_sum, t.vwap, b.imb, s.spread, s.mid, r.vol5m
FROM ({MINUTE_UNIVERSE}) u
LEFT JOIN ({MINUTE_TRADES}) t USING (symbol, bucket_ms)
LEFT JOIN ({BOOK_IMBALANCE_1S}) b USING (symbol, bucket_ms)
LEFT JOIN ({MINUTE_SPREADS}) s USING (symbol, bucket_ms)
LEFT JOIN ({ROLLING_VOL_5M}) r USING (symbol, bucket_ms)
"""


def _horizon(start: int, horizon: int, name: str) -> str:
    return f"""
SELECT u.symbol, u.bucket_ms, (
  SELECT (q.best_bid_price + q.best_ask_price) / 2 FROM ({VALID_QUOTES}) q
  WHERE q.symbol = u.symbol AND q.ts_ms > u.bucket_ms + {start} AND q.ts_ms <= u.bucket_ms + {start + horizon}
  ORDER BY q.ts_ms DESC, q.order_book_update_id DESC LIMIT 1) AS {name}
FROM ({MINUTE_UNIVERSE}) u
"""


HORIZON_MID_30S = _horizon(0, 30000, "mid_plus_30s")
HORIZON_MID_120S = _horizon(0, 120000, "mid_plus_120s")

BASE_PANEL = f"""
SELECT f.*, r.px_close AS last_price, s.src_ts_ms
FROM ({FEATURES_MINUTE}) f
LEFT JOIN ({ROLLING_VOL_5M}) r USING (symbol, bucket_ms)
LEFT JOIN ({MINUTE_SPREADS}) s USING (symbol, bucket_ms)
"""

ENRICH_PANEL = f"""
SELECT b.*, h.mid_plus_30s, t.taker_buy_qty, t.taker_sell_qty, q.bid_qty, q.ask_qty
FROM ({BASE_PANEL}) b
LEFT JOIN ({HORIZON_MID_30S}) h USING (symbol, bucket_ms)
LEFT JOIN ({TAKER_FLOW}) t USING (symbol, bucket_ms)
LEFT JOIN ({TOP_OF_BOOK_QTY}) q USING (symbol, bucket_ms)
"""

LABELLED = f"""
SELECT *, CAST(sign(mid_plus_30s - mid) AS TINYINT) AS direction_next_30s
FROM ({ENRICH_PANEL}) WHERE mid IS NOT NULL AND mid_plus_30s IS NOT NULL
"""

LABELLED_PANEL = f"SELECT symbol, bucket_ms, mid, mid_plus_30s, direction_next_30s FROM ({LABELLED})"

HORIZON_LABEL_FORWARD = f"""
SELECT symbol, bucket_ms, mid, mid_fwd_30s, CAST(sign(mid_fwd_30s - mid) AS TINYINT) AS direction_fwd_30s FROM (
  SELECT p.symbol, p.bucket_ms, p.mid, h.mid_fwd_30s
  FROM ({ENRICH_PANEL}) p JOIN ({_horizon(60000, 30000, "mid_fwd_30s")}) h USING (symbol, bucket_ms))
WHERE mid IS NOT NULL AND mid_fwd_30s IS NOT NULL
"""

ROW_FEATURES = f"""
SELECT *,
  10000 * (spread / NULLIF(mid, 0)) AS spread_bp,
  bucket_ms + 60000 - src_ts_ms AS quote_staleness_ms,
  (bid_qty - ask_qty) / NULLIF(bid_qty + ask_qty, 0) AS depth_imb_top1,
  10000 * ((((mid + spread / 2) * bid_qty + (mid - spread / 2) * ask_qty) / NULLIF(bid_qty + ask_qty, 0) - mid) / NULLIF(mid, 0)) AS microprice_premium_bp,
  (taker_buy_qty - taker_sell_qty) / NULLIF(taker_buy_qty + taker_sell_qty, 0) AS taker_imb,
  coalesce(taker_buy_qty, 0) + coalesce(taker_sell_qty, 0) AS taker_qty_tot,
  10000 * ((vwap - mid) / NULLIF(mid, 0)) AS vwap_premium_bp,
  sin(2 * pi() * (((bucket_ms // 60000) % 60)) / 60) AS min_sin,
  cos(2 * pi() * (((bucket_ms // 60000) % 60)) / 60) AS min_cos,
  sin(2 * pi() * (((bucket_ms // 3600000) % 24)) / 24) AS hour_sin,
  cos(2 * pi() * (((bucket_ms // 3600000) % 24)) / 24) AS hour_cos
FROM ({LABELLED})
"""

QUOTE_FEATURES = f"SELECT symbol, bucket_ms, spread_bp, quote_staleness_ms, depth_imb_top1, microprice_premium_bp FROM ({ROW_FEATURES})"
TRADE_FEATURES = f"SELECT symbol, bucket_ms, taker_imb, taker_qty_tot, vwap_premium_bp FROM ({ROW_FEATURES})"
CYCLIC_TIME_FEATURES = f"SELECT symbol, bucket_ms, min_sin, min_cos, hour_sin, hour_cos FROM ({ROW_FEATURES})"

LAG_FEATURES = f"""
SELECT *,
  spread_bp - lag(spread_bp) OVER w AS d_spread_bp,
  imb - lag(imb) OVER w AS d_imb_1m,
  ln(mid / lag(mid, 1) OVER w) AS ret_1m,
  ln(mid / lag(mid, 2) OVER w) AS ret_2m,
  ln(mid / lag(mid, 5) OVER w) AS ret_5m
FROM ({ROW_FEATURES}) WINDOW w AS (PARTITION BY symbol ORDER BY bucket_ms)
"""

FIRST_DIFFERENCES = f"SELECT symbol, bucket_ms, d_spread_bp, d_imb_1m FROM ({LAG_FEATURES})"
LOG_RETURNS = f"SELECT symbol, bucket_ms, ret_1m, ret_2m, ret_5m FROM ({LAG_FEATURES})"


def _z(x: str, out: str, partition: str) -> str:
    w = f"({partition} ORDER BY {'symbol, ' if not partition else ''}bucket_ms ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"
    return (
        f"CASE WHEN {x} IS NOT NULL AND count({x}) OVER {w} >= 5 AND stddev_pop({x}) OVER {w} <> 0 "
        f"THEN ({x} - avg({x}) OVER {w}) / stddev_pop({x}) OVER {w} END AS {out}"
    )


def _zscores(partition: str) -> str:
    return ", ".join(
        _z(x, out, partition)
        for out, x in (("taker_qty_z_30", "taker_qty_tot"), ("imb_z_30", "imb"), ("spread_z_30", "spread"), ("qty_sum_z_30", "qty_sum"))
    )


ALL_FEATURES = f"""
SELECT *,
  CASE WHEN count(ret_1m) OVER w3 >= 3 THEN stddev_pop(ret_1m) OVER w3 END AS rv_3m,
  CASE WHEN count(ret_1m) OVER w10 >= 5 THEN stddev_pop(ret_1m) OVER w10 END AS rv_10m,
  {_zscores("PARTITION BY symbol")}
FROM ({LAG_FEATURES})
WINDOW w3 AS (PARTITION BY symbol ORDER BY bucket_ms ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY symbol ORDER BY bucket_ms ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

REALIZED_VOL = f"SELECT symbol, bucket_ms, rv_3m, rv_10m FROM ({ALL_FEATURES})"
ROLLING_ZSCORES = f"SELECT symbol, bucket_ms, taker_qty_z_30, imb_z_30, spread_z_30, qty_sum_z_30 FROM ({ALL_FEATURES})"
CROSS_SYMBOL_ZSCORES = f"SELECT symbol, bucket_ms, {_zscores('')} FROM ({ROW_FEATURES})"

FEATURES = (
    "n_trades", "qty_sum", "vwap", "imb", "spread", "mid", "vol5m", "last_price",
    "spread_bp", "d_spread_bp", "quote_staleness_ms", "ret_1m", "ret_2m", "ret_5m",
    "rv_3m", "rv_10m", "taker_imb", "taker_qty_tot", "taker_qty_z_30", "depth_imb_top1",
    "microprice_premium_bp", "vwap_premium_bp", "d_imb_1m", "imb_z_30", "spread_z_30",
    "qty_sum_z_30", "min_sin", "min_cos", "hour_sin", "hour_cos",
)


def _typed(c: str) -> str:
    return f"CAST({c} AS BIGINT)" if c == "quote_staleness_ms" else f"CAST({c} AS DOUBLE)"


FORWARD_FILL_PANEL = (
    "SELECT symbol, bucket_ms, "
    + ", ".join(
        f"last_value({_typed(c)} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bucket_ms "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}"
        for c in FEATURES
    )
    + f", direction_next_30s FROM ({ALL_FEATURES})"
)

_FILLED_NO_LABEL = "SELECT * EXCLUDE (direction_next_30s) FROM ({})"

IMPUTE_PANEL = (
    "SELECT symbol, bucket_ms, "
    + ", ".join(
        f"coalesce({c}, CAST(median({c}) OVER () AS BIGINT)) AS {c}" if c == "quote_staleness_ms"
        else f"coalesce({c}, median({c}) OVER ()) AS {c}"
        for c in FEATURES
    )
    + f" FROM ({FORWARD_FILL_PANEL})"
)

BUILD_FEATURE_MATRIX = (
    "SELECT symbol, bucket_ms, "
    + ", ".join(
        f"coalesce({c}, CAST(median({c}) OVER () AS BIGINT)) AS {c}" if c == "quote_staleness_ms"
        else f"coalesce({c}, median({c}) OVER ()) AS {c}"
        for c in FEATURES
    )
    + f", direction_next_30s FROM ({FORWARD_FILL_PANEL}) ORDER BY symbol, bucket_ms"
)

FORWARD_FILL_PANEL_ONLY = f"SELECT * EXCLUDE (direction_next_30s) FROM ({FORWARD_FILL_PANEL})"

LOAD_TICK_TABLES = f"""
SELECT 'trade' AS feed, (SELECT count(*) FROM trades) AS n_staged, (SELECT count(*) FROM ({LOADED_TRADES})) AS n_loaded
UNION ALL SELECT 'agg_trade', (SELECT count(*) FROM agg_trades), (SELECT count(*) FROM ({LOADED_AGG_TRADES}))
UNION ALL SELECT 'klines1', (SELECT count(*) FROM candles WHERE left(interval, 1) = '1'), (SELECT count(*) FROM ({LOADED_CANDLES}) WHERE feed = 'klines1')
UNION ALL SELECT 'klines3', (SELECT count(*) FROM candles WHERE left(interval, 1) = '3'), (SELECT count(*) FROM ({LOADED_CANDLES}) WHERE feed = 'klines3')
UNION ALL SELECT 'klines5', (SELECT count(*) FROM candles WHERE left(interval, 1) = '5'), (SELECT count(*) FROM ({LOADED_CANDLES}) WHERE feed = 'klines5')
UNION ALL SELECT 'ticker', (SELECT count(*) FROM tickers), (SELECT count(*) FROM ({LOADED_TICKERS}))
UNION ALL SELECT 'bookTicker', (SELECT count(*) FROM book_tickers), (SELECT count(*) FROM ({LOADED_BOOK_TICKERS}))
UNION ALL SELECT 'depth', (SELECT count(*) FROM depth_levels), (SELECT count(*) FROM ({LOADED_DEPTH}))
"""

# Decoding recorded frames -------------------------------------------------------

VALID_FRAMES = """
SELECT * FROM feed_frames
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.stream') = 'VARCHAR' AND json_type(value, '$.data') = 'OBJECT'
"""

PARSE_ENVELOPES_OFFSETS = f"SELECT frame_offset, json_extract_string(value, '$.stream') AS stream FROM ({VALID_FRAMES})"

STAMP_RECEIVE_TIME = f"""
SELECT frame_offset,
       round(epoch_us(recv_ts) / 1000) / 1000 AS recv_unix,
       strftime(recv_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(recv_ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(recv_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
         || 'Z' AS recv_iso
FROM ({VALID_FRAMES})
"""

_ROUTE = (
    "CASE WHEN contains(s, '@aggTrade') THEN 'agg_trade' WHEN contains(s, '@trade') THEN 'trade' "
    "WHEN contains(s, '@kline_1') THEN 'klines1' WHEN contains(s, '@kline_3') THEN 'klines3' "
    "WHEN contains(s, '@kline_5') THEN 'klines5' WHEN contains(s, '@ticker') THEN 'ticker' "
    "WHEN contains(s, '@bookTicker') THEN 'bookTicker' WHEN contains(s, '@depth') THEN 'depth' END"
)

ROUTED = f"""
SELECT * FROM (SELECT *, {_ROUTE} AS feed FROM (
  SELECT *, json_extract_string(value, '$.stream') AS s FROM ({VALID_FRAMES}))) WHERE feed IS NOT NULL
"""

ROUTE_FRAMES = f"SELECT frame_offset, s AS stream, feed FROM ({ROUTED})"


def _num(path: str) -> str:
    d = f"TRY_CAST(json_extract_string(value, '{path}') AS DOUBLE)"
    return f"CASE WHEN isnan({d}) THEN NULL ELSE {d} END"


def _long(path: str) -> str:
    d = f"TRY_CAST(json_extract_string(value, '{path}') AS DOUBLE)"
    return f"CASE WHEN NOT isnan({d}) AND {d} = floor({d}) AND abs({d}) < 9.0E18 THEN CAST({d} AS BIGINT) END"


def _bool(path: str) -> str:
    return f"CASE WHEN json_type(value, '{path}') = 'BOOLEAN' THEN CAST(json_extract(value, '{path}') AS BOOLEAN) END"


def _text(path: str) -> str:
    return f"json_extract_string(value, '{path}')"


_STAMP = (
    "round(epoch_us(recv_ts) / 1000) / 1000 AS recv_unix, "
    "strftime(recv_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(recv_ts) % 1000000 <> 0 "
    "THEN '.' || lpad(CAST(epoch_us(recv_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || 'Z' AS recv_iso"
)


def _decoded(feed_filter: str, fields: list[tuple[str, str, str]], leading: str = "") -> str:
    conv = {"s": _text, "d": _num, "l": _long, "b": _bool}
    cols = ", ".join(f"{conv[k](p)} AS {n}" for n, k, p in fields)
    return f"SELECT {leading}{cols}, {_STAMP} FROM ({ROUTED}) WHERE {feed_filter}"


DECODE_TRADE_FRAMES = _decoded("feed = 'trade'", [
    ("event_type", "s", "$.data.e"), ("event_time", "l", "$.data.E"), ("symbol", "s", "$.data.s"),
    ("trade_id", "l", "$.data.t"), ("price", "d", "$.data.p"), ("quantity", "d", "$.data.q"),
    ("buyer_order_id", "l", "$.data.b"), ("seller_order_id", "l", "$.data.a"), ("trade_time", "l", "$.data.T"),
    ("is_the_buyer_the_market_maker", "b", "$.data.m"),
])

DECODE_AGG_TRADE_FRAMES = _decoded("feed = 'agg_trade'", [
    ("event_type", "s", "$.data.e"), ("event_time", "l", "$.data.E"), ("symbol", "s", "$.data.s"),
    ("aggregate_trade_id", "l", "$.data.a"), ("price", "d", "$.data.p"), ("quantity", "d", "$.data.q"),
    ("first_trade_id", "l", "$.data.f"), ("last_trade_id", "l", "$.data.l"), ("trade_time", "l", "$.data.T"),
    ("is_the_buyer_the_market_maker", "b", "$.data.m"),
])

DECODE_KLINE_FRAMES = _decoded("feed IN ('klines1', 'klines3', 'klines5')", [
    ("event_type", "s", "$.data.e"), ("event_time", "l", "$.data.E"), ("symbol", "s", "$.data.s"),
    ("kline_start_time", "l", "$.data.k.t"), ("kline_close_time", "l", "$.data.k.T"),
    ("symbol2", "s", "$.data.k.s"), ("interval", "s", "$.data.k.i"), ("first_trade_id", "l", "$.data.k.f"),
    ("last_trade_id", "l", "$.data.k.L"), ("open_price", "d", "$.data.k.o"), ("close_price", "d", "$.data.k.c"),
    ("high_price", "d", "$.data.k.h"), ("low_price", "d", "$.data.k.l"), ("base_asset_volume", "d", "$.data.k.v"),
    ("number_of_trades", "l", "$.data.k.n"), ("is_this_kline_closed", "b", "$.data.k.x"),
    ("quote_asset_volume", "d", "$.data.k.q"), ("taker_buy_base_asset_volume", "d", "$.data.k.V"),
    ("taker_buy_quote_asset_volume", "d", "$.data.k.Q"),
], leading="feed, ")

DECODE_TICKER_FRAMES = _decoded("feed = 'ticker'", [
    ("event_type", "s", "$.data.e"), ("event_time", "l", "$.data.E"), ("symbol", "s", "$.data.s"),
    ("price_change", "d", "$.data.p"), ("price_change_percent", "d", "$.data.P"),
    ("weighted_average_price", "d", "$.data.w"), ("prev_close_price", "d", "$.data.x"),
    ("last_price", "d", "$.data.c"), ("last_quantity", "d", "$.data.Q"), ("best_bid_price", "d", "$.data.b"),
    ("best_bid_quantity", "d", "$.data.B"), ("best_ask_price", "d", "$.data.a"),
    ("best_ask_quantity", "d", "$.data.A"), ("open_price", "d", "$.data.o"), ("high_price", "d", "$.data.h"),
    ("low_price", "d", "$.data.l"), ("total_traded_base_asset_volume", "d", "$.data.v"),
    ("total_traded_quote_asset_volume", "d", "$.data.q"), ("statistics_open_time", "l", "$.data.O"),
    ("statistics_close_time", "l", "$.data.C"), ("first_trade_id", "l", "$.data.F"),
    ("last_trade_id", "l", "$.data.L"), ("total_number_of_trades", "l", "$.data.n"),
])

DECODE_BOOK_TICKER_FRAMES = _decoded("feed = 'bookTicker'", [
    ("order_book_update_id", "l", "$.data.u"), ("symbol", "s", "$.data.s"), ("best_bid_price", "d", "$.data.b"),
    ("best_bid_qty", "d", "$.data.B"), ("best_ask_price", "d", "$.data.a"), ("best_ask_qty", "d", "$.data.A"),
])

EXPLODE_DEPTH_FRAMES = f"""
SELECT event_type, event_time, symbol, first_update_id, final_update_id,
       CASE WHEN isnan(TRY_CAST(lv ->> 0 AS DOUBLE)) THEN NULL ELSE TRY_CAST(lv ->> 0 AS DOUBLE) END AS price,
       CASE WHEN isnan(TRY_CAST(lv ->> 1 AS DOUBLE)) THEN NULL ELSE TRY_CAST(lv ->> 1 AS DOUBLE) END AS qty,
       side, recv_unix, recv_iso
FROM (
  SELECT {_text('$.data.e')} AS event_type, {_long('$.data.E')} AS event_time, {_text('$.data.s')} AS symbol,
         {_long('$.data.U')} AS first_update_id, {_long('$.data.u')} AS final_update_id,
         'bid' AS side, unnest(CASE WHEN json_type(value, '$.data.b') = 'ARRAY' THEN CAST(json_extract(value, '$.data.b') AS JSON[]) ELSE [] END) AS lv, {_STAMP}
  FROM ({ROUTED}) WHERE feed = 'depth'
  UNION ALL
  SELECT {_text('$.data.e')}, {_long('$.data.E')}, {_text('$.data.s')}, {_long('$.data.U')}, {_long('$.data.u')},
         'ask', unnest(CASE WHEN json_type(value, '$.data.a') = 'ARRAY' THEN CAST(json_extract(value, '$.data.a') AS JSON[]) ELSE [] END), {_STAMP}
  FROM ({ROUTED}) WHERE feed = 'depth')
"""

PARSE_ENVELOPES = (
    f"SELECT frame_offset, CAST(recv_ts AS TIMESTAMP) AS recv_ts, json_extract_string(value, '$.stream') AS stream "
    f"FROM ({VALID_FRAMES})"
)

FEED_SUMMARY = f"""
SELECT feed, symbol, count(*) AS n_rows, min(recv_unix) AS min_recv_unix, max(recv_unix) AS max_recv_unix FROM (
  SELECT 'trade' AS feed, symbol, recv_unix FROM ({DECODE_TRADE_FRAMES})
  UNION ALL SELECT 'agg_trade', symbol, recv_unix FROM ({DECODE_AGG_TRADE_FRAMES})
  UNION ALL SELECT feed, symbol, recv_unix FROM ({DECODE_KLINE_FRAMES})
  UNION ALL SELECT 'ticker', symbol, recv_unix FROM ({DECODE_TICKER_FRAMES})
  UNION ALL SELECT 'bookTicker', symbol, recv_unix FROM ({DECODE_BOOK_TICKER_FRAMES})
  UNION ALL SELECT 'depth', symbol, recv_unix FROM ({EXPLODE_DEPTH_FRAMES}))
GROUP BY feed, symbol
"""

STAGED_TRADES_TYPED = (
    "SELECT " + ", ".join(
        "CASE WHEN is_the_buyer_the_market_maker = 'True' THEN TRUE WHEN is_the_buyer_the_market_maker = 'False' "
        "THEN FALSE END AS is_the_buyer_the_market_maker" if c == "is_the_buyer_the_market_maker" else c
        for c in TRADE_COLS
    ) + " FROM trades"
)

LOAD_TRADE_FRAMES_INCREMENTAL = f"""
WITH stored AS ({LOADED_TRADES}),
new_rows AS ({_first_received(f"({DECODE_TRADE_FRAMES})", ("symbol", "trade_id"), TRADE_COLS)})
SELECT * FROM stored
UNION ALL
SELECT n.* FROM new_rows n WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.symbol = n.symbol AND s.trade_id = n.trade_id)
"""


def _on_decoded_frames(sql: str) -> str:
    """``sql`` with the four staged feeds it loads replaced by the feeds decoded from frames."""
    swaps = {
        " FROM trades WHERE ": f" FROM ({DECODE_TRADE_FRAMES}) WHERE ",
        " FROM book_tickers WHERE ": f" FROM ({DECODE_BOOK_TICKER_FRAMES}) WHERE ",
        " FROM (SELECT * FROM depth_levels WHERE side IN ('bid', 'ask')) WHERE ":
            f" FROM (SELECT * FROM ({EXPLODE_DEPTH_FRAMES}) WHERE side IN ('bid', 'ask')) WHERE ",
        " FROM tickers WHERE ": f" FROM ({DECODE_TICKER_FRAMES}) WHERE ",
    }
    for staged, decoded in swaps.items():
        assert staged in sql
        sql = sql.replace(staged, decoded)
    return sql


FRAMES_TO_FEATURE_MATRIX = _on_decoded_frames(BUILD_FEATURE_MATRIX)


def _new_key_counts(feed: str, stored: str, decoded: str, keys: tuple[str, ...]) -> str:
    k = ", ".join(keys)
    present = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    join = " AND ".join(f"s.{c} = n.{c}" for c in keys)
    return f"""
SELECT '{feed}' AS feed, (SELECT count(*) FROM ({stored})) AS n_stored,
       (SELECT count(*) FROM (SELECT DISTINCT {k} FROM ({decoded}) WHERE {present}) n
        WHERE NOT EXISTS (SELECT 1 FROM ({stored}) s WHERE {join})) AS n_added
"""


_FRAME_FEEDS = [
    ("trade", LOADED_TRADES, DECODE_TRADE_FRAMES, ("symbol", "trade_id")),
    ("agg_trade", LOADED_AGG_TRADES, DECODE_AGG_TRADE_FRAMES, ("symbol", "aggregate_trade_id")),
    *[
        (f, f"SELECT * FROM ({LOADED_CANDLES}) WHERE feed = '{f}'", f"SELECT * FROM ({DECODE_KLINE_FRAMES}) WHERE feed = '{f}'", ("symbol", "event_time"))
        for f in ("klines1", "klines3", "klines5")
    ],
    ("ticker", LOADED_TICKERS, DECODE_TICKER_FRAMES, ("symbol", "event_time")),
    ("bookTicker", LOADED_BOOK_TICKERS, DECODE_BOOK_TICKER_FRAMES, ("symbol", "order_book_update_id")),
    ("depth", LOADED_DEPTH, f"SELECT * FROM ({EXPLODE_DEPTH_FRAMES}) WHERE side IN ('bid', 'ask')", ("symbol", "final_update_id", "price", "side")),
]

FRAMES_INTO_TICK_TABLES = (
    "SELECT feed, n_stored, n_added, n_stored + n_added AS n_after FROM ("
    + " UNION ALL ".join(_new_key_counts(*f) for f in _FRAME_FEEDS)
    + ")"
)
