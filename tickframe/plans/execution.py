"""Jobs on trading costs and the order book, over the keyed tick tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import execution
from tickframe.plans.duckdb_sql import LOADED_BOOK_TICKERS, LOADED_DEPTH, LOADED_TRADES
from tickframe.plans.load import load_feed

_TS = "CAST(trunc(recv_unix * 1000) AS BIGINT)"

#: What ``trade_costs`` returns, as as-of joins of DuckDB.
TRADE_COSTS_SQL = f"""
WITH loaded_trades AS ({LOADED_TRADES}), loaded_quotes AS ({LOADED_BOOK_TICKERS}), t AS (
    SELECT symbol, trade_id, {_TS} AS ts_ms, price, quantity,
           CAST(CASE is_the_buyer_the_market_maker WHEN FALSE THEN 1 WHEN TRUE THEN -1 END AS INT) AS taker_side
    FROM loaded_trades WHERE price > 0 AND NOT isnan(price) AND quantity > 0 AND NOT isnan(quantity)
), q AS (
    SELECT symbol, {_TS} AS ts_ms, arg_max((best_bid_price + best_ask_price) / 2, order_book_update_id) AS mid
    FROM loaded_quotes WHERE best_bid_price > 0 AND NOT isnan(best_bid_price) AND best_ask_price > 0 AND NOT isnan(best_ask_price) GROUP BY 1, 2
), b AS (SELECT t.*, q.mid AS mid_before FROM t ASOF LEFT JOIN q ON t.symbol = q.symbol AND t.ts_ms > q.ts_ms),
c AS (
    SELECT b.*, CASE WHEN q.ts_ms > b.ts_ms THEN q.mid END AS mid_after_30s
    FROM (SELECT *, ts_ms + 30000 AS until FROM b) b ASOF LEFT JOIN q ON b.symbol = q.symbol AND b.until >= q.ts_ms
)
SELECT symbol, trade_id, ts_ms, price, quantity, taker_side, mid_before, mid_after_30s,
       20000 * taker_side * (price - mid_before) / mid_before AS effective_spread_bp,
       20000 * taker_side * (price - mid_after_30s) / mid_before AS realized_spread_bp
FROM c
"""

#: What ``order_book_by_minute`` returns, replayed anew for each minute.
ORDER_BOOK_SQL = f"""
WITH loaded_depth AS ({LOADED_DEPTH}), d AS (SELECT *, {_TS} // 60000 AS minute FROM loaded_depth WHERE qty IS NOT NULL AND NOT isnan(qty)),
m AS (SELECT DISTINCT symbol, minute FROM d),
book AS (
    SELECT m.symbol, m.minute, side, price, arg_max(qty, final_update_id) AS qty
    FROM m JOIN d ON d.symbol = m.symbol AND d.minute <= m.minute GROUP BY 1, 2, 3, 4
), filled AS (SELECT * FROM book WHERE qty > 0)
SELECT m.symbol, m.minute * 60000 AS bucket_ms,
       max(price) FILTER (WHERE side = 'bid') AS best_bid, arg_max(qty, price) FILTER (WHERE side = 'bid') AS bid_qty,
       min(price) FILTER (WHERE side = 'ask') AS best_ask, arg_min(qty, price) FILTER (WHERE side = 'ask') AS ask_qty,
       coalesce(sum(qty) FILTER (WHERE side = 'bid'), 0) AS bid_depth, coalesce(sum(qty) FILTER (WHERE side = 'ask'), 0) AS ask_depth,
       count(*) FILTER (WHERE side = 'bid') AS bid_levels, count(*) FILTER (WHERE side = 'ask') AS ask_levels
FROM m LEFT JOIN filled f ON f.symbol = m.symbol AND f.minute = m.minute GROUP BY 1, 2
"""


def trade_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective and realized spread of every trade."""
    return execution.trade_costs(load_feed(spark, data_dir, "trade"), load_feed(spark, data_dir, "bookTicker"))


def order_book_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order book at the end of each minute that has depth updates."""
    return execution.order_book_by_minute(load_feed(spark, data_dir, "depth"))
