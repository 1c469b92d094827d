"""What trades cost against the quotes around them, and the order book behind the quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.functions.scalar import MINUTE_MS, receive_ms
from tickframe.operators.asof import SLICE_MS, with_latest
from tickframe.operators.ticks import valid_quotes, valid_trades, with_receive_bucket

#: A realized spread is measured against the quote in force this long after the trade.
HORIZON_MS = 30_000


def quote_mids(quotes: DataFrame) -> DataFrame:
    """The mid of each receive millisecond's last valid quote (greatest update id)."""
    mids = valid_quotes(quotes).selectExpr("symbol", f"{receive_ms()} AS ts_ms", "order_book_update_id AS id", "(best_bid_price + best_ask_price) / 2D AS mid")
    return mids.sparkSession.sql("SELECT symbol, ts_ms, max(struct(id, mid)).mid AS tick FROM {mids} GROUP BY symbol, ts_ms", mids=mids)


def trade_costs(trades: DataFrame, quotes: DataFrame, horizon_ms: int = HORIZON_MS, slice_ms: int = SLICE_MS) -> DataFrame:
    """Effective and realized spread of every valid trade, in basis points.

    ``mid_before`` is the last mid received before the trade, however old;
    ``mid_after_30s`` the last one received after it and within ``horizon_ms``.
    A spread is positive where the taker paid it. It is null if a mid or the
    taker's side is not known."""
    maker = "is_the_buyer_the_market_maker"
    rows = valid_trades(trades).selectExpr(
        "symbol", "trade_id", f"{receive_ms()} AS ts_ms", "price", "quantity", f"CASE WHEN {maker} THEN -1 WHEN NOT {maker} THEN 1 END AS taker_side"
    )
    mids = quote_mids(quotes)
    rows = with_latest(rows, mids, "ts_ms - 1", "before", slice_ms)
    rows = with_latest(rows, mids, f"ts_ms + {horizon_ms}", "after", slice_ms)
    costs = rows.selectExpr("*", "before.tick AS mid_before", "CASE WHEN after.ts_ms > ts_ms THEN after.tick END AS mid_after_30s")
    return costs.selectExpr(
        "symbol", "trade_id", "ts_ms", "price", "quantity", "taker_side", "mid_before", "mid_after_30s",
        "20000D * taker_side * (price - mid_before) / mid_before AS effective_spread_bp",
        "20000D * taker_side * (price - mid_after_30s) / mid_before AS realized_spread_bp",
    )


#: Runs of up to 2 ** 40 minutes.
_RUN_SIZES = 40


def order_book_by_minute(depth: DataFrame) -> DataFrame:
    """Best prices and resting depth at the end of each minute with depth updates.

    A level's size is that of its greatest update id received so far, also if a
    lower id came later. So a level is a few intervals of minutes with one size
    each. An interval is cut into runs of 1, 2, 4, ... minutes that start at
    multiples of their length. Levels are added up per run, and a minute's book
    is the sum of the one run of each length that it lies in. So neither a
    symbol's book nor its history has to fit one task, and no level is repeated
    for every minute that it rests."""
    levels = with_receive_bucket(depth.where("qty IS NOT NULL AND NOT isnan(qty)")).selectExpr(
        "symbol", "side", "price", f"bucket_ms div {MINUTE_MS} AS minute", "final_update_id AS id", "qty"
    )
    runs = f"""
        explode(flatten(transform(sequence(0, {_RUN_SIZES}), k -> filter(array(
            if(pmod(first_run(k), 2) = 1 AND first_run(k) < end_run(k), named_struct('size', k, 'run', first_run(k)), NULL),
            if(pmod(end_run(k), 2) = 1 AND first_run(k) + pmod(first_run(k), 2) < end_run(k), named_struct('size', k, 'run', end_run(k) - 1), NULL)
        ), run -> run IS NOT NULL))))
    """.replace("first_run(k)", "shiftright(since + shiftleft(1L, k) - 1, k)").replace("end_run(k)", "shiftright(until, k)")
    best = {"bid": "max", "ask": "min"}
    sums = ", ".join(
        f"{pick}(struct(price, qty)) FILTER (WHERE side = '{side}') AS best_{side}, sum(qty) FILTER (WHERE side = '{side}') AS {side}_depth, count_if(side = '{side}') AS {side}_levels"
        for side, pick in best.items()
    )
    totals = ", ".join(
        f"{pick}(best_{side}).price AS best_{side}, {pick}(best_{side}).qty AS {side}_qty, coalesce(sum({side}_depth), 0D) AS {side}_depth, coalesce(sum({side}_levels), 0L) AS {side}_levels"
        for side, pick in best.items()
    )
    return depth.sparkSession.sql(
        f"""
        WITH by_minute AS (SELECT symbol, side, price, minute, max(struct(id, qty)) AS newest FROM {{levels}} GROUP BY ALL),
        so_far AS (
            SELECT *, max(newest) OVER (PARTITION BY symbol, side, price ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM by_minute
        ), minutes AS (SELECT symbol, minute FROM {{levels}} GROUP BY ALL),
        ends AS (SELECT symbol, max(minute) + 1 AS end FROM minutes GROUP BY symbol),
        intervals AS (
            SELECT symbol, side, price, newest.qty, minute AS since, lead(minute) OVER (PARTITION BY symbol, side, price ORDER BY minute) AS until
            FROM so_far WHERE before IS NULL OR newest.id > before.id
        ), resting AS (
            SELECT symbol, side, price, qty, since, coalesce(until, end) AS until FROM intervals JOIN ends USING (symbol) WHERE qty > 0
        ), cut AS (SELECT symbol, side, price, qty, {runs} AS run FROM resting),
        runs AS (SELECT symbol, run, {sums} FROM cut GROUP BY symbol, run),
        wanted AS (SELECT symbol, minute, explode(transform(sequence(0, {_RUN_SIZES}), k -> named_struct('size', k, 'run', shiftright(minute, k)))) AS run FROM minutes)
        SELECT symbol, minute * {MINUTE_MS} AS bucket_ms, {totals} FROM wanted LEFT JOIN runs USING (symbol, run) GROUP BY symbol, minute
        """,
        levels=levels,
    ).select("symbol", "bucket_ms", "best_bid", "bid_qty", "best_ask", "ask_qty", "bid_depth", "ask_depth", "bid_levels", "ask_levels")
