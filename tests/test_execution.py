"""Trading costs and the order book against plain replays."""

import random

import pytest

from tests.builders import BASE_MS, frame, level, quote, trade
from tests.frames_compare import assert_same_rows, duckdb_result, spark_result
from tickframe.operators import execution as ex
from tickframe.plans import execution


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql, keys", [
    (execution.trade_costs, execution.TRADE_COSTS_SQL, ["symbol", "trade_id"]),
    (execution.order_book_by_minute, execution.ORDER_BOOK_SQL, ["symbol", "bucket_ms"]),
])
def test_equals_duckdb(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    expected = duckdb_result(data_dir, sql)
    assert len(expected) > 0
    assert_same_rows(spark_result(job(spark, data_dir)), expected, keys)


def test_costs_with_ties_gaps_and_a_hot_symbol(spark):
    draw = random.Random(3)
    # Gaps of hours, several quotes a millisecond, and one symbol with most rows.
    times = sorted(draw.choice([0, 1, 2, 30_000, 30_001, 7_200_000]) + draw.randrange(0, 90_000, 10_000) for _ in range(120))
    symbols = ["HOT"] * 5 + ["B"]
    quotes = [quote(t, 10.0 + k % 7, 10.5 + k % 5, 1000 - k, symbol=draw.choice(symbols)) for k, t in enumerate(times)]
    trades = [trade(draw.choice(times) + draw.choice([-1, 0, 1, 86_400_000]), 10.0 + k % 3, 1.0, draw.choice([True, False, None]), k, symbol=draw.choice([*symbols, "NO QUOTES"])) for k in range(200)]
    rows = ex.trade_costs(frame(spark, "trade", trades), frame(spark, "bookTicker", quotes), slice_ms=10_000).collect()
    assert len(rows) == len(trades)

    def mid(symbol, low, high):
        found = [(ts, q["order_book_update_id"], (q["best_bid_price"] + q["best_ask_price"]) / 2) for q in quotes if q["symbol"] == symbol for ts in [int(q["recv_unix"] * 1000)] if low < ts <= high]
        return max(found)[2] if found else None

    for row in rows:
        t = trades[row.trade_id]
        ts, side = int(t["recv_unix"] * 1000), {True: -1, False: 1, None: None}[t["is_the_buyer_the_market_maker"]]
        before, after = mid(t["symbol"], 0, ts - 1), mid(t["symbol"], ts, ts + 30_000)
        assert (row.ts_ms, row.taker_side, row.mid_before, row.mid_after_30s) == (ts, side, before, after)
        expected = [None if None in (side, before, x) else 20000 * side * (t["price"] - x) / before for x in (before, after)]
        assert [row.effective_spread_bp, row.realized_spread_bp] == pytest.approx(expected)


def test_book_keeps_the_greatest_update_id(spark):
    minute = 60_000
    rows = [
        level(0, "bid", 9.0, 1.0, 10), level(1, "ask", 11.0, 2.0, 11), level(minute, "bid", 9.0, 5.0, 8),  # a lower id, received later
        level(minute + 1, "bid", 8.0, 3.0, 12), level(5 * minute, "bid", 9.0, 0.0, 13), level(9 * minute, "ask", 11.0, 0.0, 14), level(9 * minute, "bid", 8.0, None, 15),
    ]
    found = {(r.bucket_ms - BASE_MS) // minute: tuple(r)[2:] for r in ex.order_book_by_minute(frame(spark, "depth", rows)).collect()}
    assert found == {
        0: (9.0, 1.0, 11.0, 2.0, 1.0, 2.0, 1, 1), 1: (9.0, 1.0, 11.0, 2.0, 4.0, 2.0, 2, 1), 5: (8.0, 3.0, 11.0, 2.0, 3.0, 2.0, 1, 1), 9: (8.0, 3.0, None, None, 3.0, 0.0, 1, 0),
    }
