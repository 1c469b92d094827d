"""Exact cases computed by hand, including the awkward rows of each rule."""

import math

import pytest

from tests.builders import BASE_MS, frame, level, quote, ticker, trade
from tickframe.operators import features as fe
from tickframe.operators import minute as m
from tickframe.operators import panel as pn
from tickframe.operators.dedup import earliest_per_key
from tickframe.operators.ticks import flags_to_boolean
from tickframe.sources import frames as fr

MINUTE = 60_000


def rows(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()] if order else [r.asDict() for r in df.collect()]


def test_minute_trades_and_taker_flow(spark):
    t = frame(spark, "trade", [
        trade(1000, 100.0, 1.0, False, 1),
        trade(2000, 0.0, 5.0, False, 2),        # zero price: not a valid trade
        trade(59999, 102.0, 3.0, True, 3),      # last millisecond of the minute
        trade(60000, 101.0, 2.0, False, 4),     # first millisecond of the next
    ])
    first = [r for r in rows(m.minute_trades(t), "bucket_ms") if r["bucket_ms"] == BASE_MS][0]
    assert first["n_trades"] == 2 and first["qty_sum"] == 4.0 and first["vwap"] == 101.5
    assert first["first_ts_ms"] == BASE_MS + 1000 and first["last_ts_ms"] == BASE_MS + 59999
    flow = [r for r in rows(m.taker_flow(t)) if r["bucket_ms"] == BASE_MS][0]
    assert (flow["taker_buy_qty"], flow["taker_sell_qty"], flow["trade_count"]) == (1.0, 3.0, 2)


def _panel(spark, quotes, trades=(), depth=(), tickers=()):
    return pn.minute_panel(
        frame(spark, "trade", list(trades)), frame(spark, "bookTicker", list(quotes)),
        frame(spark, "depth", list(depth)), frame(spark, "ticker", list(tickers)),
    )


def test_spread_horizon_label_and_quote_features(spark):
    quotes = [
        quote(0, 99.0, 101.0, 1),
        quote(30000, 100.0, 102.0, 2),
        quote(30001, 104.0, 106.0, 3),
        quote(50000, 102.0, 104.0, 4, bid_qty=3.0, ask_qty=1.0),
    ]
    lab = pn.labelled_panel(_panel(spark, quotes))
    (r,) = rows(fe.add_row_features(lab))
    assert r["spread"] == 2.0 and r["mid"] == 103.0 and r["mid_plus_30s"] == 101.0
    assert r["direction_next_30s"] == -1 and r["quote_staleness_ms"] == 10000
    assert r["depth_imb_top1"] == pytest.approx(0.5)
    assert r["microprice_premium_bp"] == pytest.approx(48.5437, abs=1e-4)
    assert r["spread_bp"] == pytest.approx(194.1748, abs=1e-4)


def test_minute_without_horizon_quote_is_dropped(spark):
    lab = pn.labelled_panel(_panel(spark, [quote(0, 99.0, 101.0, 1)]))
    assert lab.count() == 0


def test_tied_last_quotes_keep_greatest_update_id(spark):
    q = frame(spark, "bookTicker", [quote(50000, 100.0, 101.0, 7), quote(50000, 100.0, 103.0, 8)])
    (r,) = rows(m.minute_spreads(q))
    assert r["best_ask"] == 103.0
    panel = _panel(spark, [quote(50000, 100.0, 101.0, 7), quote(50000, 100.0, 103.0, 8)])
    assert panel.count() == 1


def test_crossed_last_quote_has_no_spread_and_is_dropped(spark):
    q = [quote(1000, 99.0, 101.0, 1), quote(2000, 103.0, 102.0, 2), quote(40000, 99.0, 101.0, 3)]
    (s,) = rows(m.minute_spreads(frame(spark, "bookTicker", q[:2])))
    assert s["spread"] is None and s["mid"] is None
    assert pn.labelled_panel(_panel(spark, q[:2])).count() == 0


def test_book_imbalance_band_ends_at_last_positive_update(spark):
    d = frame(spark, "depth", [
        level(4000, "bid", 10.0, 9.0, 1),
        level(4001, "bid", 10.0, 3.0, 2),
        level(5000, "ask", 11.0, 1.0, 3),
        level(9000, "ask", 11.0, 0.0, 4),   # size 0: the level was removed
    ])
    (r,) = rows(m.book_imbalance(d))
    assert r["last_ts_ms"] == BASE_MS + 5000
    assert (r["bid_qty_1s"], r["ask_qty_1s"], r["imb"]) == (3.0, 1.0, 0.5)
    listed = rows(m.depth_last_second(d), "ts_ms")
    assert [x["ts_ms"] - BASE_MS for x in listed] == [4001, 5000]


def test_depth_only_minute_is_not_in_the_universe(spark):
    panel = _panel(spark, [quote(1000, 1.0, 2.0, 1)], depth=[level(MINUTE * 3 + 10, "bid", 1.0, 1.0, 2)])
    assert [r["bucket_ms"] for r in rows(panel)] == [BASE_MS]


def test_returns_span_missing_minutes(spark):
    t = frame(spark, "ticker", [ticker(0, 100.0, 1), ticker(MINUTE, 110.0, 2), ticker(7 * MINUTE, 99.0, 3)])
    got = rows(m.rolling_vol_5m(m.minute_close(t)), "bucket_ms")
    assert got[0]["ret"] is None and got[0]["vol5m"] is None
    assert got[1]["ret"] == pytest.approx(0.1) and got[2]["ret"] == pytest.approx(-0.1)
    assert got[1]["vol5m"] == pytest.approx(0.1) and got[2]["vol5m"] == pytest.approx(0.1)


def _series(spark, values_by_symbol, column="qty_sum"):
    data = []
    for sym, values in values_by_symbol.items():
        for i, v in enumerate(values):
            data.append((sym, BASE_MS + i * MINUTE, v))
    return spark.createDataFrame(data, f"symbol string, bucket_ms bigint, {column} double")


def _z(df, cross=False, block_rows=29):
    df = df.selectExpr("*", "qty_sum AS taker_qty_tot", "qty_sum AS imb", "qty_sum AS spread")
    out = fe.add_cross_symbol_zscores(df, block_rows=block_rows) if cross else fe.add_zscores(df)
    return [r["qty_sum_z_30"] for r in out.orderBy("symbol", "bucket_ms").collect()]


def test_rolling_zscore_needs_five_values_and_nonzero_deviation(spark):
    z = _z(_series(spark, {"A": [1.0, 2.0, 3.0, 4.0, 5.0]}))
    assert z[:4] == [None] * 4 and z[4] == pytest.approx(math.sqrt(2))
    assert _z(_series(spark, {"A": [0.1] * 6})) == [None] * 6


def test_cross_symbol_zscores_run_across_symbols(spark):
    df = _series(spark, {"A": [1.0, 2.0, 3.0, 4.0], "B": [5.0]})
    assert _z(df)[4] is None
    assert _z(df, cross=True)[4] == pytest.approx(math.sqrt(2))


def test_cross_symbol_blocks_match_one_sequence(spark):
    values = {"A": [float(i % 7) for i in range(70)], "B": [float(i % 5) for i in range(9)], "C": [1.0, None, 3.0]}
    df = _series(spark, values)
    small = _z(df, cross=True, block_rows=29)
    whole = _z(df, cross=True, block_rows=1000)
    assert len(small) == len(whole) == 82
    assert all((a is None and b is None) or a == pytest.approx(b) for a, b in zip(small, whole))


def test_forward_fill_then_median_over_all_symbols(spark):
    df = _series(spark, {"A": [None, 1.0, None, None], "B": [5.0, 7.0]})
    filled = fe.impute_features(df, ["qty_sum"])
    assert [r["qty_sum"] for r in filled.orderBy("symbol", "bucket_ms").collect()] == [1.0, 1.0, 1.0, 1.0, 5.0, 7.0]


def test_first_received_copy_wins_and_loading_twice_changes_nothing(spark):
    staged = frame(spark, "trade", [
        {**trade(2000, 200.0, 1.0, "True", 9)},
        {**trade(1000, 100.0, 1.0, "False", 9)},   # earlier receipt, later in the file
    ], typed=False)
    once = flags_to_boolean(earliest_per_key(staged, ["symbol", "trade_id"]))
    twice = flags_to_boolean(earliest_per_key(staged.unionByName(staged), ["symbol", "trade_id"]))
    assert [r["price"] for r in once.collect()] == [100.0]
    assert rows(once) == rows(twice)
    assert once.collect()[0]["is_the_buyer_the_market_maker"] is False


def _frames(spark, values):
    data = [(i, f"2026-02-04 02:00:{i:02d}.000250", v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "frame_offset bigint, recv_ts string, value string").selectExpr(
        "frame_offset", "CAST(recv_ts AS TIMESTAMP) AS recv_ts", "value"
    )


def test_bad_frames_are_dropped_and_depth_sides_are_exploded(spark):
    # Made-up frames: broken JSON, a missing payload, an unknown channel and a depth update.
    f = _frames(spark, [
        '{"stream":"aaa@trade","data":{"e":"trade"',
        '{"stream":"aaa@trade"}',
        '{"stream":"aaa@miniTicker","data":{"e":"x"}}',
        '{"stream":"aaa@depth@100ms","data":{"e":"depthUpdate","E":1,"s":"AAA","U":5,"u":6,"b":[["1.5","2"],[1.4,0]]}}',
    ])
    assert fr.parse_envelopes(f).count() == 2
    assert [r["feed"] for r in fr.route_frames(fr.parse_envelopes(f)).collect()] == ["depth"]
    depth = rows(fr.decode_layout(f, "depth"), "price")
    assert [(r["side"], r["price"], r["qty"]) for r in depth] == [("bid", 1.4, 0.0), ("bid", 1.5, 2.0)]


def test_decoding_is_lenient_and_case_sensitive(spark):
    # Made-up trade frames: a missing price, a numeric string, a fractional id and a string flag.
    f = _frames(spark, [
        '{"stream":"aaa@trade","data":{"e":"trade","E":1,"s":"AAA","t":7,"q":"2","m":true}}',
        '{"stream":"aaa@trade","data":{"e":"trade","E":"2","s":"AAA","t":8.5,"p":"NaN","q":1,"m":"true"}}',
    ])
    got = rows(fr.decode_layout(f, "trade"), "event_time")
    assert got[0]["price"] is None and got[0]["quantity"] == 2.0 and got[0]["is_the_buyer_the_market_maker"] is True
    assert got[1]["event_time"] == 2 and got[1]["trade_id"] is None and got[1]["price"] is None
    assert got[1]["is_the_buyer_the_market_maker"] is None
    assert m.minute_trades(fr.decode_layout(f, "trade")).count() == 0


def test_fifteen_minute_candles_route_to_the_one_minute_feed(spark):
    f = _frames(spark, ['{"stream":"aaa@kline_15m","data":{"e":"kline","E":1,"s":"AAA","k":{"i":"15m","x":false}}}'])
    (r,) = rows(fr.decode_layout(f, "kline"))
    assert r["feed"] == "klines1" and r["interval"] == "15m" and r["is_this_kline_closed"] is False


def test_receive_time_stamps(spark):
    f = _frames(spark, ['{"stream":"a@trade","data":{}}'])
    (r,) = rows(fr.stamp_receive_time(fr.parse_envelopes(f)))
    assert r["recv_iso"] == "2026-02-04T02:00:00.000250Z"
    assert r["recv_unix"] == 1770170400.0


def test_bracketed_exact_medians_equal_spark_median(spark):
    import random

    random.seed(7)
    data = [(random.gauss(0, 1), float(random.randint(0, 5)), None if i % 3 else float(i), i if i < 4000 else None)
            for i in range(4001)]
    df = spark.createDataFrame(data, "a double, b double, c double, e long")
    got = fe.exact_medians(df, ["a", "b", "c", "e"], accuracy=100)
    want = df.selectExpr("median(a) AS a", "median(b) AS b", "median(c) AS c", "median(e) AS e").first().asDict()
    assert got == want
    empty = spark.createDataFrame([(None,)] * 20, "x double")
    assert fe.exact_medians(empty, ["x"]) == {"x": None}
