"""Every job with an exact definition against an independent DuckDB statement."""

import pytest

from tests.frames_compare import assert_same_rows, duckdb_result, spark_result
from tickframe.plans import decode, features, load, minutes, pipeline, refresh
from tickframe.plans import duckdb_sql as q
from tickframe.streaming import jobs as streams

CASES = {
    "parse_envelopes": (lambda s, d: decode.parse_envelopes(s, d).select("frame_offset", "stream"), q.PARSE_ENVELOPES_OFFSETS),
    "stamp_receive_time": (decode.stamp_receive_time, q.STAMP_RECEIVE_TIME),
    "route_frames": (decode.route_frames, q.ROUTE_FRAMES),
    "decode_trade_frames": (decode.decode_trade_frames, q.DECODE_TRADE_FRAMES),
    "decode_agg_trade_frames": (decode.decode_agg_trade_frames, q.DECODE_AGG_TRADE_FRAMES),
    "decode_kline_frames": (decode.decode_kline_frames, q.DECODE_KLINE_FRAMES),
    "decode_ticker_frames": (decode.decode_ticker_frames, q.DECODE_TICKER_FRAMES),
    "decode_book_ticker_frames": (decode.decode_book_ticker_frames, q.DECODE_BOOK_TICKER_FRAMES),
    "explode_depth_frames": (decode.explode_depth_frames, q.EXPLODE_DEPTH_FRAMES),
    "decode_frames_batch": (decode.decode_frames_batch, q.FEED_SUMMARY),
    "capture_frames_stream": (streams.capture_frames_stream, q.FEED_SUMMARY),
    "check_depth_side": (load.depth_with_valid_side, q.CHECK_DEPTH_SIDE),
    "stage_landing_files": (load.stage_landing_files, q.STAGED_TRADES_TYPED),
    "load_tick_tables": (load.load_tick_tables, q.LOAD_TICK_TABLES),
    "load_trades_dedup": (load.load_trades, q.LOADED_TRADES),
    "load_agg_trades_dedup": (load.load_agg_trades, q.LOADED_AGG_TRADES),
    "load_candles_dedup": (load.load_candle_tables, q.LOADED_CANDLES),
    "load_tickers_dedup": (load.load_tickers, q.LOADED_TICKERS),
    "load_book_tickers_dedup": (load.load_book_tickers, q.LOADED_BOOK_TICKERS),
    "load_depth_dedup": (load.load_depth, q.LOADED_DEPTH),
    "load_trade_frames_incremental": (refresh.load_trade_frames_incremental, q.LOAD_TRADE_FRAMES_INCREMENTAL),
    "frames_into_tick_tables": (refresh.frames_into_tick_tables, q.FRAMES_INTO_TICK_TABLES),
    "frames_to_feature_matrix": (pipeline.frames_to_feature_matrix, q.FRAMES_TO_FEATURE_MATRIX),
    "valid_ticks": (minutes.valid_ticks, q.VALID_TICKS),
    "minute_bucket": (minutes.minute_bucket, q.MINUTE_BUCKET),
    "minute_trades": (minutes.minute_trades, q.MINUTE_TRADES),
    "five_minute_trades": (minutes.five_minute_trades, q.FIVE_MINUTE_TRADES),
    "minute_spreads": (minutes.minute_spreads, q.MINUTE_SPREADS),
    "book_imbalance_1s": (minutes.book_imbalance_1s, q.BOOK_IMBALANCE_1S),
    "depth_last_second": (minutes.depth_last_second, q.DEPTH_LAST_SECOND),
    "minute_close": (minutes.minute_close, q.MINUTE_CLOSE),
    "taker_flow": (minutes.taker_flow, q.TAKER_FLOW),
    "top_of_book_qty": (minutes.top_of_book_qty, q.TOP_OF_BOOK_QTY),
    "minute_returns": (minutes.minute_returns, q.MINUTE_RETURNS),
    "rolling_vol_5m": (minutes.rolling_vol_5m, q.ROLLING_VOL_5M),
    "minute_universe": (minutes.minute_universe, q.MINUTE_UNIVERSE),
    "features_minute": (minutes.features_minute, q.FEATURES_MINUTE),
    "refresh_minute_metrics": (pipeline.refresh_minute_metrics, q.FEATURES_MINUTE),
    "horizon_mid_30s": (features.horizon_mid_30s, q.HORIZON_MID_30S),
    "horizon_mid_120s": (features.horizon_mid_120s, q.HORIZON_MID_120S),
    "horizon_label_forward": (features.horizon_label_forward, q.HORIZON_LABEL_FORWARD),
    "base_panel": (features.base_panel, q.BASE_PANEL),
    "enrich_panel": (features.enrich_panel, q.ENRICH_PANEL),
    "labelled_panel": (features.labelled_panel, q.LABELLED_PANEL),
    "quote_features": (features.quote_features, q.QUOTE_FEATURES),
    "trade_features": (features.trade_features, q.TRADE_FEATURES),
    "cyclic_time_features": (features.cyclic_time_features, q.CYCLIC_TIME_FEATURES),
    "first_differences": (features.first_differences, q.FIRST_DIFFERENCES),
    "log_returns": (features.log_returns, q.LOG_RETURNS),
    "realized_vol": (features.realized_vol, q.REALIZED_VOL),
    "rolling_zscores": (features.rolling_zscores, q.ROLLING_ZSCORES),
    "cross_symbol_zscores": (features.cross_symbol_zscores, q.CROSS_SYMBOL_ZSCORES),
    "forward_fill_panel": (features.forward_fill_panel, q.FORWARD_FILL_PANEL_ONLY),
    "impute_panel": (features.impute_panel, q.IMPUTE_PANEL),
    "build_feature_matrix": (pipeline.build_feature_matrix, q.BUILD_FEATURE_MATRIX),
    "export_feature_files": (pipeline.export_feature_files, q.BUILD_FEATURE_MATRIX),
    "stream_minute_trades": (streams.stream_minute_trades, q.MINUTE_TRADES),
    "stream_book_imbalance": (streams.stream_book_imbalance, q.BOOK_IMBALANCE_1S),
    "stream_dedup_trades": (streams.stream_dedup_trades, q.LOADED_TRADES),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, small_dir, name):
    job, sql = CASES[name]
    actual = spark_result(job(spark, small_dir))
    expected = duckdb_result(small_dir, sql)
    assert len(expected) > 0
    assert_same_rows(actual[list(expected.columns)] if set(actual.columns) == set(expected.columns) else actual, expected)


ODD_CASES = (
    "load_trades_dedup", "load_depth_dedup", "load_candles_dedup", "decode_trade_frames",
    "explode_depth_frames", "book_imbalance_1s", "build_feature_matrix", "cross_symbol_zscores",
    "frames_to_feature_matrix", "frames_into_tick_tables",
)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(spark_result(job(spark, odd_dir)), duckdb_result(odd_dir, sql))
