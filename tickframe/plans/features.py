"""Panel and feature jobs: the minute panel, its label and every feature
group, each computed on the labelled rows before or after filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import features as fe
from tickframe.operators import panel as pn
from tickframe.operators.drift import daily_drift
from tickframe.plans.minutes import market_feeds
from tickframe.schemas import FEATURE_COLS, LABEL_COL

K = ["symbol", "bucket_ms"]


def _panel(spark: SparkSession, data_dir: str, enriched: bool = True) -> DataFrame:
    f = market_feeds(spark, data_dir)
    return pn.minute_panel(f.trades, f.quotes, f.depth, f.tickers, enriched=enriched)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.labelled_panel(_panel(spark, data_dir))


def _horizon_on_universe(spark: SparkSession, data_dir: str, horizon_ms: int, name: str) -> DataFrame:
    f = market_feeds(spark, data_dir)
    mids = pn.horizon_mid(f.quotes, horizon_ms=horizon_ms, name=name)
    return pn.universe_with(f.trades, f.quotes, f.tickers, mids).select(*K, name)


def horizon_mid_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel minute, the mid of the latest valid quote within 30 s after the minute's start."""
    return _horizon_on_universe(spark, data_dir, 30_000, "mid_plus_30s")


def horizon_mid_120s(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same lookup with a 120 s horizon, where one quote serves several minutes."""
    return _horizon_on_universe(spark, data_dir, 120_000, "mid_plus_120s")


def horizon_label_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """A label that only looks forward: the minute's last mid against the latest
    quote within 30 s after the minute ends."""
    f = market_feeds(spark, data_dir)
    fwd = pn.horizon_mid(f.quotes, horizon_ms=30_000, start_offset_ms=60_000, name="mid_fwd_30s")
    panel = pn.universe_with(f.trades, f.quotes, f.tickers, fwd, quote_cols=("mid",))
    labelled = pn.labelled_panel(panel, later="mid_fwd_30s", label="direction_fwd_30s")
    return labelled.select(*K, "mid", "mid_fwd_30s", "direction_fwd_30s")


def base_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """features_minute plus the minute close and the chosen quote's receive time."""
    return _panel(spark, data_dir, enriched=False)


def enrich_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base panel plus the 30 s horizon mid, taker flow and top-of-book sizes."""
    return _panel(spark, data_dir)


def labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes with a mid and a horizon mid, with the direction label."""
    return _labelled(spark, data_dir).select(*K, "mid", "mid_plus_30s", LABEL_COL)


def quote_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fe.add_row_features(_labelled(spark, data_dir))
    return rows.select(*K, *fe.QUOTE_FEATURES)


def trade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fe.add_row_features(_labelled(spark, data_dir))
    return rows.select(*K, *fe.TRADE_FEATURES)


def cyclic_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fe.add_row_features(_labelled(spark, data_dir))
    return rows.select(*K, *fe.CYCLIC_FEATURES)


def first_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fe.add_lag_features(fe.add_row_features(_labelled(spark, data_dir)))
    return rows.select(*K, "d_spread_bp", "d_imb_1m")


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fe.add_lag_features(fe.add_row_features(_labelled(spark, data_dir)))
    return rows.select(*K, "ret_1m", "ret_2m", "ret_5m")


def realized_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fe.add_realized_vol(fe.add_lag_features(fe.add_row_features(_labelled(spark, data_dir))))
    return rows.select(*K, "rv_3m", "rv_10m")


def rolling_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fe.add_zscores(fe.add_row_features(_labelled(spark, data_dir)))
    return rows.select(*K, *fe.ZSCORE_INPUTS)


def cross_symbol_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores whose 30-row frames run across symbols in (symbol, minute) order."""
    rows = fe.add_cross_symbol_zscores(fe.add_row_features(_labelled(spark, data_dir)))
    return rows.select(*K, *fe.ZSCORE_INPUTS)


def _unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.unfilled_features(_labelled(spark, data_dir)).select(*K, *FEATURE_COLS)


def forward_fill_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.forward_fill_features(_unfilled(spark, data_dir))


def impute_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward fill, then exact column medians over all symbols."""
    return fe.impute_features(_unfilled(spark, data_dir), exact=True)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward fill, then approximate column medians (rank error at most 1/10000)."""
    return fe.impute_features(_unfilled(spark, data_dir), exact=False)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature matrix (lazy, not exported)."""
    return fe.feature_matrix(_labelled(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's features are distributed against all earlier days, to look at before retraining."""
    return daily_drift(_unfilled(spark, data_dir), FEATURE_COLS)
