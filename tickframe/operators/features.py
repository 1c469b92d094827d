"""Feature steps on the labelled minute panel.

Order matters and follows the matrix definition: the panel is labelled and
unlabelled minutes dropped first, so lags and rolling frames count the
surviving rows of each symbol; then row features, lag and rolling features,
a forward fill per symbol and finally a fill with column medians over all
symbols. All window features of one stage share one window specification,
so Spark sorts the panel by symbol and minute once and never shuffles it
again in between."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import scalar, windows
from tickframe.schemas import FEATURE_COLS, FEATURE_MATRIX, LABEL_COL
from tickframe.workspace import materialize

K = ["symbol", "bucket_ms"]

QUOTE_FEATURES = ("spread_bp", "quote_staleness_ms", "depth_imb_top1", "microprice_premium_bp")
TRADE_FEATURES = ("taker_imb", "taker_qty_tot", "vwap_premium_bp")
CYCLIC_FEATURES = ("min_sin", "min_cos", "hour_sin", "hour_cos")
# Rolling z-scores: output column and the column it standardises.
ZSCORE_INPUTS = {
    "taker_qty_z_30": "taker_qty_tot",
    "imb_z_30": "imb",
    "spread_z_30": "spread",
    "qty_sum_z_30": "qty_sum",
}


def add_row_features(panel: DataFrame) -> DataFrame:
    """Quote, trade and calendar features computed from one row each."""
    exprs = {
        "spread_bp": scalar.spread_bp(),
        "quote_staleness_ms": scalar.quote_staleness_ms(),
        "depth_imb_top1": scalar.size_imbalance(),
        "microprice_premium_bp": scalar.microprice_premium_bp(),
        "taker_imb": scalar.taker_imbalance(),
        "taker_qty_tot": scalar.taker_total(),
        "vwap_premium_bp": scalar.premium_bp("vwap", "mid"),
        **scalar.cyclic_time("bucket_ms"),
    }
    return panel.selectExpr("*", *[f"{e} AS {name}" for name, e in exprs.items()])


def add_lag_features(panel: DataFrame) -> DataFrame:
    """First differences and log returns over the symbol's previous labelled rows."""
    return panel.selectExpr(
        "*",
        f"{windows.first_difference('spread_bp')} AS d_spread_bp",
        f"{windows.first_difference('imb')} AS d_imb_1m",
        f"{windows.log_return('mid', 1)} AS ret_1m",
        f"{windows.log_return('mid', 2)} AS ret_2m",
        f"{windows.log_return('mid', 5)} AS ret_5m",
    )


def add_realized_vol(panel: DataFrame) -> DataFrame:
    """Population deviation of ``ret_1m``: 3 rows needing 3 values, 10 rows needing 5."""
    return panel.selectExpr(
        "*",
        f"{windows.rolling_std('ret_1m', 3, 3)} AS rv_3m",
        f"{windows.rolling_std('ret_1m', 10, 5)} AS rv_10m",
    )


def add_zscores(panel: DataFrame, rows: int = 30, min_count: int = 5) -> DataFrame:
    """30-row rolling z-scores within each symbol."""
    return panel.selectExpr(
        "*", *[f"{windows.rolling_zscore(src, rows, min_count)} AS {out}" for out, src in ZSCORE_INPUTS.items()]
    )


def add_cross_symbol_zscores(
    panel: DataFrame, rows: int = 30, min_count: int = 5, block_rows: int = 100_000
) -> DataFrame:
    """Rolling z-scores whose frames run across symbol boundaries.

    All rows form one sequence ordered by ``(symbol, bucket_ms)``. Rather
    than one unpartitioned window, every row gets its global position,
    positions are cut into blocks of ``block_rows`` and the last ``rows - 1``
    rows of each block are copied into the next block as context. Each
    block then computes its frames independently, in parallel. A block is
    never shorter than the frame, so one block of context always suffices.
    The panel is stored first, because positions, counts and context read it."""
    panel = materialize(panel)
    block_rows = max(block_rows, rows - 1)
    columns = panel.columns
    indexed = panel.selectExpr("*", f"row_number() OVER ({windows.BY_SYMBOL}) - 1 AS _pos_in_symbol")
    counts = panel.groupBy("symbol").agg(F.expr("count(1) AS _n"))
    # One row per symbol: the number of rows of all earlier symbols.
    offsets = counts.selectExpr(
        "symbol",
        "coalesce(sum(_n) OVER (ORDER BY symbol ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _offset",
    )
    seq = indexed.join(offsets, "symbol").selectExpr(*columns, "_offset + _pos_in_symbol AS _seq")
    block = f"CAST(floor(_seq / {block_rows}) AS BIGINT)"
    own = seq.selectExpr("*", f"{block} AS _block", "TRUE AS _target")
    context = seq.where(f"pmod(_seq, {block_rows}) >= {block_rows - (rows - 1)}").selectExpr(
        "*", f"{block} + 1 AS _block", "FALSE AS _target"
    )
    spec = "PARTITION BY _block ORDER BY _seq"
    scored = own.unionByName(context).selectExpr(
        "*", *[f"{windows.rolling_zscore(src, rows, min_count, spec)} AS {out}" for out, src in ZSCORE_INPUTS.items()]
    )
    return scored.where("_target").drop("_seq", "_block", "_target")


def unfilled_features(labelled: DataFrame, cross_symbol: bool = False) -> DataFrame:
    """The labelled panel with its 30 features before any filling."""
    df = add_row_features(labelled.withColumn("n_trades", F.col("n_trades").cast("double")))
    df = add_lag_features(df)
    df = add_realized_vol(df)
    return add_cross_symbol_zscores(df) if cross_symbol else add_zscores(df)


def forward_fill_features(df: DataFrame, cols: Sequence[str] = FEATURE_COLS) -> DataFrame:
    """Carries each symbol's last known value forward into later nulls, without limit."""
    wanted = set(cols)
    return df.selectExpr(*[f"{windows.forward_fill(c)} AS {c}" if c in wanted else f"`{c}`" for c in df.columns])


def exact_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> dict:
    """Exact medians (the mean of the two middle values for an even count) of
    many columns.

    A first pass brackets each column's middle rank approximately. A second
    one counts the values below the bracket together, and those inside it by
    value, so neither long columns nor repeated values gather in one place;
    running counts then find the middle."""
    margin = 2.0 / accuracy
    probes = f"array({0.5 - margin!r}D, {0.5 + margin!r}D)"
    bracket = df.selectExpr(
        *[e for i, c in enumerate(cols) for e in (f"count({c}) AS n{i}", f"percentile_approx(CAST({c} AS DOUBLE), {probes}, {accuracy}) AS b{i}")]
    ).first()
    known = [i for i in range(len(cols)) if bracket[f"n{i}"]]
    medians = dict.fromkeys(cols)
    if not known:
        return medians

    def number(value: float) -> str:
        return f"CAST('{float(value)!r}' AS DOUBLE)"

    # Values below the bracket count as null, which sorts first; values above it are left out.
    cells = ", ".join(
        f"({i} AS i, {(bracket[f'n{i}'] - 1) // 2}L AS low, {bracket[f'n{i}'] // 2}L AS high, "
        f"CAST({cols[i]} AS DOUBLE) <= {number(bracket[f'b{i}'][1])} AS counted, "
        f"CASE WHEN {cols[i]} >= {number(bracket[f'b{i}'][0])} THEN CAST({cols[i]} AS DOUBLE) END AS x)"
        for i in known
    )
    counts = df.selectExpr(f"inline(array({cells}))").where("counted").groupBy("i", "low", "high", "x").count()
    upto = F.sum("count").over(Window.partitionBy("i").orderBy(F.asc_nulls_first("x")))
    middle = counts.withColumn("upto", upto).where("upto > low AND upto - count <= high")
    for i, low, high in middle.groupBy("i").agg(F.min("x"), F.max("x")).collect():
        medians[cols[i]] = low + 0.5 * (high - low)
    return medians


def column_medians(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10_000) -> dict:
    """Median of each column over all rows.

    ``exact`` gives the interpolated median (see ``exact_medians``); otherwise
    ``percentile_approx`` returns a value of the column whose rank is within
    ``1 / accuracy`` of the middle, in one aggregation."""
    if exact:
        return exact_medians(df, cols)
    row = df.selectExpr(*[f"percentile_approx({c}, 0.5, {accuracy}) AS {c}" for c in cols]).first()
    return row.asDict() if row is not None else {c: None for c in cols}


def fill_with_medians(df: DataFrame, medians: dict) -> DataFrame:
    """Replaces the remaining nulls of each column by its median; an all-null column stays null."""
    types = dict(df.dtypes)
    out = []
    for c, t in types.items():
        m = medians.get(c)
        out.append(f"`{c}`" if m is None else f"coalesce(`{c}`, CAST('{float(m)!r}' AS {t})) AS `{c}`")
    return df.selectExpr(*out)


def impute_features(df: DataFrame, cols: Sequence[str] = FEATURE_COLS, exact: bool = True) -> DataFrame:
    """Forward fill per symbol, then fill what is left with column medians.

    The medians are taken after the forward fill, over all symbols, so a
    leading gap takes a median that includes later rows. The filled panel is
    checkpointed because it is read twice: for the medians and for the output."""
    filled = materialize(forward_fill_features(df, cols))
    holes = filled.selectExpr(*[f"count_if({c} IS NULL) AS {c}" for c in cols]).first()
    needed = [c for c in cols if holes[c]]
    return fill_with_medians(filled, column_medians(filled, needed, exact)) if needed else filled


def to_matrix(df: DataFrame) -> DataFrame:
    """Projects to the 33 matrix columns with their fixed types."""
    return df.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in FEATURE_MATRIX.fields])


def feature_matrix(labelled: DataFrame, exact_medians: bool = True, cross_symbol: bool = False) -> DataFrame:
    """The labelled feature matrix: 30 imputed features and the label, sorted by minute key."""
    features = unfilled_features(labelled, cross_symbol)
    projected = features.select(*K, *FEATURE_COLS, LABEL_COL)
    return to_matrix(impute_features(projected, FEATURE_COLS, exact_medians)).orderBy(*K)
