"""Laws every load and minute table must obey, and the shape of the plans."""

import json

from tickframe.operators import minute as m
from tickframe.plans import load, minutes, pipeline
from tickframe.plans.export import MANIFEST_SCHEMA, read_exported_csv, read_text_file
from tickframe.plans.load import append_new_keys, load_feed
from tickframe.schemas import FEATURE_COLS
from tickframe.sources.tables import read_staged
from tickframe.workspace import fresh_dir


def test_loading_twice_appends_nothing(spark, small_dir):
    table = f"{fresh_dir(spark, 'idempotent')}/trade"
    staged = read_staged(spark, small_dir, "trade")
    first = append_new_keys(spark, table, staged, "trade").count()
    second = append_new_keys(spark, table, staged, "trade").count()
    again = append_new_keys(spark, table, staged.unionByName(staged), "trade").count()
    assert first > 0 and second == 0 and again == 0
    assert spark.read.parquet(table).count() == first


def test_minute_keys_are_unique_and_imbalance_bounded(spark, medium_dir):
    depth = load_feed(spark, medium_dir, "depth")
    imb = m.book_imbalance(depth)
    assert imb.count() == imb.select("symbol", "bucket_ms").distinct().count()
    assert imb.where("imb < -1 OR imb > 1").count() == 0
    panel = pipeline.matrix_from_feeds(minutes.market_feeds(spark, medium_dir))
    assert panel.count() == panel.select("symbol", "bucket_ms").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    trades = load_feed(spark, small_dir, "trade")
    a = m.minute_trades(trades).collect()
    b = m.minute_trades(trades.repartition(7, "price")).collect()
    def key(r):
        return (r["symbol"], r["bucket_ms"])

    assert [r.asDict() for r in sorted(a, key=key)] == [r.asDict() for r in sorted(b, key=key)] or all(
        abs(x["vwap"] - y["vwap"]) < 1e-9 for x, y in zip(sorted(a, key=key), sorted(b, key=key))
    )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_udf_or_nested_loop_join(spark, small_dir):
    feeds = minutes.market_feeds(spark, small_dir)
    plan = _plan(pipeline.matrix_from_feeds(feeds))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    trades = read_staged(spark, small_dir, "trade").select("symbol", "price", "recv_unix").where("price > 0")
    plan = _plan(trades)
    assert "ReadSchema: struct<symbol:string,price:double,recv_unix:double>" in plan
    assert "GreaterThan(price,0.0)" in plan


def test_export_round_trip_and_manifest(spark, small_dir):
    out = fresh_dir(spark, "export-test")
    matrix = pipeline.matrix_from_feeds(minutes.market_feeds(spark, small_dir))
    paths = pipeline.export_with_manifest(spark, matrix, out)
    parquet = spark.read.parquet(paths["parquet"])
    csv = read_exported_csv(spark, paths["csv"])
    assert parquet.exceptAll(csv).count() == 0 and csv.exceptAll(parquet).count() == 0
    manifest = json.loads(read_text_file(spark, paths["manifest"]))
    assert set(manifest) == set(MANIFEST_SCHEMA.fieldNames())
    assert manifest["version"] == 2 and manifest["horizon_seconds"] == 30
    assert manifest["feature_cols"] == list(FEATURE_COLS) and manifest["label_col"] == "direction_next_30s"
    assert manifest["row_count"] == parquet.count()
    assert manifest["dtypes"]["n_trades"] == "float64" and manifest["dtypes"]["quote_staleness_ms"] == "int64"
    assert manifest["dtypes"]["direction_next_30s"] == "int64" and manifest["dtypes"]["symbol"] == "string"


def test_tick_table_counts(spark, small_dir):
    counts = {r["feed"]: r for r in load.load_tick_tables(spark, small_dir).collect()}
    assert set(counts) == {"agg_trade", "trade", "klines1", "klines3", "klines5", "ticker", "bookTicker", "depth"}
    assert all(0 < r["n_loaded"] <= r["n_staged"] for r in counts.values())


def test_approximate_medians_are_column_values_near_the_middle_rank(spark, small_dir):
    from tickframe.operators import features as fe
    from tickframe.operators import panel as pn

    feeds = minutes.market_feeds(spark, small_dir)
    labelled = pn.labelled_panel(pn.minute_panel(feeds.trades, feeds.quotes, feeds.depth, feeds.tickers))
    filled = fe.forward_fill_features(fe.unfilled_features(labelled).select("symbol", "bucket_ms", *FEATURE_COLS))
    approx = fe.column_medians(filled, FEATURE_COLS, exact=False)
    values = filled.toPandas()
    for c in FEATURE_COLS:
        col = values[c].dropna().sort_values().to_numpy()
        if len(col) == 0:
            assert approx[c] is None
            continue
        assert approx[c] in set(col)
        lo = (col < approx[c]).sum()
        hi = (col <= approx[c]).sum()
        target = len(col) / 2
        assert lo - 0.001 * len(col) - 1 <= target <= hi + 0.001 * len(col) + 1


def test_minute_refresh_replaces_recomputed_minutes_and_keeps_others(spark, small_dir):
    from tickframe.plans.pipeline import refresh_minute_store

    feeds = minutes.market_feeds(spark, small_dir)
    store = fresh_dir(spark, "minute-store")
    first = refresh_minute_store(spark, feeds, None, f"{store}/v-1")
    stored = spark.read.parquet(first["minute_trades"])
    # A made-up stored minute far outside the data, and a stored minute with a wrong count.
    row = stored.orderBy("symbol", "bucket_ms").first()
    extra = spark.createDataFrame([("ZZZ", 0, 1, 1.0, 1.0, 0, 0)], stored.schema)
    wrong = stored.where(f"symbol = '{row['symbol']}' AND bucket_ms = {row['bucket_ms']}").selectExpr(
        "symbol", "bucket_ms", "n_trades + 100 AS n_trades", "qty_sum", "vwap", "first_ts_ms", "last_ts_ms"
    )
    tampered = stored.join(wrong.select("symbol", "bucket_ms"), ["symbol", "bucket_ms"], "left_anti").unionByName(wrong).unionByName(extra)
    for name, path in first.items():
        df = tampered if name == "minute_trades" else spark.read.parquet(path)
        df.write.parquet(f"{store}/v-2/{name}")
    second = refresh_minute_store(spark, feeds, f"{store}/v-2", f"{store}/v-3")
    merged = spark.read.parquet(second["minute_trades"])
    assert merged.where("symbol = 'ZZZ'").count() == 1
    fixed = merged.where(f"symbol = '{row['symbol']}' AND bucket_ms = {row['bucket_ms']}").first()
    assert fixed["n_trades"] == row["n_trades"]
    assert merged.count() == stored.count() + 1


def test_refresh_job_twice_gives_the_same_panel(spark, small_dir):
    a = pipeline.refresh_minute_metrics(spark, small_dir)
    b = pipeline.refresh_minute_metrics(spark, small_dir)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
