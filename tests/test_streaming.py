"""Streams give the batch result, including after a stop and restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.builders import frame, trade
from tests.frames_compare import assert_same_rows, duckdb_result, spark_result
from tickframe import schemas
from tickframe.operators import minute as m
from tickframe.plans import duckdb_sql as q
from tickframe.plans.decode import feed_summary, read_feed_table, write_feed_tables
from tickframe.sources.tables import read_frames
from tickframe.streaming.capture import run_capture
from tickframe.streaming.jobs import run_incremental, stream_dedup_within_watermark, stream_minute_trades


def split_file(source: str, folder: str, name: str, parts: int) -> list[str]:
    """Writes the rows of ``source`` in file order as ``parts`` consecutive files."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_minute_trades_stream_survives_restart(spark, medium_dir):
    src = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="out-")
    paths = split_file(f"{medium_dir}/trades.parquet", tempfile.mkdtemp(), "trades", 4)
    # The first run sees two files; the restart picks up the rest from the checkpoint.
    for p in paths[:2]:
        pq.write_table(pq.read_table(p), f"{src}/{p.rsplit('/', 1)[1]}")
    run_incremental(spark, src, "trades-*.parquet", "trade", schemas.FEED_KEYS["trade"], m.minute_trades, out, 1)
    for p in paths[2:]:
        pq.write_table(pq.read_table(p), f"{src}/{p.rsplit('/', 1)[1]}")
    sink = run_incremental(spark, src, "trades-*.parquet", "trade", schemas.FEED_KEYS["trade"], m.minute_trades, out, 1)
    assert_same_rows(spark_result(sink.minute_table()), duckdb_result(medium_dir, q.MINUTE_TRADES))
    assert_same_rows(spark_result(sink.keyed_table()), duckdb_result(medium_dir, q.LOADED_TRADES))


def test_late_earlier_copy_replaces_stored_winner(spark, small_dir):
    src = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="out-")
    table = pq.read_table(f"{small_dir}/trades.parquet")
    # Reversed file order: every repeated key arrives latest-received first.
    reversed_rows = table.take(list(range(table.num_rows - 1, -1, -1)))
    step = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(reversed_rows.slice(i * step, step), f"{src}/trades-{i}.parquet")
    sink = run_incremental(spark, src, "trades-*.parquet", "trade", schemas.FEED_KEYS["trade"], m.minute_trades, out, 1)
    assert_same_rows(spark_result(sink.minute_table()), duckdb_result(small_dir, q.MINUTE_TRADES))


def test_capture_restart_equals_batch_replay(spark, medium_dir):
    src = tempfile.mkdtemp(prefix="frames-")
    out = tempfile.mkdtemp(prefix="capture-")
    paths = split_file(f"{medium_dir}/feed_frames.parquet", tempfile.mkdtemp(), "frames", 3)
    pq.write_table(pq.read_table(paths[0]), f"{src}/frames-000.parquet")
    run_capture(spark, src, f"{out}/landing", f"{out}/checkpoint", "frames-*.parquet", 1)
    for p in paths[1:]:
        pq.write_table(pq.read_table(p), f"{src}/{p.rsplit('/', 1)[1]}")
    landed = run_capture(spark, src, f"{out}/landing", f"{out}/checkpoint", "frames-*.parquet", 1)
    batch = write_feed_tables(read_frames(spark, medium_dir), f"{out}/batch")
    assert_same_rows(spark_result(feed_summary(spark, landed)), spark_result(feed_summary(spark, batch)))
    for feed in schemas.FEEDS:
        a = read_feed_table(spark, landed, feed)
        b = read_feed_table(spark, batch, feed)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_watermark_dedup_keeps_every_key_and_one_copy_per_batch(spark, small_dir):
    out = stream_dedup_within_watermark(spark, small_dir)
    staged = spark.read.parquet(f"{small_dir}/trades.parquet").where("symbol IS NOT NULL AND trade_id IS NOT NULL")
    keys = staged.select("symbol", "trade_id").distinct()
    # One micro-batch: every key is kept, and repeats inside the batch are dropped.
    assert out.select("symbol", "trade_id").distinct().count() == keys.count()
    assert out.where("symbol IS NOT NULL AND trade_id IS NOT NULL").count() == keys.count()
    assert out.select("symbol", "trade_id").exceptAll(keys).count() == 0


def test_empty_input_and_a_first_write_that_failed(spark, small_dir):
    src = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="out-")
    table = pq.read_table(f"{small_dir}/trades.parquet")
    pq.write_table(table.slice(0, 0), f"{src}/trades-0.parquet")
    job = (spark, src, "trades-*.parquet", "trade", schemas.FEED_KEYS["trade"], m.minute_trades)
    sink = run_incremental(*job, out)
    assert sink.minute_table().isEmpty() and sink.keyed_table().isEmpty()
    # What a write that stopped midway leaves behind.
    out = tempfile.mkdtemp(prefix="out-")
    os.makedirs(f"{out}/sink/winners/_temporary/0")
    pq.write_table(table, f"{src}/trades-1.parquet")
    sink = run_incremental(*job, out)
    assert_same_rows(spark_result(sink.minute_table()), duckdb_result(small_dir, q.MINUTE_TRADES))


@pytest.mark.parametrize("files", [0, 3])
def test_streams_read_tables_stored_as_folders(spark, tmp_path, files):
    rows = [trade(k * 10_000, 10.0, 1.0, "True", k % 20) for k in range(30)]
    table = frame(spark, "trade", rows, typed=False)
    (table.repartition(files) if files else table.limit(0)).write.parquet(f"{tmp_path}/trades.parquet")
    kept = stream_dedup_within_watermark(spark, str(tmp_path)).collect()
    assert sorted(r.trade_id for r in kept) == list(range(20 if files else 0))
    assert sum(r.n_trades for r in stream_minute_trades(spark, str(tmp_path)).collect()) == len(kept)
