"""The standing store: keys stay unique over days, and only touched days are read and written."""

import pytest
from pyspark.sql import functions as F

from tests.builders import at, frame, level, quote, ticker, trade
from tests.frames_compare import assert_same_rows, duckdb_result, spark_result
from tickframe import schemas
from tickframe.operators.dedup import insert_ignore
from tickframe.operators.minute import features_minute
from tickframe.plans import duckdb_sql, load, minutes
from tickframe.plans.tick_store import TickStore
from tickframe.workspace import fresh_dir, write_text_file

DAY_MS = 86_400_000


def on_day(row: dict, day: int) -> dict:
    return row | at(int(row["recv_unix"] * 1000) - int(at(0)["recv_unix"] * 1000) + day * DAY_MS)


@pytest.fixture
def store(spark):
    return TickStore(spark, fresh_dir(spark, "store-test"))


def trades(spark, *rows):
    return frame(spark, "trade", [on_day(trade(1000, price, 1.0, True, trade_id), day) for day, trade_id, price in rows])


def test_stored_keys_keep_their_rows_whatever_day_a_copy_arrives(spark, store):
    first = store.load("trade", trades(spark, (0, 1, 10.0), (1, 50_000, 20.0), (1, 1, 99.0)))
    assert len(first) == 2
    assert store.load("trade", trades(spark, (0, 50_000, 98.0), (2, 1, 97.0))) == []
    assert len(store.load("trade", trades(spark, (0, 2, 11.0), (2, 50_000, 96.0)))) == 1
    assert {(r.trade_id, r.price) for r in store.ticks("trade").read().collect()} == {(1, 10.0), (50_000, 20.0), (2, 11.0)}


def test_new_keys_are_found_in_one_shuffle(spark):
    stored = frame(spark, "depth", [level(0, "bid", 0.0, 1.0, 1), level(0, "ask", 9.0, 1.0, 1)])
    only_key = {"symbol": "AAA", "final_update_id": 1, "price": 9.0, "side": "ask"}
    staged = frame(spark, "depth", [level(-5, "bid", -0.0, 2.0, 1), only_key, level(9, "bid", 9.0, 4.0, 1), level(5, "bid", 9.0, 3.0, 1)])
    new = insert_ignore(stored, staged, schemas.FEED_KEYS["depth"])
    assert new._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert new.columns == staged.columns and [(r.side, r.price, r.qty) for r in new.collect()] == [("bid", 9.0, 3.0)]


def test_staged_rows_are_written_as_they_are_read_and_replaced(spark, store):
    for ids in (range(30), range(30, 40)):
        staged = trades(spark, *[(k % 2, k, 10.0) for k in ids]).repartition(3).withColumn("is_the_buyer_the_market_maker", F.lit("True"))
        store.stage({"trade": staged})
        rows = store.staging("trade").read()
        assert sorted(r.trade_id for r in rows.collect()) == list(ids) and len(rows.inputFiles()) == 3


def test_untouched_days_are_neither_read_nor_rewritten(spark, store):
    store.refresh_minutes({"trade": store.load("trade", trades(spark, (0, 1, 10.0), (1, 50_000, 20.0)))})
    before, after = sorted(store.ticks("trade").version().days)
    minute_files = store.minutes("minute_trades").version().days
    # Its rows can't be read any more: they are turned into text.
    batch = store.ticks("trade").version().days[before][0]
    spark.range(1).selectExpr("'not a table' AS value").coalesce(1).write.mode("overwrite").text(f"{store.root}/ticks/trade/rows/batch={batch}/recv_day={before}")
    touched = store.load("trade", trades(spark, (1, 50_001, 21.0), (1, 50_000, 99.0)))
    store.refresh_minutes({"trade": touched})
    assert touched == [after]
    assert store.ticks("trade").version().days[before] == [batch]
    assert store.minutes("minute_trades").version().days[before] == minute_files[before]
    assert [r.n_trades for r in store.minutes("minute_trades").read([after]).collect()] == [2]


def test_a_lost_or_second_writer_changes_nothing(spark, store):
    table = store.ticks("trade")
    store.load("trade", trades(spark, (0, 1, 10.0)))
    seen = table.version()
    write_text_file(spark, f"{table.root}/versions/{seen.number + 1:08d}.json", '{"half')
    assert table.version().days == seen.days
    with pytest.raises(RuntimeError):
        table.publish("late", ["2025-09-30"], seen)
    assert len(store.load("trade", trades(spark, (1, 2, 11.0)))) == 1 and table.read().count() == 2


def test_the_stored_minute_panel_equals_one_made_at_once(spark, store):
    feeds = {
        "trade": [trade(k * 7000, 10.0 + k, 1.0, k % 2 == 0, k) for k in range(30)], "bookTicker": [quote(k * 9000, 10.0, 10.5, k) for k in range(20)],
        "depth": [level(k * 5000, "bid", 9.0, 2.0, k) for k in range(20)], "ticker": [ticker(k * 20_000, 10.0 + k, k) for k in range(20)],
    }
    frames = {feed: frame(spark, feed, [on_day(r, k // 12) for k, r in enumerate(rows)]) for feed, rows in feeds.items()}
    for part in ("recv_unix < 1759300000", "recv_unix >= 1759300000"):
        store.refresh_minutes(store.load_all({feed: df.where(part) for feed, df in frames.items()}))
    made = minutes.minute_tables(minutes.MarketFeeds(frames["trade"], frames["bookTicker"], frames["depth"], frames["ticker"]))
    expected = features_minute(made["minute_trades"], made["book_imbalance"], made["spreads"], made["rolling_vol_5m"])
    assert_same_rows(spark_result(store.minute_panel()), spark_result(expected), ["symbol", "bucket_ms"])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_loading_a_folder_again_changes_nothing(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    for _ in range(2):
        by_day = load.keyed_tables_by_day(spark, data_dir).withColumn("recv_day", F.col("recv_day").cast("timestamp"))
        assert_same_rows(spark_result(by_day), duckdb_result(data_dir, duckdb_sql.KEYED_TABLES_BY_DAY), ["feed", "recv_day"])
        assert_same_rows(spark_result(load.load_tick_tables(spark, data_dir)), duckdb_result(data_dir, duckdb_sql.LOAD_TICK_TABLES), ["feed"])
