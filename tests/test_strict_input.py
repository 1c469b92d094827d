"""Frames, numbers, files and streams that are unusual but allowed. All input is made up for the tests."""

import datetime as dt

import pytest

from tickframe import schemas
from tickframe.functions.parsing import text_to_double
from tickframe.operators.features import exact_medians
from tickframe.plans.decode import feed_summary, write_feed_tables
from tickframe.sources import frames as fr
from tickframe.sources.landing import read_landing, write_landing
from tickframe.streaming.jobs import stream_dedup_within_watermark

TRADE = '{"stream": "abc@trade", "data": {"e": "trade", "E": 1, "s": "ABC", "t": 7, "p": "1.5", "q": "2", "T": 1, "m": true}}'


def frames_of(spark, values):
    at = dt.datetime(2026, 2, 3, 21, 0)
    return spark.createDataFrame([(i, at, v) for i, v in enumerate(values)], "frame_offset long, recv_ts timestamp, value string")


def test_frames_must_be_whole_objects(spark):
    good = [TRADE, TRADE + "\n", TRADE + "\t ", " " + TRADE]
    bad = [TRADE + ' {"x": 1}', TRADE + " junk}", TRADE + ', {"x": 1}', TRADE[:-1], TRADE + ', "end of frame"', "", None]
    kept = fr.parse_envelopes(frames_of(spark, good + bad)).select("frame_offset").collect()
    assert sorted(r[0] for r in kept) == list(range(len(good)))


def test_escaped_stream_names_are_decoded(spark):
    decoded = fr.decode_layout(frames_of(spark, [TRADE, TRADE.replace("@", "\\u0040")]), "trade")
    assert [r.trade_id for r in decoded.collect()] == [7, 7]


@pytest.mark.parametrize("text, value", [("12", 12.0), ("-1.5e2", -150.0), (".5", 0.5), ("12d", None), ("1f", None), ("0x1p3", None), ("NaN", None), ("", None)])
def test_only_decimal_text_is_a_number(spark, text, value):
    assert spark.createDataFrame([(text,)], "x string").selectExpr(text_to_double("x")).first()[0] == value


def test_capture_without_candles_is_summarised(spark, tmp_path):
    paths = write_feed_tables(frames_of(spark, [TRADE]), f"{tmp_path}/feeds")
    assert [tuple(r)[:3] for r in feed_summary(spark, paths).collect()] == [("trade", "ABC", 1)]


def test_landing_files_keep_text_as_it_is(spark, tmp_path):
    schema = schemas.STAGED["trade"]
    texts = [" A ", "", None, 'say "x"', "two\nlines", "a,b", "\\"]
    rows = [tuple(text if f.name == "symbol" else None for f in schema.fields) for text in texts]
    write_landing(spark.createDataFrame(rows, schema), f"{tmp_path}/trades.csv")
    back = [r.symbol for r in read_landing(spark, f"{tmp_path}/trades.csv", "trade").collect()]
    assert sorted(back, key=str) == sorted(texts, key=str)


def test_medians_of_repeated_values(spark):
    df = spark.range(20_000).selectExpr("if(id % 10 = 0, cast(id AS double), 5D) AS a", "cast(id AS double) AS b", "cast(NULL AS double) AS c")
    assert exact_medians(df, ["a", "b", "c"]) == {"a": 5.0, "b": 9999.5, "c": None}


def test_late_new_trades_pass_the_watermark_dedup(spark, small_dir):
    staged = spark.read.parquet(f"{small_dir}/trades.parquet")
    keys = list(schemas.FEED_KEYS["trade"])
    assert stream_dedup_within_watermark(spark, small_dir).select(keys).distinct().count() == staged.select(keys).distinct().count()


def test_every_frame_is_parsed_once(spark):
    frames = frames_of(spark, [TRADE])
    for decoded in (fr.decode_feeds(frames), fr.decode_layout(frames, "depth")):
        plan = decoded._jdf.queryExecution().optimizedPlan().toString().lower()
        assert plan.replace("_", "").count("parsejson") == 1
