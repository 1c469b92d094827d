"""Feed checks against DuckDB, and on rows with known gaps and conflicts."""

import random

import pytest

from tests.builders import frame, trade
from tests.frames_compare import assert_same_rows, duckdb_result, spark_result
from tickframe.plans import feed_checks


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql, keys", [
    (feed_checks.feed_quality_report, feed_checks.FEED_QUALITY_SQL, ["feed", "symbol"]),
    (feed_checks.candle_minute_check, feed_checks.CANDLE_CHECK_SQL, ["symbol", "bucket_ms"]),
    (feed_checks.missing_id_ranges, feed_checks.MISSING_IDS_SQL, ["feed", "symbol", "first_missing_id"]),
])
def test_equals_duckdb(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_result(job(spark, data_dir)), duckdb_result(data_dir, sql), keys)


def test_silence_spans_slices_and_null_differs_from_a_value(spark):
    rows = [trade(0, 1.0, 1.0, "True", 1), trade(500, 1.0, 1.0, "True", 1), trade(700, 1.0, 1.0, None, 2), trade(900, 1.0, None, None, 2), trade(10_000_000, 1.0, 1.0, "True", 3)]
    (row,) = feed_checks.feed_quality(frame(spark, "trade", rows, typed=False), "trade", slice_ms=1000).collect()
    assert (row.n_staged, row.n_loaded, row.n_repeats, row.n_conflicts, row.max_silence_ms, row.avg_delay_ms) == (5, 3, 2, 1, 9_999_300, None)


def test_missing_ids_equal_a_plain_search(spark):
    draw = random.Random(5)
    spans = [(symbol, low := draw.randrange(400), low + draw.choice([-1, 0, 0, 1, 2, 30]), draw.randrange(1000)) for symbol in "AB" for _ in range(60)]
    staged = spark.createDataFrame([(s, a, b, t / 1000) for s, a, b, t in spans], "symbol string, first_update_id long, final_update_id long, recv_unix double")
    expected = set()
    for symbol in "AB":
        ranges = [(a, b, int(t / 1000 * 1000)) for s, a, b, t in spans if s == symbol and a <= b]
        got = {i for a, b, _ in ranges for i in range(a, b + 1)}
        missing = [i for i in range(min(got), max(got)) if i not in got]
        for low in (i for i in missing if i - 1 in got):
            high = next(i for i in range(low, max(got)) if i + 1 in got)
            expected.add(("depth", symbol, low, high, min(t for _, b, t in ranges if b == low - 1), min(t for a, _, t in ranges if a == high + 1)))
    for slice_ids in (7, 1000):
        assert {tuple(r) for r in feed_checks.missing_ids(staged, "depth", slice_ids).collect()} == expected
