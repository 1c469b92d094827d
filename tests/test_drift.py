"""Daily drift against the distance computed from all values."""

import datetime as dt
import random

import numpy as np

from tickframe.operators.drift import daily_drift
from tickframe.plans import features
from tickframe.schemas import FEATURE_COLS

DAY_MS = 86_400_000


def distance(day, earlier):
    """The greatest distance between two empirical distributions."""
    if not len(day) or not len(earlier):
        return None
    at = np.concatenate([day, earlier])
    below = [np.searchsorted(np.sort(side), at, side="right") / len(side) for side in (day, earlier)]
    return float(np.abs(below[0] - below[1]).max())


def assert_drift(drift, values, names):
    """``values`` holds ``(day, [value per name])`` rows."""
    days = sorted({day for day, _ in values})
    got = {(r.feature, r.day): r for r in drift.collect()}
    assert set(got) == {(name, dt.date(1970, 1, 1) + dt.timedelta(day)) for name in names for day in days[1:]}
    for i, name in enumerate(names):
        for day in days[1:]:
            row = got[name, dt.date(1970, 1, 1) + dt.timedelta(day)]
            today = [v[i] for d, v in values if d == day]
            expected = distance([x for x in today if x is not None], [v[i] for d, v in values if d < day and v[i] is not None])
            assert (row.n_rows, row.n_null) == (len(today), today.count(None))
            assert row.ks == expected if expected is None else abs(row.ks - expected) <= 0.01


def test_drift_equals_the_distance_of_all_values(spark):
    draw = random.Random(3)
    # Made up: shifted values, many ties, ranges that don't overlap, nulls only, and nulls only at first.
    values = [
        (day, [draw.gauss(day / 5, 1), float(draw.choice([0, 0, 0, day])), day + draw.random() / 2, None, draw.random() if day > 1 else None])
        for day in (0, 1, 2, 5) for _ in range(6000 if day == 1 else 700)
    ]
    names = ["shifted", "tied", "apart", "absent", "late"]
    rows = spark.createDataFrame([(d * DAY_MS + 5, *v) for d, v in values], "bucket_ms long, " + ", ".join(f"{n} double" for n in names))
    drift = daily_drift(rows, names)
    assert_drift(drift, values, names)
    assert {r.ks for r in drift.where("feature = 'apart'").collect()} == {1.0}
    assert daily_drift(rows.limit(0), names).count() == 0


def test_drift_of_the_feature_panel(spark, small_dir):
    panel = features._unfilled(spark, small_dir).collect()
    values = [(r.bucket_ms // DAY_MS, [None if r[c] is None else float(r[c]) for c in FEATURE_COLS]) for r in panel]
    assert_drift(features.feature_drift(spark, small_dir), values, FEATURE_COLS)
