"""The direction classifier beats the majority class on held-out later minutes."""

import numpy as np
from pyspark.sql import functions as F

from tickframe.plans.features import feature_matrix
from tickframe.plans.model import predict_directions, train_direction_classifier, train_direction_model, walk_forward
from tickframe.schemas import FEATURE_COLS


def test_held_out_accuracy_beats_majority_class(spark, medium_dir):
    scored = train_direction_classifier(spark, medium_dir)
    test = scored.where("split = 'test'")
    n = test.count()
    assert n > 50
    accuracy = test.where("predicted_direction = direction_next_30s").count() / n
    majority = test.groupBy("direction_next_30s").count().agg({"count": "max"}).first()[0] / n
    assert accuracy > majority
    probs = scored.selectExpr("abs(p_down + p_flat + p_up - 1) AS err").agg({"err": "max"}).first()[0]
    assert probs < 1e-9


def test_features_without_values_and_absent_directions(spark, medium_dir):
    matrix = feature_matrix(spark, medium_dir).where("direction_next_30s < 1")
    matrix = matrix.withColumn("d_imb_1m", F.lit(None).cast("double")).checkpoint()
    model, cutoff = train_direction_model(matrix)
    scored = predict_directions(model, matrix, cutoff)
    assert scored.count() == matrix.count()
    assert scored.where("p_up <> 0 OR abs(p_down + p_flat - 1) > 1e-9").isEmpty()


def test_later_days_do_not_change_earlier_predictions(spark):
    draw = np.random.default_rng(1)
    def day(k, labels):
        return [("A", k * 86_400_000 + i * 60_000, *[None if c == "imb" and (k == 0 or i % 2) else float(x) for c, x in zip(FEATURE_COLS, draw.normal(size=len(FEATURE_COLS)))], int(draw.choice(labels))) for i in range(40)]

    rows = [*day(0, [1]), *day(1, [-1, 1]), *day(2, [-1, 0, 1])]
    schema = "symbol string, bucket_ms long, " + ", ".join(f"{c} double" for c in FEATURE_COLS) + ", direction_next_30s tinyint"
    days = {}
    for known in (rows, rows[:80]):
        for name, model, predicted in walk_forward(spark.createDataFrame(known, schema)):
            found = [tuple(r) for r in predicted.orderBy("bucket_ms").select("prob_down", "prob_flat", "prob_up", "predicted").collect()]
            assert len(found) == 40 and all(abs(sum(r[:3]) - 1) < 1e-9 for r in found)
            assert days.setdefault(name, found) == found
            if name == "1970-01-02":
                assert set(found) == {(0.0, 0.0, 1.0, 1)} and "imb" not in model.medians  # one label so far, and no value of imb
            else:
                assert all(r[1] == 0 for r in found)
    assert list(days) == ["1970-01-02", "1970-01-03"]
    assert list(walk_forward(spark.createDataFrame(rows[:40], schema))) == []
