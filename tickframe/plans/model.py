"""Direction classifier: logistic regression on the 30 features.

Training runs on Spark ML, so the rows never leave the cluster. A model only
knows rows from before those it predicts: features are carried forward within a
symbol, and what is still missing takes the median of the training rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import features as fe
from tickframe.operators import panel as pn
from tickframe.plans.minutes import market_feeds
from tickframe.schemas import FEATURE_COLS, LABEL_COL
from tickframe.workspace import materialize

#: Directions and the columns of their probabilities.
DIRECTIONS = {-1: "prob_down", 0: "prob_flat", 1: "prob_up"}
DAY = "date_from_unix_date(CAST(bucket_ms div 86400000 AS INT))"


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of every labelled minute, carried forward, and its label."""
    feeds = market_feeds(spark, data_dir)
    labelled = pn.labelled_panel(pn.minute_panel(feeds.trades, feeds.quotes, feeds.depth, feeds.tickers))
    return materialize(fe.forward_fill_features(fe.unfilled_features(labelled).select("symbol", "bucket_ms", *FEATURE_COLS, LABEL_COL)))


@dataclass
class DirectionModel:
    """What was learned from the training rows. ``pipeline`` is missing if they
    all have one label, which is then certain."""

    medians: dict[str, float]
    labels: list[int]
    most_frequent: int
    pipeline: PipelineModel | None

    @classmethod
    def fit(cls, rows: DataFrame, reg_param: float = 0.01) -> DirectionModel:
        """Learns from ``rows``; features without any value there aren't used,
        and labels that don't occur there get probability 0."""
        counts = {row[0]: row[1] for row in rows.groupBy(LABEL_COL).count().orderBy(LABEL_COL).collect()}
        labels = list(counts)
        medians = {c: m for c, m in fe.exact_medians(rows, FEATURE_COLS).items() if m is not None}
        model = cls(medians, labels, max(labels, key=lambda x: (counts[x], -x)), None)
        if len(labels) > 1:
            assembler = VectorAssembler(inputCols=list(medians), outputCol="raw_features")
            scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
            regression = LogisticRegression(family="multinomial", regParam=reg_param, maxIter=100)
            known = ", ".join(map(str, labels))
            training = fe.fill_with_medians(rows, medians).selectExpr("*", f"CAST(array_position(array({known}), CAST({LABEL_COL} AS INT)) - 1 AS DOUBLE) AS label")
            model.pipeline = Pipeline(stages=[assembler, scaler, regression]).fit(training)
        return model

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a probability per direction and the likeliest as ``predicted``."""
        if self.pipeline is None:
            return rows.selectExpr("*", *[f"{float(self.labels == [x])}D AS {name}" for x, name in DIRECTIONS.items()], f"CAST({self.labels[0]} AS TINYINT) AS predicted")
        scored = self.pipeline.transform(fe.fill_with_medians(rows, self.medians)).withColumn("p", vector_to_array("probability"))
        names = [f"p[{self.labels.index(x)}] AS {name}" if x in self.labels else f"0D AS {name}" for x, name in DIRECTIONS.items()]
        return scored.selectExpr(*rows.columns, *names, f"CAST(array({', '.join(map(str, self.labels))})[CAST(prediction AS INT)] AS TINYINT) AS predicted")


def time_cutoff(matrix: DataFrame, train_share: float) -> int:
    """The minute before which ``train_share`` of the rows fall (approximate quantile)."""
    return int(matrix.approxQuantile("bucket_ms", [train_share], 0.001)[0])


def train_direction_model(matrix: DataFrame, train_share: float = 0.8, reg_param: float = 0.01) -> tuple[DirectionModel, int]:
    """A model of the earlier minutes, and the minute at which they end."""
    cutoff = time_cutoff(matrix, train_share)
    return DirectionModel.fit(matrix.where(f"bucket_ms < {cutoff}"), reg_param), cutoff


def predict_directions(model: DirectionModel, matrix: DataFrame, cutoff: int) -> DataFrame:
    """Per minute: the label, the predicted direction, class probabilities and the split."""
    return model.predict(matrix).selectExpr(
        "symbol", "bucket_ms", LABEL_COL, "predicted AS predicted_direction", "prob_down AS p_down", "prob_flat AS p_flat", "prob_up AS p_up",
        f"CASE WHEN bucket_ms < {cutoff} THEN 'train' ELSE 'test' END AS split",
    )


def walk_forward(rows: DataFrame) -> Iterator[tuple[str, DirectionModel, DataFrame]]:
    """For each day but the first: the day, a model of all earlier days, and the day's rows with predictions."""
    days = [str(row[0]) for row in rows.selectExpr(f"{DAY} AS day").distinct().orderBy("day").collect()]
    for day in days[1:]:
        model = DirectionModel.fit(rows.where(f"{DAY} < DATE'{day}'"))
        yield day, model, model.predict(rows.where(f"{DAY} = DATE'{day}'"))


# Jobs ------------------------------------------------------------------------


def train_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on the earlier 80 % of minutes and returns predictions for every
    minute, tagged train or test."""
    rows = labelled_features(spark, data_dir)
    model, cutoff = train_direction_model(rows)
    return predict_directions(model, rows, cutoff)


def walk_forward_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every day but the first, each by a model of the days before it."""
    rows = labelled_features(spark, data_dir)
    columns = ["symbol", "bucket_ms", LABEL_COL, *DIRECTIONS.values(), "predicted"]
    none = rows.limit(0).selectExpr("symbol", "bucket_ms", LABEL_COL, *[f"0D AS {name}" for name in DIRECTIONS.values()], "CAST(0 AS TINYINT) AS predicted")
    return reduce(DataFrame.unionByName, [predicted.select(*columns) for _, _, predicted in walk_forward(rows)], none)


def walk_forward_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each predicted day, the share of minutes predicted right, beside that
    of always predicting the most frequent label of the days before."""
    parts = [
        predicted.selectExpr(
            f"DATE'{day}' AS day", "count(1) AS n_rows", f"avg(int(predicted = {LABEL_COL})) AS accuracy", f"avg(int({LABEL_COL} = {model.most_frequent})) AS majority_accuracy"
        )
        for day, model, predicted in walk_forward(labelled_features(spark, data_dir))
    ]
    none = spark.createDataFrame([], "day date, n_rows long, accuracy double, majority_accuracy double")
    return reduce(DataFrame.unionByName, parts, none)
