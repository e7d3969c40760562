"""A class-weighted sigmoid classifier on frame features, trained with MLlib.

The classifier is logistic regression on the frame's embedding: distributed L-BFGS over the
training split, balanced class weights, and a decision threshold tuned for F1 on the validation
split. The model and its threshold are saved together so that a later run scores frames the same.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import datasets as D
from quarry.operators import evaluation as E


def with_features(frames: DataFrame) -> DataFrame:
    return frames.withColumn("features", array_to_vector(F.col("embedding").cast("array<double>")))


def fit_classifier(train: DataFrame, val: DataFrame, max_iter: int = 100, reg: float = 0.0):
    """Fit on ``train`` (features, label) with balanced weights; tune the threshold on ``val``.

    Returns (model, threshold).
    """
    weights = D.class_weights(train.select("label")).select("label", "weight")
    weighted = train.join(F.broadcast(weights), "label").withColumn("label_d", F.col("label").cast("double"))
    lr = LogisticRegression(
        featuresCol="features", labelCol="label_d", weightCol="weight", maxIter=max_iter, regParam=reg, standardization=True
    )
    model = lr.fit(weighted)
    val_scores = score(model, val).select("label", F.col("probability").alias("score"))
    threshold = float(E.best_f1_threshold(val_scores).first()["threshold"])
    return model, threshold


def score(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Add ``probability``: the model's probability of label 1."""
    out = model.transform(rows.drop("probability", "rawPrediction", "prediction"))
    return out.withColumn("probability", F.get(vector_to_array(F.col("probability")), 1)).drop("rawPrediction", "prediction")


def save(model: LogisticRegressionModel, threshold: float, path: str, spark: SparkSession) -> None:
    model.write().save(f"{path}/model")
    spark.createDataFrame([(json.dumps({"threshold": threshold}),)], "meta string").coalesce(1).write.text(
        f"{path}/threshold"
    )


def load(path: str, spark: SparkSession) -> tuple[LogisticRegressionModel, float]:
    model = LogisticRegressionModel.load(f"{path}/model")
    meta = json.loads(spark.read.text(f"{path}/threshold").first()[0])
    return model, float(meta["threshold"])


def chosen_threshold(spark: SparkSession, given: float | None = None, model_path: str | None = None) -> float:
    """The threshold given, else the session's setting ``quarry.threshold``, else that saved with a model, else 0.5."""
    if given is not None:
        return given
    if (configured := spark.conf.get("quarry.threshold", None)) is not None:
        return float(configured)
    return load(model_path, spark)[1] if model_path else 0.5
