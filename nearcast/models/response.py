"""Predict the probability that a notification gets a response.

A logistic regression on the historical response rates of the client and the restaurant, the send
hour and the words of the offer. The rates are target encodings kept in lookup tables and joined in,
so the fitted model has a fixed size regardless of the number of clients and restaurants.
"""

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcast.functions.text import words
from nearcast.functions.times import DAY
from nearcast.plans.notifications import SENT_AT
from nearcast.scratch import cached, materialize

_NUM_FOLDS = 5

# Smoothing per target-encoded key, as a pseudo-count of notifications at the base response rate.
_SMOOTHING = {"client_id": 6, "restaurant_id": 40}

_MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class ResponseModel:
    histories: dict[str, DataFrame]
    regression: PipelineModel

    @classmethod
    def train(cls, feedback: DataFrame) -> "ResponseModel":
        """Fit the model on `feedback`, which must not be empty."""
        labeled = feedback.withColumns(
            {
                "label": F.col("feedback").isNotNull().cast("double"),
                "fold": F.pmod(F.hash("adv_campaign_id"), F.lit(_NUM_FOLDS)),
            }
        )
        num_rows, num_responses = labeled.agg(F.count("*"), F.sum("label")).first()
        histories = {
            key: materialize(
                _fit_target_encoding(labeled, key, (num_responses + 1) / (num_rows + 2))
            )
            for key in _SMOOTHING
        }
        feature_cols = [
            *[f"{key}_lift" for key in _SMOOTHING],
            "hour_sin",
            "hour_cos",
            "word_flags",
        ]
        hashing_tf = HashingTF(
            inputCol="words", outputCol="word_flags", numFeatures=4096, binary=True
        )
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        examples = assembler.transform(
            hashing_tf.transform(_with_features(labeled, histories))
        ).select("label", "features")
        # The penalty is a fixed prior on the weights, so regularization weakens as the data grows.
        estimator = LogisticRegression(
            regParam=max(10 / num_rows, 1e-6),
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        with cached(examples):
            return cls(
                histories,
                PipelineModel([hashing_tf, assembler, estimator.fit(examples)]),
            )

    def score(self, notifications: DataFrame) -> DataFrame:
        """Add `probability`, strictly between 0 and 1. Any feedback in the input is ignored."""
        features = _with_features(
            notifications.withColumn("fold", F.lit(_NUM_FOLDS)), self.histories
        )
        probability = vector_to_array(F.col("probability"))[1]
        clipped = F.least(
            F.greatest(probability, F.lit(_MIN_PROBABILITY)),
            F.lit(1 - _MIN_PROBABILITY),
        )
        return self.regression.transform(features).select(
            *notifications.columns, clipped.alias("probability")
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.regression.save(f"{path}/regression")
        for key, history in self.histories.items():
            history.write.parquet(f"{path}/{key}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ResponseModel":
        histories = {key: spark.read.parquet(f"{path}/{key}") for key in _SMOOTHING}
        return cls(histories, PipelineModel.load(f"{path}/regression"))


def backtest(feedback: DataFrame, split_epoch: int, model_path: str) -> DataFrame:
    """Train on rows sent before `split_epoch`, save the model, and return predictions and labels for the rest."""
    training = feedback.where(F.col(SENT_AT) < split_epoch)
    holdout = feedback.where(F.col(SENT_AT) >= split_epoch)
    if training.isEmpty():
        scored = holdout.withColumn("probability", F.lit(0.5))
    else:
        model = ResponseModel.train(training)
        model.save(model_path)
        scored = model.score(holdout)
    return scored.select(
        "id", F.col("feedback").isNotNull().alias("answered"), "probability"
    )


def _fit_target_encoding(df: DataFrame, key: str, base_rate: float) -> DataFrame:
    """Return `lifts` per key: its log odds relative to the base rate, excluding each fold in turn, then using all folds.

    Training rows use the value that excludes their own campaign's fold, to avoid target leakage.
    """
    smoothing, lifts = _SMOOTHING[key], []
    for fold in range(_NUM_FOLDS + 1):
        out_of_fold = F.col("fold") != fold
        positives = (
            F.count_if(out_of_fold & (F.col("label") == 1)) / base_rate + smoothing
        )
        negatives = (
            F.count_if(out_of_fold & (F.col("label") == 0)) / (1 - base_rate)
            + smoothing
        )
        lifts.append(F.log(positives / negatives))
    return df.groupBy(key).agg(F.array(*lifts).alias("lifts"))


def _with_features(df: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    for key, history in histories.items():
        lift = F.zeroifnull(F.get("lifts", F.col("fold")))
        df = df.join(history, key, "left").withColumn(f"{key}_lift", lift).drop("lifts")
    angle = F.col(SENT_AT) % DAY * (2 * math.pi / DAY)
    return df.withColumns(
        {
            "hour_sin": F.sin(angle),
            "hour_cos": F.cos(angle),
            "words": words(F.col("adv_campaign_content")),
        }
    )
