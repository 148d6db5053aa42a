"""A naive Bayes classifier for token lists, with the model stored as a DataFrame.

Training is an aggregation and scoring is a join, so there is no limit on the class count or vocabulary size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    desc,
    explode,
    expr,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from billwright.operators.grouping import join_aggregate, top_per_key
from billwright.sources.outputs import Version
from billwright.sources.storage import materialize

# Jelinek-Mercer smoothing weight of the global token distribution. An unseen token has the same penalty in any class.
_SMOOTHING = 0.01
# Log scores are stored as integer multiples of this unit, so their sums do not depend on row order.
_FIXED_POINT_UNIT = 1e-6
# Added to every row to count the examples per class and to make the majority class a candidate for every row.
_BIAS_TOKEN = 0
_MODEL_NAME = "model"


def _explode_tokens() -> Column:
    hashed = transform("tokens", lambda token: xxhash64(token))
    return explode(
        array_distinct(array_append(hashed, lit(_BIAS_TOKEN).cast("bigint")))
    ).alias("token")


@dataclass(frozen=True)
class TokenClassifier:
    """Naive Bayes classifier. ``model`` stores the log ``prior`` and token ``gain`` per observed token-class pair."""

    model: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "TokenClassifier":
        """Fit a model that predicts the string ``target`` from ``tokens``, weighting examples by ``weight``."""
        tokens = examples.select(
            col("target").alias("predicted"), "weight", _explode_tokens()
        )
        counts = materialize(
            tokens.groupBy("predicted", "token").agg(F.sum("weight").alias("count"))
        )
        class_size = when(col("token") == _BIAS_TOKEN, col("count"))
        total, majority_class = counts.agg(
            F.sum("count"), max_by("predicted", struct(class_size, "predicted"))
        ).first()
        class_totals = counts.groupBy("predicted").agg(
            F.sum(class_size).alias("examples"), F.sum("count").alias("in_class")
        )
        token_frequencies = counts.groupBy("token").agg(
            (F.sum("count") / lit(total)).alias("share")
        )
        gain = log1p(expr("count / in_class / share") * (1 - _SMOOTHING) / _SMOOTHING)
        model_counts = counts.where(
            (col("token") != _BIAS_TOKEN) | (col("predicted") == majority_class)
        )
        return cls(
            materialize(
                join_aggregate(
                    join_aggregate(model_counts, class_totals, ["predicted"]),
                    token_frequencies,
                    ["token"],
                ).select(
                    "token",
                    "predicted",
                    (log("examples") / _FIXED_POINT_UNIT).cast("bigint").alias("prior"),
                    when(col("token") != _BIAS_TOKEN, gain / _FIXED_POINT_UNIT)
                    .otherwise(0)
                    .cast("bigint")
                    .alias("gain"),
                )
            )
        )

    @classmethod
    def load(cls, version: Version) -> "TokenClassifier":
        """Load a saved classifier from a job's output."""
        return cls(version.read(_MODEL_NAME))

    def save(self, version: Version) -> None:
        version.write_table(_MODEL_NAME, self.model)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``predicted`` (null if the model is empty) and ``confidence`` (0 to 1).

        The remaining columns must uniquely identify each row.
        """
        row_key = struct(*(name for name in df.columns if name != "tokens")).alias(
            "subject"
        )
        scores = (
            df.select(row_key, size("tokens").alias("length"), _explode_tokens())
            .join(self.model, "token", "left")
            .groupBy("subject", "length", "predicted")
            .agg((F.max("prior") + F.sum("gain")).alias("score"))
        )
        predictions = (
            top_per_key(scores, ["subject"], [desc("score"), "predicted"], 2)
            .groupBy("subject", "length")
            .agg(
                min_by("predicted", "place").alias("predicted"),
                expr("max(score) - max(score) FILTER (WHERE place = 2) AS lead"),
            )
        )
        # Tokens are not independent, so raw posteriors saturate near 1. Scale the margin down to spread them out.
        confidence = f"coalesce(1 / (1 + exp(-lead * {_FIXED_POINT_UNIT}D / sqrt(length + 1))), double(predicted IS NOT NULL))"
        return predictions.selectExpr(
            "subject.*", "predicted", f"{confidence} AS confidence"
        )
