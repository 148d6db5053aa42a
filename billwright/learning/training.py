"""Train a classifier and evaluate it on a held-out test set.

Rows have a string ``target`` (null if unlabelled) and a ``role`` that identifies their split.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, when

from billwright.learning.classifier import TokenClassifier
from billwright.operators.grouping import join_aggregate
from billwright.sources.outputs import publish
from billwright.sources.storage import materialize

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5

ACCURACY = {"accuracy": "avg(int(predicted <=> target))"}
PRECISION_AND_RECALL = {
    "precision": "avg(if(predicted = 'true', int(target = 'true'), NULL))",
    "recall": "avg(if(target = 'true', int(predicted <=> 'true'), NULL))",
}


def with_train_test_split(
    df: DataFrame, key_col: str, without_target: str = "unlabelled"
) -> DataFrame:
    """Add ``role``: labelled rows are 'test' if ``key_col`` is divisible by five, otherwise 'train'."""
    is_holdout = col(key_col) % HOLDOUT_MODULUS == 0
    return df.withColumn(
        "role",
        when(isnull("target"), without_target)
        .when(is_holdout, "test")
        .otherwise("train"),
    )


def fit_and_predict(
    df: DataFrame, input_col: str, tokenize: Callable[[str], Column]
) -> tuple[TokenClassifier, DataFrame]:
    """Fit on the 'train' rows and predict for all rows, scoring each distinct ``input_col`` value only once."""
    df = materialize(df)
    examples = (
        df.where("role = 'train'")
        .groupBy(input_col, "target")
        .agg(count("*").alias("weight"))
    )
    classifier = TokenClassifier.fit(examples.withColumn("tokens", tokenize(input_col)))
    distinct_inputs = (
        df.select(input_col).distinct().withColumn("tokens", tokenize(input_col))
    )
    return classifier, join_aggregate(
        df, classifier.predict(distinct_inputs), [input_col]
    )


def publish_model(
    classifier: TokenClassifier,
    scored_df: DataFrame,
    metrics: Mapping[str, str],
    output: str | None,
) -> DataFrame:
    """Write the ``model``, its ``predictions``, and ``metrics`` on the 'test' rows; return the predictions."""
    with publish(scored_df.sparkSession, output) as version:
        classifier.save(version)
        predictions = version.write_table("predictions", scored_df)
        metric_exprs = [f"{expr} AS {name}" for name, expr in metrics.items()]
        test_metrics = predictions.where("role = 'test'").selectExpr(
            "count(*) AS test_rows", *metric_exprs
        )
        log.info(
            "On the held-out rows: %s",
            version.write_table("metrics", test_metrics).first().asDict(),
        )
    return predictions
