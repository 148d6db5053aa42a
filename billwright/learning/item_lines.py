"""Training examples for the item line tagger: text lines labelled using the prices in the model's reply."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    arrays_overlap,
    col,
    collect_set,
    lit,
    posexplode,
    split,
    struct,
    transform,
    when,
)

from billwright.functions.text import not_blank, strip, words
from billwright.learning.features import line_shape


def _explode_lines(texts: DataFrame, prices: Column) -> DataFrame:
    # Label lines before exploding to avoid copying the file's price array into every row.
    def label_line(line: Column) -> Column:
        target = arrays_overlap(prices, words(line)).cast("string")
        return when(
            not_blank(line),
            struct(line_shape(line).alias("shape"), target.alias("target")),
        )

    lines = posexplode(transform(split("text", "\n"), label_line)).alias(
        "position", "line"
    )
    exploded = texts.select("file_id", lines).where("line IS NOT NULL")
    return exploded.selectExpr("file_id", "position + 1 AS text_line", "line.*")


def get_unlabelled_lines(texts: DataFrame) -> DataFrame:
    """Return ``file_id``, ``text_line`` and ``shape`` for every non-blank line."""
    return _explode_lines(texts, lit(None).cast("array<string>")).drop("target")


def get_labelled_lines(texts: DataFrame, model_lines: DataFrame) -> DataFrame:
    """Return ``file_id``, ``text_line``, ``shape`` and ``target`` for every non-blank line.

    ``target`` indicates whether a word in the line equals one of the file's prices; it is null if the file has none.
    """
    prices = model_lines.groupBy("file_id").agg(
        array_remove(collect_set(strip("price")), "").alias("prices")
    )
    return _explode_lines(
        texts.join(prices.where("size(prices) > 0"), "file_id", "left"), col("prices")
    )
