"""Column expressions and helpers shared by the corpus operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from billwright.errors import InputError
from billwright.operators.grouping import deduplicate_by_key
from billwright.sources.storage import Location

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``input_dir``, raising `InputError` if it does not exist."""
    table_path = Location(spark, input_dir) / f"{name}.parquet"
    if not table_path.exists():
        raise InputError(f"The input table '{name}' was not found at {table_path}.")
    return table_path.read_parquet()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size together with its code. Each Python worker deserializes it only once."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def select_ids_and_texts(docs_df: DataFrame, *keep: str) -> DataFrame:
    """Select ``doc_id``, the ``keep`` columns and a non-null ``text``, dropping other columns to avoid conflicts."""
    return docs_df.select(
        col("doc_id").cast("long"), *keep, text_or_empty().alias("text")
    )


def row_key(*columns: str) -> Column:
    """Return a 128-bit hash key of ``doc_id``, the text and any additional ``columns``.

    The key identifies rows even when ids are null or duplicated, and distributes identical texts evenly to avoid skew.
    """
    key_json = to_json(struct(col("doc_id").cast("long").alias("doc_id"), *columns))
    return unhex(substring(sha2(concat(key_json, text_or_empty()), 256), 1, 32))


def deduplicate_by_row_key(docs_df: DataFrame, *columns: str) -> DataFrame:
    """Keep one row per ``row_key``, nested in a ``row`` struct to avoid column name collisions."""
    return deduplicate_by_key(
        docs_df.select(row_key(*columns).alias("row_key"), struct("*").alias("row")),
        ["row_key"],
    )
