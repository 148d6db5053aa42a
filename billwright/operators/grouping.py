"""Skew-resistant per-key operations that stay parallel when one key holds a large share of the rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from billwright.functions.columns import ColumnOrName
from billwright.sources.storage import materialize


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, blocking predicate pushdown so that downstream filters reuse computed columns.

    Otherwise the optimizer inlines a column's expression into every filter on that column, repeating
    expensive parsing. Select the required columns first, as the barrier also blocks column pruning.
    """
    return df.selectExpr("inline(array(struct(*)))")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``place``.

    Spark applies the limit before the shuffle, so each task sends at most ``limit`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key. Assumes that rows with equal keys are duplicates."""
    return first_per_key(df, keys, keys[-1:])


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate back to a DataFrame whose join keys may be skewed.

    Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle,
    which an aggregate on the same keys does not. Rebalancing the small aggregate adds that shuffle.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the 0-based row number within each key as ``output_col``. ``order_by`` must have no ties.

    A window would sort each key in a single task. Instead, rows are range-partitioned evenly, and
    each partition's starting offset is computed from one count per key and partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    ).withColumn("_key", struct(*keys))
    preceding_partitions = (
        Window.partitionBy("_key")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = coalesce(F.sum("size").over(preceding_partitions), lit(0))
    offsets = (
        partitioned.groupBy("_key", "_slice")
        .agg(count("*").alias("size"), F.min("_serial").alias("start"))
        .select("_key", "_slice", (preceding_count - col("start")).alias("_shift"))
    )
    return partitioned.join(offsets, ["_key", "_slice"]).selectExpr(
        *df.columns, f"_serial + _shift AS {output_col}"
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """Add running totals per key, excluding the current row. ``sums`` maps output names to input columns.

    Rows are range-partitioned evenly, so even a skewed key is spread across tasks. Only one subtotal
    per key and partition is carried between partitions. Keys must not be null.
    """

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    local_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(F.sum(column).alias(name) for name, column in sums.items()))
        .withColumns({name: sum_preceding(name, offset_window) for name in sums})
    )
    totals = (
        (col(name) + sum_preceding(column, local_window)).alias(name)
        for name, column in sums.items()
    )
    return partitioned.join(offsets, [*keys, "_slice"]).select(*df.columns, *totals)
