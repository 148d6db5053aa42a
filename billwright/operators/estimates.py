"""Approximate aggregations using mergeable sketches: tasks shuffle one small sketch per group instead of rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lower,
    percentile_approx,
)

from billwright.functions.text import present
from billwright.operators.archive import supplier_type_or_unknown

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_DISTINCT_REGISTER_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch with k counters has a count error of at most this factor * row count / k.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_supplier_distinct_counts(archive: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct invoice, account and batch counts per supplier."""
    columns = {
        "invoice_count": "invoice_number",
        "account_count": "account_number",
        "batch_count": "batch",
    }
    sketches = {
        name: hll_sketch_agg(lower(present(column)), _DISTINCT_REGISTER_BITS)
        for name, column in columns.items()
    }
    return archive.groupBy(supplier_type_or_unknown()).agg(
        count("*").alias("row_count"),
        *[hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()],
    )


def estimate_line_value_quantiles(typed_lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 line value per supplier. Each is a value observed for that supplier."""
    quantiles = percentile_approx("invoice_value", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        typed_lines.where("invoice_value IS NOT NULL")
        .groupBy("supplier_type")
        .agg(count("*").alias("line_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "supplier_type",
            "line_count",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def estimate_frequent_products(
    typed_lines: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find all products on at least ``min_share`` of lines. Count error is at most a tenth of that threshold."""
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 10))
    top_k = expr(
        f"approx_top_k(product, {math.ceil(2 / min_share)}, {max_items_tracked}) AS top"
    )
    return (
        typed_lines.where("product IS NOT NULL")
        .agg(top_k, count("*").alias("total"))
        .selectExpr("inline(top) AS (product, line_count)", "total")
        .where(col("line_count") >= col("total") * (0.9 * min_share))
        .drop("total")
    )
