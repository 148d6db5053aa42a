"""Data quality checks for typed invoice lines, run before payment or booking."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    min_by,
    try_multiply,
    when,
)

from billwright.functions.numbers import SUM_TYPE
from billwright.operators.archive import header_value
from billwright.operators.grouping import join_aggregate

TOLERANCE = Decimal("0.01")
REQUIRED_COLUMNS = (
    "product",
    "qty",
    "price",
    "invoice_value",
    "invoice_number",
    "invoice_date",
)


def _value_mismatch() -> Column:
    """Check whether the line value differs from quantity times discounted price by more than the tolerance.

    Multiplying three decimals would lose precision, so all operands are scaled to integers first. A
    product that still overflows is far outside the range of line values and counts as a mismatch.
    """

    def scale(amount: Column) -> Column:
        return (amount * 10**4).cast("decimal(14,0)")

    payable_percent = 100 - coalesce("discount", lit(0))
    expected = try_multiply(
        scale(col("qty")) * scale(col("price")), scale(payable_percent)
    )
    lower_bound, upper_bound = (
        scale(col("invoice_value") + margin) * 10**10
        for margin in (-TOLERANCE, TOLERANCE)
    )
    has_inputs = expr(
        "qty IS NOT NULL AND price IS NOT NULL AND invoice_value IS NOT NULL"
    )
    return has_inputs & coalesce(~expected.between(lower_bound, upper_bound), lit(True))


def with_problems(typed_df: DataFrame) -> DataFrame:
    """Add ``problems``, the failed checks: 'no_<column>' for each missing value, 'value_mismatch' and 'expired'."""
    checks = {
        **{f"no_{name}": isnull(name) for name in REQUIRED_COLUMNS},
        "value_mismatch": _value_mismatch(),
        "expired": expr("expiry_date < invoice_date"),
    }
    problems = array(
        *[
            when(condition, problem).otherwise("")
            for problem, condition in checks.items()
        ]
    )
    return typed_df.withColumn("problems", array_remove(problems, ""))


def reconcile_totals(typed_df: DataFrame) -> DataFrame:
    """Reconcile each document's line sum against its net amount, and net plus tax against its total."""
    totals = typed_df.groupBy("doc_id").agg(
        *map(header_value, ("goods_value", "vat_amount", "total_amount")),
        F.sum("invoice_value").alias("line_sum"),
        expr("any(invoice_value IS NULL) AS lacks_value"),
    )
    differences = totals.withColumns(
        {
            "goods_gap": expr("line_sum - goods_value").cast(SUM_TYPE),
            "total_gap": expr("goods_value + vat_amount - total_amount").cast(SUM_TYPE),
        }
    )
    status = (
        when(
            expr("lacks_value OR goods_gap IS NULL OR total_gap IS NULL"), "incomplete"
        )
        .when(F.abs("goods_gap") > TOLERANCE, "lines_differ")
        .when(F.abs("total_gap") > TOLERANCE, "total_differs")
        .otherwise("ok")
    )
    return differences.select(
        "doc_id", "goods_gap", "total_gap", status.alias("status")
    )


def find_duplicate_invoices(typed_df: DataFrame) -> DataFrame:
    """Find documents that repeat a supplier name and invoice number, comparing each only with the earliest one."""
    invoice_key = ["supplier_name", "invoice_number"]
    invoices = (
        typed_df.groupBy("doc_id")
        .agg(*map(header_value, (*invoice_key, "total_amount")))
        .dropna(subset=invoice_key)
    )
    groups = invoices.groupBy(*invoice_key).agg(
        F.min("doc_id").alias("original_id"),
        count("*").alias("copy_count"),
        min_by("total_amount", "doc_id").alias("original_total"),
    )
    duplicates = join_aggregate(invoices, groups.where("copy_count > 1"), invoice_key)
    return duplicates.where("doc_id IS DISTINCT FROM original_id").selectExpr(
        "doc_id",
        "original_id",
        "copy_count",
        "invoice_number",
        "total_amount",
        "total_amount = original_total AS same_total",
    )
