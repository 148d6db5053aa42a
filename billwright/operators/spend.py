"""Purchase reports: spend by supplier and product, VAT, batch traceability and payments due."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    expr,
    last_day,
    lit,
    lower,
    trunc,
    upper,
    when,
)

from billwright.functions.datetimes import parse_iso_date
from billwright.functions.numbers import SUM_TYPE, exact_sum
from billwright.functions.text import find, null_to_empty, strip
from billwright.operators.grouping import (
    with_pushdown_barrier,
    join_aggregate,
    top_per_key,
    union_all,
)

# Patterns that capture the number of days to pay from stripped, lower-cased payment terms.
_TERMS_IN_DAYS = (r"\Anet ([0-9]{1,3})\z", r"\A([0-9]{1,3}) days\z")


def monthly_spend(typed_lines: DataFrame) -> DataFrame:
    """Roll up billed, credited and net amounts per supplier and month, per supplier, and overall."""
    month = expr("coalesce(left(string(invoice_date), 7), 'undated') AS month")
    per_document = typed_lines.groupBy("supplier_type", month, "doc_id").agg(
        count("*").alias("line_count"),
        expr("sum(greatest(invoice_value, 0)) AS billed"),
        expr("sum(least(invoice_value, 0)) AS credited"),
    )
    # A rollup of empty input has no grand total, so add a placeholder row. Its other groups are filtered out below.
    placeholder_row = typed_lines.sparkSession.range(1, numPartitions=1).select()
    return (
        union_all(per_document, placeholder_row)
        .rollup("supplier_type", "month")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'supplier' ELSE 'total' END AS level"
            ),
            expr("coalesce(sum(line_count), 0) AS line_count"),
            count_distinct("doc_id").alias("document_count"),
            exact_sum("billed").alias("billed"),
            exact_sum("credited").alias("credited"),
        )
        .where("line_count > 0 OR level = 'total'")
        .fillna("all", ["supplier_type", "month"])
        .selectExpr(
            "level",
            "supplier_type",
            "month",
            "line_count",
            "document_count",
            "billed",
            "credited",
            f"CAST(billed + credited AS {SUM_TYPE}) AS net",
        )
    )


def vat_by_quarter(typed_lines: DataFrame) -> DataFrame:
    """Return net purchases and VAT due per buyer, calendar quarter and VAT rate."""
    quarter = expr("concat(year(invoice_date), '-Q', quarter(invoice_date)) AS quarter")
    # These precisions preserve all eight decimal places of the product, so it is rounded only once.
    vat_cents = expr(
        "round(CAST(net AS decimal(24,4)) * CAST(vat_rate_percent AS decimal(13,4)))"
    )
    return (
        typed_lines.dropna(
            subset=[
                "account_number",
                "invoice_date",
                "vat_rate_percent",
                "invoice_value",
            ]
        )
        .groupBy("account_number", quarter, "vat_rate_percent")
        .agg(count("*").alias("line_count"), F.sum("invoice_value").alias("net"))
        .withColumn("vat_due", (vat_cents / 100).cast("decimal(28,2)"))
    )


def top_products(typed_lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each buyer's ``top_n`` products by spend, net of credits."""
    totals = (
        typed_lines.dropna(subset=["account_number", "product", "invoice_value"])
        .groupBy("account_number", "product")
        .agg(
            F.sum("invoice_value").alias("spend"),
            count("*").alias("line_count"),
            count_distinct("supplier_type").alias("supplier_count"),
        )
    )
    ranked = top_per_key(totals, ["account_number"], [desc("spend"), "product"], top_n)
    return ranked.select(
        "account_number", "place", "product", "spend", "line_count", "supplier_count"
    )


def batch_trace(typed_lines: DataFrame, short_dated_days: int = 180) -> DataFrame:
    """Summarize receipts per product, batch and buyer, flagging conflicting expiry dates and short-dated stock."""
    batch_key = ["product", "batch"]
    receipts = with_pushdown_barrier(
        typed_lines.dropna(subset=[*batch_key, "account_number"])
        .groupBy(*batch_key, "account_number")
        .agg(
            exact_sum("qty").alias("net_qty"),
            count_distinct("doc_id").alias("document_count"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
            F.min("expiry_date").alias("expiry_date"),
            F.max("expiry_date").alias("latest_expiry"),
        )
    )
    conflicts = receipts.groupBy(*batch_key).agg(
        expr("min(expiry_date) < max(latest_expiry) AS disputed")
    )
    return join_aggregate(
        receipts, conflicts.where("disputed"), batch_key, "left"
    ).selectExpr(
        "* EXCEPT (latest_expiry, disputed)",
        "disputed IS TRUE AS expiry_conflict",
        f"datediff(expiry_date, last_date) <= {short_dated_days} AS short_dated",
    )


def payments_due(invoices: DataFrame) -> DataFrame:
    """Sum nested invoices per currency and due week (starting Monday), based on their payment terms."""
    payable = invoices.where("abs(total_amount) < double('infinity')").select(
        parse_iso_date("invoice_date").alias("day"),
        lower(strip("payment_terms")).alias("terms"),
        upper(strip(null_to_empty("currency"))).alias("currency"),
        "total_amount",
    )
    credit_days = coalesce(
        *[find("terms", pattern) for pattern in _TERMS_IN_DAYS], lit("0")
    ).cast("int")
    due_date = when(col("terms") == "end of month", last_day("day")).otherwise(
        date_add("day", credit_days)
    )
    return (
        payable.where("day IS NOT NULL")
        .groupBy("currency", trunc(due_date, "week").alias("week_start"))
        .agg(
            count("*").alias("invoice_count"), F.sum("total_amount").alias("amount_due")
        )
    )
