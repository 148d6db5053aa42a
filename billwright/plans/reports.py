"""Spend and price reports built on the typed invoice lines in the archive."""

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import estimates, prices, spend
from billwright.plans.inputs import read_archive, read_typed
from billwright.sources.tables import Tables


def monthly_supplier_spend(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate spend by supplier and month, with a subtotal per supplier and a grand total."""
    return spend.monthly_spend(
        read_typed(spark, source, "supplier_type", "invoice_date", "invoice_value")
    )


def vat_by_quarter(spark: SparkSession, source: str) -> DataFrame:
    """Sum each buyer's net purchases and VAT by quarter and rate, for the tax return."""
    typed_df = read_typed(
        spark,
        source,
        "account_number",
        "invoice_date",
        "vat_rate_percent",
        "invoice_value",
    )
    return spend.vat_by_quarter(typed_df)


def top_products_by_account(spark: SparkSession, source: str) -> DataFrame:
    """Rank each buyer's top five products by spend."""
    return spend.top_products(
        read_typed(
            spark, source, "account_number", "product", "invoice_value", "supplier_type"
        )
    )


def batch_trace(spark: SparkSession, source: str) -> DataFrame:
    """Trace each product batch to the buyers who received it, for recalls and expiry checks."""
    typed_df = read_typed(
        spark,
        source,
        "product",
        "batch",
        "account_number",
        "qty",
        "invoice_date",
        "expiry_date",
    )
    return spend.batch_trace(typed_df)


def payments_due_by_week(spark: SparkSession, source: str) -> DataFrame:
    """Sum nested invoice totals by currency and due week, derived from the payment terms."""
    return spend.payments_due(
        Tables(spark, source).read("sheet_records").select("invoice.*")
    )


def product_price_changes(spark: SparkSession, source: str) -> DataFrame:
    """List the dates on which a supplier's price for a product changed."""
    return prices.detect_price_changes(
        read_typed(spark, source, *prices.PURCHASE_COLUMNS)
    )


def cheapest_recent_supplier(spark: SparkSession, source: str) -> DataFrame:
    """Find purchases for which another supplier billed a lower price in the previous 30 days."""
    return prices.find_cheaper_alternatives(
        read_typed(spark, source, *prices.PURCHASE_COLUMNS)
    )


def unit_price_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Flag outliers from a product's median price, such as misread digits or a shifted decimal point."""
    return prices.find_price_outliers(read_typed(spark, source, "product", "price"))


def approx_supplier_distincts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct invoice, buyer and batch counts per supplier across all runs."""
    return estimates.estimate_supplier_distinct_counts(read_archive(spark, source))


def approx_line_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of line values per supplier, to set approval limits."""
    return estimates.estimate_line_value_quantiles(
        read_typed(spark, source, "supplier_type", "invoice_value")
    )


def approx_frequent_products(spark: SparkSession, source: str) -> DataFrame:
    """Find the products that account for at least 0.5% of all lines, with approximate counts."""
    return estimates.estimate_frequent_products(read_typed(spark, source, "product"))
