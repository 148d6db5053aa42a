"""Rule-based invoice parsing jobs. Parsing requires neither a model nor a shuffle."""

from pyspark.sql import DataFrame, SparkSession

from billwright.functions.layout import line_count
from billwright.operators import rule_fields, rule_items
from billwright.operators.grouping import with_pushdown_barrier
from billwright.operators.suppliers import with_content_supplier
from billwright.parser_rules import DEFAULT_RULES, ParserRules
from billwright.schemas import (
    CUSTOMER_COLUMNS,
    HEADER_COLUMNS,
    SUPPLIER_COLUMNS,
    TOTAL_COLUMNS,
)
from billwright.sources.outputs import publish_table
from billwright.sources.tables import Tables


def parse_invoices_by_rules(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: ParserRules = DEFAULT_RULES,
) -> DataFrame:
    """Parse every text into line items, each with its invoice's supplier, customer, header and totals."""
    return publish_table(
        rule_items.parse_invoices(Tables(spark, source).texts(), rules), output, "lines"
    )


def supplier_contact_block(
    spark: SparkSession, source: str, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the supplier's name, address, telephone, fax and email from each invoice text."""
    return rule_fields.with_supplier_block(Tables(spark, source).texts(), rules).select(
        "file_id", *SUPPLIER_COLUMNS
    )


def customer_block(
    spark: SparkSession, source: str, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the customer's name and address from each invoice text by position, falling back to labels."""
    customers_df = rule_fields.with_customer_block(Tables(spark, source).texts(), rules)
    return customers_df.select("file_id", *CUSTOMER_COLUMNS, "bounded_address")


def invoice_header_fields(
    spark: SparkSession, source: str, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the invoice number, date and purchase order number from each invoice text."""
    return rule_fields.with_header_fields(Tables(spark, source).texts(), rules).select(
        "file_id", *HEADER_COLUMNS
    )


def invoice_total_fields(
    spark: SparkSession, source: str, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the subtotal, tax and total from each invoice text."""
    return rule_fields.with_total_fields(Tables(spark, source).texts(), rules).select(
        "file_id", *TOTAL_COLUMNS
    )


def item_sections(
    spark: SparkSession, source: str, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the line item section from each invoice text.

    A section starts at a line of three or more words that begins with a digit, ends before a line
    containing 'total' or 'vat', and must be at least two lines long.
    """
    return rule_items.extract_item_sections(Tables(spark, source).texts(), rules)


def item_entries(
    spark: SparkSession, source: str, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Group the lines of each item section into entries: an item with its continuation lines."""
    return rule_items.extract_item_entries(
        Tables(spark, source).texts(), rules
    ).withColumn("line_count", line_count("entry"))


def item_lines(
    spark: SparkSession, source: str, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Parse each entry that has a quantity into description, VAT code, price and line value."""
    items_df = rule_items.with_item_values(
        rule_items.extract_item_entries(Tables(spark, source).texts(), rules), rules
    )
    return items_df.where("qty != ''").select(
        "file_id", "entry_no", "qty", "description", "vat", "price", "invoice_value"
    )


def item_batch_expiry(
    spark: SparkSession, source: str, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the batch number and expiry date from continuation lines, dropping entries with neither."""
    items_df = rule_items.with_batch_expiry(
        rule_items.extract_item_entries(Tables(spark, source).texts(), rules), rules
    )
    batch_expiry_df = with_pushdown_barrier(
        items_df.select("file_id", "entry_no", "batch", "expiry_date")
    )
    return batch_expiry_df.where("batch != '' OR expiry_date != ''")


def configured_field_values(spark: SparkSession, source: str) -> DataFrame:
    """Extract user-defined fields from each invoice text using the ordered patterns in ``field_patterns``."""
    tables = Tables(spark, source)
    return rule_fields.extract_configured_fields(
        tables.texts(), tables.field_patterns()
    )


def rule_field_coverage(
    spark: SparkSession, source: str, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Report rule coverage of items and key fields per supplier, to show where a model is needed."""
    tables = Tables(spark, source)
    classified_df = with_content_supplier(tables.texts(), tables.supplier_rules())
    return rule_items.compute_field_coverage(
        rule_items.parse_invoices(
            classified_df, rules, keep=["file_id", "supplier_type"]
        )
    )
