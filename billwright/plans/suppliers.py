"""Jobs that classify files by supplier using ``supplier_rules``, and that audit those rules."""

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import suppliers
from billwright.operators.documents import assemble_texts
from billwright.sources.tables import Tables


def supplier_by_file_name(spark: SparkSession, source: str) -> DataFrame:
    """Assign each file a supplier using the first rule that matches its file name."""
    tables = Tables(spark, source)
    return suppliers.classify_by_name(
        tables.read("invoice_files"), tables.supplier_rules()
    )


def supplier_by_content(spark: SparkSession, source: str) -> DataFrame:
    """Assign each file the supplier with the most patterns matching its text."""
    tables = Tables(spark, source)
    scored_df = suppliers.with_content_supplier(
        tables.files_for_parsing(), tables.supplier_rules()
    )
    return scored_df.select("file_id", "supplier_type", "score")


def resolve_supplier(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each document's supplier from its hint, file name and assembled text, and flag conflicts."""
    tables = Tables(spark, source)
    documents_df = assemble_texts(tables.files_for_parsing(), tables.read("page_reads"))
    return suppliers.resolve(documents_df, tables.supplier_rules())


def supplier_rule_hits(spark: SparkSession, source: str) -> DataFrame:
    """Count how often each content rule matches but its supplier is not selected, to identify weak rules."""
    tables = Tables(spark, source)
    return suppliers.count_rule_hits(tables.texts(), tables.supplier_rules())


def misspelled_supplier_names(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a supplier for files whose name is one typo away from matching a rule."""
    tables = Tables(spark, source)
    return suppliers.find_misspelled_names(
        tables.read("invoice_files"), tables.supplier_rules()
    )
