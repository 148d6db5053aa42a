"""Readers for the derived input tables shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import archive, conversion, csv_replies
from billwright.sources.tables import Tables

TYPED_LINES = "typed_lines"


def read_archive(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw lines from all extraction runs."""
    return Tables(spark, source).read("extracted_lines")


def read_typed(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read the current lines with the requested typed columns, or all columns if none are given.

    ``source`` may also be an output of ``typed_invoice_lines``, in which case parsing is skipped.
    """
    tables = Tables(spark, source)
    if tables.find("extracted_lines") is None and (
        typed_location := tables.find(TYPED_LINES)
    ):
        typed_lines = typed_location.read_parquet()
        return (
            typed_lines.select("doc_id", "line_no", *columns)
            if columns
            else typed_lines
        )
    return archive.typed_lines(tables.read("extracted_lines"), *columns)


def read_files_with_usable_reply(tables: Tables, files: DataFrame) -> DataFrame:
    """Return the files that have text and a usable CSV reply, along with the parsed reply."""
    pages = tables.read("page_reads")
    replies = tables.read("csv_replies")
    return conversion.get_files_with_usable_reply(
        files, pages, replies, tables.supplier_rules()
    )


def model_lines(
    tables: Tables,
    files: DataFrame,
    lineage_columns: Sequence[str] = ("supplier_type",),
) -> DataFrame:
    """Read the conformed reply lines for the given files."""
    return csv_replies.conform(
        read_files_with_usable_reply(tables, files),
        tables.supplier_templates(),
        lineage_columns,
    )
