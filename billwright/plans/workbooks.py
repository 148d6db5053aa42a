"""Jobs that publish archived lines and nested invoices as workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from billwright.errors import JobError
from billwright.functions.sheet_names import legal_sheet_name, supplier_title
from billwright.operators import archive, workbooks
from billwright.plans.archive import clean_extracted_lines
from billwright.plans.inputs import read_archive
from billwright.schemas import STANDARD_COLUMNS
from billwright.sources import spreadsheets
from billwright.sources.outputs import ALL_INVOICES, OutputFolder, publish
from billwright.sources.storage import materialize
from billwright.sources.tables import Tables

SPREADSHEET_ROWS = 20_000


def assign_sheet_names(spark: SparkSession, source: str) -> DataFrame:
    """Assign every sheet and detail sheet a valid name that is unique within its workbook."""
    return workbooks.name_sheets(Tables(spark, source).read("sheet_records"))


def export_nested_workbooks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write nested invoices as invoice summary sheets and line item detail sheets.

    There are far too many sheets to partition by sheet, so ``sheet_rows`` is a single table sorted
    by ``workbook_id`` and ``sheet``, which lets filters on those columns skip unrelated files.
    Empty workbooks get a row in 'Info'.
    """
    records_df = Tables(spark, source).read("sheet_records")
    sheet_rows_df = workbooks.sheet_rows(records_df).orderBy(
        "workbook_id", "sheet", "record_id", "item_no"
    )
    with publish(spark, output) as version:
        version.write_info(workbooks.find_empty_workbooks(records_df))
        return version.write_table("sheet_rows", sheet_rows_df)


def _read_lines_with_sheet_name(spark: SparkSession, source: str) -> DataFrame:
    suppliers_df = (
        read_archive(spark, source)
        .select(archive.supplier_type_or_unknown())
        .distinct()
    )
    # Materialize the lookup table so the planner knows its size and can broadcast it if it is small.
    sheet_names_df = materialize(
        suppliers_df.withColumn(
            "sheet_name", legal_sheet_name(supplier_title("supplier_type"))
        )
    )
    lines_df = clean_extracted_lines(spark, source)
    return lines_df.join(sheet_names_df, "supplier_type").select(
        *lines_df.columns, "sheet_name"
    )


def export_lines_by_supplier(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the cleaned archive as 'All Invoices' and one sheet per supplier, and return counts per supplier."""
    with publish(spark, output) as version:
        written_df = version.write_workbook(_read_lines_with_sheet_name(spark, source))
    return written_df.groupBy("supplier_type", "sheet_name").agg(
        count("*").alias("line_count"),
        count_distinct("doc_id").alias("document_count"),
        count_distinct("source_file").alias("file_name_count"),
    )


def split_oversized_sheets(
    spark: SparkSession, source: str, rows_per_sheet: int = 1000
) -> DataFrame:
    """Paginate each supplier's lines, in document order, into numbered sheets of up to ``rows_per_sheet`` rows."""
    lines_df = archive.current_lines(read_archive(spark, source)).select(
        "doc_id", "line_no", archive.supplier_type_or_unknown()
    )
    return workbooks.paginate(
        lines_df, ["supplier_type"], ["doc_id", "line_no"], rows_per_sheet
    )


def _publish_spreadsheets(
    lines_df: DataFrame, output: str | None, rows_per_sheet: int
) -> DataFrame:
    if rows_per_sheet > spreadsheets.MAX_ROWS:
        raise JobError(f"A sheet holds at most {spreadsheets.MAX_ROWS} lines.")
    sort_columns = [
        name for name in ("doc_id", "file_id", "line_no") if name in lines_df.columns
    ]
    sanitized_df = lines_df.withColumn("sheet_name", legal_sheet_name("sheet_name"))
    paginated_df = workbooks.paginate(
        sanitized_df, ["sheet_name"], sort_columns, rows_per_sheet
    )
    columns = [*STANDARD_COLUMNS, "supplier_type", "source_file"]
    with publish(lines_df.sparkSession, output) as version:
        return version.write_table(
            "files",
            spreadsheets.write_spreadsheets(
                paginated_df, columns, version.location / "xlsx"
            ),
        )


def export_supplier_spreadsheets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rows_per_sheet: int = SPREADSHEET_ROWS,
) -> DataFrame:
    """Export the cleaned archive as numbered .xlsx files per supplier, and return the file manifest."""
    return _publish_spreadsheets(
        _read_lines_with_sheet_name(spark, source), output, rows_per_sheet
    )


def workbook_to_spreadsheets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rows_per_sheet: int = SPREADSHEET_ROWS,
) -> DataFrame:
    """Export the sheets in the conversion output folder ``source`` as numbered .xlsx files."""
    return _publish_spreadsheets(
        OutputFolder(spark, source).current().read(ALL_INVOICES), output, rows_per_sheet
    )
