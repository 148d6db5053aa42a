"""Jobs that clean, cast, validate and maintain the archive of extracted lines.

Unless stated otherwise, each job uses the latest run of each document and deduplicates its rows.
"""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from billwright.functions.datetimes import normalize_date, normalize_time
from billwright.operators import archive, checks, conform, matching, spelling
from billwright.plans.inputs import TYPED_LINES, read_archive, read_typed
from billwright.sources.outputs import output_location, publish, publish_table
from billwright.sources.partitioned_table import line_table
from billwright.sources.tables import Tables

FIRST_BATCH_CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _select_from_all_runs(spark: SparkSession, source: str, value: Column) -> DataFrame:
    return archive.distinct_lines(read_archive(spark, source)).select(
        *archive.LINE_KEY, value
    )


def normalize_invoice_dates(spark: SparkSession, source: str) -> DataFrame:
    """Normalize each line's invoice date to a DD.MM.YYYY string, across all runs."""
    return _select_from_all_runs(
        spark, source, normalize_date("invoice_date").alias("invoice_date")
    )


def normalize_invoice_times(spark: SparkSession, source: str) -> DataFrame:
    """Normalize each line's invoice time to an HH:MM:SS string, across all runs."""
    return _select_from_all_runs(
        spark, source, normalize_time("invoice_time").alias("invoice_time")
    )


def clean_extracted_lines(spark: SparkSession, source: str) -> DataFrame:
    """Conform lines to their supplier's schema, blank out null tokens and normalize dates and times."""
    tables = Tables(spark, source)
    return archive.clean_lines(
        tables.read("extracted_lines"), tables.supplier_templates()
    )


def fill_batch_expiry(
    spark: SparkSession,
    source: str,
    steps: Mapping[str, conform.PostProcessor] | None = None,
) -> DataFrame:
    """Fill batch and expiry from the description, for suppliers whose template indicates they appear there.

    ``steps`` adds optional custom post-processing per supplier.
    """
    tables = Tables(spark, source)
    lines = archive.current_lines(tables.read("extracted_lines"))
    filled = conform.post_process(
        conform.fill_from_description(lines, tables.supplier_templates()), steps
    )
    return filled.select(
        "doc_id",
        "line_no",
        "supplier_type",
        "description",
        "batch",
        "expiry_date",
        "filled",
    )


def typed_invoice_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse string columns into numeric and date types to build the base table for checks and reports.

    Pass this job's ``output`` as a report's source to read the typed lines instead of the archive.
    """
    return publish_table(read_typed(spark, source), output, TYPED_LINES)


def nest_lines_into_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the typed lines into one nested record per invoice, with a header and ordered items."""
    return archive.nest_invoices(
        read_typed(
            spark, source, *archive.INVOICE_COLUMNS, *archive.NESTED_ITEM_COLUMNS
        )
    )


def folder_line_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return each folder's line and document counts with its first two raw lines."""
    return archive.build_folder_previews(
        archive.current_lines(read_archive(spark, source))
    )


def column_fill_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute each column's fill rate per supplier and flag whether the supplier's template expects it."""
    tables = Tables(spark, source)
    return archive.compute_fill_rates(
        tables.read("extracted_lines"), tables.supplier_templates()
    )


def upsert_line_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    split_at: datetime = FIRST_BATCH_CUTOFF,
) -> DataFrame:
    """Upsert lines into the table at ``output`` in two batches: those extracted before ``split_at``, then the rest.

    A higher run number replaces all of a document's lines, an equal one inserts missing lines, and a lower
    one is ignored. Returns the stored lines with the action the second merge applied to their document.
    """
    lines = read_archive(spark, source)
    location = output_location(spark, output)
    table = line_table(spark, location.path, lines.schema)
    is_first_batch = col("extracted_at") < lit(split_at)
    table.merge(lines.where(is_first_batch))
    previous_snapshot = table.read()
    table.merge(lines.where(~is_first_batch))
    return archive.classify_merge_actions(previous_snapshot, table.read()).select(
        "doc_id",
        "line_no",
        "run_no",
        "action",
        "source_file",
        "invoice_number",
        "qty",
        "description",
        "price",
        "invoice_value",
    )


def reextraction_changes(spark: SparkSession, source: str) -> DataFrame:
    """List the lines added, removed or changed between each document's two latest extraction runs."""
    return archive.diff_latest_runs(read_archive(spark, source))


def reconcile_invoice_totals(spark: SparkSession, source: str) -> DataFrame:
    """Check that each invoice's lines sum to its net amount, and that net plus tax equals its total."""
    typed_lines = read_typed(
        spark, source, "invoice_value", "goods_value", "vat_amount", "total_amount"
    )
    return checks.reconcile_totals(typed_lines)


def validate_invoice_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report missing values, arithmetic errors and expired stock for each line.

    Every line is written to exactly one of ``lines/verdict=accepted`` and ``lines/verdict=quarantine``.
    """
    verdict = expr("if(size(problems) = 0, 'accepted', 'quarantine')")
    validated = checks.with_problems(read_typed(spark, source)).withColumn(
        "verdict", verdict
    )
    with publish(spark, output) as version:
        written = version.write_split(
            "lines", validated, "verdict", ["accepted", "quarantine"]
        )
    return written.where("verdict = 'quarantine'").selectExpr(
        "doc_id", "line_no", "explode(problems) AS problem"
    )


def duplicate_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate invoices to prevent double payment."""
    return checks.find_duplicate_invoices(
        read_typed(spark, source, "supplier_name", "invoice_number", "total_amount")
    )


def supplier_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group each seller's spelling variants and name changes by shared contact details, across all runs."""
    return matching.group_sellers(read_archive(spark, source))


def correction_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve credit notes and reissues to their original invoice. Cyclic chains have no root."""
    return matching.correction_chains(read_archive(spark, source))


def product_spelling_matches(spark: SparkSession, source: str) -> DataFrame:
    """Fuzzy-match rare, misread product descriptions to their most likely common spelling."""
    return spelling.find_spelling_matches(read_typed(spark, source, "product"))
