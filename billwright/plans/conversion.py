"""Jobs that convert a directory tree of invoice files and their model replies into line tables and sheets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from billwright.errors import EmptyExportError
from billwright.functions import paths
from billwright.functions.sheet_names import title_case
from billwright.operators import (
    archive,
    conversion,
    csv_replies,
    documents,
    headers,
    json_replies,
    suppliers,
    verification,
)
from billwright.operators.conform import PostProcessor, post_process
from billwright.operators.extractors import Extractor, extract_with_fallback
from billwright.operators.grouping import union_all
from billwright.operators.replies import with_current_reply
from billwright.operators.rule_items import parse_invoices
from billwright.plans.inputs import read_files_with_usable_reply, model_lines
from billwright.schemas import INVOICE_DETAILS
from billwright.sources.outputs import INFO, publish, publish_table
from billwright.sources.storage import materialize
from billwright.sources.tables import Tables

# Maps a supplier type to a custom transform of its conformed lines. The transform must preserve the columns.
PostProcessors = Mapping[str, PostProcessor] | None


def conform_reply_lines(
    spark: SparkSession, source: str, steps: PostProcessors = None
) -> DataFrame:
    """Conform each file's current CSV reply to the schema of the supplier identified by the file name.

    Files with no text or no usable reply produce no lines.
    """
    tables = Tables(spark, source)
    return post_process(model_lines(tables, tables.files_for_parsing()), steps)


def settle_invoice_headers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Propagate each invoice's header fields to all its lines and report conflicting values.

    Writes the lines to ``settled_lines`` with their item columns unchanged, and values that differ from the
    resolved value to ``line_conflicts``. Returns each line's header fields, with the affected fields listed in
    ``filled`` and ``conflicts``.
    """
    tables = Tables(spark, source)
    lines = materialize(model_lines(tables, tables.files_for_parsing()))
    votes = headers.count_votes(lines)
    with publish(spark, output) as version:
        version.write_table("line_conflicts", headers.conflicts(votes))
        written = version.write_table("settled_lines", headers.complete(lines, votes))
    return written.select("file_id", "line_no", *INVOICE_DETAILS, "filled", "conflicts")


def convert_invoice_tree(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    steps: PostProcessors = None,
) -> DataFrame:
    """Convert the directory tree into an 'All Invoices' sheet and one sheet per supplier.

    Failed files are skipped, and the rest are deduplicated by name, keeping the path that sorts last.
    ``file_outcome_audit`` reports each file's outcome. ``steps`` adds post-processing per supplier.
    """
    tables = Tables(spark, source)
    files = read_files_with_usable_reply(
        tables, tables.files_for_parsing().where(paths.is_scanned())
    )
    lines = conversion.build_supplier_sheet_lines(files, tables.supplier_templates())
    with publish(spark, output) as version:
        return version.write_workbook(post_process(lines, steps), balanced=not steps)


def convert_folders_to_sheets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    steps: PostProcessors = None,
) -> DataFrame:
    """Convert each top-level folder into its own sheet, then combine the sheets as 'All Invoices'.

    File names only need to be unique within a top-level folder. Folders with no lines produce no sheet.
    """
    tables = Tables(spark, source)
    folder_files = tables.files_for_parsing().where(
        paths.is_scanned() & (paths.top_folder() != "")
    )
    files = conversion.assign_folder_sheets(
        conversion.deduplicate_by_file_name(
            read_files_with_usable_reply(tables, folder_files), ["top_folder"]
        )
    )
    rebalanced = files.hint("rebalance", "sheet_name")
    lines = csv_replies.conform(
        rebalanced,
        tables.supplier_templates(),
        ["top_folder", *conversion.SHEET_LINEAGE],
    )
    with publish(spark, output) as version:
        return version.write_workbook(post_process(lines, steps), balanced=not steps)


def export_supplier_folders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    steps: PostProcessors = None,
) -> DataFrame:
    """Export the folders with 'invoice' in their name as a flat CSV and as one sheet per supplier.

    Writes per-folder line counts to ``folder_line_counts``. Raises ``EmptyExportError`` if there is nothing to export.
    """
    tables = Tables(spark, source)
    folder_files = tables.files_for_parsing().where(
        paths.is_invoice_folder(paths.top_folder())
    )
    files = conversion.deduplicate_by_file_name(
        read_files_with_usable_reply(tables, folder_files.where(paths.is_scanned())),
        ["top_folder"],
    )
    rebalanced = files.withColumn("sheet_name", title_case("supplier_type")).hint(
        "rebalance", "sheet_name"
    )
    lines = csv_replies.conform(
        rebalanced,
        tables.supplier_templates(),
        ["top_folder", *conversion.SHEET_LINEAGE],
    )
    with publish(spark, output) as version:
        written = version.write_workbook(post_process(lines, steps), balanced=not steps)
        if version.has(INFO):
            missing_input = (
                "folder with 'invoice' in its name"
                if folder_files.isEmpty()
                else "invoice line"
            )
            raise EmptyExportError(f"No {missing_input} was found in {source}.")
        version.write_table(
            "folder_line_counts",
            written.groupBy("top_folder").agg(count("*").alias("line_count")),
        )
        return version.write_csv("lines.csv", written)


def extract_canonical_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    steps: PostProcessors = None,
) -> DataFrame:
    """Conform replies to the 30 canonical columns, identifying the supplier from the invoice text.

    Texts that produce no lines are listed in ``texts_without_lines``.
    """
    tables = Tables(spark, source)
    texts = tables.texts().where("text != ''")
    classified = suppliers.with_content_supplier(texts, tables.supplier_rules()).select(
        "file_id", "supplier_type"
    )
    parsed = csv_replies.parse(
        with_current_reply(classified, tables.read("csv_replies"))
    )
    lines = post_process(
        csv_replies.conform(parsed, tables.supplier_templates(), ["supplier_type"]),
        steps,
    )
    with publish(spark, output) as version:
        written = version.write_table("lines", lines.drop("supplier_type"))
        texts_without_lines = texts.select("file_id", "path").join(
            written.where("line_no = 1"), "file_id", "left_anti"
        )
        version.write_table("texts_without_lines", texts_without_lines)
        return written


def union_line_sources(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Union the lines from the model, the rule-based parser and the archive into one table with lineage.

    Columns missing from a source are null in its rows. No rows are merged or dropped.
    """
    tables = Tables(spark, source)
    texts = tables.texts().withColumn("source_file", paths.file_name())
    lines_by_origin = {
        "model": model_lines(
            tables, tables.files_for_parsing(), ["source_file", "supplier_type"]
        ),
        "rules": parse_invoices(texts, keep=["file_id", "source_file"]),
        "archive": archive.clean_lines(
            tables.read("extracted_lines"), tables.supplier_templates()
        ),
    }
    id_renames = {"file_id": "source_id", "doc_id": "source_id"}
    combined = union_all(
        *[
            lines.withColumnsRenamed(id_renames).select(
                lit(origin).alias("origin"), "*"
            )
            for origin, lines in lines_by_origin.items()
        ]
    )
    return publish_table(combined, output, "lines")


def first_working_extractor(
    spark: SparkSession,
    source: str,
    more: Sequence[Extractor] = (),
    output: str | None = None,
) -> DataFrame:
    """Find the first extractor that yields lines for each file: CSV reply, JSON reply, then rule-based parser.

    Custom extractors in ``more`` are tried after the built-in ones. Writes the result to ``extractors`` and
    per-file extractor failures to ``extractor_errors``.
    """
    tables = Tables(spark, source)

    def extract_json_lines(files: DataFrame) -> DataFrame:
        replies = with_current_reply(
            files.select("file_id"), tables.read("json_replies")
        )
        return json_replies.items(json_replies.parse(replies)).withColumnRenamed(
            "item_no", "line_no"
        )

    extractors = [
        Extractor(
            "csv",
            lambda files: model_lines(tables, files).where(
                "qty != '' OR description != ''"
            ),
        ),
        Extractor("json", extract_json_lines),
        Extractor(
            "rules",
            lambda files: parse_invoices(files).where("qty != ''"),
            handles="text IS NOT NULL",
        ),
        *more,
    ]
    routing = extract_with_fallback(tables.files_for_parsing(), extractors)
    with publish(spark, output) as version:
        version.write_table("extractor_errors", routing.errors)
        return version.write_table("extractors", routing.files)


def file_outcome_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report each file's outcome in ``convert_invoice_tree``: converted, or where and why it was dropped."""
    tables = Tables(spark, source)
    return conversion.classify_file_outcomes(
        tables.read("invoice_files"),
        tables.read("page_reads"),
        tables.read("csv_replies"),
    )


def rule_model_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Compare the rule-based parser's output with the model's for each invoice that both extracted."""
    tables = Tables(spark, source)
    return conversion.compare_model_and_rule_lines(
        model_lines(tables, tables.files_for_parsing()), parse_invoices(tables.texts())
    )


def verify_lines_against_text(spark: SparkSession, source: str) -> DataFrame:
    """List the model-extracted amounts and identifiers that do not appear in the source invoice text."""
    tables = Tables(spark, source)
    texts = documents.assemble_texts(
        tables.read("invoice_files"), tables.read("page_reads")
    )
    return verification.find_values_missing_from_text(
        model_lines(tables, tables.files_for_parsing()), texts
    )
