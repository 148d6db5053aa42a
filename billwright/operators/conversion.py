"""Convert a directory tree of files and their CSV replies to sheet lines, and report each file's outcome."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    floor,
    isnull,
    least,
    lit,
    lower,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from billwright.functions import paths
from billwright.functions.sheet_names import folder_sheet_name, supplier_title
from billwright.functions.text import empty_to_null, strip
from billwright.operators import csv_replies, documents
from billwright.operators.grouping import first_per_key, join_aggregate, union_all
from billwright.operators.replies import (
    summarize_calls,
    get_latest_replies,
    with_current_reply,
)
from billwright.operators.suppliers import with_name_supplier
from billwright.settings import SupplierRules, SupplierTemplate
from billwright.sources.storage import materialize

SHEET_LINEAGE = ("sheet_name", "supplier_type", "source_file")
LINES_PER_SLICE = 25_000


def get_files_with_usable_reply(
    files: DataFrame, pages: DataFrame, calls: DataFrame, rules: SupplierRules
) -> DataFrame:
    """Return the files that have text and a usable current reply, with that reply parsed.

    The supplier is derived from the file name. Lines stay nested in one row per file, so
    deduplicating files shuffles few rows.
    """
    file_replies = with_current_reply(
        with_name_supplier(documents.files_with_text(files, pages), rules), calls
    )
    return csv_replies.filter_usable(csv_replies.parse(file_replies)).withColumns(
        {
            "top_folder": paths.top_folder(),
            "source_file": paths.file_name(),
        }
    )


def deduplicate_by_file_name(
    files: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate files by ``source_file`` and ``extra_keys``, keeping the one whose path sorts last."""
    return first_per_key(
        files, [*extra_keys, "source_file"], [desc("path"), desc("file_id")]
    )


def build_supplier_sheet_lines(
    file_replies: DataFrame, templates: Sequence[SupplierTemplate]
) -> DataFrame:
    """Deduplicate files by name and return their conformed lines, rebalanced by the supplier's ``sheet_name``."""
    files = deduplicate_by_file_name(file_replies).withColumn(
        "sheet_name", supplier_title("supplier_type")
    )
    return csv_replies.conform(
        files.hint("rebalance", "sheet_name"), templates, SHEET_LINEAGE
    )


def assign_folder_sheets(files: DataFrame) -> DataFrame:
    """Add ``sheet_name`` from each file's top folder. On a name collision, keep only the folder that sorts last."""
    sheet_files = materialize(
        files.drop("reply").withColumn("sheet_name", folder_sheet_name("top_folder"))
    )
    selected_folders = sheet_files.groupBy("sheet_name").agg(
        F.max("top_folder").alias("top_folder")
    )
    return sheet_files.join(selected_folders, ["sheet_name", "top_folder"], "left_semi")


def get_reply_statuses(calls: DataFrame) -> DataFrame:
    """Return each file's current CSV reply with its ``status`` and ``record_count``."""
    parsed = csv_replies.parse(get_latest_replies(calls))
    return parsed.selectExpr(
        "file_id", "reply_id", "status", "size(records) AS record_count", "reply"
    )


def find_pending_files(
    files: DataFrame, pages: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return the files that have text but no usable reply, with the reason, attempt count and last error."""
    return (
        documents.files_with_text(files, pages)
        .join(get_reply_statuses(calls), "file_id", "left")
        .where("status IS DISTINCT FROM 'ok'")
        .join(summarize_calls(calls), "file_id", "left")
        .selectExpr(
            "file_id",
            "coalesce(status, 'never_sent') AS reason",
            "coalesce(attempt_count, 0) AS attempt_count",
            "last_error",
        )
    )


def classify_file_outcomes(
    files: DataFrame, pages: DataFrame, calls: DataFrame
) -> DataFrame:
    """Label each file with the stage at which a conversion of the whole tree drops it, or with 'converted'."""
    failure = (
        when(paths.file_type() == "unknown", "unsupported")
        .when(~paths.is_scanned(), "not_scanned")
        .when(~col("has_text"), "no_text")
        .when(isnull("reply_id"), "no_reply")
        .when(col("status") != "ok", "bad_reply")
    )
    classified = materialize(
        documents.flag_files_with_text(files, pages)
        .join(get_reply_statuses(calls), "file_id", "left")
        .select(
            "file_id",
            "path",
            paths.file_name().alias("source_file"),
            "record_count",
            failure.alias("failure"),
        )
    )
    deduped = deduplicate_by_file_name(classified.where("failure IS NULL")).selectExpr(
        "source_file", "file_id AS winner_id"
    )
    return join_aggregate(classified, deduped, ["source_file"], "left").selectExpr(
        "file_id",
        "coalesce(failure, if(winner_id = file_id, 'converted', 'overwritten')) AS outcome",
        "if(failure IS NULL AND winner_id != file_id, winner_id, NULL) AS winner_id",
        "if(failure IS NULL, record_count, 0) AS line_count",
    )


def classify_reply_outcomes(
    files: DataFrame, parsed: DataFrame, read_errors: DataFrame, conflicts: DataFrame
) -> DataFrame:
    """Return each listed file's ``outcome``, error ``detail``, ``line_count`` and ``conflicts``.

    The outcome is the file's ``skip_reason``, 'no_text', 'no_reply', 'bad_reply', 'no_items', 'overwritten' (by a
    file of the same name) or 'converted'. ``conflicts`` lists the columns that differ between chunks of a long text.
    """
    reply_statuses = parsed.selectExpr(
        "file_id", "verdict", "call_error", "size(records) AS line_count"
    )
    file_conflicts = conflicts.groupBy("file_id").agg(
        sort_array(collect_set("column_name")).alias("conflicts")
    )
    failure = (
        when(isnull("verdict"), "no_text")
        .when(col("verdict").isin("no_reply", "no_items"), col("verdict"))
        .when(col("verdict") != "ok", "bad_reply")
    )
    reply_error = expr(
        "if(verdict IN ('ok', 'no_items'), NULL, coalesce(call_error, verdict))"
    )
    classified = materialize(
        files.join(reply_statuses, "file_id", "left")
        .join(file_conflicts, "file_id", "left")
        .join(
            read_errors.groupBy("file_id").agg(F.min("error").alias("read_error")),
            "file_id",
            "left",
        )
        .select(
            "file_id",
            "path",
            paths.file_name().alias("source_file"),
            "line_count",
            coalesce("skip_reason", failure).alias("failure"),
            coalesce(reply_error, "read_error").alias("detail"),
            coalesce("conflicts", array()).alias("conflicts"),
        )
    )
    deduped = deduplicate_by_file_name(classified.where("failure IS NULL")).selectExpr(
        "source_file", "file_id AS winner_id"
    )
    return join_aggregate(classified, deduped, ["source_file"], "left").selectExpr(
        "file_id",
        "path",
        "coalesce(failure, if(winner_id = file_id, 'converted', 'overwritten')) AS outcome",
        "detail",
        "if(failure IS NULL, line_count, 0) AS line_count",
        "conflicts",
    )


def _with_sheet_slice(files: DataFrame) -> DataFrame:
    """Add ``slice``, a salt that spreads a large sheet's files across cores based on its total ``line_count``.

    Nested lines are so compact that partitioning by size alone would explode a million of them in one task.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_slices = least(
        floor(F.sum("line_count") / LINES_PER_SLICE) + 1, lit(2 * parallelism)
    )
    joined = join_aggregate(
        files,
        files.groupBy("sheet_name").agg(num_slices.alias("slices")),
        ["sheet_name"],
        "left",
    )
    return joined.withColumn("slice", pmod(xxhash64("file_id"), "slices")).drop(
        "slices"
    )


def build_converted_lines(
    outcomes: DataFrame,
    parsed: DataFrame,
    rules: SupplierRules,
    templates: Sequence[SupplierTemplate],
) -> DataFrame:
    """Return the conformed lines of the converted files, rebalanced by the supplier's ``sheet_name``."""
    converted = outcomes.where("outcome = 'converted'").select(
        "file_id", "path", "line_count"
    )
    files = materialize(
        with_name_supplier(converted, rules)
        .withColumns(
            {
                "source_file": paths.file_name(),
                "sheet_name": supplier_title("supplier_type"),
            }
        )
        .drop("path")
    )
    rebalanced = (
        parsed.hint("merge")
        .join(_with_sheet_slice(files), "file_id")
        .hint("rebalance", "sheet_name", "slice")
    )
    return csv_replies.conform(rebalanced, templates, SHEET_LINEAGE)


def compare_model_and_rule_lines(
    model_lines: DataFrame, rule_lines: DataFrame
) -> DataFrame:
    """For each file in both inputs, count the lines that match on quantity and price, and compare invoice numbers."""

    def prepare_lines(lines: DataFrame, prefix: str, *extra_columns: str) -> DataFrame:
        first_invoice_number = when(col("line_no") == 1, lower(strip("invoice_number")))
        return lines.select(
            "file_id",
            struct(strip("qty"), strip("price")).alias("signature"),
            expr(f"int(qty != '') AS {prefix}_lines"),
            first_invoice_number.alias(f"{prefix}_number"),
            *extra_columns,
        )

    aggregations = [
        *[
            expr(f"int(coalesce(sum({name}), 0)) AS {name}")
            for name in ("model_lines", "rule_lines")
        ],
        *[
            expr(f"max({name}) AS {name}")
            for name in ("supplier_type", "model_number", "rule_number")
        ],
    ]
    return (
        union_all(
            prepare_lines(model_lines, "model", "supplier_type"),
            prepare_lines(rule_lines, "rule"),
        )
        .groupBy("file_id", "signature")
        .agg(*aggregations)
        .groupBy("file_id")
        .agg(
            expr("int(sum(least(model_lines, rule_lines))) AS matched_lines"),
            *aggregations,
        )
        .dropna(subset=["model_number", "rule_number"])
        .select(
            "file_id",
            "supplier_type",
            "model_lines",
            "rule_lines",
            "matched_lines",
            (empty_to_null("model_number") == empty_to_null("rule_number")).alias(
                "same_number"
            ),
        )
    )
