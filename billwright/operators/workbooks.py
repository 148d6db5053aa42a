"""Operators that lay out invoice lines and nested invoices as workbook sheets."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from billwright.errors import JobError
from billwright.functions.sheet_names import (
    ITEMS_SUFFIX,
    legal_sheet_name,
    add_number_suffix,
    strip_suffixes,
)
from billwright.operators import sheet_numbers
from billwright.operators.grouping import join_aggregate, number_rows, union_all
from billwright.schemas import INVOICE_FIELDS
from billwright.sources.storage import materialize

# A family with more than this many sheets needing collision resolution is distributed across tasks.
TURNS_PER_TASK = 100_000

# Sheet names can collide only within a *family*: the names in a workbook that are equal after
# stripping suffixes such as '_1' and '_Items'.
_FAMILY_KEY = ["workbook_id", "family"]
_NAME_KEY = ["workbook_id", "clean_name"]


def _claim_in_one_task(sheets: DataFrame) -> DataFrame:
    """Add ``summary_sheet`` and ``items_sheet``, assigning each sheet the first available numbered name.

    Availability depends on earlier assignments, so each family is processed sequentially. Rows are
    partitioned by family, and a task holds state for only one family at a time.
    """

    def assign_partition_names(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_family, last_suffix = None, {}

        def reserve_name(base_name: str) -> str:
            name = base_name
            while name in last_suffix:
                last_suffix[base_name] += 1
                name = f"{base_name}_{last_suffix[base_name]}"
            last_suffix[name] = 0
            return name

        for batch in batches:
            summary_names, detail_names = [], []
            for sheet in batch.select(
                ["workbook_id", "family", "clean_name", "has_items"]
            ).to_pylist():
                if (sheet["workbook_id"], sheet["family"]) != current_family:
                    current_family, last_suffix = (
                        sheet["workbook_id"],
                        sheet["family"],
                    ), {}
                summary_names.append(reserve_name(sheet["clean_name"]))
                detail_names.append(
                    reserve_name(summary_names[-1] + ITEMS_SUFFIX)
                    if sheet["has_items"]
                    else None
                )
            named_batch = batch.append_column(
                "summary_sheet", pa.array(summary_names, pa.string())
            )
            yield named_batch.append_column(
                "items_sheet", pa.array(detail_names, pa.string())
            )

    sorted_sheets = sheets.repartition(*_FAMILY_KEY).sortWithinPartitions(
        *_FAMILY_KEY, "first_record_id"
    )
    return sorted_sheets.mapInArrow(
        assign_partition_names,
        f"{sheets.schema.toDDL()}, summary_sheet string, items_sheet string",
    )


def _assign_unique_names(sheets: DataFrame, turns_per_task: int) -> DataFrame:
    """Resolve name collisions, in a single task for each small family and across tasks for large ones."""
    large_families = (
        sheets.groupBy(_FAMILY_KEY).count().where(col("count") > turns_per_task)
    )
    if large_families.isEmpty():
        return _claim_in_one_task(sheets)
    small_family_sheets, large_family_sheets = (
        join_aggregate(sheets, large_families, _FAMILY_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return union_all(
        _claim_in_one_task(small_family_sheets),
        sheet_numbers.claim_names(materialize(large_family_sheets)),
    )


def _with_suffix(sheets: DataFrame, suffix: Column) -> DataFrame:
    summary_name = add_number_suffix("clean_name", suffix)
    detail_name = when(col("has_items"), concat(summary_name, lit(ITEMS_SUFFIX)))
    return sheets.withColumns(
        {"summary_sheet": summary_name, "items_sheet": detail_name}
    )


def _find_colliding_families(sheets: DataFrame) -> DataFrame:
    """Return families that still collide after numbering duplicates, with their largest input suffix as ``reach``."""
    input_suffixes = expr(
        "regexp_extract_all(substr(clean_name, length(family) + 1), '[0-9]+', 0)"
    )
    candidate_names = _with_suffix(sheets, col("earlier")).select(
        *_FAMILY_KEY,
        coalesce(array_max(input_suffixes.cast("array<double>")), lit(0)).alias(
            "reach"
        ),
        explode(array_compact(array("summary_sheet", "items_sheet"))).alias("name"),
    )
    return (
        candidate_names.groupBy(*_FAMILY_KEY, "name")
        .agg(count("*").alias("claims"), F.max("reach").alias("reach"))
        .groupBy(_FAMILY_KEY)
        .agg(F.max("claims").alias("claims"), F.max("reach").alias("reach"))
        .where("claims > 1")
        .drop("claims")
    )


def name_sheets(records: DataFrame, turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """Return one row per input sheet name, with valid names that are unique within the workbook.

    Sheets are named in order of their first record, each followed by its detail sheet if it has items.
    Duplicate names are numbered in parallel. Collision resolution runs only where that still gives duplicates,
    as for 'A', 'A' and 'A_1', and only on a name's first few occurrences: once its suffix exceeds every
    input suffix, later occurrences simply increment it. ``turns_per_task`` does not affect the result.
    """
    input_sheets = (
        records.groupBy("workbook_id", "sheet_name")
        .agg(
            F.min("record_id").alias("first_record_id"),
            expr("any(exists(invoice.items, item -> item IS NOT NULL)) AS has_items"),
        )
        .withColumn("clean_name", legal_sheet_name("sheet_name"))
        .withColumn("family", strip_suffixes("clean_name"))
    )
    numbered = number_rows(input_sheets, _NAME_KEY, ["first_record_id"], "earlier")
    sheets = materialize(
        join_aggregate(
            numbered, _find_colliding_families(numbered), _FAMILY_KEY, "left"
        )
    )
    # A name ending in '_Items' can collide with a detail sheet at any position in the order.
    needs_resolution = expr(
        f"reach IS NOT NULL AND (earlier <= reach OR endswith(clean_name, '{ITEMS_SUFFIX}'))"
    )
    resolved = materialize(
        _assign_unique_names(sheets.where(needs_resolution), turns_per_task)
    )
    suffix = expr(
        "coalesce(try_cast(substr(summary_sheet, length(clean_name) + 2) AS bigint), 0)"
    )
    suffix_offsets = resolved.groupBy(_NAME_KEY).agg(
        F.max(suffix - col("earlier")).alias("skipped")
    )
    remaining = join_aggregate(
        sheets.where(~needs_resolution), suffix_offsets, _NAME_KEY, "left"
    )
    suffixed = _with_suffix(remaining, expr("earlier + coalesce(skipped, 0)"))
    named_sheets = union_all(resolved, suffixed)
    return named_sheets.select(
        "first_record_id",
        "workbook_id",
        "sheet_name",
        "clean_name",
        "summary_sheet",
        "items_sheet",
    )


def sheet_rows(records: DataFrame) -> DataFrame:
    """Return a summary row (``item_no`` 0) per invoice and a detail row per item, each with its sheet name.

    Null invoices and items count towards ``invoice_index`` and ``item_no`` but produce no rows.
    """
    source_sheet = struct("workbook_id", "sheet_name").alias("source_sheet")
    sheet_names = name_sheets(records).select(
        source_sheet, "summary_sheet", "items_sheet"
    )
    invoice_indexes = number_rows(
        records.select("record_id", source_sheet),
        ["source_sheet"],
        ["record_id"],
        "invoice_index",
    )
    return (
        records.where("invoice IS NOT NULL")
        .select("record_id", "workbook_id", "invoice.*")
        .join(invoice_indexes.join(sheet_names, "source_sheet"), "record_id")
        .selectExpr(
            "*",
            "posexplode(concat(array(NULL), coalesce(items, array()))) AS (item_no, item)",
        )
        .where("item_no = 0 OR item IS NOT NULL")
        .selectExpr(
            "record_id",
            "item_no",
            "workbook_id",
            "if(item_no = 0, summary_sheet, items_sheet) AS sheet",
            "invoice_index",
            *INVOICE_FIELDS,
            "raw_text",
            "item.*",
        )
    )


def find_empty_workbooks(records: DataFrame) -> DataFrame:
    """Return the ``workbook_id`` of each workbook that has no invoices."""
    invoice_counts = records.groupBy("workbook_id").agg(
        expr("count_if(invoice IS NOT NULL) AS invoice_count")
    )
    return invoice_counts.where("invoice_count = 0").select("workbook_id")


def paginate(
    lines: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_sheet: int
) -> DataFrame:
    """Split each key's rows into consecutive sheets, adding 1-based ``sheet_no`` and ``row_no`` columns."""
    if rows_per_sheet < 1:
        raise JobError("A sheet must hold at least one row.")
    return number_rows(lines, keys, order, "_index").selectExpr(
        *lines.columns,
        f"_index DIV {rows_per_sheet} + 1 AS sheet_no",
        f"int(_index % {rows_per_sheet} + 1) AS row_no",
    )
