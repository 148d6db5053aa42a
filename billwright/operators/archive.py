"""Operations on the archive of extracted lines: selecting current lines, cleaning them and parsing their types.

A document may be extracted several times. Its highest ``run_no`` supersedes all earlier lines, and
rows with the same document, run and line number are duplicates.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    first,
    isnotnull,
    lag,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from billwright.functions.columns import typed_literal, let
from billwright.functions.datetimes import parse_date
from billwright.functions.numbers import parse_amount
from billwright.functions.text import (
    find_all,
    is_present,
    null_to_empty,
    present,
    strip,
)
from billwright.operators.conform import conform_to_templates
from billwright.operators.grouping import (
    with_pushdown_barrier,
    deduplicate_by_key,
    join_aggregate,
    top_per_key,
    union_all,
)
from billwright.schemas import STANDARD_COLUMNS, UNKNOWN_SUPPLIER
from billwright.settings import SupplierTemplate, template_setting

LINE_KEY = ["doc_id", "run_no", "line_no"]
INVOICE_COLUMNS = (
    "supplier_type",
    "supplier_name",
    "account_number",
    "invoice_number",
    "invoice_date",
    "goods_value",
    "vat_amount",
    "total_amount",
)
NESTED_ITEM_COLUMNS = ("product", "qty", "price", "invoice_value")
PREVIEW_COLUMNS = (
    "qty",
    "description",
    "price",
    "invoice_number",
    "invoice_date",
    "supplier_type",
)

_KEY_HASH = "_key_hash"
_SORT_KEY = [_KEY_HASH, *LINE_KEY]
_BLOCK_EXPRESSIONS = {"_documents": "doc_id DIV 8192", "_lines": "line_no DIV 256"}
_LINE_BLOCK_KEY = ["doc_id", "run_no", "_lines"]
# A line block with more rows than this overloads a single task and justifies a second scan of the archive.
_SKEW_THRESHOLD_ROWS = 20_000
_MAX_SKEWED_BLOCKS = 1000
_WORD_BEFORE_BATCH = r"\G\s*+(?!batch:?(?!\S))(\S+)"


def _extract_product(description: str) -> Column:
    before_batch = array_join(find_all(lower(description), _WORD_BEFORE_BATCH, 1), " ")
    return let(
        when(is_present(description), before_batch),
        lambda product: when(product != "", product),
    )


# Parsers that convert the archive's strings to typed columns, in output order.
_COLUMN_PARSERS: dict[str, Callable[[str], Column]] = {
    "supplier_type": lambda name: coalesce(present(name), lit(UNKNOWN_SUPPLIER)),
    "supplier_name": lambda name: lower(present(name)),
    "account_number": lambda name: upper(present(name)),
    "invoice_number": lambda name: upper(present(name)),
    "invoice_date": parse_date,
    "product": lambda _: _extract_product("description"),
    "qty": parse_amount,
    "price": parse_amount,
    "discount": parse_amount,
    "invoice_value": parse_amount,
    "vat_rate_percent": parse_amount,
    "goods_value": parse_amount,
    "vat_amount": parse_amount,
    "total_amount": parse_amount,
    "batch": lambda name: upper(present(name)),
    "expiry_date": parse_date,
}


def supplier_type_or_unknown() -> Column:
    """Return ``supplier_type`` exactly as stored, or 'unknown' if it is null or empty."""
    return expr(
        f"if(supplier_type != '', supplier_type, '{UNKNOWN_SUPPLIER}') AS supplier_type"
    )


def _with_key_hash(lines: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add a hash of the key columns to use as the leading sort column.

    Spark sorts fastest when the first column has few ties, and ``doc_id`` has many in a long document.
    """
    return lines.withColumn(_KEY_HASH, xxhash64(*key_columns))


def distinct_lines(archive: DataFrame) -> DataFrame:
    """Return the deduplicated lines of all runs."""
    return deduplicate_by_key(_with_key_hash(archive, LINE_KEY), _SORT_KEY).drop(
        _KEY_HASH
    )


def _deduplicate_skewed_blocks(lines: DataFrame) -> DataFrame:
    """Deduplicate the most skewed line blocks, leaving duplicates in all other blocks.

    Only duplicates can skew a block, and `deduplicate_by_key` reduces them before they are shuffled to one task.
    """
    skewed_blocks = (
        lines.groupBy(_KEY_HASH).count().where(col("count") > _SKEW_THRESHOLD_ROWS)
    )
    hashes = [
        row[_KEY_HASH]
        for row in skewed_blocks.orderBy(desc("count")).take(_MAX_SKEWED_BLOCKS)
    ]
    if not hashes:
        return lines
    is_skewed = col(_KEY_HASH).isin(hashes)
    return union_all(
        lines.where(~is_skewed), deduplicate_by_key(lines.where(is_skewed), _SORT_KEY)
    )


def current_lines(archive: DataFrame) -> DataFrame:
    """Return the deduplicated lines of each document's latest run.

    Full rows are shuffled only once, by *line block*: up to 256 consecutive lines of one run. These share most of
    their values, so they compress well together, and a very large document is still distributed across all tasks.
    Superseded and skewed blocks are detected from the key columns alone; skew detection runs eagerly on call.
    """
    lines = _with_key_hash(
        archive.withColumn("_lines", expr(_BLOCK_EXPRESSIONS["_lines"])),
        _LINE_BLOCK_KEY,
    )
    # Casting the run number to bigint makes each side of the join read directly from its own shuffle,
    # which lets adaptive query execution split the skewed partition of a very large document.
    latest_runs = archive.groupBy("doc_id").agg(
        F.max("run_no").cast("bigint").alias("run_no")
    )
    superseded = (
        lines.select(_LINE_BLOCK_KEY)
        .distinct()
        .join(latest_runs, ["doc_id", "run_no"], "left_anti")
    )
    block_key = [_KEY_HASH, *_LINE_BLOCK_KEY]
    deduped = deduplicate_by_key(
        _deduplicate_skewed_blocks(lines).repartition(*block_key),
        [*block_key, "line_no"],
    )
    return deduped.join(
        _with_key_hash(superseded, _LINE_BLOCK_KEY), block_key, "left_anti"
    ).drop(_KEY_HASH, "_lines")


def current_lines_in_blocks(archive: DataFrame) -> DataFrame:
    """Return the same rows as `current_lines`, clustered in blocks of adjacent documents for storage by range.

    Full rows are shuffled once, by block. A document's lines share most of their values, so keeping them adjacent
    improves compression. A long document still spans many blocks; each block that lacks the document's latest run
    receives a *marker* row that carries that run number and no line data.
    """
    lines = archive.withColumns(
        {name: expr(expression) for name, expression in _BLOCK_EXPRESSIONS.items()}
    )
    markers = (
        lines.groupBy(*_BLOCK_EXPRESSIONS, "doc_id")
        .agg(F.max("run_no").alias("own_run"))
        .withColumn("run_no", F.max("own_run").over(Window.partitionBy("doc_id")))
        .where("own_run < run_no")
        .selectExpr(*_BLOCK_EXPRESSIONS, "doc_id", "run_no", "true AS _is_marker")
    )
    window = Window.partitionBy(*_BLOCK_EXPRESSIONS, "doc_id").orderBy(
        desc("run_no"), "line_no", "_is_marker"
    )
    dedup_key = struct("run_no", "line_no", "_is_marker")
    is_older_run = col("run_no") < first("run_no").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged = (
        union_all(lines, markers)
        .repartition(*_BLOCK_EXPRESSIONS)
        .withColumns(
            {
                "_is_copy": lag(dedup_key).over(window).eqNullSafe(dedup_key),
                "_is_superseded": is_older_run
                & isnotnull("doc_id")
                & isnotnull("line_no"),
            }
        )
    )
    return flagged.where(
        "(_is_marker OR _is_copy OR _is_superseded) IS NOT TRUE"
    ).select(archive.columns)


def typed_columns(*names: str) -> list[Column]:
    """Parse the named columns (default: all) as numbers, dates or normalized text. Unparseable values become null.

    ``product`` is the lower-cased, single-spaced description up to any batch number.
    """
    return [
        _COLUMN_PARSERS[name](name).alias(name) for name in names or _COLUMN_PARSERS
    ]


def typed_lines(archive: DataFrame, *names: str) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and the named typed columns (default: all) for the current lines."""
    # Parse first: numbers and dates take less space than strings in the shuffle and the sort.
    typed = archive.select(*LINE_KEY, *typed_columns(*names))
    return with_pushdown_barrier(current_lines(typed).drop("run_no"))


def clean_lines(archive: DataFrame, templates: Iterable[SupplierTemplate]) -> DataFrame:
    """Return the current lines as strings conformed to their supplier's template, with normalized dates and times."""
    # Clean first to avoid shuffling values that would be blanked anyway.
    lines = archive.withColumn("supplier_type", supplier_type_or_unknown())
    cleaned = conform_to_templates(
        lines, templates, [*LINE_KEY, "supplier_type", "source_file"]
    )
    return current_lines(cleaned).drop("run_no")


def header_value(name: str) -> Column:
    """Aggregate to a document's first non-null value, since some documents have header values on only one line."""
    return expr(f"min_by({name}, if({name} IS NULL, NULL, line_no)) AS {name}")


def nest_invoices(typed_df: DataFrame) -> DataFrame:
    """Return one row per document, with its header columns and an array of its items in line order."""
    return typed_df.groupBy("doc_id").agg(
        *map(header_value, INVOICE_COLUMNS),
        count("*").cast("int").alias("line_count"),
        F.sum("invoice_value").alias("line_sum"),
        sort_array(collect_list(struct("line_no", *NESTED_ITEM_COLUMNS))).alias(
            "items"
        ),
    )


def diff_latest_runs(archive: DataFrame) -> DataFrame:
    """Return the lines added, removed or changed between each document's two latest runs."""
    latest_two_runs = top_per_key(
        archive.select("doc_id", "run_no").distinct(), ["doc_id"], [desc("run_no")], 2
    )
    compared_runs = (
        latest_two_runs.groupBy("doc_id")
        .agg(F.min("run_no").alias("old_run"), F.max("run_no").alias("new_run"))
        .where("old_run < new_run")
        .selectExpr("*", "explode(array(old_run, new_run)) AS run_no")
    )
    names = sorted(STANDARD_COLUMNS)
    line_pairs = (
        archive.join(compared_runs, ["doc_id", "run_no"])
        .withColumn("cells", array(*names))
        .groupBy("doc_id", "line_no", "old_run", "new_run")
        .agg(
            expr("first(if(run_no = old_run, cells, NULL), true) AS old"),
            expr("first(if(run_no = new_run, cells, NULL), true) AS new"),
        )
    )
    diff_flags = zip_with(
        "old",
        "new",
        lambda a, b: ~a.eqNullSafe(b)
        & (strip(null_to_empty(a)) != strip(null_to_empty(b))),
    )
    diff_columns = zip_with(
        diff_flags,
        typed_literal(names, "array<string>"),
        lambda flag, name: when(flag, name),
    )
    compared = line_pairs.where("old IS DISTINCT FROM new").withColumn(
        "changed_columns", concat_ws(",", diff_columns)
    )
    changes = compared.selectExpr(
        "doc_id",
        "line_no",
        "old_run",
        "new_run",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "changed_columns",
    )
    return with_pushdown_barrier(changes).where(
        "change != 'changed' OR changed_columns != ''"
    )


def classify_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add ``action`` to the merged lines: whether their document was inserted, replaced or kept."""
    previous_runs = before.groupBy("doc_id").agg(F.max("run_no").alias("earlier_run"))
    action = "CASE WHEN earlier_run IS NULL THEN 'inserted' WHEN earlier_run < run_no THEN 'replaced' ELSE 'kept' END"
    return (
        join_aggregate(after, previous_runs, ["doc_id"], "left")
        .withColumn("action", expr(action))
        .drop("earlier_run")
    )


def build_folder_previews(lines: DataFrame, lines_per_folder: int = 2) -> DataFrame:
    """Return each folder's first lines, in the available preview columns, with its line and document counts."""
    columns = [name for name in PREVIEW_COLUMNS if name in lines.columns]
    lines = with_pushdown_barrier(
        lines.select(
            null_to_empty("folder").alias("folder"), "doc_id", "line_no", *columns
        )
    )
    counts = lines.groupBy("folder").agg(
        count("*").alias("line_count"), count_distinct("doc_id").alias("document_count")
    )
    first_lines = top_per_key(
        lines, ["folder"], ["doc_id", "line_no"], lines_per_folder
    )
    return first_lines.join(counts, "folder").select(
        "folder", "place", "line_count", "document_count", "doc_id", "line_no", *columns
    )


def compute_fill_rates(
    archive: DataFrame, templates: Iterable[SupplierTemplate]
) -> DataFrame:
    """Compute the fraction of current lines that have a value, per supplier and standard column."""
    # Reduce the values to boolean flags before the shuffle that selects the current lines.
    flags = transform(array(*STANDARD_COLUMNS), is_present).alias("flags")
    lines = current_lines(archive.select(*LINE_KEY, supplier_type_or_unknown(), flags))
    counts = ", ".join(
        f"'{name}', count_if(flags[{i}])" for i, name in enumerate(STANDARD_COLUMNS)
    )
    expected = template_setting(
        templates, lambda template: template.expected_columns, "array<string>"
    )
    return (
        lines.groupBy("supplier_type")
        .agg(count("*").alias("line_count"), expr(f"map({counts}) AS counts"))
        .selectExpr(
            "supplier_type",
            "line_count",
            "explode(counts) AS (column_name, filled_count)",
        )
        .select(
            "supplier_type",
            "column_name",
            array_contains(expected, col("column_name")).alias("expected"),
            "line_count",
            "filled_count",
            expr("filled_count / line_count AS fill_rate"),
        )
    )
