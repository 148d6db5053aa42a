"""Validate and parse the model's CSV replies, and conform them to a supplier's schema."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat_ws,
    count,
    exists,
    expr,
    get,
    isnull,
    lit,
    lower,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from billwright.functions import csv_text
from billwright.functions.columns import ColumnOrName, let, drop_first
from billwright.functions.text import null_to_empty, strip
from billwright.operators.conform import NORMALIZERS, normalize_dates_and_times
from billwright.operators.grouping import with_pushdown_barrier
from billwright.schemas import STANDARD_COLUMNS, UNKNOWN_SUPPLIER
from billwright.settings import (
    HeadingMapping,
    SupplierTemplate,
    supplier_setting,
    template_setting,
)
from billwright.sources.storage import materialize


def parse(replies: DataFrame) -> DataFrame:
    """Add ``status``, the ``header`` fields and the raw data ``records``, which are empty unless the status is 'ok'.

    The other statuses are 'no_reply', 'open_quote' (an unclosed quoted field), 'no_rows' (at
    most a header) and 'long_record' (a record has more fields than the header).
    """
    records = drop_first("_table", 1)
    status = (
        when(isnull("reply"), "no_reply")
        .when(csv_text.has_unclosed_quote("_body"), "open_quote")
        .when(size("_table") < 2, "no_rows")
        .when(
            array_max(transform(records, csv_text.field_count)) > size("header"),
            "long_record",
        )
        .otherwise("ok")
    )
    parsed = (
        replies.withColumn("_body", csv_text.extract_csv_body("reply"))
        .withColumn("_table", csv_text.split_csv_records("_body"))
        .withColumn("header", let(get("_table", 0), csv_text.csv_fields))
        .withColumn("status", status)
        .withColumn("records", when(col("status") == "ok", records).otherwise(array()))
    )
    return with_pushdown_barrier(parsed.drop("_body", "_table"))


def filter_usable(parsed: DataFrame) -> DataFrame:
    """Return the parsed replies with status 'ok', the only ones that have records."""
    return parsed.where("status = 'ok'")


def _parse_fields(record: Column) -> Column:
    return transform(csv_text.csv_fields(record), csv_text.blank_not_available)


def _explode_records(parsed: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode to one row per record: ``keep_columns``, ``line_no``, and ``fields`` with N/A tokens blanked."""
    records = parsed.selectExpr(
        *keep_columns, "posexplode(records) AS (position, record)"
    )
    return records.select(
        *keep_columns,
        expr("position + 1 AS line_no"),
        _parse_fields(col("record")).alias("fields"),
    )


def _normalize_headings(header: ColumnOrName = "header") -> Column:
    return transform(header, lambda heading: lower(strip(heading)))


def column_key(name: Column, occurrence: Column | int = 0) -> Column:
    """Build a column key from a lower-case heading and its zero-based occurrence among identical headings."""
    return concat_ws(":", lit(occurrence).cast("string"), name)


def column_keys() -> Column:
    """Return the key of each column in a parsed reply. Keys align columns across replies with different headers."""

    def build_keys(names: Column) -> Column:
        def build_key(name: Column, index: Column) -> Column:
            return column_key(
                name,
                size(F.filter(F.slice(names, 1, index), lambda other: other == name)),
            )

        return transform(names, build_key)

    return let(_normalize_headings(), build_keys)


def explode_keyed_records(parsed: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode to one row per record: ``keep_columns``, ``line_no``, and ``cells``, a map of column keys to fields."""
    records = _explode_records(
        parsed.withColumn("keys", column_keys()), *keep_columns, "keys"
    )
    return records.select(
        *keep_columns,
        "line_no",
        expr("map_from_entries(arrays_zip(keys, fields)) AS cells"),
    )


def get_cell(name: str) -> Column:
    """Return a keyed record's field for the first heading with the given name, or null if there is none."""
    return col("cells")[column_key(lit(name))]


def has_standard_column() -> Column:
    """Check whether a parsed reply's header has any standard column, which distinguishes it from free-form text."""
    return exists(
        _normalize_headings(), lambda heading: heading.isin(*STANDARD_COLUMNS)
    )


def explode_cells(parsed: DataFrame) -> DataFrame:
    """Explode to one row per record and heading, padding short records with ''."""
    value = "coalesce(get(fields, position), '') AS value"
    return (
        _explode_records(parsed, "file_id", "header")
        .selectExpr(
            "file_id", "line_no", "fields", "posexplode(header) AS (position, heading)"
        )
        .selectExpr("file_id", "line_no", "position + 1 AS column_no", "heading", value)
    )


def _heading_indices(templates: Iterable[SupplierTemplate]) -> Column:
    """Return each standard column's zero-based index in the header, or null or -1 if it should stay empty."""
    expected = template_setting(
        templates,
        lambda template: [
            name if name in template.expected_columns else None
            for name in STANDARD_COLUMNS
        ],
        "array<string>",
    )

    def find_indices(headings: Column) -> Column:
        return transform(
            expected, lambda name: array_position(headings, name).cast("int") - 1
        )

    return let(_normalize_headings(), find_indices)


def conform(
    parsed: DataFrame,
    templates: Iterable[SupplierTemplate],
    lineage: Sequence[str] = (),
) -> DataFrame:
    """Return one row per record with ``file_id``, ``line_no``, the ``lineage`` columns and the standard columns.

    Each column expected by the template for the row's ``supplier_type`` takes its value from the first
    matching heading, ignoring case and surrounding whitespace. All other standard columns are ''.
    """
    indexed = filter_usable(parsed).withColumn("places", _heading_indices(templates))
    expressions = [
        f"coalesce(get(fields, places[{i}]), '') AS {name}"
        for i, name in enumerate(STANDARD_COLUMNS)
    ]
    lines = _explode_records(indexed, "file_id", *lineage, "places")
    return normalize_dates_and_times(
        lines.selectExpr("file_id", "line_no", *lineage, *expressions)
    )


def with_conformed_lines(
    parsed: DataFrame, templates: Iterable[SupplierTemplate]
) -> DataFrame:
    """Add ``lines``, the lines that ``conform`` produces for each reply, nested as an array of structs."""

    def build_line(fields: Column, index: Column) -> Column:
        values = {
            name: null_to_empty(get(fields, col("places")[i]))
            for i, name in enumerate(STANDARD_COLUMNS)
        }
        values |= {
            name: let(values[name], normalize)
            for name, normalize in NORMALIZERS.items()
        }
        return struct(
            (index + 1).alias("line_no"),
            *(value.alias(name) for name, value in values.items()),
        )

    records = transform("records", _parse_fields)
    indexed = with_pushdown_barrier(
        parsed.withColumn("places", _heading_indices(templates))
    )
    return indexed.withColumn("lines", transform(records, build_line)).drop("places")


def map_headings(parsed: DataFrame, mappings: Iterable[HeadingMapping]) -> DataFrame:
    """Return the cells whose heading has a mapping for the supplier, labelled with their standard column name.

    Later mappings of a heading override earlier ones. If several cells map to one column, the leftmost is used.
    """
    supplier_maps = defaultdict(dict, {UNKNOWN_SUPPLIER: {}})
    for mapping in sorted(mappings):
        supplier_maps[mapping.supplier_type][mapping.heading] = mapping.column_name
    headings = transform("header", strip)
    column_names = let(
        supplier_setting("supplier_type", supplier_maps, "map<string, string>"),
        lambda heading_map: transform(
            headings, lambda heading: try_element_at(heading_map, heading)
        ),
    )
    indices = expr(
        "transform(array_distinct(array_compact(names)), name -> int(array_position(names, name)) - 1)"
    )
    replies = filter_usable(parsed).select(
        "file_id",
        "supplier_type",
        "records",
        headings.alias("headings"),
        column_names.alias("names"),
    )
    mapped = with_pushdown_barrier(replies.withColumn("places", indices)).where(
        "size(places) > 0"
    )
    return (
        _explode_records(
            mapped, "file_id", "supplier_type", "headings", "names", "places"
        )
        .selectExpr("*", "explode(places) AS place")
        .selectExpr(
            "file_id",
            "line_no",
            "names[place] AS column_name",
            "supplier_type",
            "headings[place] AS heading",
            "coalesce(get(fields, place), '') AS value",
        )
    )


def compute_column_drift(
    parsed: DataFrame, templates: Iterable[SupplierTemplate]
) -> DataFrame:
    """Count, per supplier, the usable replies that are missing each expected column or contain each unexpected one."""
    expected = template_setting(
        templates, lambda template: template.expected_columns, "array<string>"
    )
    headers = filter_usable(parsed).select(
        "supplier_type",
        expected.alias("expected"),
        _normalize_headings().alias("found"),
    )
    # The sentinel problem 'any' counts every reply once, which gives the denominator for ``share``.
    problems = """map(
        'missing', array_except(expected, found), 'extra', array_except(found, expected), 'any', array('')
    )"""
    counts = materialize(
        headers.selectExpr("supplier_type", f"explode({problems}) AS (problem, names)")
        .selectExpr("supplier_type", "problem", "explode(names) AS column_name")
        .groupBy("supplier_type", "problem", "column_name")
        .agg(count("*").alias("file_count"))
    )
    totals = counts.where("problem = 'any'").selectExpr(
        "supplier_type", "file_count AS reply_count"
    )
    return (
        counts.where("problem != 'any'")
        .join(totals, "supplier_type")
        .selectExpr(
            "supplier_type",
            "problem",
            "column_name",
            "file_count",
            "file_count / reply_count AS share",
        )
    )
