"""Conform line tables to a supplier's schema and apply supplier-specific post-processing."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from billwright.functions.columns import let
from billwright.functions.datetimes import normalize_date, normalize_time
from billwright.functions.text import find, null_to_empty
from billwright.operators.grouping import union_all
from billwright.schemas import STANDARD_COLUMNS
from billwright.settings import SupplierTemplate, template_setting
from billwright.sources.storage import materialize

PostProcessor = Callable[[DataFrame], DataFrame]

NORMALIZERS = {"invoice_date": normalize_date, "invoice_time": normalize_time}

# Strings produced when missing values are cast to text without null handling.
_NULL_TOKENS = "('nan', 'None')"

# Case-sensitive patterns for the batch number and expiry date that suppliers embed in descriptions.
_DESCRIPTION_PATTERNS = {
    "batch": r"Batch:?\s*([A-Za-z0-9-]+)",
    "expiry_date": r"Expiry Date:?\s*(\d{1,2}[./-]\d{1,2}[./-]\d{2,4})",
}


def normalize_dates_and_times(lines: DataFrame) -> DataFrame:
    """Format ``invoice_date`` as DD.MM.YYYY and ``invoice_time`` as HH:MM:SS, if those columns exist."""
    # A wide projection that contains a lambda is compiled into many small methods instead of one that
    # is too long for the JVM to optimize.
    return lines.withColumns(
        {
            name: let(name, rule)
            for name, rule in NORMALIZERS.items()
            if name in lines.columns
        }
    )


def conform_columns(
    df: DataFrame,
    columns: Sequence[str] = STANDARD_COLUMNS,
    heading_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Conform any table to exactly the given columns, as cleaned strings.

    Columns are matched by name, ignoring case and surrounding whitespace, or through ``heading_map``, which maps
    printed headings to column names. Missing columns are filled with '' and extra ones are dropped.
    """
    sources = {}
    for i, heading in enumerate(name.strip() for name in df.columns):
        sources.setdefault(
            (heading_map or {}).get(heading, heading.lower()), f"string(_{i})"
        )
    expressions = [
        (
            f"if({sources[name]} NOT IN {_NULL_TOKENS}, {sources[name]}, '')"
            if name in sources
            else "''"
        )
        for name in columns
    ]
    renamed = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return normalize_dates_and_times(renamed.selectExpr(*expressions).toDF(*columns))


def conform_to_templates(
    lines: DataFrame, templates: Iterable[SupplierTemplate], keep_columns: Sequence[str]
) -> DataFrame:
    """Select ``keep_columns`` and the cleaned standard columns, using '' for those not in the supplier's template."""
    expected = template_setting(
        templates,
        lambda template: [
            name in template.expected_columns for name in STANDARD_COLUMNS
        ],
        "array<boolean>",
    )
    expressions = [
        f"if(_expected[{i}] AND {name} NOT IN {_NULL_TOKENS}, {name}, '') AS {name}"
        for i, name in enumerate(STANDARD_COLUMNS)
    ]
    return normalize_dates_and_times(
        lines.withColumn("_expected", expected).selectExpr(*keep_columns, *expressions)
    )


def fill_from_description(
    lines: DataFrame, templates: Iterable[SupplierTemplate]
) -> DataFrame:
    """Fill an empty ``batch`` or ``expiry_date`` from the description, where the template allows it.

    The value becomes null if the description has no match. ``filled`` flags rows where any value was extracted.
    """
    is_allowed = template_setting(
        templates, lambda template: template.fill_from_description, "boolean"
    )
    missing_columns = {
        name: lit(None).cast("string")
        for name in _DESCRIPTION_PATTERNS
        if name not in lines.columns
    }
    needs_fill = {
        name: (null_to_empty(name) == "") & col("_allowed")
        for name in _DESCRIPTION_PATTERNS
    }
    extracted = {
        f"_{name}": when(
            needs_fill[name], find("description", _DESCRIPTION_PATTERNS[name])
        )
        for name in needs_fill
    }
    merged = {
        name: when(needs_fill[name], col(f"_{name}")).otherwise(col(name))
        for name in needs_fill
    }
    return (
        lines.withColumns({**missing_columns, "_allowed": is_allowed})
        .withColumns(extracted)
        .withColumns({**merged, "filled": isnotnull(coalesce(*extracted))})
        .drop("_allowed", *extracted)
    )


def post_process(
    lines: DataFrame, steps: Mapping[str, PostProcessor] | None
) -> DataFrame:
    """Apply the user-defined step for each ``supplier_type``, if any, to that supplier's lines."""
    if not steps:
        return lines
    materialized = materialize(lines)
    supplier_type = col("supplier_type")
    unmatched = materialized.where(supplier_type.isNull() | ~supplier_type.isin(*steps))
    return union_all(
        unmatched,
        *[
            step(materialized.where(supplier_type == supplier))
            for supplier, step in steps.items()
        ],
    )
