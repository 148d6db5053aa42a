"""Validate model-extracted values against the source text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    contains,
    create_map,
    explode,
    expr,
    lit,
    replace,
    transform,
    when,
)

from billwright.functions.text import find_all, not_blank, strip
from billwright.operators.grouping import with_pushdown_barrier, join_aggregate
from billwright.sources.storage import materialize

AMOUNT_COLUMNS = (
    "qty",
    "price",
    "invoice_value",
    "goods_value",
    "vat_amount",
    "total_amount",
)
IDENTIFIER_COLUMNS = ("invoice_number", "account_number", "batch")

# Sentinel for an amount with no digits. It never matches a number in the text.
_NO_NUMBER = "none"


def _numbers(text: str) -> Column:
    return transform(
        find_all(text, "[0-9]++(?:[.,][0-9]++)*+"),
        lambda number: replace(number, lit(",")),
    )


def find_values_missing_from_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the amounts and identifiers in ``lines`` that do not appear in their file's ``text``.

    An amount is present if it contains a number and all its numbers, ignoring commas, are numbers in the
    text. An identifier is present if it is a substring of the text. Blank values are skipped. Each text is
    searched once for its file's distinct values and is never joined to the individual lines.
    """
    map_entries = ", ".join(
        f"'{name}', {name}" for name in (*AMOUNT_COLUMNS, *IDENTIFIER_COLUMNS)
    )
    is_amount = col("column_name").isin(*AMOUNT_COLUMNS)
    search_terms = (
        when(~is_amount, array(strip("value")))
        .when(col("value").rlike("[0-9]"), _numbers("value"))
        .otherwise(array(lit(_NO_NUMBER)))
    )
    values = materialize(
        lines.selectExpr(
            "file_id", "line_no", f"explode(map({map_entries})) AS (column_name, value)"
        )
        .where(not_blank("value"))
        .select(
            "*", is_amount.alias("is_amount"), explode(search_terms).alias("sought")
        )
    )
    per_file = values.groupBy("file_id").agg(
        expr("collect_set(sought) FILTER (WHERE is_amount) AS numbers"),
        expr("collect_set(sought) FILTER (WHERE NOT is_amount) AS identifiers"),
    )
    missing_by_type = create_map(
        lit(True),
        array_except("numbers", _numbers("text")),
        lit(False),
        F.filter("identifiers", lambda identifier: ~contains("text", identifier)),
    )
    missing_terms = (
        with_pushdown_barrier(
            texts.join(per_file.hint("merge"), "file_id").select(
                "file_id", "source", missing_by_type.alias("absent")
            )
        )
        .selectExpr("file_id", "source", "explode(absent) AS (is_amount, absent)")
        .selectExpr("file_id", "source", "is_amount", "explode(absent) AS sought")
    )
    missing_values = join_aggregate(
        values, missing_terms, ["file_id", "is_amount", "sought"]
    )
    return missing_values.select(
        "file_id", "line_no", "column_name", "value", "source"
    ).distinct()
