"""Rule-based extraction of invoice line items: find the item section, split it into entries, parse their fields.

All parsing is row-local, so it needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    greatest,
    left,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_instr,
    split,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
)

from billwright.functions.columns import ColumnOrName, first_position, drop_first
from billwright.functions.numbers import rounded_product
from billwright.functions.text import (
    contains_any,
    find_all,
    find_first,
    matches,
    null_to_empty,
    with_regex_flags,
    strip,
)
from billwright.operators import rule_fields
from billwright.operators.grouping import with_pushdown_barrier
from billwright.parser_rules import DEFAULT_RULES, ParserRules
from billwright.schemas import (
    CUSTOMER_COLUMNS,
    HEADER_COLUMNS,
    ITEM_COLUMNS,
    SUPPLIER_COLUMNS,
    TOTAL_COLUMNS,
)

# Matches the newline before a line that starts with a digit but is not all digits.
_ENTRY_SEPARATOR = r"\n(?=[^\S\n]*+\d++[^\S\n]*+\S)"
_DECIMAL = r"(?<!\d)\d++\.\d+"


def _with_section_lines(texts: DataFrame, rules: ParserRules) -> DataFrame:
    """Add ``first_line`` and ``section_lines``, which is empty if the text has no item section.

    Each line is classified with one letter: 's' stops a section, 'o' can open one, '-' does neither.
    The section starts at the first 'o' followed by at least one more line before the next 's'.
    """
    start_regex = rf"\A\s*+\d\S*+(?:\s++\S++){{{rules.item_min_words - 1}}}"

    def classify_line(line: Column) -> Column:
        return (
            when(contains_any(line, rules.item_stop_words), "s")
            .when(matches(line, start_regex), "o")
            .otherwise("-")
        )

    outline = array_join(transform(split(upper("_stripped"), "\n"), classify_line), "")
    start = greatest("first_line", lit(1))
    length = F.length(regexp_extract("_outline", "o[^s]+", 0))
    return (
        texts.withColumn("_stripped", strip("text"))
        .withColumn("_outline", outline)
        .withColumn("first_line", regexp_instr("_outline", lit("o[^s]+")))
        .withColumn("section_lines", F.slice(split("_stripped", "\n"), start, length))
        .drop("_stripped", "_outline")
    )


def _with_entries(texts: DataFrame, rules: ParserRules) -> DataFrame:
    """Add ``entries``: the section's items after any table heading, each with its continuation lines."""
    heading_regex = (
        "|".join(f"(?:{heading})" for heading in rules.item_headings) or "(?!)"
    )
    heading_pos = first_position(
        "section_lines", lambda line: matches(upper(line), heading_regex)
    )
    body = concat(lit("\n"), array_join(drop_first("section_lines", heading_pos), "\n"))
    entries = transform(
        drop_first(split(body, with_regex_flags(_ENTRY_SEPARATOR)), 1), strip
    )
    return (
        _with_section_lines(texts, rules)
        .withColumn("entries", entries)
        .drop("first_line", "section_lines")
    )


def extract_item_sections(
    texts: DataFrame, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Return the item section of each text that has one, with its first and last line numbers."""
    sections = _with_section_lines(texts, rules).select(
        "file_id", "first_line", "section_lines"
    )
    return (
        with_pushdown_barrier(sections)
        .where("first_line > 0")
        .select(
            "file_id",
            "first_line",
            expr("first_line + size(section_lines) - 1 AS last_line"),
            array_join("section_lines", "\n").alias("section"),
        )
    )


def extract_item_entries(
    texts: DataFrame, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``file_id``, ``entry_no`` and ``entry`` for every entry of every item section."""
    entries = with_pushdown_barrier(
        _with_entries(texts, rules).select("file_id", "entries")
    )
    exploded = entries.selectExpr("file_id", "posexplode(entries) AS (position, entry)")
    return exploded.selectExpr("file_id", "position + 1 AS entry_no", "entry")


def _first_line(entry: ColumnOrName) -> Column:
    return strip(substring_index(entry, "\n", 1))


def _extract_quantity(first_line: ColumnOrName, rules: ParserRules) -> Column:
    return find_first(first_line, rules.quantity, ignore_case=False)


def _find_in_continuation_lines(entry: ColumnOrName, patterns: Sequence[str]) -> Column:
    values = transform(
        drop_first(split(entry, "\n"), 1), lambda line: find_first(line, patterns)
    )
    return null_to_empty(get(array_remove(values, ""), 0))


def with_item_values(
    entries: DataFrame, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``qty``, ``description``, ``vat``, ``price`` and ``invoice_value`` from the entry's first line.

    The last two decimal numbers are the price and value; if there is only one, the value is quantity
    times price. The description is the text before the price, minus any trailing VAT code. If there
    is no quantity, all five columns are ''.
    """
    after_qty = expr("substr(_line, instr(_line, qty) + length(qty))")
    remainder = coalesce(get(split("_line", "__", 2), 1), after_qty)
    price_pos = expr("greatest(size(_numbers) - 1, 1)")
    text_through_price = array_join(
        F.slice(find_all("_rest", rf"\G.*?(?:{_DECIMAL}|\z)"), 1, price_pos), ""
    )
    extracted_value = get("_numbers", price_pos)
    return (
        entries.withColumn("_line", _first_line("entry"))
        .withColumn("qty", _extract_quantity("_line", rules))
        .withColumn("_rest", when(col("qty") != "", remainder).otherwise(""))
        .withColumn("_numbers", find_all("_rest", _DECIMAL))
        .withColumn("price", null_to_empty(try_element_at("_numbers", price_pos)))
        .withColumn(
            "_label",
            strip(left("_rest", F.length(text_through_price) - F.length("price"))),
        )
        .withColumn(
            "vat",
            regexp_extract("_label", with_regex_flags(rf"\s({rules.vat_code})\z"), 1),
        )
        .withColumns(
            {
                "description": strip(
                    expr("left(_label, length(_label) - length(vat))")
                ),
                "invoice_value": coalesce(
                    extracted_value, rounded_product("qty", "price"), lit("")
                ),
            }
        )
        .drop("_line", "_rest", "_numbers", "_label")
    )


def with_batch_expiry(
    entries: DataFrame, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``batch`` and ``expiry_date``, each from the first matching continuation line, or '' if none matches."""
    return entries.withColumns(
        {
            "batch": _find_in_continuation_lines("entry", rules.batch),
            "expiry_date": _find_in_continuation_lines("entry", rules.expiry),
        }
    )


def parse_invoices(
    texts: DataFrame,
    rules: ParserRules = DEFAULT_RULES,
    keep: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Parse each non-null ``text`` into one row per item, repeating the invoice-level fields.

    An entry is an item if it has a quantity, a batch or an expiry date. A text without items yields
    one row with empty item columns. Parsed values are never null. Also supports streaming DataFrames.
    """

    def is_item(entry: Column) -> Column:
        has_qty = _extract_quantity(_first_line(entry), rules) != ""
        return has_qty | (
            _find_in_continuation_lines(entry, (*rules.batch, *rules.expiry)) != ""
        )

    invoice_columns = (
        SUPPLIER_COLUMNS + CUSTOMER_COLUMNS + HEADER_COLUMNS + TOTAL_COLUMNS
    )
    invoices = (
        texts.where("text IS NOT NULL")
        .select(*keep, "text")
        .transform(rule_fields.with_supplier_block, rules)
        .transform(rule_fields.with_customer_block, rules)
        .transform(rule_fields.with_header_fields, rules)
        .transform(rule_fields.with_total_fields, rules)
        .transform(_with_entries, rules)
    )
    items = posexplode_outer(F.filter("entries", is_item)).alias("position", "entry")
    return (
        invoices.select(*keep, *invoice_columns, items)
        .withColumns(
            {
                "line_no": expr("coalesce(position, 0) + 1"),
                "entry": null_to_empty("entry"),
                "pack": lit(""),
                "discount": lit(""),
            }
        )
        .transform(with_item_values, rules)
        .transform(with_batch_expiry, rules)
        .selectExpr(*keep, "line_no", *ITEM_COLUMNS, *invoice_columns)
    )


def compute_field_coverage(rule_lines: DataFrame) -> DataFrame:
    """Count, per ``supplier_type``, the parsed items and the files in which each key field was found."""
    coverage_conditions = {
        "with_items": "qty != ''",
        "with_batch": "batch != ''",
        "with_number": "invoice_number RLIKE '[0-9]'",
        "with_date": "invoice_date != ''",
        "with_total": "total != ''",
    }
    per_file = rule_lines.groupBy("supplier_type", "file_id").agg(
        expr("count_if(qty != '') AS items"),
        expr("count_if(price != '') AS priced_items"),
        *[
            expr(f"any({condition}) AS {name}")
            for name, condition in coverage_conditions.items()
        ],
    )
    return per_file.groupBy("supplier_type").agg(
        count("*").alias("file_count"),
        F.sum("items").alias("item_count"),
        F.sum("priced_items").alias("priced_item_count"),
        *[count_if(name).alias(name) for name in coverage_conditions],
    )
