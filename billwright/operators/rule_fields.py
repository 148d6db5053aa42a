"""Rule-based extraction of invoice-level fields from text. Each transform adds columns."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    expr,
    get,
    inline,
    least,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from billwright.functions.columns import first_position, drop_first, take_until
from billwright.functions.text import (
    contains_any,
    find,
    find_first,
    matches,
    null_to_empty,
    strip,
    stripped_lines,
)
from billwright.parser_rules import DEFAULT_RULES, ParserRules
from billwright.settings import FieldPattern


def with_supplier_block(
    texts: DataFrame, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Add the supplier's name and address from the first lines, and its contact details by label."""

    def is_address_end(line: Column) -> Column:
        return (line == "") | contains_any(line, rules.address_end_markers)

    num_top_lines = max(rules.name_lines, rules.address_lines + 1)
    top_lines = transform(split(strip("text"), "\n", num_top_lines + 1), strip)
    address_lines = F.slice(
        "_lines", least(size("_lines"), lit(2)), rules.address_lines
    )
    return (
        texts.withColumn("_lines", top_lines)
        .withColumns(
            {
                "supplier_name": array_join(
                    F.slice("_lines", 1, rules.name_lines), " "
                ),
                "supplier_address": array_join(
                    take_until(address_lines, is_address_end), ", "
                ),
                "supplier_tel": find_first("text", rules.telephone),
                "supplier_fax": find_first("text", rules.fax),
                "supplier_email": find_first("text", rules.email),
            }
        )
        .drop("_lines")
    )


def with_customer_block(
    texts: DataFrame, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Add the customer's name and address.

    The customer block is everything after the letterhead, which ends at its first contact line or,
    failing that, at a blank line. If nothing follows, or that line is already part of the invoice body,
    fall back to a labelled block such as 'Bill To'. ``customer_address`` runs to the end of the block,
    while ``bounded_address`` stops where the invoice body starts.
    """

    def is_invoice_start(line: Column) -> Column:
        return contains_any(line, rules.invoice_start_markers)

    contact_pos = first_position(
        "_lines", lambda line: contains_any(line, rules.letterhead_end_markers)
    )
    blank_pos = first_position(
        "_lines",
        lambda line, index: (line == "") & (index >= rules.letterhead_min_lines),
    )
    anchor = col("_anchor")
    anchor_line = expr("element_at(_lines, if(_anchor > 0, _anchor, -1))")
    positional_block = array_remove(drop_first("_lines", anchor), "")
    labelled_block = array_remove(
        stripped_lines(find_first("text", rules.customer)), ""
    )
    needs_fallback = expr("_anchor = size(_lines)") | is_invoice_start(anchor_line)
    address_lines = drop_first("_block", 1)
    return (
        texts.withColumn("_lines", stripped_lines("text"))
        .withColumn("_anchor", contact_pos)
        .withColumn("_anchor", when(anchor > 0, anchor).otherwise(blank_pos))
        .withColumn(
            "_block", when(needs_fallback, labelled_block).otherwise(positional_block)
        )
        .withColumns(
            {
                "customer_name": null_to_empty(get("_block", 0)),
                "customer_address": array_join(address_lines, ", "),
                "bounded_address": array_join(
                    take_until(address_lines, is_invoice_start), ", "
                ),
            }
        )
        .drop("_lines", "_anchor", "_block")
    )


def with_header_fields(
    texts: DataFrame, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Add the invoice number, invoice date and purchase order number as raw strings."""
    return texts.withColumns(
        {
            "invoice_number": find_first("text", rules.invoice_number),
            "invoice_date": find_first("text", rules.invoice_date),
            "po_number": find_first("text", rules.po_number),
        }
    )


def with_total_fields(
    texts: DataFrame, rules: ParserRules = DEFAULT_RULES
) -> DataFrame:
    """Add subtotal, tax and total as raw strings. Labels match inside words, so 'Subtotal' also matches as a total."""
    return texts.withColumns(
        {
            "subtotal": find_first("text", rules.subtotal),
            "tax": find_first("text", rules.tax),
            "total": find_first("text", rules.total),
        }
    )


def extract_configured_fields(
    texts: DataFrame, patterns: Iterable[FieldPattern]
) -> DataFrame:
    """Return one row per text and matched user-defined field, using the field's first matching pattern."""
    candidates_by_field = defaultdict(list)
    for field in sorted(patterns):
        value = strip(find("text", field.pattern, ignore_case=True))
        result = struct(lit(field.field_name), lit(field.pattern_id), value)
        candidates_by_field[field.field_name].append(
            when(matches("text", field.pattern, ignore_case=True), result)
        )
    fields = array(
        *[coalesce(*candidates) for candidates in candidates_by_field.values()]
    )
    typed_fields = fields.cast(
        "array<struct<field_name string, pattern_id bigint, value string>>"
    )
    return texts.select("file_id", inline(typed_fields)).where("field_name IS NOT NULL")
