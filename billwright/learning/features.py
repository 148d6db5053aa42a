"""Token feature extraction for the models. Digits are masked where their values are uninformative."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    split,
    substring_index,
)

from billwright.functions.columns import ColumnOrName
from billwright.functions.text import find_all, single_spaced, stripped_lines, words


def _mask_digits(text: ColumnOrName) -> Column:
    return regexp_replace(text, "[0-9]+", "0")


def _add_tag(tag: str, value: Column) -> Column:
    return concat_ws(" ", lit(tag), value)


def text_tokens(text: ColumnOrName) -> Column:
    """Tokenize an invoice into lowercase, digit-masked words, capturing its field labels and invoice number format."""
    return words(lower(_mask_digits(text)))


def layout_tokens(text: ColumnOrName) -> Column:
    """Tokenize an invoice into digit-masked lines. Template lines repeat across invoices."""
    return stripped_lines(_mask_digits(text))


def product_tokens(product: ColumnOrName) -> Column:
    """Return a product's words, its full name and, to tolerate OCR errors, trigrams of its form (the last word)."""
    product_form = substring_index(product, " ", -1)
    return concat(
        split(product, " "),
        array(_add_tag("whole", product)),
        find_all(product_form, "(?=(...))", 1),
    )


def line_shape(line: ColumnOrName) -> Column:
    """Encode a line's pattern of words, numbers and symbols: '2 x Gauze S1 4.50' becomes '0 a a a0 0.0'."""
    return single_spaced(regexp_replace(_mask_digits(line), r"\p{L}+", "a"))


def shape_tokens(shape: ColumnOrName) -> Column:
    """Extract features from a line shape: the full pattern, its prefix and suffixes, and word and decimal counts."""
    return array(
        _add_tag("shape", regexp_replace(shape, "a(?: a)++", "a+")),
        _add_tag("start", substring_index(shape, " ", 2)),
        _add_tag("end", substring_index(shape, " ", -2)),
        _add_tag("last", substring_index(shape, " ", -1)),
        _add_tag("decimals", regexp_count(shape, lit(r"0\.0(?!\S)")).cast("string")),
        _add_tag("words", size(split(shape, " ", 8)).cast("string")),
    )
