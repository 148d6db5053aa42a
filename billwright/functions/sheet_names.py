"""Helpers for building valid worksheet names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from billwright.functions.columns import ColumnOrName
from billwright.functions.text import find_all, matches, empty_to_null, truncate

# Spreadsheet constraints on sheet names, and the fallback for a name that is empty after sanitizing.
FORBIDDEN_CHARACTERS = "[]:*?/\\"
MAX_LENGTH = 31
DEFAULT_NAME = "Sheet1"
ITEMS_SUFFIX = "_Items"


def legal_sheet_name(name: ColumnOrName) -> Column:
    """Remove forbidden characters and truncate to ``MAX_LENGTH``, falling back to ``DEFAULT_NAME`` if empty."""
    sanitized = substring(translate(name, FORBIDDEN_CHARACTERS, ""), 1, MAX_LENGTH)
    return coalesce(empty_to_null(sanitized), lit(DEFAULT_NAME))


def add_number_suffix(name: ColumnOrName, number: Column) -> Column:
    """Append a numeric suffix, as in 'Name_3', unless the number is 0."""
    return concat_ws("_", name, nullif(number, lit(0)).cast("string"))


def strip_suffixes(name: ColumnOrName) -> Column:
    """Remove all numeric and '_Items' suffixes from the name."""
    return regexp_replace(name, rf"(?:_[0-9]+|{ITEMS_SUFFIX})+\z", "")


def folder_sheet_name(folder: ColumnOrName) -> Column:
    """Convert a folder name to a sheet name, removing apostrophes and truncating long names with '...'."""
    truncated = truncate(
        translate(folder, "'", ""), MAX_LENGTH, "...", keep=MAX_LENGTH - len("...")
    )
    return legal_sheet_name(truncated)


def to_sheet_folder_name(name: ColumnOrName) -> Column:
    """Convert a sheet name to an ASCII folder name that executors can create in any locale.

    Unsupported characters are replaced with '_', in which case a hash is appended to avoid collisions.
    """
    sanitized = concat_ws(
        "~", regexp_replace(name, "[^ -}]", "_"), F.hex(xxhash64(name))
    )
    return coalesce(when(matches(name, "[^ -}]"), sanitized), name)


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each sequence of letters: "o'neil_4x" becomes "O'Neil_4X"."""

    def capitalize(segment: Column) -> Column:
        return concat(upper(substring(segment, 1, 1)), lower(substr(segment, lit(2))))

    return array_join(transform(find_all(text, r"\p{L}+|\P{L}+"), capitalize), "")


def supplier_title(supplier_type: ColumnOrName) -> Column:
    """Format a supplier type as a display name: 'north_star' becomes 'North Star'."""
    return title_case(translate(supplier_type, "_", " "))
