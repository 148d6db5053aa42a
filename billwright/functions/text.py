"""Text helpers shared by all jobs: Unicode whitespace handling, tokenization and regex matching."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    contains,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_like,
    when,
)

from billwright.functions.columns import ColumnOrName, as_column

# The characters with Unicode's White_Space property.
WHITE_SPACE = " \t\n\v\f\r" + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# Missing values in extraction output: a blank string or one of these placeholders (case-insensitive).
_MISSING_VALUE_PATTERN = r"\s*+(?i:nan|none|null|n/a)?\s*+\z"


def with_regex_flags(pattern: str, ignore_case: bool = False) -> str:
    """Prepend regex flags that enable Unicode character classes and make LF the only line terminator."""
    return ("(?idU)" if ignore_case else "(?dU)") + pattern


def matches(text: ColumnOrName, pattern: str, ignore_case: bool = False) -> Column:
    """Check whether the pattern matches anywhere in the text."""
    return regexp_like(text, lit(with_regex_flags(pattern, ignore_case)))


def find_all(
    text: ColumnOrName, pattern: str, group: int = 0, ignore_case: bool = False
) -> Column:
    """Extract the given group from every non-overlapping match, left to right."""
    return regexp_extract_all(text, lit(with_regex_flags(pattern, ignore_case)), group)


def find(text: ColumnOrName, pattern: str, ignore_case: bool = False) -> Column:
    """Extract group 1 of the first match. Return null if nothing matches, or '' if the group is empty or unmatched.

    The match consumes the rest of the text, so the search stops after the first occurrence.
    """
    return get(find_all(text, f"(?:{pattern})(?s:.*)", 1, ignore_case), 0)


def find_first(
    text: ColumnOrName, patterns: Sequence[str], ignore_case: bool = True
) -> Column:
    """Return the stripped group 1 of the first matching pattern, even if empty, or '' if none matches."""
    return strip(
        coalesce(*[find(text, pattern, ignore_case) for pattern in patterns], lit(""))
    )


def contains_any(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    conditions = [contains(text, lit(substring)) for substring in substrings]
    return reduce(or_, conditions) if conditions else lit(False)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def not_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character. Return false for null."""
    return matches(null_to_empty(text), r"\S")


def single_spaced(text: ColumnOrName) -> Column:
    """Strip the text and collapse whitespace to single spaces."""
    return array_join(words(text), " ")


def words(text: ColumnOrName) -> Column:
    """Split the text into whitespace-delimited words."""
    return find_all(text, r"\S+")


def stripped_lines(text: ColumnOrName) -> Column:
    """Strip the text, split it into lines and strip each line."""
    return find_all(strip(text), r"(?:\A|\n)[^\S\n]*+(.*\S)?", 1)


def is_present(value: ColumnOrName) -> Column:
    """Check that an extracted value is not null, blank or a missing-value placeholder such as 'N/A'."""
    text = null_to_empty(value)
    # Fast path: most values are empty or start with a digit or A-M, so they skip the regex.
    return (text != "") & (
        text.between("!", "N") | ~matches(text, rf"\A{_MISSING_VALUE_PATTERN}")
    )


def present(value: ColumnOrName) -> Column:
    """Return the stripped value, or null if it is blank or a missing-value placeholder."""
    already_clean = matches(value, rf"(?s)\A(?!\s|{_MISSING_VALUE_PATTERN}).*\S\z")
    return when(already_clean, as_column(value)).when(is_present(value), strip(value))


def truncate(
    text: ColumnOrName, limit: int, suffix: str, keep: int | None = None
) -> Column:
    """Truncate text longer than ``limit`` to ``keep`` characters (default ``limit``) and append ``suffix``."""
    prefix = F.substring(text, 1, limit if keep is None else keep)
    return coalesce(when(length(text) > limit, concat(prefix, lit(suffix))), text)
