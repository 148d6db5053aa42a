"""Helpers for inspecting the layout of invoice text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    concat,
    lit,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from billwright.functions.columns import ColumnOrName
from billwright.functions.text import matches, stripped_lines

PREVIEW_LENGTH = 1000
MAX_LISTED_HEADINGS = 10


def line_count(text: ColumnOrName) -> Column:
    """Count lines as the number of line feeds plus one."""
    return size(split(text, "\n"))


def format_preview(text: ColumnOrName) -> Column:
    """Return the first ``PREVIEW_LENGTH`` characters on one line, with line feeds backslash-escaped."""
    return replace(substring(text, 1, PREVIEW_LENGTH), lit("\n"), lit("\\n"))


def could_be_heading(line: Column) -> Column:
    """Check whether a stripped line has three to ten words, at least one of which is purely alphabetic."""
    return matches(line, r"\A\S++(?:\s++\S++){2,9}+\z") & matches(
        line, r"\A(?:\S++\s++)*?\p{L}++(?!\S)"
    )


def find_heading_candidates(text: ColumnOrName) -> Column:
    """Return candidate table headings formatted as 'Line I: TEXT', where I is the 0-based line index."""

    def format_candidate(line: Column, index: Column) -> Column:
        label = concat(lit("Line "), index.cast("string"), lit(": "), line)
        return when(could_be_heading(line), label)

    return array_compact(transform(stripped_lines(text), format_candidate))


def format_headings(candidates: ColumnOrName) -> Column:
    """Join the first ``MAX_LISTED_HEADINGS`` heading candidates with newlines."""
    return array_join(F.slice(candidates, 1, MAX_LISTED_HEADINGS), "\n")
