"""Date and time helpers: string normalization for sheets and strict parsing for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    floor,
    lpad,
    regexp_extract,
    regexp_replace,
    unix_seconds,
    when,
)

from billwright.functions.columns import ColumnOrName, as_column
from billwright.functions.numbers import to_ascii_digits
from billwright.functions.text import matches, null_to_empty, with_regex_flags, strip

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Date and time formats found in model output, and the placeholders that indicate a missing value.
_NORMALIZED_DATE_PATTERN = r"\A(?:[0-9]{2}\.[0-9]{2}\.[0-9]{4})?\z"
_MISSING_DATE_PATTERN = r"\A(?:none|nan|null)\z|wex|unknown"
_DAY_FIRST_PATTERN = r"(\d{1,2})[/.-](\d{1,2})[/.-](\d{2,4})"
_YEAR_FIRST_PATTERN = r"(\d{4})[/.-](\d{1,2})[/.-](\d{1,2})"
_COMPACT_DATE_PATTERN = r"\A(?:0[1-9]|[12]\d|3[01])(?:0[1-9]|1[0-2])\d{4,}\z"
_MISSING_TIME_PATTERN = r"/|wex|unknown"
_TIME_PATTERN = r"(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?"

# Formats accepted by parse_date, each paired with a regex replacement that yields year-month-day.
_DATE_FORMATS = (
    (r"([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]((?:19|20)[0-9]{2})", "$3-$2-$1"),
    (r"([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{2})", "20$3-$2-$1"),
    (r"((?:19|20)[0-9]{2})[/.-]([0-9]{1,2})[/.-]([0-9]{1,2})", "$1-$2-$3"),
    (r"([0-9]{2})([0-9]{2})((?:19|20)[0-9]{2})", "$3-$2-$1"),
)


def _extract_group(text: ColumnOrName, pattern: str, group: int) -> Column:
    return regexp_extract(text, with_regex_flags(pattern), group)


def _extract_padded_groups(
    text: ColumnOrName, pattern: str, *groups: int
) -> list[Column]:
    return [lpad(_extract_group(text, pattern, group), 2, "0") for group in groups]


def normalize_date(value: ColumnOrName) -> Column:
    """Normalize a date to DD.MM.YYYY. Return '' if it is missing, or the stripped text if it is unparseable.

    This only reorders digits and does not validate the date. The day-first pattern takes precedence and is
    unanchored, so '2024-06-15' becomes '24.06.2015'. Reports use ``parse_date`` instead.
    """
    year = regexp_replace(
        _extract_group(value, _DAY_FIRST_PATTERN, 3), r"\A(..)\z", "20$1"
    )
    day_first = concat_ws(
        ".", *_extract_padded_groups(value, _DAY_FIRST_PATTERN, 1, 2), year
    )
    year_first = concat_ws(
        ".",
        *_extract_padded_groups(value, _YEAR_FIRST_PATTERN, 3, 2),
        _extract_group(value, _YEAR_FIRST_PATTERN, 1),
    )
    text = strip(value)
    compact = regexp_replace(text, r"\A(..)(..)(....).*", "$1.$2.$3")
    return (
        when(matches(value, _NORMALIZED_DATE_PATTERN), as_column(value))
        .when(matches(value, _MISSING_DATE_PATTERN, ignore_case=True), "")
        .when(matches(value, _DAY_FIRST_PATTERN), day_first)
        .when(matches(value, _YEAR_FIRST_PATTERN), year_first)
        .when(matches(to_ascii_digits(text), _COMPACT_DATE_PATTERN), compact)
        .otherwise(null_to_empty(text))
    )


def normalize_time(value: ColumnOrName) -> Column:
    """Normalize a time to HH:MM:SS, or '' if unparseable. Ranges are not validated, and AM/PM is ignored."""
    is_parseable = matches(value, _TIME_PATTERN) & ~matches(
        value, _MISSING_TIME_PATTERN, ignore_case=True
    )
    return null_to_empty(
        when(
            is_parseable,
            concat_ws(":", *_extract_padded_groups(value, _TIME_PATTERN, 1, 2, 3)),
        )
    )


def parse_date(value: ColumnOrName) -> Column:
    """Parse a D.M.YYYY, D.M.YY, YYYY.M.D or DDMMYYYY date. Return null if invalid or outside 1900-2099."""
    formats = [(rf"\A\s*+{pattern}\s*+\z", iso) for pattern, iso in _DATE_FORMATS]
    candidates = [
        when(
            matches(value, pattern),
            regexp_replace(value, with_regex_flags(pattern), iso),
        )
        for pattern, iso in formats
    ]
    return coalesce(*candidates).try_cast("date")


def parse_iso_date(value: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD date. Return null if invalid or outside 1900-2099."""
    return regexp_extract(
        value, r"\A(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}\z", 0
    ).try_cast("date")


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
