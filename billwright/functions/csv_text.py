"""Parse a CSV document, including its header, from a single string value.

``from_csv`` parses one record with a known schema, but each model reply has its own header and multiple
records. The CSV patterns below use only possessive quantifiers, so parsing time is linear in reply length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    split,
    transform,
    when,
    zip_with,
)

from billwright.functions.columns import ColumnOrName, as_column
from billwright.functions.text import contains_any, find_all, matches, not_blank, strip

# Cell values that CSV readers conventionally treat as missing.
NA_VALUES = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# Quoting can only begin at the start of a field. Group 1 is the quoted part, group 2 the unquoted remainder.
_FIELD_PATTERN = rf'(?:"({_QUOTED_CONTENT_PATTERN})"?)?+([^,\r\n]*+)'


def extract_csv_body(reply: ColumnOrName) -> Column:
    """Strip surrounding whitespace and any CSV code fence from the reply."""
    without_opening_fence = regexp_replace(strip(reply), r"\A```csv\n", "")
    return regexp_replace(without_opening_fence, r"\n```\z", "")


def has_unclosed_quote(body: ColumnOrName) -> Column:
    """Check whether the text ends inside a quoted field."""
    return contains_any(body, ['"']) & matches(
        body, rf'\A(?:{_FIELD_PATTERN}[,\r\n])*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def split_csv_records(body: ColumnOrName) -> Column:
    """Split CSV text into records on LF, CRLF or CR outside quotes, skipping blank lines."""
    records = when(
        contains_any(body, ['"', "\r"]),
        find_all(body, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
    )
    return F.filter(records.otherwise(split(body, "\n")), not_blank)


def field_count(record: ColumnOrName) -> Column:
    """Count the fields in a record without splitting it."""
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    quote_aware_count = regexp_count(
        concat(record, lit(",")), lit(f"{_FIELD_PATTERN},")
    )
    return when(contains_any(record, ['"']), quote_aware_count).otherwise(
        comma_count + 1
    )


def csv_fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted fields. Text after a closing quote is appended to the same field."""
    terminated_record = concat(record, lit(","))
    unquoted_fields = zip_with(
        find_all(terminated_record, f"{_FIELD_PATTERN},", 1),
        find_all(terminated_record, f"{_FIELD_PATTERN},", 2),
        lambda quoted, remainder: concat(
            replace(quoted, lit('""'), lit('"')), remainder
        ),
    )
    return when(contains_any(record, ['"']), unquoted_fields).otherwise(
        split(record, ",")
    )


def format_csv_record(fields: ColumnOrName) -> Column:
    """Serialize fields as a CSV record, quoting every field and writing nulls as empty strings."""
    escaped = transform(fields, lambda field: replace(field, lit('"'), lit('""')))
    return concat(lit('"'), array_join(escaped, '","', ""), lit('"'))


def blank_not_available(cell: ColumnOrName) -> Column:
    """Replace the cell with '' if it exactly matches one of ``NA_VALUES``."""
    cell = as_column(cell)
    return when(cell.isin(*NA_VALUES), "").otherwise(cell)
