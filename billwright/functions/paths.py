"""Column expressions for parsing file paths relative to the invoice root directory."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    instr,
    left,
    length,
    lit,
    lower,
    substring_index,
    try_element_at,
)

from billwright.functions.columns import ColumnOrName, typed_literal

# File extensions supported for conversion, mapped to their file types.
FILE_TYPES = {
    "txt": "text",
    "text": "text",
    "jpg": "image",
    "jpeg": "image",
    "png": "image",
    "pdf": "pdf",
}


def file_name(path: ColumnOrName = "path") -> Column:
    """Return the last path segment."""
    return substring_index(path, "/", -1)


def directory(path: ColumnOrName = "path") -> Column:
    """Return the parent directory path, or '' for a file in the root."""
    return left(path, length(path) - length(file_name(path)) - 1)


def dir_name(path: ColumnOrName = "path") -> Column:
    """Return the parent directory name, or '' for a file in the root."""
    return file_name(directory(path))


def top_folder(path: ColumnOrName = "path") -> Column:
    """Return the top-level folder name, or '' for a file in the root."""
    return left(path, instr(path, "/") - 1)


def is_invoice_folder(folder: ColumnOrName) -> Column:
    """Check whether the folder name contains 'invoice' (case-insensitive)."""
    return contains(lower(folder), lit("invoice"))


def _file_extension(path: ColumnOrName) -> Column:
    # The leading slash prevents an extensionless file named 'txt' from being classified as a text file.
    return substring_index(concat(lit("/"), path), ".", -1)


def _lookup_file_type(extension: Column) -> Column:
    return try_element_at(typed_literal(FILE_TYPES, "map<string, string>"), extension)


def file_type(path: ColumnOrName = "path") -> Column:
    """Classify a file as 'text', 'image', 'pdf' or 'unknown' by its extension (case-insensitive)."""
    return coalesce(_lookup_file_type(lower(_file_extension(path))), lit("unknown"))


def is_scanned(path: ColumnOrName = "path") -> Column:
    """Check whether a file is eligible for conversion: not hidden, with a supported lowercase extension."""
    return _lookup_file_type(_file_extension(path)).isNotNull() & ~file_name(
        path
    ).startswith(".")
