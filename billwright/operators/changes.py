"""File change detection, used to keep derived tables in sync with their source files.

A file's ``digest``, the SHA-256 of its bytes, identifies its version. Timestamps and sizes are unreliable: a corrected
invoice often keeps both. Page reads and replies are valid only for the version they were derived from, recorded in
their ``file_digest``. A reload removes the rows it invalidates. Stale rows written after the reload, by an in-flight
job or by another program, are identified by that column and filtered out on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    sort_array,
    struct,
    when,
)

from billwright.operators.grouping import union_all

# Tables whose rows are valid for only one version of their source file.
DERIVED_TABLES = (
    "page_reads",
    "csv_replies",
    "json_replies",
    "header_conflicts",
    "invoice_lines",
)
FILE_DIGEST = "file_digest"


def detect_file_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``path``, ``file_id`` and ``change`` for each file in either snapshot.

    ``change`` is 'new', 'removed', 'changed' or 'unchanged'. An unreadable file has no digest. It counts as changed
    if it was readable before, since its old lines can no longer be verified.
    """
    version = struct("file_id", "digest")
    old = before.select("path", version.alias("old"))
    new = after.select("path", version.alias("new"))
    change = (
        when(isnull("old"), "new")
        .when(isnull("new"), "removed")
        .when(expr("old.digest <=> new.digest"), "unchanged")
        .otherwise("changed")
    )
    file_id = coalesce("new.file_id", "old.file_id")
    return old.join(new, "path", "full").select(
        "path", file_id.alias("file_id"), change.alias("change")
    )


def with_file_digest(df: DataFrame, digests: DataFrame) -> DataFrame:
    """Add ``file_digest``, the ``digest`` of each row's file."""
    versions = digests.select("file_id", col("digest").alias(FILE_DIGEST))
    return df.join(versions, "file_id", "left").select(*df.columns, FILE_DIGEST)


def filter_by_digest(df: DataFrame, digests: DataFrame) -> DataFrame:
    """Keep rows whose ``file_digest`` is null or matches their file's ``digest``, then drop ``file_digest``."""
    joined = df.join(
        digests.selectExpr("file_id", "digest AS _digest"), "file_id", "left"
    )
    return joined.where(f"{FILE_DIGEST} IS NULL OR {FILE_DIGEST} = _digest").select(
        df.drop(FILE_DIGEST).columns
    )


def filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows whose ``file_id`` is in ``files``."""
    return df.join(files.select("file_id"), "file_id", "left_semi").select(df.columns)


def exclude_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows whose ``file_id`` is not in ``files``."""
    return df.join(files.select("file_id"), "file_id", "left_anti").select(df.columns)


def upsert_by_file(
    target: DataFrame | None, updates: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Replace the ``target`` rows of ``files`` (default: the files in ``updates``) with ``updates``."""
    return (
        updates
        if target is None
        else union_all(
            exclude_files(target, updates if files is None else files), updates
        )
    )


def build_refresh_report(
    changes: DataFrame, old_counts: DataFrame, kept_counts: DataFrame, lines: DataFrame
) -> DataFrame:
    """Report each path's ``change``, line counts (``old_count``, ``kept_count``) and final ``lines`` in order."""
    line = struct(
        "qty", "description", "price", "invoice_value", "invoice_number"
    ).alias("line")
    file_lines = lines.groupBy("file_id").agg(
        sort_array(collect_list(struct("line_no", line))).alias("numbered")
    )
    return (
        changes.join(
            old_counts.withColumnRenamed("line_count", "old_count"), "file_id", "left"
        )
        .join(
            kept_counts.withColumnRenamed("line_count", "kept_count"), "file_id", "left"
        )
        .join(file_lines.hint("merge"), "file_id", "left")
        .fillna(0, ["old_count", "kept_count"])
        .selectExpr(
            "path",
            "change",
            "old_count",
            "kept_count",
            "coalesce(numbered.line, array()) AS lines",
        )
    )
