"""Streaming jobs over incoming model replies."""

from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from billwright.functions.datetimes import MICROS_PER_SECOND, SECONDS_PER_DAY
from billwright.operators import csv_replies, documents
from billwright.operators.grouping import deduplicate_by_key, join_aggregate, union_all
from billwright.operators.suppliers import with_name_supplier
from billwright.schemas import STANDARD_COLUMNS, to_ddl
from billwright.sources.outputs import output_location
from billwright.sources.partitioned_table import (
    PartitionedTable,
    Partitioning,
    keep_latest,
)
from billwright.sources.storage import Location, materialize
from billwright.sources.tables import Tables
from billwright.streaming.runner import BATCH_BYTES, for_each_batch

_CALL_KEY = ["file_id", "reply_id"]
_REPLY_SCHEMA = "file_id bigint, reply_id bigint, replied_at timestamp"
_FILES_PER_RANGE = 1024


def _file_range_partitioning(num_partitions: int) -> Partitioning:
    """Range-partition by ``file_id``: files that arrive together mostly have nearby ids, so they touch few partitions."""
    return Partitioning.by_range("file_id", _FILES_PER_RANGE, num_partitions)


def unusable_replies(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the dead-letter table of replies that ``stream_reply_lines`` could not parse."""
    schema = StructType.fromDDL(f"{_REPLY_SCHEMA}, status string, reply string")
    path = (Location(spark, output) / "unusable_replies").path
    partitioning = Partitioning(
        "four_weeks", f"unix_seconds(replied_at) DIV {28 * SECONDS_PER_DAY}"
    )
    return PartitionedTable(
        spark,
        path,
        schema,
        lambda replies: deduplicate_by_key(replies, _CALL_KEY),
        partitioning,
    )


def stream_reply_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert conformed lines as replies arrive: a newer reply replaces all of its file's lines.

    Each reply is stored as one row with an array of lines, so a newer reply with no lines still supersedes
    older ones, regardless of arrival order. If files are ingested from a directory tree, the row also stores
    its file's digest, and its lines are returned only while that digest is current.
    """
    tables = Tables(spark, source)
    output_dir = output_location(spark, output)
    templates = tables.supplier_templates()
    reply_stream = (
        tables.stream("csv_replies", batch_bytes)
        .where("reply IS NOT NULL")
        .drop("call_error")
    )
    files_with_text = documents.files_with_text(
        tables.read("invoice_files"), tables.read("page_reads")
    )
    files, digests = (
        with_name_supplier(files_with_text, tables.supplier_rules()).drop("path"),
        tables.file_digests(),
    )
    files = materialize(
        files.withColumn("digest", lit(""))
        if digests is None
        else files.join(digests, "file_id")
    )
    line_type = (
        f"struct<line_no int, {to_ddl(dict.fromkeys(STANDARD_COLUMNS, 'string'))}>"
    )
    schema = StructType.fromDDL(
        f"{_REPLY_SCHEMA}, digest string, supplier_type string, lines array<{line_type}>"
    )
    keep_latest_reply = keep_latest(["file_id", "digest"], "replied_at", "reply_id")
    partitioning = _file_range_partitioning(tables.tasks_for("csv_replies"))
    lines_table = PartitionedTable(
        spark, (output_dir / "lines").path, schema, keep_latest_reply, partitioning
    )
    dead_letter_table = unusable_replies(spark, output_dir.path)

    def write_batch(replies: DataFrame) -> None:
        parsed = csv_replies.parse(deduplicate_by_key(replies, _CALL_KEY))
        parsed = materialize(
            parsed.withColumn("reply", expr("if(status = 'ok', NULL, reply)"))
        )
        dead_letter_table.merge(parsed.where("status != 'ok'"))
        lines_table.merge(
            csv_replies.with_conformed_lines(
                parsed.hint("merge").join(files, "file_id"), templates
            )
        )

    # Republished replies go to a new folder, which is a different source and needs its own checkpoint.
    progress_dir = (
        output_dir
        / "progress"
        / f"{crc32(tables.find('csv_replies').path.encode()):08x}"
    )
    for_each_batch(reply_stream, progress_dir, write_batch)
    current_replies = (
        lines_table.read()
        if digests is None
        else lines_table.read().join(files, ["file_id", "digest"], "left_semi")
    )
    lines = current_replies.selectExpr(
        "file_id", "reply_id", "supplier_type", "inline(lines)"
    )
    return lines.selectExpr(
        "file_id", "line_no", "reply_id", "supplier_type", *STANDARD_COLUMNS
    )


def match_events(events: DataFrame, patience: int) -> DataFrame:
    """Compact file arrival and reply events to the rows still needed for matching, keeping the same columns.

    Return one row per landed file, with its first ``answer`` within the ``patience`` timeout if there is one,
    plus the replies whose file has not landed yet. Times are in microseconds.
    """
    arrivals = (
        events.where("landed IS NOT NULL")
        .groupBy("file_id")
        .agg(F.min("landed").alias("landed"))
    )
    joined = join_aggregate(
        events.select("file_id", "answer"), arrivals, ["file_id"], "left"
    )
    is_candidate = expr(
        f"landed IS NULL OR answer.replied - landed BETWEEN 0 AND {patience}"
    )
    return (
        joined.hint("rebalance")
        .groupBy(
            "file_id",
            "landed",
            expr("if(landed IS NULL, answer.reply_id, NULL) AS waiting"),
        )
        .agg(F.min(when(is_candidate, col("answer"))).alias("answer"))
        .drop("waiting")
    )


def stream_reply_matching(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    patience_seconds: int = 3600,
) -> DataFrame:
    """Match each incoming file to its first reply within ``patience_seconds``, or mark it 'overdue'.

    Files and replies may be read in either order, and late data is never dropped. The query is stateless: the
    ``matches`` table stores one row per file and buffers replies only until their file lands.
    """
    tables = Tables(spark, source)
    output_dir = output_location(spark, output)
    files = documents.filter_by_file_type(
        tables.stream("invoice_files", batch_bytes), "text", "image", "pdf"
    )
    replies = tables.stream("csv_replies", batch_bytes).where("reply IS NOT NULL")
    events = union_all(
        files.selectExpr("file_id", "unix_micros(landed_at) AS landed"),
        replies.selectExpr(
            "file_id", "struct(unix_micros(replied_at) AS replied, reply_id) AS answer"
        ),
    )
    resolve = partial(match_events, patience=patience_seconds * MICROS_PER_SECOND)
    partitioning = _file_range_partitioning(tables.tasks_for("invoice_files"))
    matches = PartitionedTable(
        spark, (output_dir / "matches").path, events.schema, resolve, partitioning
    )
    for_each_batch(events, output_dir, matches.merge)
    return (
        matches.read()
        .where("landed IS NOT NULL")
        .selectExpr(
            "file_id",
            "if(answer IS NULL, 'overdue', 'answered') AS status",
            "answer.reply_id",
            f"(answer.replied - landed) DIV {MICROS_PER_SECOND} AS wait_seconds",
        )
    )
