"""Streaming jobs over incoming invoice files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, struct, unix_micros

from billwright.functions import paths
from billwright.functions.datetimes import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    to_utc_date,
)
from billwright.operators.rule_items import parse_invoices
from billwright.parser_rules import DEFAULT_RULES, ParserRules
from billwright.sources.outputs import output_location
from billwright.sources.partitioned_table import Partitioning
from billwright.sources.tables import Tables
from billwright.streaming.runner import BATCH_BYTES, append_to_table, upsert_aggregate


def stream_rule_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    rules: ParserRules = DEFAULT_RULES,
) -> DataFrame:
    """Parse incoming invoice texts with the rule-based parser and append their lines to a table."""
    tables = Tables(spark, source)
    files = tables.files_for_parsing(tables.stream("invoice_files", batch_bytes))
    lines = parse_invoices(
        files.withColumn("source_file", paths.file_name()),
        rules,
        keep=["file_id", "source_file"],
    )
    output_lines = lines.selectExpr("file_id", "line_no", "* EXCEPT (file_id, line_no)")
    return append_to_table(output_lines, output_location(spark, output), "lines")


def stream_folder_arrivals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Count all files, and those that landed over a day late, per top-level folder and UTC modification date."""
    tables = Tables(spark, source)
    output_dir = output_location(spark, output)
    files = tables.stream("invoice_files", batch_bytes)
    delay_micros = unix_micros("landed_at") - unix_micros("modified_at")
    counts = files.groupBy(
        paths.top_folder().alias("top_folder"), to_utc_date("modified_at").alias("day")
    ).agg(
        count("*").alias("file_count"),
        count_if(delay_micros > SECONDS_PER_DAY * MICROS_PER_SECOND).alias(
            "late_count"
        ),
        expr("sum(coalesce(length(text), 0)) AS text_chars"),
    )
    num_partitions = state_partitions or tables.tasks_for("invoice_files")
    partitioning = Partitioning("month", "year(day) * 100 + month(day)")
    return upsert_aggregate(
        counts,
        ["top_folder", "day"],
        output_dir,
        "arrivals",
        partitioning,
        num_partitions,
    )


def stream_file_name_winners(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Deduplicate files by name, keeping the one with the greatest path and counting the dropped duplicates."""
    tables = Tables(spark, source)
    output_dir = output_location(spark, output)
    files = tables.stream("invoice_files", batch_bytes).where(paths.is_scanned())
    files_by_name = files.groupBy(paths.file_name().alias("file_name")).agg(
        F.max(struct("path", "file_id")).alias("holder"), count("*").alias("file_count")
    )
    winners = files_by_name.selectExpr(
        "file_name",
        "holder.file_id",
        "holder.path",
        "file_count - 1 AS displaced_count",
    )
    num_partitions = state_partitions or tables.tasks_for("invoice_files")
    partitioning = Partitioning.by_hash("file_name", num_partitions)
    return upsert_aggregate(
        winners, ["file_name"], output_dir, "winners", partitioning, num_partitions
    )
