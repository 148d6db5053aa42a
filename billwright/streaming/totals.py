"""Running purchase totals over a stream of extracted lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from billwright.functions.numbers import exact_sum
from billwright.operators import archive
from billwright.operators.grouping import union_all
from billwright.sources.outputs import Version, output_location
from billwright.sources.partitioned_table import PartitionedTable, line_table
from billwright.sources.tables import Tables
from billwright.streaming.runner import BATCH_BYTES, for_each_batch

_TOTALS = "totals"


def _aggregate_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("supplier_type").agg(
        count("*").alias("line_count"),
        count_distinct("doc_id").alias("document_count"),
        exact_sum("invoice_value").alias("net"),
    )


def _read_stored_totals(ledger: PartitionedTable) -> DataFrame:
    latest_version = next(ledger.folder.versions(), None)
    return (
        _aggregate_totals(ledger.read())
        if latest_version is None
        else latest_version.read(_TOTALS)
    )


def _apply_totals_delta(
    stored_totals: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Subtract the rewritten partitions' previous totals and add their new totals.

    This is idempotent: a batch replayed after a crash leaves its partitions, and therefore the totals, unchanged.
    """
    retractions = _aggregate_totals(before).selectExpr(
        "supplier_type",
        "-line_count AS line_count",
        "-document_count AS document_count",
        "-net AS net",
    )
    totals = (
        union_all(stored_totals, retractions, _aggregate_totals(after))
        .groupBy("supplier_type")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("document_count").alias("document_count"),
            exact_sum("net").alias("net"),
        )
    )
    return totals.where("line_count > 0")


def stream_supplier_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain running totals per supplier as lines arrive, retracting lines superseded by a re-extraction.

    Each micro-batch's lines and the updated ``totals`` are published atomically to the ``ledger`` folder.
    A batch reads and rewrites only the ledger's range partitions that contain its documents.
    """
    output_dir = output_location(spark, output)
    line_stream = Tables(spark, source).stream("extracted_lines", batch_bytes)
    typed_lines = line_stream.select(
        *archive.LINE_KEY, *archive.typed_columns("supplier_type", "invoice_value")
    )
    ledger = line_table(spark, (output_dir / "ledger").path, typed_lines.schema)

    def write_totals(version: Version, before: DataFrame, after: DataFrame) -> None:
        version.write_table(
            _TOTALS, _apply_totals_delta(_read_stored_totals(ledger), before, after)
        )

    for_each_batch(
        typed_lines, output_dir, lambda batch: ledger.merge(batch, beside=write_totals)
    )
    return _read_stored_totals(ledger)
