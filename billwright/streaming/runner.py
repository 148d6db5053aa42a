"""Helpers that run a streaming query until all available input is processed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from billwright.sources.partitioned_table import (
    PartitionedTable,
    Partitioning,
    keep_latest,
)
from billwright.sources.storage import Location, empty_table, materialize

# A backlog is processed in micro-batches of this many input bytes, so an interruption loses at most one batch of work.
BATCH_BYTES = 64 * 2**30

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def _run_to_completion(
    writer: DataStreamWriter, output_dir: Location, state_partitions: int | None = None
) -> None:
    # A query fixes its state partition count from the session config on first start, and each partition adds
    # overhead to every micro-batch. The session value is tuned for batch jobs, which coalesce small partitions.
    conf = output_dir.spark.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS_SETTING)
    conf.set(_SHUFFLE_PARTITIONS_SETTING, state_partitions or original_partitions)
    try:
        query = (
            writer.option("checkpointLocation", (output_dir / "checkpoint").path)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    output_dir: Location,
    write_batch: Callable[[DataFrame], None],
    mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Call ``write_batch`` on each micro-batch. It must be idempotent, as the last batch may be replayed after a crash."""
    _run_to_completion(
        stream_df.writeStream.outputMode(mode).foreachBatch(
            lambda batch, _: write_batch(batch)
        ),
        output_dir,
        state_partitions,
    )


def append_to_table(stream_df: DataFrame, output_dir: Location, name: str) -> DataFrame:
    """Append each row exactly once to a Parquet table, and return that table."""
    location = output_dir / name
    _run_to_completion(
        stream_df.writeStream.format("parquet").option("path", location.path),
        output_dir,
    )
    return (
        location.read_parquet(stream_df.schema)
        if location.exists()
        else empty_table(output_dir.spark, stream_df.schema)
    )


def upsert_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    output_dir: Location,
    name: str,
    partitioning: Partitioning,
    state_partitions: int,
) -> DataFrame:
    """Upsert a streaming aggregate, rewriting only the partitions each micro-batch changes, and return the table."""
    table = PartitionedTable(
        output_dir.spark,
        (output_dir / name).path,
        aggregate_df.schema,
        keep_latest(keys),
        partitioning,
    )
    for_each_batch(
        aggregate_df,
        output_dir,
        lambda updates: table.merge(materialize(updates)),
        "update",
        state_partitions,
    )
    return table.read()
