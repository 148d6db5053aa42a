"""A partitioned Parquet table that supports upserts by rewriting only the partitions a batch affects.

A merge publishes those partitions as one new version, ``v000007/rows/<partitioning>=<number>``. The current
snapshot reads each partition from the latest committed version that contains it.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.types import StructType

from billwright.operators.archive import current_lines_in_blocks
from billwright.operators.grouping import first_per_key
from billwright.sources.outputs import OutputFolder, Version
from billwright.sources.storage import Location, empty_table

Resolver = Callable[[DataFrame], DataFrame]

# Flag column that lets a resolver distinguish incoming rows from existing rows.
IS_NEW = "is_new"
MAX_PARTITIONS = 4096
_ROWS = "rows"


def keep_latest(keys: Sequence[str], *order_columns: str) -> Resolver:
    """Return a resolver that keeps the latest row per key by ``order_columns``, preferring incoming rows on ties."""
    return lambda df: first_per_key(
        df, keys, [desc(name) for name in (*order_columns, IS_NEW)]
    )


class Partitioning(NamedTuple):
    """A partitioning scheme. ``expression`` is SQL for a row's partition number; ``name`` must be unique per scheme."""

    name: str
    expression: str

    @classmethod
    def by_range(
        cls, key: str, range_size: int, num_partitions: int = MAX_PARTITIONS
    ) -> "Partitioning":
        """Assign ranges of ``range_size`` integer keys round-robin to at least ``num_partitions`` partitions.

        Ranges wrap around, so any key value is supported. The partition count is capped at ``MAX_PARTITIONS``.
        """
        num_partitions = _round_up_to_power_of_two(num_partitions)
        return cls(
            f"{key}_by_{range_size}_of_{num_partitions}",
            f"pmod({key} DIV {range_size}, {num_partitions})",
        )

    @classmethod
    def by_hash(cls, key: str, num_partitions: int) -> "Partitioning":
        """Hash-partition on ``key``, for keys that arrive in no particular order."""
        num_partitions = _round_up_to_power_of_two(num_partitions)
        return cls(
            f"{key}_hash_of_{num_partitions}",
            f"pmod(xxhash64({key}), {num_partitions})",
        )

    def column(self) -> Column:
        return expr(self.expression).alias(self.name)


def _round_up_to_power_of_two(num_partitions: int) -> int:
    """Round up to a power of two, capped at ``MAX_PARTITIONS``, so the count rarely changes as the input grows."""
    return min(2 ** (num_partitions - 1).bit_length(), MAX_PARTITIONS)


# Document IDs are assigned in arrival order, so a batch usually affects only a few ID ranges.
DOCUMENT_RANGES = Partitioning.by_range("doc_id", 2**20)


class PartitionedTable:
    """A table whose ``resolver`` selects which existing and incoming rows to keep during a merge.

    The resolver must handle each partition independently and keep at least one row in each. If a table is opened
    with a different partitioning than it was written with, the next merge rewrites it in full.

    Compacting each partition into a few files requires a shuffle, unless ``gathered`` indicates that the
    resolver's output is already clustered by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        resolver: Resolver,
        partitioning: Partitioning,
        gathered: bool = False,
    ):
        self.folder = OutputFolder(spark, path)
        self._spark = spark
        self._schema = schema
        self._resolve = resolver
        self._by = partitioning
        self._gathered = gathered

    def _written(self) -> Iterator[tuple[str, Location]]:
        """Yield the name and folder of every partition in each committed version, newest first."""
        for version in self.folder.versions():
            table_location = version.location / _ROWS
            yield from (
                (name, table_location / name)
                for name in table_location.child_names()
                if "=" in name
            )

    def _current(self) -> dict[str, Location]:
        current_partitions = {}
        for name, folder in self._written():
            if (
                name.partition("=")[0]
                != next(iter(current_partitions), name).partition("=")[0]
            ):
                break
            current_partitions.setdefault(name, folder)
        return current_partitions

    def _load(self, folders: Iterable[Location]) -> DataFrame:
        paths = [folder.pattern for folder in folders]
        reader = self._spark.read.schema(self._schema)
        return (
            reader.parquet(*paths) if paths else empty_table(self._spark, self._schema)
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table, which is unaffected by later merges."""
        return self._load(self._current().values())

    def replaced_folders(self) -> list[str]:
        """List superseded partition folders. A retention policy may delete them once no reader is using them."""
        active_paths = {folder.path for folder in self._current().values()}
        return [
            folder.path
            for _, folder in self._written()
            if folder.path not in active_paths
        ]

    def _touched(self, batch: DataFrame) -> list[Location]:
        current_partitions = self._current()
        prefix = f"{self._by.name}="
        if not any(name.startswith(prefix) for name in current_partitions):
            return list(current_partitions.values())
        batch_partitions = (
            f"{prefix}{number}"
            for (number,) in batch.select(self._by.column()).distinct().collect()
        )
        return [
            current_partitions[name]
            for name in batch_partitions
            if name in current_partitions
        ]

    def merge(
        self,
        batch: DataFrame,
        beside: Callable[[Version, DataFrame, DataFrame], object] | None = None,
    ) -> None:
        """Atomically merge a batch into the table. The batch is read twice.

        The ``beside`` callback may write additional tables to the version. It receives the version and the rows
        of the affected partitions before and after the merge.
        """
        existing_df = self._load(self._touched(batch))
        combined_df = existing_df.withColumn(IS_NEW, lit(False)).union(
            batch.select(*self._schema.names, lit(True))
        )
        resolved_df = self._resolve(combined_df).select(
            *self._schema.names, self._by.column()
        )
        clustered_df = (
            resolved_df
            if self._gathered
            else resolved_df.hint("rebalance", self._by.name)
        )
        with self.folder.publish() as version:
            table_location = version.location / _ROWS
            clustered_df.write.parquet(table_location.path, partitionBy=self._by.name)
            if beside is not None:
                beside(
                    version,
                    existing_df,
                    table_location.read_parquet(self._schema).select(
                        self._schema.names
                    ),
                )


def line_table(spark: SparkSession, path: str, schema: StructType) -> PartitionedTable:
    """Return a table that keeps the deduplicated lines from each document's latest run."""
    return PartitionedTable(
        spark, path, schema, current_lines_in_blocks, DOCUMENT_RANGES, gathered=True
    )
