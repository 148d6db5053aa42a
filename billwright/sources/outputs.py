"""Versioned job output: numbered versions share one folder, and readers use the latest committed one.

A run writes all its tables to a new version and commits it by writing a completion marker last. Reruns
therefore replace the output atomically, interrupted runs leave it unchanged, and no job has to delete data.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StructType

from billwright.errors import InputError
from billwright.functions.sheet_names import to_sheet_folder_name
from billwright.sources.storage import Location, empty_table, new_temp_location

log = logging.getLogger(__name__)

ALL_INVOICES = "All Invoices"
SHEETS = "sheets"
INFO = "Info"
NOTHING_EXTRACTED = "No valid data was extracted from the provided files."

_COMPLETE_MARKER = "_COMPLETE"
# Multiline CSV is not splittable, so each file is read by a single task and must stay small.
_RECORDS_PER_CSV_FILE = 500_000
_CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Version:
    """The output tables of one run. Each ``write_*`` method reads back and returns the written data."""

    def __init__(self, location: Location, number: int):
        self.location = location
        self.number = number
        self.name = location.path.rpartition("/")[2]

    def has(self, name: str) -> bool:
        return (self.location / name).exists()

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        return (self.location / name).read_parquet(schema)

    def read_sheets(self, name: str | None = None) -> DataFrame:
        """Read all sheets, or only the named sheet using partition pruning."""
        sheets_df = self.read(
            SHEETS, self.read(ALL_INVOICES).schema.add("sheet", "string")
        )
        return (
            sheets_df
            if name is None
            else sheets_df.where(col("sheet") == to_sheet_folder_name(lit(name)))
        ).drop("sheet")

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet((self.location / name).path)
        return self.read(name, df.schema)

    def write_split(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        partition_values: Sequence[str],
    ) -> DataFrame:
        """Write the ``<name>/<partition_column>=<value>`` partitions in one pass, including empty ones."""
        df.write.parquet((self.location / name).path, partitionBy=partition_column)
        for partition_path in (
            f"{name}/{partition_column}={value}" for value in partition_values
        ):
            if not self.has(partition_path):
                self.write_table(
                    partition_path,
                    empty_table(df.sparkSession, df.drop(partition_column).schema),
                )
        return self.read(name, df.schema)

    def write_sheets(self, lines_df: DataFrame, balanced: bool = False) -> DataFrame:
        """Write one partition per ``sheet_name``. Small sheets get one file; large ones are split across tasks.

        This requires a shuffle, unless ``balanced`` indicates the data was already rebalanced by sheet upstream.
        """
        df = lines_df if balanced else lines_df.hint("rebalance", "sheet_name")
        df = df.withColumn("sheet", to_sheet_folder_name("sheet_name"))
        df.write.parquet((self.location / SHEETS).path, partitionBy="sheet")
        return self.read(SHEETS, df.schema).drop("sheet")

    def write_info(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Write a message that nothing was extracted to 'Info': once, or once per row of ``keys_df``."""
        df = (
            self.location.spark.range(1, numPartitions=1).select()
            if keys_df is None
            else keys_df
        )
        info_columns = {
            "Message": lit(NOTHING_EXTRACTED),
            "Timestamp": current_timestamp(),
        }
        return self.write_table(INFO, df.withColumns(info_columns))

    def write_combined(self, lines_df: DataFrame) -> DataFrame:
        """Write 'All Invoices', plus 'Info' if there are no lines."""
        combined_df = self.write_table(ALL_INVOICES, lines_df)
        if combined_df.isEmpty():
            log.warning(NOTHING_EXTRACTED)
            self.write_info()
        return combined_df

    def write_workbook(self, lines_df: DataFrame, balanced: bool = False) -> DataFrame:
        """Write the sheets, then build the combined table from them so both contain exactly the same lines."""
        sheets_df = self.write_sheets(lines_df, balanced)
        self.write_combined(sheets_df)
        return sheets_df

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write UTF-8 CSV with a header, quoting all fields so strings round-trip unchanged."""
        target = self.location / name
        df.write.options(
            quoteAll=True, maxRecordsPerFile=_RECORDS_PER_CSV_FILE, **_CSV_FORMAT
        ).csv(target.path)
        return target.read(
            "csv", df.schema, multiLine=True, mode="FAILFAST", **_CSV_FORMAT
        ).fillna("")

    def write_json_lines(self, name: str, df: DataFrame) -> DataFrame:
        target = self.location / name
        df.write.json(target.path)
        return target.read("json", df.schema)


class OutputFolder:
    """A folder containing the versions of one output. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.location = Location(spark, path)

    def _version(self, number: int) -> Version:
        return Version(self.location / f"v{number:06d}", number)

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in self.location.child_names()
            if re.fullmatch(r"v[0-9]{6,}", name)
        ]

    def versions(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        all_versions = map(self._version, sorted(self._numbers(), reverse=True))
        return (version for version in all_versions if version.has(_COMPLETE_MARKER))

    def current(self) -> Version:
        """Return the latest committed version."""
        version = next(self.versions(), None)
        if version is None:
            raise InputError(f"No run has completed an output at {self.location}.")
        return version

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield a new version and commit it as the current one if the block exits without an error."""
        version = self._version(max(self._numbers(), default=0) + 1)
        yield version
        (version.location / _COMPLETE_MARKER).touch()
        log.info("Published %s", version.location)


def output_location(spark: SparkSession, output: str | None) -> Location:
    """Return the given output location, defaulting to a new temporary one in the shared folder."""
    return (
        new_temp_location(spark, "output")
        if output is None
        else Location(spark, output)
    )


def publish(spark: SparkSession, output: str | None) -> AbstractContextManager[Version]:
    """Return a context manager that publishes a new version of a job's output."""
    return OutputFolder(spark, output_location(spark, output).path).publish()


def publish_table(df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Publish a single-table output, then read back and return the written data."""
    with publish(df.sparkSession, output) as version:
        return version.write_table(name, df)
