"""Job input tables: a folder with one Parquet file or directory, ``<name>.parquet``, per table.

Jobs may also publish tables to that folder. The latest complete version of a table then takes
precedence over ``<name>.parquet``, so the output of one job is the input of the next.

If the files were ingested from a directory tree, jobs see only the page reads and replies that match each file's
current version.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StringType, StructField, StructType

from billwright.errors import InputError
from billwright.functions.columns import typed_literal
from billwright.operators import changes
from billwright.schemas import TABLE_SCHEMAS, to_ddl
from billwright.settings import (
    FieldPattern,
    HeadingMapping,
    SupplierRule,
    SupplierRules,
    SupplierSettings,
    SupplierTemplate,
)
from billwright.sources.outputs import OutputFolder, Version
from billwright.sources.storage import Location

MAX_SETTING_ROWS = 20_000
MAX_RULES_IN_PLAN = 2000
PARSING_TASKS_SETTING = "spark.billwright.parsingTasks"
_BYTES_PER_SCAN_TASK = 128 * 2**20


def _require_rows(name: str, rows: list[Row]) -> list[Row]:
    null_columns = [
        column
        for column in TABLE_SCHEMAS[name]
        if any(row[column] is None for row in rows)
    ]
    if null_columns:
        raise InputError(
            f"The input table '{name}' lacks values in the column(s): {', '.join(null_columns)}."
        )
    return rows


def _with_digest(schema: StructType) -> StructType:
    """Add ``file_digest`` to the schema so it is read from any of the table's files that contain it."""
    other_fields = [field for field in schema if field.name != changes.FILE_DIGEST]
    return StructType([*other_fields, StructField(changes.FILE_DIGEST, StringType())])


class Tables:
    """Reads the current tables of an input folder and raises descriptive errors for missing data."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._opened: dict[str, DataFrame] = {}

    @cached_property
    def _versions(self) -> list[Version]:
        return list(OutputFolder(self.spark, self.folder.path).versions())

    def find(self, name: str) -> Location | None:
        """Return the table's location, or None if it does not exist."""
        candidates = (
            *(version.location / name for version in self._versions),
            self.folder / f"{name}.parquet",
        )
        return next((location for location in candidates if location.exists()), None)

    def _locate(self, name: str) -> Location:
        location = self.find(name)
        if location is None:
            raise InputError(
                f"The input table '{name}' was not found at {self.folder}/{name}.parquet."
            )
        return location

    def add_missing(self, tables: Mapping[str, Sequence[dict]]) -> None:
        """Write each of the given small tables unless it already exists."""
        for name, rows in tables.items():
            if self.find(name) is None:
                inline_rows = inline(
                    typed_literal(rows, f"array<struct<{to_ddl(TABLE_SCHEMAS[name])}>>")
                )
                self.spark.range(1, numPartitions=1).select(inline_rows).write.parquet(
                    f"{self.folder}/{name}.parquet"
                )

    def stored(self, name: str) -> DataFrame:
        """Read any table in the folder as stored, with all its columns."""
        if name not in self._opened:
            self._opened[name] = self._locate(name).read_parquet()
        return self._opened[name]

    def _digests_for(self, name: str) -> DataFrame | None:
        return self.file_digests() if name in changes.DERIVED_TABLES else None

    def current(self, name: str) -> DataFrame:
        """Read any table in the folder, excluding stale rows derived from another version of their file."""
        if (digests := self._digests_for(name)) is None:
            df = self.stored(name)
            return (
                df.drop(changes.FILE_DIGEST)
                if changes.FILE_DIGEST in df.columns
                else df
            )
        return changes.filter_by_digest(
            self._locate(name).read_parquet(_with_digest(self.stored(name).schema)),
            digests,
        )

    def stamped(self, df: DataFrame) -> DataFrame:
        """Tag rows derived from these tables with their file's current digest, if digests are available."""
        return (
            df
            if (digests := self.file_digests()) is None
            else changes.with_file_digest(df, digests)
        )

    def read(self, name: str) -> DataFrame:
        """Return the current rows of an input table, with its declared columns."""
        df = self.current(name)
        expected_columns = list(TABLE_SCHEMAS[name])
        actual_columns = df.columns
        missing = [
            column for column in expected_columns if column not in actual_columns
        ]
        if missing:
            raise InputError(
                f"The input table '{name}' lacks the column(s): {', '.join(missing)}."
            )
        return df if actual_columns == expected_columns else df.select(expected_columns)

    def file_digests(self) -> DataFrame | None:
        """Return ``file_id`` and ``digest`` if the files were ingested from a directory tree and so can change."""
        if (
            self.find("invoice_files") is None
            or "digest" not in self.stored("invoice_files").columns
        ):
            return None
        return self.stored("invoice_files").select("file_id", "digest")

    def tasks_for(self, name: str) -> int:
        """Estimate the task count from the table's size, with at least one task per core."""
        return max(
            self._locate(name).size() // _BYTES_PER_SCAN_TASK,
            self.spark.sparkContext.defaultParallelism,
        )

    def files_for_parsing(self, files: DataFrame | None = None) -> DataFrame:
        """Return ``invoice_files``, or a stream of it, for jobs with expensive per-text processing.

        The input splits are preserved unless ``spark.billwright.parsingTasks`` sets a partition count.
        Repartitioning is worth the shuffle when the table has fewer splits than there are cores.
        """
        files = self.read("invoice_files") if files is None else files
        num_tasks = self.spark.conf.get(PARSING_TASKS_SETTING, None)
        return files.repartition(int(num_tasks), "file_id") if num_tasks else files

    def texts(self) -> DataFrame:
        """Return the files with a non-null ``text`` column, ready for parsing."""
        return self.files_for_parsing().where("text IS NOT NULL")

    def stream(self, name: str, batch_bytes: int) -> DataFrame:
        """Stream the table's current rows with its declared schema, in micro-batches of about ``batch_bytes``.

        Files are never skipped because of their age.
        """
        location = self._locate(name)
        schema = StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name]))
        digests = self._digests_for(name)
        # The streaming file source accepts a single file only if its path is a glob pattern.
        pattern = (
            location.pattern
            if location.is_folder()
            else location.pattern.removesuffix(".parquet") + "[.]parquet"
        )
        reader = self.spark.readStream.schema(
            schema if digests is None else _with_digest(schema)
        )
        stream_df = reader.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        ).parquet(pattern)
        return (
            stream_df
            if digests is None
            else changes.filter_by_digest(stream_df, digests)
        )

    def _setting_table(self, name: str) -> DataFrame:
        return self._locate(name).read_parquet(to_ddl(TABLE_SCHEMAS[name]))

    def _settings(self, name: str) -> list[Row]:
        rows = self._setting_table(name).take(MAX_SETTING_ROWS + 1)
        if len(rows) > MAX_SETTING_ROWS:
            raise InputError(
                f"'{name}' holds settings and may have at most {MAX_SETTING_ROWS} rows."
            )
        return _require_rows(name, rows)

    def supplier_rules(self) -> SupplierRules:
        """Return the rules as a list, or as a DataFrame if there are too many to inline in a query plan."""
        name = "supplier_rules"
        rules_df = self._setting_table(name)
        if len(rows := rules_df.take(MAX_RULES_IN_PLAN + 1)) <= MAX_RULES_IN_PLAN:
            return [SupplierRule(*row) for row in _require_rows(name, rows)]
        _require_rows(
            name,
            rules_df.where(
                " OR ".join(f"{column} IS NULL" for column in TABLE_SCHEMAS[name])
            ).take(1),
        )
        return rules_df

    def supplier_templates(self) -> list[SupplierTemplate]:
        return [SupplierTemplate(*row) for row in self._settings("supplier_templates")]

    def heading_maps(self) -> list[HeadingMapping]:
        return [HeadingMapping(*row) for row in self._settings("heading_maps")]

    def field_patterns(self) -> list[FieldPattern]:
        return [FieldPattern(*row) for row in self._settings("field_patterns")]

    def column_notes(self) -> dict[str, str]:
        return {row.column_name: row.note for row in self._settings("column_notes")}

    def supplier_settings(self) -> SupplierSettings:
        return SupplierSettings(
            self.supplier_rules(), self.supplier_templates(), self.column_notes()
        )
