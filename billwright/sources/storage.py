"""Path utilities for any Spark-accessible file system, and scratch tables that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing
from functools import cache
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from billwright.errors import JobError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Location:
    """A local or remote path to a file or folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def hadoop(self) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        file_system, path = self.hadoop()
        return Location(
            self.spark, file_system.makeQualified(path).getParent().toString()
        )

    @property
    def pattern(self) -> str:
        """The path with glob metacharacters escaped, so it matches literally."""
        return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", self.path)

    def address(self) -> tuple[str, str]:
        """Return the ``scheme://authority`` prefix and the URL-encoded absolute path."""
        file_system, path = self.hadoop()
        uri = file_system.makeQualified(path).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}", quote(uri.getPath())

    def arrow_uri(self) -> str:
        """Return an absolute URI that tasks can open with a PyArrow file system."""
        return re.sub(r"^s3[an]:", "s3:", "".join(self.address()))

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.isDirectory(path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        file_system, path = self.hadoop()
        return file_system.getContentSummary(path).getLength()

    def child_names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        file_system, path = self.hadoop()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return [entry.getPath().getName() for entry in entries]

    def write_text(self, text: str) -> None:
        """Write a small text file, creating parent folders as needed. Fails if the file exists."""
        file_system, path = self.hadoop()
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())

    def touch(self) -> None:
        self.write_text("")

    def read_text(self) -> str:
        file_system, path = self.hadoop()
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def read(
        self,
        data_format: str,
        schema: StructType | str | None = None,
        **options: str | bool,
    ) -> DataFrame:
        """Read the table at this exact path, with glob expansion disabled."""
        return self.spark.read.option("__globPaths__", False).load(
            self.path, data_format, schema, **options
        )

    def read_parquet(self, schema: StructType | str | None = None) -> DataFrame:
        return self.read("parquet", schema)


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="billwright-")


def new_temp_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique temporary path in the folder shared by all executors."""
    sc = spark.sparkContext
    shared_folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_folder:
        if not sc.master.startswith("local"):
            raise JobError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        shared_folder = _local_temp_folder()
    return Location(spark, shared_folder) / f"{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create an empty scratch folder in shared storage that is deleted when the application exits."""
    folder = new_temp_location(spark, prefix)
    file_system, path = folder.hadoop()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Evaluate ``rows`` once by writing it to a scratch table in the shared folder and reading it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics. The table is deleted when the application exits.
    """
    table_location = new_temp_location(rows.sparkSession, "scratch")
    rows.write.parquet(table_location.path, partitionBy=list(partition_by) or None)
    file_system, path = table_location.hadoop()
    file_system.deleteOnExit(path)
    return table_location.read_parquet(rows.schema)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so dependent branches are pruned."""
    return spark.createDataFrame([], schema).limit(0)
