"""Per-document token counts for flat token files that have no index.

The files are split into fixed-size blocks, and tasks scan the blocks for the end-of-document token. A
prefix scan over per-block summaries then gives each block the start offset of its first document and
the number of preceding documents, even when a document spans multiple blocks.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    expr,
    lit,
    posexplode,
    raise_error,
    regexp_replace,
    when,
)

from billwright.errors import InputError
from billwright.llm.token_files import read_array, repartition_for_reads
from billwright.operators.grouping import running_total
from billwright.sources.storage import Location, materialize


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Return the ``path`` (URI) and ``length`` (bytes) of each file under ``folder`` matching the glob pattern."""
    files = Location(spark, folder).read(
        "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(
        regexp_replace("_metadata.file_path", "^s3[an]:", "s3:").alias("path"), "length"
    )


def _find_separators(blocks: DataFrame, end_id: int, id_bytes: int) -> DataFrame:
    """Add an ``ends`` column with the block-relative token offset just past each separator."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(
            (batch[row : row + 1] for row in range(len(batch))) for batch in batches
        ):
            path, offset, size = (
                block[name][0].as_py() for name in ("path", "offset", "size")
            )
            ends = (
                np.flatnonzero(
                    read_array(path, f"<u{id_bytes}", offset, size) == end_id
                )
                + 1
            )
            yield block.append_column("ends", pa.array([ends], pa.list_(pa.int64())))

    return blocks.mapInArrow(scan_blocks, f"{blocks.schema.toDDL()}, ends array<long>")


def count_tokens(
    files: DataFrame, end_id: int, id_bytes: int = 2, block_tokens: int = 2**22
) -> DataFrame:
    """Count the tokens of each document in ``files``, a DataFrame of ``path`` (URI) and ``length`` (bytes).

    The files contain little-endian unsigned token ids of ``id_bytes`` bytes each and are ordered by path.
    Returns one row per document with ``doc_no`` and ``start`` (global document index and token offset),
    ``path``, ``n_tokens`` (excluding the separator) and ``terminated``. Tokens after a file's last separator
    form an unterminated document, and consecutive separators produce an empty document. Empty files and
    rows with nulls are skipped, and paths are deduplicated. The job fails if a length is not a multiple of
    ``id_bytes``. Extra columns are ignored, and empty input produces an empty result.
    """
    if id_bytes not in (1, 2, 4, 8) or not 0 <= end_id < 256**id_bytes:
        raise InputError(f"{end_id} is not an unsigned id of {id_bytes} bytes.")
    length_error = raise_error(
        concat("path", lit(" does not hold a whole number of ids."))
    )
    file_size = when(
        col("length") % id_bytes == 0, expr(f"length DIV {id_bytes}")
    ).otherwise(length_error)
    blocks = (
        files.where("path IS NOT NULL AND length > 0")
        .groupBy("path")
        .agg(F.max(file_size).alias("file_size"))
        .withColumn(
            "offset", expr(f"explode(sequence(0L, file_size - 1, {block_tokens}))")
        )
        .withColumn("size", expr(f"least(file_size - offset, {block_tokens})"))
    )
    is_unterminated = expr(
        "offset + size = file_size AND NOT try_element_at(ends, -1) <=> size"
    )
    scanned_blocks = materialize(
        _find_separators(repartition_for_reads(blocks), end_id, id_bytes)
        .withColumn("n_separators", F.size("ends"))
        .withColumn(
            "ends",
            when(is_unterminated, array_append("ends", col("size"))).otherwise(
                col("ends")
            ),
        )
    )
    return (
        scanned_blocks.join(_prefix_scan(scanned_blocks), ["path", "offset"])
        .select("*", posexplode("ends").alias("place", "end"))
        .withColumn(
            "begin", expr("if(place = 0, open_since, offset + ends[place - 1])")
        )
        .selectExpr(
            "documents_before + place AS doc_no",
            "ids_before - offset + begin AS start",
            "path",
            "offset + end - begin - int(place < n_separators) AS n_tokens",
            "place < n_separators AS terminated",
        )
    )


def _prefix_scan(scanned_blocks: DataFrame) -> DataFrame:
    """Compute each block's preceding document and token counts, and the file offset of its first document."""

    def over_preceding_blocks(aggregate: Column) -> Column:
        preceding = (
            Window.partitionBy("path")
            .orderBy("offset")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(aggregate.over(preceding), lit(0))

    summaries = scanned_blocks.selectExpr(
        "path",
        "offset",
        "size",
        "size(ends) AS n_documents",
        "offset + try_element_at(ends, -1) AS last_end",
    )
    file_totals = summaries.groupBy("path").agg(
        F.sum("n_documents").alias("n_documents"), F.sum("size").alias("size")
    )
    base_offsets = running_total(
        file_totals, [], ["path"], {"document_base": "n_documents", "id_base": "size"}
    )
    return summaries.join(base_offsets.drop("n_documents", "size"), "path").select(
        "path",
        "offset",
        (col("document_base") + over_preceding_blocks(F.sum("n_documents"))).alias(
            "documents_before"
        ),
        (col("id_base") + col("offset")).alias("ids_before"),
        over_preceding_blocks(F.max("last_end")).alias("open_since"),
    )
