"""Extractor fallback chain: route each file to the first extractor that returns lines for it."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from billwright.operators.grouping import union_all
from billwright.operators.isolation import SECONDS_PER_FILE, Isolated, ReaderLost
from billwright.schemas import STANDARD_COLUMNS, to_ddl
from billwright.sources.storage import materialize


@dataclass(frozen=True)
class Extractor:
    """A named extraction step in a fallback chain.

    ``extract`` receives only the files matching ``handles``, a Column or SQL predicate, and returns lines with at
    least ``file_id``, ``line_no`` and ``invoice_number``. A row with a non-null ``error`` records why extraction
    failed for that file and does not count as a line.
    """

    name: str
    extract: Callable[[DataFrame], DataFrame]
    handles: Column | str = "true"


class RoutingResult(NamedTuple):
    """``files`` records which extractor succeeded for each file; ``errors`` lists every failed attempt."""

    files: DataFrame
    errors: DataFrame


def per_file_extractor(
    name: str,
    read_file: Callable[[dict[str, Any]], Iterable[Mapping[str, Any]]],
    handles: Column | str = "true",
    seconds_per_file: float | None = SECONDS_PER_FILE,
) -> Extractor:
    """Build an extractor from a function that maps one file row to lines with the standard columns.

    The function runs in a subprocess of the task, or in-process if ``seconds_per_file`` is None. If it raises,
    times out or terminates its process, the file yields no lines and falls through to the next extractor.
    """
    string_cols = (*STANDARD_COLUMNS, "error")
    schema = pa.schema(
        {
            "file_id": pa.int64(),
            "line_no": pa.int32(),
            **dict.fromkeys(string_cols, pa.string()),
        }
    )

    def extract_lines(file: dict[str, Any]) -> Iterator[list[dict[str, Any]]]:
        try:
            yield [
                {
                    "line_no": line_no,
                    **{
                        key: str(line[key])
                        for key in STANDARD_COLUMNS
                        if line.get(key) is not None
                    },
                }
                for line_no, line in enumerate(read_file(file), 1)
            ]
        except Exception as error:
            yield [{"error": repr(error)}]

    def read_rows(file: dict[str, Any], reader: Isolated) -> list[dict[str, Any]]:
        try:
            (rows,) = reader(file)
        except ReaderLost as error:
            rows = [{"error": repr(error)}]
        return [{**row, "file_id": file["file_id"]} for row in rows]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with Isolated(extract_lines, seconds_per_file) as reader:
            for batch in batches:
                rows = [
                    row for file in batch.to_pylist() for row in read_rows(file, reader)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    line_schema = to_ddl(
        {"file_id": "bigint", "line_no": "int", **dict.fromkeys(string_cols, "string")}
    )
    return Extractor(
        name, lambda files: files.mapInArrow(process_batches, line_schema), handles
    )


def extract_with_fallback(
    files: DataFrame, extractors: Sequence[Extractor]
) -> RoutingResult:
    """Return the first ``extractor`` that yields lines for each file, with the line count and first invoice number.

    Once a file has been extracted successfully, it is not passed to later extractors.
    """
    summaries, remaining = [], files
    for extractor in extractors:
        rows = extractor.extract(remaining.where(extractor.handles))
        error = col("error") if "error" in rows.columns else expr("string(NULL)")
        summaries.append(
            materialize(
                rows.groupBy("file_id").agg(
                    lit(extractor.name).alias("extractor"),
                    count_if(error.isNull()).cast("int").alias("line_count"),
                    expr(
                        "min_by(invoice_number, if(invoice_number != '', line_no, NULL)) AS invoice_number"
                    ),
                    F.min(error).alias("error"),
                )
            )
        )
        remaining = remaining.join(
            summaries[-1].where("line_count > 0"), "file_id", "left_anti"
        )
    attempts = union_all(*summaries)
    unmatched = remaining.selectExpr(
        "file_id",
        "'none' AS extractor",
        "0 AS line_count",
        "string(NULL) AS invoice_number",
    )
    errors = attempts.where("error IS NOT NULL").select("file_id", "extractor", "error")
    return RoutingResult(
        union_all(attempts.where("line_count > 0").drop("error"), unmatched), errors
    )
