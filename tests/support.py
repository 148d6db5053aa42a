"""Test helpers for writing small input tables and comparing results."""

import math
import random
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from billwright.schemas import TABLE_SCHEMAS
from billwright.statements import load_statement

_ITEM_TYPE = pa.struct(
    {
        "description": pa.string(),
        **dict.fromkeys(("quantity", "unit_price", "amount"), pa.float64()),
    }
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    TABLE_SCHEMAS["page_reads"]["ocr_lines"]: pa.list_(
        pa.struct({"text": pa.string(), "confidence": pa.float64()})
    ),
    TABLE_SCHEMAS["sheet_records"]["invoice"]: pa.struct(
        {
            **dict.fromkeys(
                ("invoice_number", "invoice_date", "vendor", "customer"), pa.string()
            ),
            "total_amount": pa.float64(),
            "currency": pa.string(),
            "payment_terms": pa.string(),
            "items": pa.list_(_ITEM_TYPE),
            "raw_text": pa.string(),
        }
    ),
}


def write_part_file(folder, name, rows):
    """Append one Parquet part file to a table, filling missing columns with nulls."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[name].items()
        }
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(folder, **tables):
    """Write each list of rows as a table of up to three part files, and return the folder path."""
    for name, rows in tables.items():
        for part in [rows[start::3] for start in range(3) if rows[start::3]] or [[]]:
            write_part_file(folder, name, part)
    return str(folder)


def create_file_tree(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return root


class Dataset:
    """An input folder whose tables can be read as lists of rows or queried with DuckDB SQL."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows

    def sql(self, name):
        return self.rows(load_statement(name))

    def rows(self, query):
        with duckdb.connect() as connection:
            for table in TABLE_SCHEMAS:
                path = Path(self.folder) / f"{table}.parquet"
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
            result = connection.execute(query)
            columns = [column[0] for column in result.description]
            return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def collect_rows(df):
    return df.toArrow().to_pylist()


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(df, expected):
    """Assert that the DataFrame's rows match the expected dicts, ignoring row order."""
    actual, expected = collect_rows(df), list(expected)
    columns = sorted(df.columns)
    exact_columns = [
        name for name, data_type in sorted(df.dtypes) if data_type != "double"
    ]
    assert all(
        sorted(row) == columns for row in expected[:1]
    ), f"columns {columns} != {sorted(expected[0])}"

    def row_key(row):
        return repr([row[name] for name in exact_columns])

    unexpected_keys = sorted({*map(row_key, actual)} - {*map(row_key, expected)})
    missing_keys = sorted({*map(row_key, expected)} - {*map(row_key, actual)})
    if unexpected_keys or missing_keys:
        raise AssertionError(
            f"{exact_columns}\nunexpected: {unexpected_keys[:3]}\nmissing: {missing_keys[:3]}"
        )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=row_key), sorted(expected, key=row_key), strict=True
    ):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in columns
        ), f"{actual_row} != {expected_row}"


def evaluate_column_function(spark, function, values):
    """Apply a column function to each string, or tuple of strings, and return the results."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    column_names = [f"value_{index}" for index in range(len(rows[0]))]
    table = pa.table(
        [pa.array(column, pa.string()) for column in zip(*rows, strict=True)],
        column_names,
    )
    return [
        row[0]
        for row in spark.createDataFrame(table)
        .coalesce(1)
        .select(function(*column_names))
        .collect()
    ]


def generate_random_texts(tokens, count, max_tokens):
    """Generate random strings of up to ``max_tokens`` tokens, using a fixed seed for reproducibility."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]
