"""Tests for job outputs, rerun and interruption behavior, and error handling."""

import csv
import re
import zipfile
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from billwright.cli import main
from billwright.errors import InputError, JobError, EmptyExportError
from billwright.jobs import JOBS
from billwright.operators.archive import current_lines
from billwright.schemas import STANDARD_COLUMNS
from billwright.sources.outputs import (
    ALL_INVOICES,
    INFO,
    NOTHING_EXTRACTED,
    OutputFolder,
    publish,
)
from billwright.sources.partitioned_table import PartitionedTable, Partitioning
from billwright.sources.spreadsheets import write_spreadsheets
from billwright.sources.storage import Location, new_temp_location, materialize
from tests import odd_tables
from tests.brute_force import archive, conversion, replies
from tests.brute_force.text import top_folder
from tests.support import (
    assert_same_rows,
    generate_random_texts,
    collect_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a job runner that reuses one output folder and returns the rows and current output version."""
    output_path = str(tmp_path / "new" / "out [1] é%")

    def run_job(name, dataset, **options):
        rows = collect_rows(JOBS[name](spark, dataset.folder, output_path, **options))
        return rows, OutputFolder(spark, output_path).current()

    return run_job


def read_spreadsheet(path):
    """Return the sheet name and rows of a single-sheet XLSX file."""

    def unescape(text):
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)

    with zipfile.ZipFile(path) as package:
        parts = {
            name: ElementTree.fromstring(package.read(name))
            for name in package.namelist()
        }
    rows = parts["xl/worksheets/sheet1.xml"].iterfind(".//{*}row")
    name = parts["xl/workbook.xml"].find(".//{*}sheet").get("name")
    return unescape(name), [
        [unescape("".join(cell.itertext())) for cell in row] for row in rows
    ]


@pytest.mark.parametrize("name", ["convert_invoice_tree", "convert_folders_to_sheets"])
def test_rerun_replaces_entire_workbook(run, made, empty, name):
    lines, version = run(name, made)
    assert_same_rows(version.read(ALL_INVOICES), lines)
    sheet_name = lines[0]["sheet_name"]
    sheet_lines = [line for line in lines if line["sheet_name"] == sheet_name]
    assert_same_rows(version.read_sheets(sheet_name), sheet_lines)
    assert not version.has(INFO)

    lines, version = run(name, empty)
    assert lines == [] and version.read_sheets().isEmpty()
    (info,) = version.read(INFO).collect()
    assert info.Message == NOTHING_EXTRACTED and info.Timestamp


def test_interrupted_publish_keeps_previous_version_current(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    with pytest.raises(InputError):
        folder.current()
    with folder.publish() as version:
        version.write_table("rows", spark.range(1))
    with pytest.raises(InterruptedError), folder.publish() as version:
        version.write_table("rows", spark.range(2))
        raise InterruptedError
    assert folder.current().read("rows").count() == 1
    with folder.publish() as version:
        version.write_table("rows", spark.range(3))
    assert folder.current().read("rows").count() == 3


def test_edge_case_sheet_names_round_trip(spark, tmp_path):
    for names in (
        ["007", "1e3"],
        [
            " ",
            "a ",
            "a=b%20",
            "null",
            "..",
            "_x",
            "2024-01-01",
            "a\nb",
            "{x}",
            "é📦",
            "è📦",
        ],
    ):
        rows = [
            {"place": position, "sheet_name": name}
            for position, name in enumerate(names)
        ]
        with publish(spark, str(tmp_path)) as version:
            assert_same_rows(
                version.write_workbook(
                    spark.createDataFrame(pa.Table.from_pylist(rows))
                ),
                rows,
            )
        assert_same_rows(version.read_sheets(), rows)
        assert_same_rows(version.read_sheets(names[-1]), rows[-1:])
        partition_dirs = [
            folder.name
            for folder in Path(version.location.path, "sheets").glob("sheet=*")
        ]
        assert len(partition_dirs) == len(names) and all(
            map(str.isascii, partition_dirs)
        )


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    values = generate_random_texts(
        ["a", "0", "é", "📦", ",", '"', "\\", "\n", "\r", "\r\n", " ", "\t", "#", "\0"],
        3000,
        6,
    )
    rows = [
        {"left": a, "number": n, "right": b}
        for n, (a, b) in enumerate(zip(values, reversed(values), strict=True))
    ]
    with publish(spark, str(tmp_path)) as version:
        assert_same_rows(
            version.write_csv(
                "rows", spark.createDataFrame(pa.Table.from_pylist(rows))
            ),
            rows,
        )
    actual_rows = []
    for part_file in Path(version.location.path, "rows").glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            actual_rows += [
                {**row, "number": int(row["number"])} for row in csv.DictReader(file)
            ]
    assert sorted(actual_rows, key=lambda row: row["number"]) == rows


def test_folder_export_reports_counts_and_failures(run, made, empty):
    lines, version = run("export_supplier_folders", made)
    assert_same_rows(version.read_sheets(), lines)
    assert dict(version.read("folder_line_counts").collect()) == Counter(
        line["top_folder"] for line in lines
    )
    with pytest.raises(EmptyExportError, match="No folder"):
        run("export_supplier_folders", empty)


def test_texts_without_lines_are_reported(run, made):
    lines, version = run("extract_canonical_lines", made)
    expected = {file.file_id for file in made.invoice_files if file.text} - {
        line["file_id"] for line in lines
    }
    assert {
        row.file_id for row in version.read("texts_without_lines").collect()
    } == expected
    assert version.read("lines").columns[2:] == list(STANDARD_COLUMNS)


def test_folders_without_pdf_are_reported(spark, tmp_path):
    files = [
        {"file_id": n, "path": path}
        for n, path in enumerate(["a/1.pdf", "b/deep/1.pdf", "c/1.txt", "1.pdf"])
    ]
    input_path = write_tables(tmp_path / "in", invoice_files=files, page_reads=[])
    profiles = JOBS["analyze_folder_formats"](
        spark, input_path, str(tmp_path / "out")
    ).collect()
    reported = (
        OutputFolder(spark, str(tmp_path / "out"))
        .current()
        .read("folders_without_pdf")
        .collect()
    )
    assert [row.top_folder for row in profiles] == [top_folder(files[0]["path"])]
    assert sorted(row.top_folder for row in reported) == ["b", "c"]


def test_failed_replies_are_written_with_raw_text(run, made):
    _, version = run("csv_reply_status", made)
    expected_failures = [
        {"file_id": file_id, "status": status, "reply": call and call.reply}
        for file_id, (call, status, _, _) in replies.csv_tables(made).items()
        if status != "ok"
    ]
    assert_same_rows(
        version.read("replies/verdict=failed").select("file_id", "status", "reply"),
        expected_failures,
    )


def test_each_line_is_accepted_or_quarantined(run, made, empty):
    for dataset in (made, empty):
        violations, version = run("validate_invoice_lines", dataset)
        accepted_keys, quarantined_keys = (
            [
                (row.doc_id, row.line_no)
                for row in version.read(f"lines/verdict={verdict}").collect()
            ]
            for verdict in ("accepted", "quarantine")
        )
        assert set(quarantined_keys) == {
            (row["doc_id"], row["line_no"]) for row in violations
        }
        current_keys = [
            (line["doc_id"], line["line_no"]) for line in dataset.sql("current_lines")
        ]
        assert sorted(accepted_keys + quarantined_keys) == sorted(current_keys)


def test_workbook_without_invoices_has_info_row(run, made):
    _, version = run("export_nested_workbooks", made)
    assert [(row.workbook_id, row.Message) for row in version.read(INFO).collect()] == [
        (0, NOTHING_EXTRACTED)
    ]


def test_spreadsheets_contain_all_lines_in_order(run, made):
    manifest, version = run("export_supplier_spreadsheets", made, rows_per_sheet=25)
    columns = [*STANDARD_COLUMNS, "supplier_type", "source_file"]
    sheet_by_supplier = {
        row["supplier_type"]: row["sheet_name"]
        for row in archive.export_lines_by_supplier(made)
    }
    expected_lines = sorted(
        archive.clean_extracted_lines(made),
        key=lambda line: (
            sheet_by_supplier[line["supplier_type"]],
            line["doc_id"],
            line["line_no"],
        ),
    )
    actual_rows = []
    for file in sorted(
        manifest, key=lambda file: (file["sheet_name"], file["sheet_no"])
    ):
        name, (header, *rows) = read_spreadsheet(
            Path(version.location.path, "xlsx", file["file_name"])
        )
        assert (name, header, len(rows)) == (
            file["sheet_name"],
            columns,
            file["line_count"],
        ) and len(rows) <= 25
        actual_rows += rows
    assert actual_rows == [[line[name] for name in columns] for line in expected_lines]


def test_converted_workbook_exports_to_spreadsheets(spark, run, made):
    steps = {"acme": lambda df: df.withColumn("pack", lit("crate"))}
    lines, version = run("convert_invoice_tree", made, steps=steps)
    assert all(
        (line["pack"] == "crate") == (line["supplier_type"] == "acme") for line in lines
    )
    manifest = JOBS["workbook_to_spreadsheets"](
        spark, str(Path(version.location.path).parent)
    ).collect()
    assert {file.sheet_name: file.line_count for file in manifest} == Counter(
        line["sheet_name"] for line in lines
    )


def test_spreadsheet_round_trips_arbitrary_text(spark, tmp_path):
    values = generate_random_texts(
        ["a", " ", "<", "&", "]]>", "\r", "\n", "\0", "\f", "_x0041", "_", "%s", "📦"],
        500,
        5,
    )
    rows = [
        {"sheet_name": 'A&"B', "sheet_no": 1, "row_no": n, "value": value}
        for n, value in enumerate(values)
    ]
    pages_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    write_spreadsheets(pages_df, ["value"], Location(spark, tmp_path)).collect()
    assert read_spreadsheet(tmp_path / 'A&"B 1.xlsx') == (
        'A&"B',
        [[value] for value in ["value", *values]],
    )


def test_overlong_cells_are_counted_but_not_truncated(spark, tmp_path):
    values = ["é" * 32_767, "a" * 32_768, "📦" * 16_384]
    rows = [
        {"sheet_name": "A", "sheet_no": 1, "row_no": n, "value": value}
        for n, value in enumerate(values)
    ]
    pages_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    assert (
        write_spreadsheets(pages_df, ["value"], Location(spark, tmp_path))
        .collect()[0]
        .overlong_cells
        == 2
    )
    assert read_spreadsheet(tmp_path / "A 1.xlsx")[1][1:] == [
        [value] for value in values
    ]


@pytest.mark.parametrize(
    "name",
    [
        "conform_reply_lines",
        "convert_folders_to_sheets",
        "export_supplier_folders",
        "extract_canonical_lines",
    ],
)
def test_conversion_jobs_apply_supplier_steps(spark, made, name):
    lines_df = JOBS[name](
        spark,
        made.folder,
        steps={"unknown": lambda df: df.withColumn("pack", lit("crate"))},
    )
    assert {line.pack == "crate" for line in lines_df.select("pack").collect()} == {
        True,
        False,
    }


def test_reports_read_published_typed_lines(spark, made, tmp_path):
    JOBS["typed_invoice_lines"](spark, made.folder, str(tmp_path))
    for name in ("monthly_supplier_spend", "unit_price_outliers"):
        assert_same_rows(JOBS[name](spark, str(tmp_path)), made.sql(name))


def test_merge_handles_replays_failures_and_partitioning_changes(spark, tmp_path):
    def make_lines(*keys):
        return spark.createDataFrame(
            list(keys), "doc_id bigint, run_no int, line_no int"
        )

    first_df = make_lines((1, 1, 1), (1, 1, 2), (2, 5, 1), (3, 1, 1))
    second_df = make_lines((1, 2, 1), (2, 4, 9), (3, 1, 2), (3, 1, 2))
    table, fine_grained_table = (
        PartitionedTable(
            spark,
            str(tmp_path),
            first_df.schema,
            current_lines,
            Partitioning.by_range("doc_id", range_size),
        )
        for range_size in (2, 1)
    )
    assert table.read().isEmpty()
    table.merge(first_df)
    with pytest.raises(Exception, match="stopped"):
        table.merge(second_df.where("line_no < 9 OR raise_error('stopped') IS NULL"))
    assert sorted(table.read().collect()) == sorted(first_df.collect())
    for writer, batch_df in [
        (table, second_df),
        (table, first_df),
        (fine_grained_table, make_lines((1, 1, 7))),
        *[(table, make_lines())] * 2,
    ]:
        writer.merge(batch_df)
        assert sorted(table.read().collect()) == [
            (1, 2, 1),
            (2, 5, 1),
            (3, 1, 1),
            (3, 1, 2),
        ]
    assert len(table.replaced_folders()) == 2 + 2 + 2 + 3


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        new_temp_location(SimpleNamespace(conf={}, sparkContext=context), "scratch")


def test_input_error_names_missing_table_or_column(spark, tmp_path):
    convert = JOBS["convert_invoice_tree"]
    with pytest.raises(InputError, match="'invoice_files' was not found"):
        convert(spark, str(tmp_path))
    tables = odd_tables.build_config_only_tables()
    del tables["csv_replies"]
    write_tables(tmp_path, **tables)
    pq.write_table(
        pa.table({"file_id": [1], "reply": ["a"]}), tmp_path / "csv_replies.parquet"
    )
    with pytest.raises(InputError, match="'csv_replies' lacks the column.*replied_at"):
        convert(spark, str(tmp_path))


def test_oversized_config_tables_are_rejected(spark, made, monkeypatch):
    monkeypatch.setattr("billwright.sources.tables.MAX_SETTING_ROWS", 2)
    with pytest.raises(InputError, match="at most 2 rows"):
        JOBS["conform_reply_lines"](spark, made.folder)


def test_command_line(spark, made, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("billwright.cli.start_session", lambda name: spark)
    output = OutputFolder(spark, str(tmp_path))
    assert main(["convert_invoice_tree", made.folder, str(tmp_path)]) == 0
    assert_same_rows(
        output.current().read(ALL_INVOICES), conversion.convert_invoice_tree(made)
    )
    assert (
        main(
            [
                "split_oversized_sheets",
                made.folder,
                str(tmp_path),
                "--rows-per-sheet",
                "7",
            ]
        )
        == 0
    )
    assert output.current().read("result").agg(F.max("row_no")).first()[0] == 7
    assert main(["file_type_inventory", made.folder]) == 0
    assert main(["file_type_inventory", str(tmp_path / "nowhere")]) == 1
    captured = capsys.readouterr()
    assert "missed_count" in captured.out and "was not found" in captured.err
