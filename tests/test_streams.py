"""Verify that streaming jobs match batch results regardless of micro-batch boundaries, arrival order or restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from billwright.jobs import JOBS
from billwright.sources.partitioned_table import PartitionedTable
from billwright.streaming.replies import match_events, unusable_replies
from tests import odd_tables
from tests.brute_force.replies import parse_csv_reply
from tests.expectations import expected_rows
from tests.support import write_part_file, assert_same_rows, write_tables

STREAMED_TABLES = {
    "stream_rule_lines": ["invoice_files"],
    "stream_folder_arrivals": ["invoice_files"],
    "stream_file_name_winners": ["invoice_files"],
    "stream_reply_lines": ["csv_replies"],
    "stream_reply_matching": ["invoice_files", "csv_replies"],
    "stream_supplier_totals": ["extracted_lines"],
}
ONE_FILE_PER_BATCH = 1


def crash_after_second_merge(monkeypatch):
    """Inject a failure after the second merge writes its rows but before the stream commits the micro-batch."""
    original_merge = PartitionedTable.merge
    completed_merges = []

    def merge_then_crash(table, *args, **kwargs):
        completed_merges.append(original_merge(table, *args, **kwargs))
        if len(completed_merges) == 2:
            raise InterruptedError("crash")

    monkeypatch.setattr(PartitionedTable, "merge", merge_then_crash)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_after_crash_and_restart(
    spark, made, tmp_path, monkeypatch, name
):
    tables = odd_tables.build_tables(seed=0)
    streamed_tables = STREAMED_TABLES[name]
    input_path = write_tables(
        tmp_path / "in [1]",
        **{table: tables[table] for table in tables if table not in streamed_tables}
    )
    output_path = tmp_path / "out [1]"

    def run_stream():
        return JOBS[name](spark, input_path, str(output_path), ONE_FILE_PER_BATCH)

    def write_input_shards(*shard_indices):
        for shard_index in shard_indices:
            for table in streamed_tables:
                write_part_file(input_path, table, tables[table][shard_index::3])

    write_input_shards(2, 0)
    if name == "stream_rule_lines":
        run_stream()
        # Simulate an orphaned part file from an uncommitted micro-batch.
        part_file = max(
            output_path.glob("lines/*.parquet"), key=lambda path: path.stat().st_size
        )
        part_file.with_name("part-orphan.parquet").write_bytes(part_file.read_bytes())
    else:
        crash_after_second_merge(monkeypatch)
        with pytest.raises(StreamingQueryException, match="crash"):
            run_stream()
    write_input_shards(1)
    assert_same_rows(run_stream(), expected_rows(made, name))
    assert_same_rows(run_stream(), expected_rows(made, name))


def test_unusable_replies_are_written_exactly_once(spark, made, tmp_path):
    JOBS["stream_reply_lines"](spark, made.folder, str(tmp_path), ONE_FILE_PER_BATCH)
    replies_by_id = {
        call.reply_id: call.reply for call in made.csv_replies if call.reply is not None
    }
    status_rows = [
        {"reply_id": reply_id, "reply": reply, "status": parse_csv_reply(reply)[0]}
        for reply_id, reply in replies_by_id.items()
    ]
    unusable_df = (
        unusable_replies(spark, str(tmp_path))
        .read()
        .select("reply_id", "reply", "status")
    )
    assert_same_rows(unusable_df, [row for row in status_rows if row["status"] != "ok"])


def test_only_replies_without_matching_file_remain_pending(spark):
    file_arrivals = [(1, 100, None), (2, 100, None)]
    replies = [(1, None, (100 + delay, 50 - delay)) for delay in range(-3, 30)] + [
        (2, None, (111, 60))
    ]
    unmatched_replies = [(3, None, (5, 70)), (3, None, (6, 71))]
    events_df = spark.createDataFrame(
        file_arrivals + replies + unmatched_replies * 2,
        "file_id long, landed long, answer struct<replied long, reply_id long>",
    )
    assert set(match_events(events_df, patience=10).collect()) == {
        (1, 100, (100, 50)),
        (2, 100, None),
        *unmatched_replies,
    }
