"""Tests that line table upserts shuffle values once and keep the current lines. All data is synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrameWriter

from billwright.operators import archive
from billwright.plans.archive import upsert_line_table
from tests.test_scale import get_physical_plan


def test_upsert_shuffles_values_once(spark, made, tmp_path, monkeypatch):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    upsert_line_table(spark, made.folder, str(tmp_path))
    assert [plan[: plan.index("FileScan")].count("Exchange") for plan in plans] == [
        1,
        1,
    ]


def test_shorter_new_run_supersedes_old_lines_in_all_blocks(spark):
    rng = random.Random(3)
    keys = (
        [(1, 1, line_no) for line_no in range(2000)]
        + [(1, 2, 1)] * 2
        + [(2, 1, 1), (2, 2, 900)]
    )
    key_choices = ([None, -5, 3, 4, 2**40], [None, 1, 2, 3], [None, -300, 1, 2, 700])
    keys += [tuple(map(rng.choice, key_choices)) for _ in range(80)]
    lines_df = spark.createDataFrame(
        [(*key, str(key)) for key in keys],
        "doc_id long, run_no int, line_no int, v string",
    )
    current_rows = archive.current_lines_in_blocks(lines_df).collect()
    assert sorted(line[:3] for line in current_rows if line.doc_id in (1, 2)) == [
        (1, 2, 1),
        (2, 2, 900),
    ]
    assert Counter(current_rows) == Counter(archive.current_lines(lines_df).collect())
