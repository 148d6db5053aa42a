"""Compare each exact-result job with its reference SQL query or brute-force implementation."""

import pytest

from billwright.errors import EmptyExportError
from billwright.jobs import JOBS
from tests.expectations import EXACT_MATCH_JOBS, expected_rows
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", EXACT_MATCH_JOBS)
def test_job_returns_expected_rows(spark, dataset, name):
    expected = expected_rows(dataset, name)
    if name == "export_supplier_folders" and not expected:
        with pytest.raises(EmptyExportError):
            JOBS[name](spark, dataset.folder)
    else:
        assert_same_rows(JOBS[name](spark, dataset.folder), expected)


@pytest.mark.parametrize("name", EXACT_MATCH_JOBS)
def test_edge_case_dataset_yields_nontrivial_results(made, name):
    assert len(expected_rows(made, name)) >= 3


def test_assert_same_rows_detects_mismatches(spark):
    df = spark.sql("SELECT * FROM VALUES ('a', 1D), ('a', 1D) AS rows (name, share)")
    row = {"name": "a", "share": 1.0}
    assert_same_rows(df, [row, row])
    for mismatched_rows in (
        [],
        [row],
        [row, {**row, "name": "A"}],
        [row, {**row, "share": 1.001}],
    ):
        with pytest.raises(AssertionError):
            assert_same_rows(df, mismatched_rows)
