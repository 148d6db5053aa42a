"""Tests that a reader hang or crash is isolated to one file and reported as an error. All files are synthetic."""

import os
import signal
import subprocess
import time

import pytest
from billwright.operators.extractors import extract_with_fallback, per_file_extractor

CONTENTS = ["good", "hangs", "fine", "exits", "killed", "last"]
EXPECTED_ERRORS = {
    1: "ReaderLost('no end within 2 seconds')",
    3: "ReaderLost('its process ended with code 3')",
    4: "ReaderLost('its process ended with code -9')",
}


def make_faulty_reader():
    def read(content):
        yield "one"
        failure_modes = {
            b"hangs": lambda: sum(range(10**15)),
            b"exits": lambda: os._exit(3),
            b"killed": lambda: signal.raise_signal(signal.SIGKILL),
        }
        failure_modes.get(content, lambda: None)()
        yield "two"

    return read


@pytest.fixture
def files(spark):
    rows = [
        (file_id, f"{file_id}.pdf", content.encode())
        for file_id, content in enumerate(CONTENTS)
    ]
    return spark.createDataFrame(
        rows, "file_id long, path string, content binary"
    ).coalesce(1)


def test_falls_back_to_next_extractor_on_timeout_or_crash(files):
    read = make_faulty_reader()
    extractors = [
        per_file_extractor(
            "fragile",
            lambda file: ({"qty": page} for page in read(file["content"])),
            "true",
            2,
        ),
        per_file_extractor("sturdy", lambda file: [{}], seconds_per_file=None),
    ]
    results_df, errors_df = extract_with_fallback(files, extractors)
    assert sorted(
        results_df.select("file_id", "extractor", "line_count").collect()
    ) == [
        (
            (file_id, "sturdy", 1)
            if file_id in EXPECTED_ERRORS
            else (file_id, "fragile", 2)
        )
        for file_id in range(6)
    ]
    assert dict(errors_df.select("file_id", "error").collect()) == EXPECTED_ERRORS
