"""Tests for building and sending model requests, and for custom extractors. All model responses are synthetic."""

import base64
import csv
import io
import json

import pytest

from billwright.operators import csv_replies
from billwright.operators.extractors import per_file_extractor
from billwright.plans.conversion import first_working_extractor
from tests.brute_force import conversion, documents
from tests.brute_force.text import is_image
from tests.support import assert_same_rows


def read_written_requests(output_dir):
    lines = [
        line
        for part in output_dir.glob("v*/requests.jsonl/*.json")
        for line in part.read_bytes().splitlines()
    ]
    return {request.pop("file_id"): request for request in map(json.loads, lines)}


def build_chat_messages(row):
    return [
        {"role": "system", "content": row["system_message"]},
        {"role": "user", "content": row["user_message"]},
    ]


def get_image_files(dataset):
    return [file for file in dataset.invoice_files if is_image(file) and file.content]


def model(**responses):
    return lambda: lambda kind, payload: responses[kind]


def test_custom_extractor_falls_back_only_for_failed_files(spark, made):
    def extract_or_fail_on_odd_id(file):
        yield {"qty": 1}
        if file["file_id"] % 2:
            raise ValueError("odd file")
        yield {"qty": 2, "invoice_number": file["path"]}

    custom_extractors = [
        per_file_extractor(
            "fussy", extract_or_fail_on_odd_id, handles="path LIKE '%.pdf'"
        ),
        per_file_extractor("fallback", lambda file: [{}], handles="path LIKE '%.pdf'"),
    ]
    paths = {file.file_id: file.path for file in made.invoice_files}
    expected = list(conversion.first_working_extractor(made))
    for row in expected:
        if row["extractor"] == "none" and paths[row["file_id"]].endswith(".pdf"):
            custom_result = {
                "extractor": "fussy",
                "line_count": 2,
                "invoice_number": paths[row["file_id"]],
            }
            row.update(
                {"extractor": "fallback", "line_count": 1}
                if row["file_id"] % 2
                else custom_result
            )
    assert {"fussy", "fallback"} <= {row["extractor"] for row in expected}
    assert_same_rows(
        first_working_extractor(spark, made.folder, custom_extractors), expected
    )
