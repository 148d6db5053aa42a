"""Test column functions on known cases, and on random inputs against Python references. All data is synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import struct, transform

from billwright.functions import csv_text, paths, sheet_names, text
from billwright.functions.datetimes import normalize_date, normalize_time, parse_date
from billwright.functions.numbers import parse_amount, rounded_product
from tests.brute_force.replies import parse_csv_reply
from tests.brute_force.rules import multiply_decimal_strings
from tests.brute_force.text import standardize_date, standardize_time
from tests.odd_tables import NBSP
from tests.support import evaluate_column_function, generate_random_texts

CASES = {
    normalize_date: {
        "12/05/2023": "12.05.2023",
        "5-6-2023": "05.06.2023",
        "11.12.23": "11.12.2023",
        "13/14/2025": "13.14.2025",
        "2023-05-12": "23.05.2012",
        "2023.07.08": "23.07.2008",
        "2023-05-1": "01.05.2023",
        "12052023": "12.05.2023",
        "99992023": "99992023",
        " Invalid date ": "Invalid date",
        "wex date": "",
        "Unknown": "",
        "NONE": "",
        " nan": "nan",
        "": "",
        None: "",
    },
    normalize_time: {
        "14:30": "14:30:00",
        "14:30:45": "14:30:45",
        "9:45": "09:45:00",
        "1:2:3": "01:02:03",
        "6:37 PM": "06:37:00",
        "Invalid time": "",
        "wex 1:00": "",
        "14/30": "",
        "nan": "",
        "": "",
        None: "",
    },
    parse_date: {
        "2024-06-15": date(2024, 6, 15),
        f"{NBSP}1/2/24\n": date(2024, 2, 1),
        "29022024": date(2024, 2, 29),
        "29.02.2023": None,
        "01.01.1899": None,
        "1.1.2100": None,
        "1.1.2024 10:00": None,
        "": None,
        None: None,
    },
    parse_amount: {
        "007": Decimal(7),
        "€1,234.50": Decimal("1234.5"),
        "(12.00)": Decimal(-12),
        "-$3": Decimal(-3),
        f"13.5%{NBSP}": Decimal("13.5"),
        "1,23": None,
        "1234567890": None,
        "1.00001": None,
        "1 000": None,
        None: None,
    },
    text.present: {
        " a b\t": "a b",
        "x": "x",
        "nano": "nano",
        "a\n": "a",
        " N/A ": None,
        "NULL": None,
        NBSP: None,
    },
    text.stripped_lines: {
        "": [""],
        " \n a \r\n\n\tb c\n": ["a", "", "b c"],
        None: None,
    },
    sheet_names.legal_sheet_name: {
        **dict.fromkeys(
            ["Test[1]", "Test:1", "Test*1", "Test?1", "Test/1", "Test\\1"], "Test1"
        ),
        "A" * 40: "A" * 31,
        " ": " ",
        "[]": "Sheet1",
        "": "Sheet1",
        None: "Sheet1",
    },
    sheet_names.folder_sheet_name: {
        "Ann's [old]": "Anns old",
        "'" + "B" * 31: "B" * 31,
        "B" * 32: "B" * 28 + "...",
    },
    sheet_names.supplier_title: {
        "north_star": "North Star",
        "o'NEIL": "O'Neil",
        "med4éX": "Med4Éx",
        "": "",
    },
    paths.file_type: {
        "a/b.TXT": "text",
        ".png": "image",
        "a.pdf/b": "unknown",
        "pdf": "unknown",
        "a.pdf ": "unknown",
    },
    paths.is_scanned: {
        ".a/_b.txt": True,
        "a/.b.txt": False,
        "b.Txt": False,
        "b.doc": False,
    },
    paths.dir_name: {"a/b/c.txt": "b", "a/c.txt": "a", "c.txt": ""},
    paths.top_folder: {"a/b/c.txt": "a", "c.txt": ""},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_cases(spark, function):
    assert (
        dict(
            zip(
                CASES[function],
                evaluate_column_function(spark, function, CASES[function]),
                strict=True,
            )
        )
        == CASES[function]
    )


def test_strip_and_regex_agree_on_whitespace(spark):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    assert evaluate_column_function(
        spark, text.not_blank, characters
    ) == evaluate_column_function(spark, lambda c: text.matches(c, r"\S"), characters)


def test_first_matching_pattern_takes_precedence_even_with_empty_capture_group(spark):
    patterns = [r"code:(\d*)", r"id (\w+)"]
    matches = evaluate_column_function(
        spark,
        lambda value: text.find_first(value, patterns),
        ["id A CODE:7", "id A code:", "ID b", "-"],
    )
    assert matches == ["7", "", "b", ""]


def test_random_dates_and_times(spark):
    values = generate_random_texts(
        ["1", "0", "12", "2024", "٣", "/", ".", "-", ":", " ", "nan"], 4000, 7
    )
    assert evaluate_column_function(spark, normalize_date, values) == [
        standardize_date(value) for value in values
    ]
    assert evaluate_column_function(spark, normalize_time, values) == [
        standardize_time(value) for value in values
    ]


def test_rounded_product_supports_arbitrary_precision(spark):
    rng = random.Random(2)

    def generate_number():
        integer_part, fractional_part = (
            "".join(rng.choices("0459999٥", k=rng.choice([1, 1, 2, 3, 7, 25])))
            for _ in range(2)
        )
        return rng.choice([integer_part, f"{integer_part}.{fractional_part}"])

    pairs = [
        ("3", "15.00"),
        ("1", "2.675"),
        ("0", "0.0"),
        *[(generate_number(), generate_number()) for _ in range(1000)],
    ]
    pairs += [
        ("9" * 20, "9" * 24 + ".995"),
        ("0" * 13 + "1", "9999.995"),
        ("1" + "0" * 13, "0." + "0" * 15 + "5"),
    ]
    assert evaluate_column_function(spark, rounded_product, pairs) == [
        multiply_decimal_strings(*pair) for pair in pairs
    ]
    assert evaluate_column_function(
        spark, rounded_product, pairs[:3] + [("", "1.5")]
    ) == ["45.0", "2.68", "0.0", None]


def test_random_csv(spark):
    def parse_reply(reply):
        body = csv_text.extract_csv_body(reply)
        record_columns = [
            transform(csv_text.split_csv_records(body), f)
            for f in (csv_text.csv_fields, csv_text.field_count)
        ]
        return struct(csv_text.has_unclosed_quote(body), *record_columns)

    replies = generate_random_texts(
        ["a", "é", ",", ",", '"', '""', "\n", "\r", "\r\n", " ", "```", "```csv\n"],
        6000,
        14,
    )
    for reply, (has_unclosed_quote, records, field_counts) in zip(
        replies, evaluate_column_function(spark, parse_reply, replies), strict=True
    ):
        status, expected = parse_csv_reply(reply)
        assert has_unclosed_quote == (status == "open_quote"), reply
        assert status != "ok" or records == expected, reply
        assert has_unclosed_quote or field_counts == [
            len(record) for record in records
        ], reply
