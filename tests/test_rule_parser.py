"""Tests for the rule-based parser on complete invoices. All invoice data is synthetic."""

import pyarrow as pa
from pyspark.sql.functions import octet_length

from billwright.functions.text import find_first
from billwright.operators.rule_items import parse_invoices
from billwright.parser_rules import DEFAULT_RULES, ParserRules
from billwright.schemas import ITEM_COLUMNS
from tests.brute_force.rules import email
from tests.support import evaluate_column_function, generate_random_texts, collect_rows

INVOICE = """
Harbour Medical Ltd
Dock Road
Portsalt
Tel: 01 555 0100
Corner Pharmacy
Invoice Number: INV-42
Date: 03/04/2025
Order No: W77
Email: sales@harbour.example
QTY DESCRIPTION PRICE AMOUNT
5 Gauze 7.5cm S1 45.50 227.50
  Batch No: ABC-12345
  Expiry Date: 2026-12-31
3__ Cold pack 15.00
1. Loose note
  Lot X9, X10
Subtotal: 272.50
VAT: €1,062.68
Total: 335.18
"""


def parse_to_df(spark, *texts, rules=DEFAULT_RULES):
    table = pa.table(
        {"file_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return parse_invoices(spark.createDataFrame(table).coalesce(1), rules)


def parse_to_rows(spark, *texts, rules=DEFAULT_RULES):
    return collect_rows(parse_to_df(spark, *texts, rules=rules))


def test_parses_invoice_items_and_header(spark):
    lines = parse_to_rows(spark, INVOICE)
    assert [[line[name] for name in ITEM_COLUMNS] for line in lines] == [
        [
            "5",
            "Gauze 7.5cm",
            "",
            "45.50",
            "",
            "S1",
            "227.50",
            "ABC-12345",
            "2026-12-31",
        ],
        ["3", "Cold pack", "", "15.00", "", "", "45.0", "", ""],
        ["", "", "", "", "", "", "", "X9", ""],
    ]
    expected_header = {
        "supplier_name": "Harbour Medical Ltd",
        "supplier_address": "Dock Road, Portsalt",
        "supplier_tel": "01 555 0100",
        "supplier_email": "sales@harbour.example",
        "customer_name": "Corner Pharmacy",
        "invoice_number": "INV-42",
        "invoice_date": "03/04/2025",
        "subtotal": "272.50",
        "tax": "1,062.68",
    }
    assert all(expected_header.items() <= line.items() for line in lines)


def make_label_cases(field, value, *templates):
    return [(template.format(value), field, value) for template in templates]


MONTHS = (
    "Jan",
    "February",
    "Mar",
    "April",
    "May",
    "Jun",
    "July",
    "Aug",
    "Sept",
    "Oct",
    "November",
    "Dec",
)
CUSTOMER_LABELS = (
    "Customer",
    "Client",
    "Bill To",
    "Ship To",
    "Deliver To",
    "Sold To",
    "Recipient",
)
ITEM_LINE_PREFIX = "2 Gauze 1.50\n"
LABEL_CASES = [
    *make_label_cases(
        "supplier_tel",
        "+353 (1) 555-0100",
        "Tel:{}",
        "at Telephone {}",
        "at Phone: {}",
        "T:{}",
    ),
    *make_label_cases("supplier_tel", "555-0100", "Phone 1x Tel {}"),
    *make_label_cases(
        "supplier_fax", "+353 (1) 555-0101", "Fax:{}", "of fax {}", "F:{}", "F {}"
    ),
    *make_label_cases(
        "supplier_email",
        "a@b.example",
        "x@y.z Email: {}",
        "x@y.z E-mail:{}",
        "x@y.z E: {}",
        "{}",
    ),
    *make_label_cases(
        "customer_name",
        "Corner Shop",
        *(f"{label}: {{}} Invoice 7" for label in CUSTOMER_LABELS),
    ),
    *make_label_cases(
        "customer_name",
        "Corner Shop",
        *(f"{label}:\n{{}}\nDate: 1" for label in CUSTOMER_LABELS),
    ),
    *make_label_cases(
        "customer_name",
        "Corner Shop",
        *(
            f"INVOICE Client Information: {{}} {terminator}"
            for terminator in ("Date 1", "Order 1", "Delivery", "Payment")
        ),
    ),
    *make_label_cases(
        "customer_name",
        "Corner Shop",
        *(f"A\n{label} 1\n{{}}" for label in ("Email:", "Fax:", "Tel:", "VAT Reg")),
    ),
    *make_label_cases(
        "invoice_number",
        "A/7-b",
        *(
            f"Invoice {suffix} {{}}"
            for suffix in ("#", "No.", "Number:", "Reference :")
        ),
    ),
    *make_label_cases(
        "invoice_number",
        "A/7-b",
        "Invoice: {}",
        "INV#{}",
        "Inv No: {}",
        "INV Number {}",
        "INV {}",
    ),
    *make_label_cases("invoice_date", "3/04/2025", "Date: {}"),
    *make_label_cases("invoice_date", "03.4-25", "date {}"),
    *(
        case
        for month in MONTHS
        for case in make_label_cases("invoice_date", f"2nd {month}, 2025", "Date:{}")
    ),
    *(
        case
        for month in MONTHS
        for case in make_label_cases("invoice_date", f"{month} 21st 2025", "Date {}")
    ),
    *make_label_cases(
        "po_number",
        "W/7-7",
        "Purchase Order #{}",
        "PO No: {}",
        "P.O. Number {}",
        "Order Reference.{}",
        "PO {}",
    ),
    *make_label_cases(
        "subtotal",
        "1,080.50",
        "Subtotal: £{}",
        "Sub-total ${}",
        "Sub total: € {}",
        "Total before tax USD {}",
    ),
    *make_label_cases(
        "tax", "1,080.50", "VAT: GBP{}", "Tax EUR {}", "GST: {}", "hst {}"
    ),
    *make_label_cases(
        "total",
        "1,080.50",
        "Total: £{}",
        "Grand Total {}",
        "Amount Due: ${}",
        "Balance Due EUR {}",
    ),
    *make_label_cases(
        "batch",
        "A_1-b",
        *(
            ITEM_LINE_PREFIX + text
            for text in ("Batch: {}", "Lot {}", "batch No. {}", "LOT NO:{}")
        ),
    ),
    *make_label_cases(
        "expiry_date",
        "31/12.20-26",
        *(
            f"{ITEM_LINE_PREFIX}{label} {{}}"
            for label in (
                "Expiry:",
                "Expiration",
                "Exp.",
                "Expiry Date:",
                "Expiration Date",
            )
        ),
    ),
    *(
        case
        for month in MONTHS
        for case in make_label_cases(
            "expiry_date", f"{month}. 5, 2026", ITEM_LINE_PREFIX + "Exp: {}"
        )
    ),
    *make_label_cases(
        "qty",
        "7",
        *(
            f"1 Dock Road\n{heading}\n{{}} Gauze 1.50"
            for heading in (
                "Qty Description Price Amount",
                "QTY DESCRIPTION UNIT PRICE AMOUNT",
                "Qty Item Price Amount",
                "Quantity Item Unit Price Disc Amount",
            )
        ),
    ),
]


def test_recognizes_all_labels(spark):
    first_lines = [
        line
        for line in parse_to_rows(spark, *(text for text, _, _ in LABEL_CASES))
        if line["line_no"] == 1
    ]
    actual = [
        (text, field, line[field])
        for (text, field, _), line in zip(LABEL_CASES, first_lines, strict=True)
    ]
    assert actual == LABEL_CASES


def test_labels_match_inside_words(spark):
    first = parse_to_rows(spark, INVOICE)[0]
    second = parse_to_rows(spark, "Invoice No.: 5")[0]
    assert (first["total"], first["po_number"], second["invoice_number"]) == (
        "272.50",
        "rtsalt",
        "No",
    )


def test_null_text_is_dropped_and_empty_text_yields_blank_row(spark):
    (line,) = parse_to_rows(spark, None, "")
    assert (
        line.pop("file_id"),
        line.pop("line_no"),
        set(line.values()),
        len(line),
    ) == (1, 1, {""}, 22)


def test_rules_are_configurable(spark):
    rules = ParserRules(
        name_lines=2,
        tax=(r"MwSt\s*(\S+)",),
        item_stop_words=("SUMME",),
        quantity=(r"^(\d+)x",),
    )
    lines = parse_to_rows(
        spark,
        "Nord\nApotheke\n2x private Salbe 1.50\n1x Tee lose 2.00\nSumme\n9 a b\nMwSt 19%",
        rules=rules,
    )
    assert [
        (line["supplier_name"], line["tax"], line["qty"], line["invoice_value"])
        for line in lines
    ] == [
        ("Nord Apotheke", "19%", "2", "3.0"),
        ("Nord Apotheke", "19%", "1", "2.0"),
    ]


def test_optimized_email_patterns_match_reference(spark):
    texts = generate_random_texts(
        ["e", "E", "x", "📦", "@", ".", ":", " ", ",", "mail", "a@b", ".c"], 8000, 12
    )
    assert evaluate_column_function(
        spark, lambda text: find_first(text, DEFAULT_RULES.email), texts
    ) == [email(text) for text in texts]


def test_handles_pathological_inputs(spark):
    texts = [
        "Total: 1" + ",1" * 100_000,
        "Total" + " " * 20_000 + "Order" + "\n" * 20_000,
        "QeZx" * 50_000,
        "e@" * 50_000,
        "1 a " + "9" * 100_000 + "\n2 b c",
        "\x00 \\ $1 %s",
        f"{'9' * 100_000} a {'9' * 99_997}.999\n2 b c",
    ]
    parsed_df = parse_to_df(spark, *texts, "7 Gauze 1.00\n" * 20_000)
    # The last text is also parsed as the customer address and repeated on every item, which is too large to collect.
    lines = collect_rows(
        parsed_df.withColumn("customer_address", octet_length("customer_address"))
    )
    assert {line["file_id"] for line in lines} == set(range(len(texts) + 1))
    large_value_line = next(line for line in lines if line["file_id"] == len(texts) - 1)
    assert large_value_line["invoice_value"] == f"{'9' * 99_999}8{'0' * 99_997}.0"
    assert (lines[-1]["line_no"], lines[-1]["invoice_value"]) == (20_000, "7.0")
