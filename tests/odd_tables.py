"""Small input tables covering edge cases.

All names, addresses, replies and corrupted text in this module are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from billwright.schemas import STANDARD_COLUMNS, TABLE_SCHEMAS

START_TIME = datetime(2025, 1, 1, 22, tzinfo=timezone.utc)
NBSP = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"

FOLDERS = [
    "",
    "Acme invoices/",
    "Acme invoices/2025/",
    "INVOICES [old]/",
    "INVOICES old/",
    "O'Hara's/",
    "OHaras/",
    "007/",
    "Other/2025/",
    "_inbox/.deep/",
    "A folder name that is far too long, invoices north/",
    "50% #1+é/",
    "[]/",
    "A folder name that is far too long, invoices south/",
    " padded invoice /",
]
FILE_STEMS = [
    "scan1",
    "scan1",
    "scan2",
    "Acme Vet 1",
    "ACME-2",
    "o'hara 3",
    "GRÜNWALD",
    "grunwald",
    "acne_vet",
    "ohar",
    "_acme",
    ".acme",
    "",
    "blue moon",
    "blu_moon",
    "bluee moon 📦",
    "x",
]
FILE_EXTENSIONS = (
    [".txt"] * 6
    + [".pdf"] * 4
    + [".text", ".TXT", ".PDF", ".jpg", ".png", ".JPEG", ".eml", ".txt ", "pdf"]
)

TEXT_LINES = [
    "Acme Supplies Ltd",
    "ACME VET",
    "Grünwald GmbH",
    "GRÜNWALD",
    "OHara & Sons",
    "Harbour  Estate",
    "ſupplies",
    "12 Long Street",
    "",
    "",
    " ",
    NBSP,
    "Tel: 01 234",
    "Telephone (01) 5",
    "Phone:",
    "Fax: +9 9",
    "VAT Reg X1",
    "Email: a@b.example,",
    "e-mail c@d.example",
    "see:x@y.z",
    "Invoice Tel: 5",
    "Bill To: Corner Pharmacy",
    "Customer Information: Clinic Order 7",
    "Client: Payment",
    "INVOICE",
    "Invoice No.: 5",
    "Invoice # A/1",
    "inv77",
    "Date: 1/2/24",
    "DATE 3rd March, 2025",
    "Date: Sept 9th 25",
    "P.O. W1",
    "Purchase Order # 8",
    "Terms:",
    "Terms: Net 30",
    "QTY DESCRIPTION PRICE AMOUNT",
    "quantity item unit price disc amount",
    "Subtotal: €1,200.50",
    "Tax: 5",
    "GST 1",
    "hst:$2.5",
    "Amount Due: £3",
    "balance due 4,5",
    "Sub-total 6",
    "order\nref",
    "Purchase order",
    "Total before tax: 80",
    "Grand Total USD 95",
    "Private sale",
    "Batch: B-1",
    " lot no. é7",
    "Batch Number: 5",
    "Expiry Date: 01.02.2026",
    "Exp: Oct. 22, 2026",
    "Expiration",
    "Lot A Exp 3/27",
    "123",
    " 45 ",
    "1. First thing",
    "2 Gauze S1 4.50 9.00",
    "3 Swab 2.5mg Z0 1.115",
    "1.5 Cream 0.33",
    "4__Tape__wide 1,234.50",
    "5 Shirt XL",
    "6 XL",
    "7 a__b 1.2.3 4.5",
    f"8{NBSP}Pads{IDEOGRAPHIC_SPACE}2.00",
    "٣ Drops ٢.٥٠",
    "0 Free sample 0.00",
    "9 📦 Box 0.001\r",
    "12345678901234567890123 Pallet 98765432109876543210.995",
    "2 Fine 0.0024999999",
    "10\tx\t1.00\t2.00\t3.00 end",
]
CSV_HEADERS = [
    "qty",
    "qty",
    "description",
    "price",
    " Price ",
    "INVOICE_NUMBER",
    "invoice_date",
    "invoice_time",
    "batch",
    "extra",
    "",
    '"qty"',
    "Units",
    " Units",
    "Each",
    "Ref",
]
CSV_CELLS = [
    "1",
    "2",
    "4.50",
    " 4.50",
    "007",
    "",
    " ",
    "N/A",
    "nan",
    " null",
    '"NULL"',
    '"a,b"',
    '"say ""hi"""',
    '3" roll',
    '"two\nlines"',
    '"cr\r\nlf"',
    '"lone\rcr"',
    '"x"y"z',
    ' "padded"',
    "back\\slash\\",
    "é📦",
    "1/2/24",
    "2024-06-15",
    "9:5",
    '""',
    '"\n\n"',
    "#hash",
    '""""""',
    '"\\"""',
]
MALFORMED_CSV = [
    "",
    "qty",
    "```csv\n```",
    'qty\n"open',
    'a\n"b""',
    "a\n1,",
    "```\na,b\n1,2\n```",
]
JSON_VALUES = [
    '"text"',
    '"12"',
    '""',
    '":x"',
    '"a\\"b\\\\"',
    '"\\u00e9\\ud83d\\udce6"',
    '"{\\"k\\": 1}"',
    '"[1]"',
    '"null"',
    "12",
    "-0",
    "1.50",
    "1e2",
    "-2.5E-3",
    "123456789012345678901234567890123456789012",
    "null",
    "true",
    "false",
    "[]",
    "[1, 2]",
    '{"amount": 3}',
]
JSON_KEYS = [
    "invoice_number",
    "invoice_date",
    "vendor",
    "Vendor",
    "customer",
    "total_amount",
    "currency",
    "payment_terms",
    "description",
    "quantity",
    "unit_price",
    "amount",
    "batch",
    "end",
    "",
    "a.b",
    "v\\u0065ndor",
]
MALFORMED_JSON = [
    "",
    "{}",
    "[]",
    '[{"a": 1}]',
    "null",
    "12",
    '"x"',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": -Infinity}',
    '{"a": 01}',
    '{"a": 1.}',
    '{"a": .5}',
    '{"a": +1}',
    '{"a": 1,}',
    "{1: 2}",
    "{a: 1}",
    '{"a": 1} thanks',
    '{"a": 1}{"b": 2}',
    '{"a": 1},{"end":""}]',
    '{"a": 1}]',
    '{"a": "x\ny"}',
    '{"a": "\\x"}',
    '{"a": "open',
    '{"a": [1, 2',
    '{"a": tru}',
    '{"a": 1} // note',
    f'{{"a":{NBSP}1}}',
    '{"a": 1 2}',
    '{"a": "b" "c"}',
    '{"a": 1e}',
    '{"a": --1}',
    "Sorry, no.",
]
DATES = [
    "01.03.2024",
    "2/3/24",
    "31-3-2024",
    "2024.4.1",
    "30042024",
    "2024-06-15",
    "1.9.2024",
    "29.02.2023",
    "13/14/2025",
    "01.01.1899",
    "1.1.123",
    "2023-05-1",
    "on 5-6-2023 late",
    "120520231030",
    "99992023",
    "WEX 1/1/24",
    " nan ",
    "٠٣/٤/٢٠٢٤",
    "٠٣٠٤٢٠٢٤",
    "March 3",
    "0.0.2024",
    "1.1.2024\n2",
    "00.01.24",
]
TIMES = [
    "14:30",
    "9:5:7",
    "6:37 PM",
    "1/2/24 10:00",
    "Unknown 1:00",
    "123:456",
    "noon",
    "٣:٤٠",
]
AMOUNTS = [
    "1",
    "2",
    "2",
    "4.50",
    "4.50",
    "9.00",
    "9.01",
    "9.0101",
    "€22.5",
    "(0.9)",
    "-£1,000.25",
    "0",
    "450",
    "101.5",
    "999999999.9999",
    "1234567890",
    "1,23",
    "1.00001",
    "-(1)",
    "€-1",
    "1e3",
    "٣",
]
NULL_LIKE_VALUES = [None, "", "nan", "None", "NaN", "N/A", " null ", NBSP]
PRODUCTS = [
    "Gauze 5cm",
    "Gauze 5cm",
    "GAUZE  5cm",
    f"Gauze{NBSP}5cm\nBatch G1",
    "Gauze 5cm Batch: G-2 Expiry Date: 1.2.26",
    "Crème 30g",
    "Crème 30g batch",
    "Batch: only",
    "Rebatch batches batch:x",
]
MISSPELLED_PRODUCTS = [
    "Gauze 5c",
    "Gaze 6cm",
    "Gauze 📦cm",
    "Gz 5cm",
    "Creme 30g",
    "Crème 300 g",
    "auze 5cmm",
]
SHEET_NAMES = [
    None,
    "",
    " ",
    "???",
    "Sheet1",
    "Sheet1_1",
    "Sheet1_2",
    "A",
    "a",
    "A*",
    "[A]",
    "A_1",
    "A_Items",
    "A_Items_1",
    "A_1_Items",
    "A_1_1",
    "A_01",
    "📦" * 31 + "x",
    "📦" * 31 + "y",
]


def build_config_tables():
    name_rules = [
        ("acme_vet", "acme_vet"),
        ("acme", "acme"),
        ("o'hara", "o'hara"),
        ("grün4wald", "grünwald"),
        ("blue_moon", "blue_moon"),
        ("o'hara", "ohara"),
    ]
    content_rules = [
        ("acme", r"Acme Supplies"),
        ("acme_vet", r"Acme\s+Vet"),
        ("acme_vet", r"Harbour\s+Estate"),
        ("acme", r"Harbour\s+Estate"),
        ("o'hara", r"O'?Hara"),
        ("grün4wald", r"Grünwald"),
        ("blue_moon", r"never|supplies"),
        ("blue_moon", r"supplies"),
        ("dead", r"no such text"),
    ]
    rules = [("name", *rule) for rule in name_rules] + [
        ("content", *rule) for rule in content_rules
    ]
    common_columns = ["qty", "description", "price", "invoice_number", "invoice_date"]
    templates = [
        ("unknown", common_columns, False),
        ("acme", [*common_columns, "invoice_time", "batch"], True),
        ("o'hara", list(STANDARD_COLUMNS), False),
        ("acme_vet", [], True),
    ]
    headings = [
        ("acme", "Units", "qty"),
        ("acme", "Ref", "our_ref"),
        ("acme", "Ref", "your_ref"),
        ("acme", "qty", "qty"),
        ("unknown", "Each", "price"),
        ("unknown", "price", "price"),
    ]
    fields = [
        ("terms", r"Terms:\s*Net (\d+)"),
        ("terms", r"Terms:(.*)"),
        ("lot", r"lot (no)?"),
        ("none", r"(\$\$)"),
    ]

    def build_rows(table, values):
        return [
            dict(zip(TABLE_SCHEMAS[table], row, strict=True))
            for row in reversed(values)
        ]

    return {
        "supplier_rules": build_rows(
            "supplier_rules",
            [
                (n, supplier, target, pattern)
                for n, (target, supplier, pattern) in enumerate(rules)
            ],
        ),
        "supplier_templates": build_rows(
            "supplier_templates",
            [(supplier, f"On {{{supplier}}}", *rest) for supplier, *rest in templates],
        ),
        "heading_maps": build_rows(
            "heading_maps", [(n, *heading) for n, heading in enumerate(headings)]
        ),
        "column_notes": build_rows(
            "column_notes", [("qty", "how many"), ("price", "each, 'net'")]
        ),
        "field_patterns": build_rows(
            "field_patterns", [(n, *field) for n, field in enumerate(fields)]
        ),
    }


def _generate_text(rng):
    if rng.random() < 0.12:
        return rng.choice(
            [None, "", " \n", NBSP, "One line", "📦" * 12_000, "long " * 2_500]
        )
    return rng.choice(["\n", "\n", "\r\n"]).join(
        rng.choices(TEXT_LINES, k=rng.randint(1, 24))
    )


def _generate_csv_reply(rng):
    if rng.random() < 0.2:
        return rng.choice([None, None, *MALFORMED_CSV])
    num_columns = rng.randint(1, 7)
    records = [rng.choices(CSV_HEADERS, k=num_columns)]
    records += [
        rng.choices(CSV_CELLS, k=rng.choice([num_columns] * 20 + [1, num_columns + 1]))
        for _ in range(rng.randint(1, 4))
    ]
    body = rng.choice(["\n", "\n", "\r\n", "\r", f"\n {NBSP}\n"]).join(
        map(",".join, records)
    )
    return rng.choice(["{}", "{}\n", "\n```csv\n{}\n```\n", "{}\n```"]).format(body)


def _generate_json_object(rng, with_items):
    members = [
        f'"{rng.choice(JSON_KEYS)}" : {rng.choice(JSON_VALUES)}'
        for _ in range(rng.randint(0, 7))
    ]
    for _ in range(rng.choice([0, 1, 1, 1, 2]) if with_items else 0):
        elements = [
            rng.choice(
                [_generate_json_object(rng, False)] * 3
                + JSON_VALUES[:1]
                + [rng.choice(JSON_VALUES)]
            )
            for _ in range(rng.randint(0, 4))
        ]
        items_json = f"[{', '.join(elements)}]"
        members.append(
            f'"items": {rng.choice([items_json] * 6 + [json.dumps(items_json), rng.choice(JSON_VALUES)])}'
        )
    rng.shuffle(members)
    return "{" + ",\n".join(members) + "}"


def _generate_json_reply(rng):
    body = (
        rng.choice(MALFORMED_JSON)
        if rng.random() < 0.3
        else _generate_json_object(rng, True)
    )
    return rng.choice(
        [
            None,
            body,
            body,
            f"{NBSP}{body}\n",
            f"Here:\n```json\n{body}\n``` ok",
            f"```{body}",
        ]
    )


def _generate_model_calls(rng, files, generate_reply):
    delays = [
        timedelta(seconds=seconds)
        for seconds in (-0.000001, 0, 59.9, 59.9, 3600, 3600.000001, 90_000)
    ]
    calls = [
        {
            "file_id": file["file_id"],
            "replied_at": file["landed_at"] + rng.choice(delays),
            "reply": generate_reply(rng),
        }
        for file in [*files, {"file_id": 9999, "landed_at": START_TIME}]
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
    ]
    for reply_id, call in zip(rng.sample(range(10**6), len(calls)), calls, strict=True):
        call.update(
            reply_id=reply_id,
            call_error=rng.choice(["timeout", None]) if call["reply"] is None else None,
        )
    return calls


def _generate_pages(rng, files):
    def generate_page_text():
        return rng.choice([None, None, "", " \n", _generate_text(rng)])

    def generate_ocr_line():
        confidence = rng.choice([0.1, 0.7, 0.9, 0.9, 0.9, None, float("nan")])
        return rng.choice(
            [
                None,
                *[{"text": rng.choice([None, *TEXT_LINES]), "confidence": confidence}]
                * 9,
            ]
        )

    return [
        {
            "file_id": file_id,
            "page_no": page_no,
            "native_text": generate_page_text(),
            "backup_text": generate_page_text(),
            "ocr_lines": rng.choice(
                [None, [generate_ocr_line() for _ in range(rng.randint(0, 5))]]
            ),
            "vision_text": rng.choice([generate_page_text(), _generate_text(rng)]),
        }
        for file_id in [
            9999,
            *(file["file_id"] for file in files if not file["path"].endswith("txt")),
        ]
        for page_no in rng.sample(range(1, 12), rng.randint(0, 3))
    ]


def _generate_archive_lines(rng):
    def sample_value(choices):
        value = (
            rng.choice(choices) if rng.random() < 0.85 else rng.choice(NULL_LIKE_VALUES)
        )
        return f"\t{value}{NBSP}" if value and rng.random() < 0.1 else value

    def generate_line():
        choices_by_column = {
            **dict.fromkeys(STANDARD_COLUMNS, ["x"]),
            **dict.fromkeys(
                (
                    "qty",
                    "price",
                    "invoice_value",
                    "goods_value",
                    "vat_amount",
                    "total_amount",
                ),
                AMOUNTS,
            ),
            **dict.fromkeys(
                ("invoice_number", "our_ref"),
                [f"{prefix}{n}" for prefix in "nN" for n in range(12)],
            ),
            **dict.fromkeys(("invoice_date", "expiry_date"), DATES + DATES[:7] * 3),
            "supplier_type": [
                "acme",
                "acme",
                "Acme",
                "acme_vet",
                "acme vet",
                "o'hara",
                "unknown",
                "a/b" * 17,
                "??",
            ],
            "folder": ["In", "in"],
            "description": PRODUCTS * 20 + MISSPELLED_PRODUCTS,
            "discount": ["0", "10%", "100", "-999999999.9999"],
            "invoice_time": TIMES,
            "invoice_type": ["Invoice", "Credit", "REISSUE"],
            "account_number": ["c1", "C1", "C2"],
            "supplier_name": [
                f"{word} {n}" for word in ("Seller", "SELLER ") for n in range(40)
            ],
            "supplier_tel": ["12-34"] * 300 + [f"(01) 555 00{n}" for n in range(30)],
            "supplier_email": ["none given"] * 300
            + [f"Box{n}@mail.example" for n in range(15)],
            "vat_rate_percent": ["0", "13.5", "13.50%", "23"],
            "batch": ["b1", "B1", "B2"],
        }
        return {
            column: sample_value(choices)
            for column, choices in choices_by_column.items()
        }

    rows = []
    year_start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    for doc_id in rng.sample(range(-50, 2**40), 120):
        lines = {line_no: generate_line() for line_no in range(1, 7)}
        for run_no in rng.sample(range(1, 9), rng.choice([1, 1, 2, 3])):
            for line_no in rng.sample(sorted(lines), rng.randint(1, 5)):
                lines[line_no] = rng.choice(
                    [
                        lines[line_no],
                        {**lines[line_no], "vat": sample_value(["x", "y"])},
                        generate_line(),
                    ]
                )
                extracted_at = year_start + timedelta(
                    microseconds=rng.choice([-(10**10), -1, 0, 10**10])
                )
                key = {"doc_id": doc_id, "run_no": run_no, "line_no": line_no}
                rows.append(
                    {
                        **key,
                        "extracted_at": extracted_at,
                        "source_file": f"f{doc_id % 50}.pdf",
                        **lines[line_no],
                    }
                )
    return rows


def _generate_sheet_records(rng):
    def generate_invoice():
        items = rng.choices(
            [None, {}, {"description": "Gauze", "quantity": 2.0, "amount": 9.0}],
            k=rng.randint(0, 3),
        )
        return {
            "invoice_number": rng.choice(["A1", None]),
            "invoice_date": rng.choice(
                [
                    "2024-02-29",
                    "2024-12-30",
                    "2023-02-29",
                    "2024-1-5",
                    "2024-03-03\n",
                    None,
                ]
            ),
            "total_amount": rng.choice(
                [10.25, -3.5, 100.0, None, float("nan"), float("-inf")]
            ),
            "currency": rng.choice(["EUR", " eur", "€", "", None]),
            "payment_terms": rng.choice(
                [
                    " NET 30",
                    "7 days",
                    "net 1000",
                    "Net  5",
                    "End of Month",
                    "soon",
                    None,
                ]
            ),
            "items": rng.choice([items, items, None]),
        }

    return [
        {
            "record_id": record_id,
            "workbook_id": workbook_id,
            "sheet_name": rng.choice(SHEET_NAMES),
            "invoice": (
                None
                if workbook_id == 0
                else rng.choice(
                    [None, {"raw_text": "?"}, generate_invoice(), generate_invoice()]
                )
            ),
        }
        for record_id in rng.sample(range(10**6), 300)
        for workbook_id in [rng.randrange(8)]
    ]


def build_tables(seed):
    """Build all input tables as shuffled lists of rows, with duplicates where the table allows them."""
    rng = random.Random(seed)
    paths = sorted(
        {
            rng.choice(FOLDERS) + rng.choice(FILE_STEMS) + rng.choice(FILE_EXTENSIONS)
            for _ in range(500)
        }
    )
    files = [
        {
            "file_id": file_id,
            "path": path,
            "modified_at": (
                modified_at := START_TIME + timedelta(minutes=rng.randrange(3000))
            ),
            "landed_at": modified_at
            + timedelta(seconds=rng.choice([-5, 60, 86_400, 86_400.000001, 10**7])),
            "supplier_hint": rng.choice([None, None, None, "", " ", "unknown", "acme"]),
            "text": _generate_text(rng),
            "content": rng.choice(
                [None, b"", *[rng.randbytes(rng.randint(1, 200))] * 4]
            ),
        }
        for file_id, path in zip(
            rng.sample(range(-20, 9000), len(paths)), paths, strict=True
        )
    ]

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    return {
        **build_config_tables(),
        "invoice_files": rng.sample(files, len(files)),
        "page_reads": add_duplicates(_generate_pages(rng, files)),
        "csv_replies": add_duplicates(
            _generate_model_calls(rng, files, _generate_csv_reply)
        ),
        "json_replies": add_duplicates(
            _generate_model_calls(rng, files, _generate_json_reply)
        ),
        "supplier_labels": [
            {
                "file_id": file["file_id"],
                "supplier_type": rng.choice(["acme", "unknown"]),
            }
            for file in files[::2]
        ],
        "extracted_lines": add_duplicates(_generate_archive_lines(rng)),
        "sheet_records": _generate_sheet_records(rng),
    }


def build_config_only_tables():
    """Build the config tables and leave all other tables empty."""
    return {**{name: [] for name in TABLE_SCHEMAS}, **build_config_tables()}
