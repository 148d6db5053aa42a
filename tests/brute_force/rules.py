"""Line-by-line reference implementation of the rule-based invoice parser."""

import re
from decimal import ROUND_HALF_UP, Decimal, localcontext
from functools import cache
from itertools import dropwhile, groupby, pairwise, takewhile
from types import SimpleNamespace

from billwright.schemas import ITEM_COLUMNS
from tests.brute_force.documents import by_content
from tests.brute_force.text import extract_first_group, strip
from tests.support import group_by_key

# Unoptimized patterns, defined independently of the library's so that tests can catch bugs in its regexes.
EMAIL_PATTERN = r"([^\s,]+@[^\s,]+\.[^\s,]+)"
_PHONE_PATTERN = r":?\s*([0-9+()\s-]+)"
_CUSTOMER_LABEL_PATTERN = (
    r"(?:Customer|Client|Bill To|Ship To|Deliver To|Sold To|Recipient)"
)
_IDENTIFIER_PATTERN = r"(?:\s*:|\.)?\s*([A-Za-z0-9/-]+)"
_MONTH_PATTERN = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]*"
_DAY = r"\d{1,2}(?:st|nd|rd|th)?"
_YEAR = r"[\s,]*\d{2,4}"
_AMOUNT_PATTERN = r":?\s*(?:£|\$|€|USD|GBP|EUR)?\s*(\d+(?:,\d+)*(?:\.\d+)?)"
_EXPIRY_LABEL_PATTERN = r"(?:Expiry|Expiration|Exp|Expiry Date|Expiration Date)[\s.:]*"
RULES = SimpleNamespace(
    telephone=[label + _PHONE_PATTERN for label in ("Tel(?:ephone)?", "Phone", "T")],
    fax=[label + _PHONE_PATTERN for label in ("Fax", "F")],
    customer=[
        _CUSTOMER_LABEL_PATTERN
        + r"(?:\s*:|\s+Information\s*:)?(.*?)(?=Invoice\s|Date\s|Order\s|Delivery|Payment)",
        _CUSTOMER_LABEL_PATTERN + r"[:\s]*([^\n]+(?:\n[^\n]+){0,5})",
    ],
    invoice_number=[
        r"Invoice\s*(?:#|No|Number|Reference)" + _IDENTIFIER_PATTERN,
        r"Invoice:?\s*([A-Za-z0-9/-]+)",
        r"INV(?:OICE)?\s*(?:#|No|Number)?" + _IDENTIFIER_PATTERN,
    ],
    invoice_date=[
        rf"Date:?\s*({pattern})"
        for pattern in (
            r"\d{1,2}[/.-]\d{1,2}[/.-]\d{2,4}",
            rf"{_DAY}\s+{_MONTH_PATTERN}{_YEAR}",
            rf"{_MONTH_PATTERN}\s+{_DAY}{_YEAR}",
        )
    ],
    po_number=[
        r"(?:Purchase\s*Order|PO|P\.O\.|Order)\s*(?:#|No|Number|Reference)?"
        + _IDENTIFIER_PATTERN
    ],
    subtotal=["(?:Sub[- ]?total|Total before tax)" + _AMOUNT_PATTERN],
    tax=["(?:VAT|Tax|GST|HST)" + _AMOUNT_PATTERN],
    total=["(?:Total|Grand Total|Amount Due|Balance Due)" + _AMOUNT_PATTERN],
    item_headings=[
        r"(?:QTY\s+DESCRIPTION\s+(?:UNIT\s+)?PRICE|(?:QTY|QUANTITY)\s+ITEM\s+(?:UNIT\s+)?PRICE(?:\s+DISC)?)\s+AMOUNT"
    ],
    quantity=[r"^(\d+(?:\.\d+)?)\s", r"^(\d+)__"],
    batch=[r"(?:Batch|Lot)(?:\s+No)?[\s.:]*([\w-]+)"],
    expiry=[
        _EXPIRY_LABEL_PATTERN + r"([\d/.-]+)",
        rf"{_EXPIRY_LABEL_PATTERN}({_MONTH_PATTERN}[\s.]*\d{{1,2}}{_YEAR})",
    ],
)


def _texts(data):
    return [
        (file.file_id, file.text)
        for file in data.invoice_files
        if file.text is not None
    ]


def email(text):
    return extract_first_group(
        text,
        [
            label + EMAIL_PATTERN
            for label in (r"Email:?\s*", r"E-?mail:?\s*", r"E:?\s*", "")
        ],
    )


def _extract_supplier(text):
    lines = [strip(line) for line in strip(text).split("\n")]
    address = takewhile(
        lambda line: line and not re.search("Tel:|Fax:|Email:", line),
        lines[1:6] or lines,
    )
    return {
        "supplier_name": lines[0],
        "supplier_address": ", ".join(address),
        "supplier_tel": extract_first_group(text, RULES.telephone),
        "supplier_fax": extract_first_group(text, RULES.fax),
        "supplier_email": email(text),
    }


def _extract_customer(text):
    find_header_marker = re.compile("INVOICE|Invoice|Date:").search
    lines = strip(text).split("\n")
    anchors = [
        i for i, line in enumerate(lines) if re.search("Email:|Fax:|Tel:|VAT Reg", line)
    ]
    anchors += [i for i, line in enumerate(lines) if i >= 4 and not strip(line)]
    anchor = [*anchors, -1][0]
    block = strip("\n".join(lines[anchor + 1 :]))
    if not block or find_header_marker(lines[anchor]):
        block = extract_first_group(text, RULES.customer)
    name, *address_lines = map(strip, block.split("\n"))
    return {
        "customer_name": name,
        "customer_address": ", ".join(filter(None, address_lines)),
        "bounded_address": ", ".join(
            takewhile(
                lambda line: not find_header_marker(line), filter(None, address_lines)
            )
        ),
    }


def _extract_header(text):
    return {
        name: extract_first_group(text, getattr(RULES, name))
        for name in ("invoice_number", "invoice_date", "po_number")
    }


def _extract_totals(text):
    return {
        name: extract_first_group(text, getattr(RULES, name))
        for name in ("subtotal", "tax", "total")
    }


def _find_item_section(text):
    def is_section_start(line):
        return len(line.split()) >= 3 and line.split()[0][0].isdecimal()

    numbered_lines = enumerate(strip(text).split("\n"), 1)
    segments = groupby(
        numbered_lines, lambda pair: bool(re.search("TOTAL|VAT", pair[1].upper()))
    )
    candidates = [
        list(dropwhile(lambda pair: not is_section_start(pair[1]), lines))
        for is_totals, lines in segments
        if not is_totals
    ]
    return next((candidate for candidate in candidates if len(candidate) >= 2), [])


def _split_item_entries(text):
    lines = [line for _, line in _find_item_section(text)]
    header_ends = [
        i
        for i, line in enumerate(lines, 1)
        if re.search("|".join(RULES.item_headings), line.upper())
    ]
    lines = lines[[*header_ends, 0][0] :]
    starts = [
        i
        for i, line in enumerate(lines)
        if strip(line)[:1].isdecimal() and not strip(line).isdecimal()
    ]
    return [
        strip("\n".join(lines[start:end]))
        for start, end in pairwise([*starts, len(lines)])
    ]


def multiply_decimal_strings(left, right):
    with localcontext(prec=1000):
        return f"{(Decimal(left) * Decimal(right)).quantize(Decimal('0.01'), ROUND_HALF_UP):f}".removesuffix(
            "0"
        )


def _parse_item_entry(entry):
    line = strip(entry.split("\n")[0])
    qty = extract_first_group(line, RULES.quantity, 0)
    if not qty:
        return {}
    rest = line.partition("__")[2] if "__" in line else line[len(qty) :]
    parts = re.split(r"(\d+\.\d+)", rest)
    amounts = parts[1::2][-2:]
    label = strip("".join(parts[: len(parts) - 2 * len(amounts)]))
    if len(amounts) == 1:
        amounts.append(multiply_decimal_strings(qty, amounts[0]))
    price, value = amounts or ("", "")
    vat = extract_first_group(label, [r"\s([A-Z][0-9A-Z])\Z"], 0)
    description = strip(label.removesuffix(vat))
    return {
        "qty": qty,
        "description": description,
        "vat": vat,
        "price": price,
        "invoice_value": value,
    }


def _extract_batch_expiry(entry):
    def find_first_match(patterns):
        return next(
            filter(
                None,
                (extract_first_group(line, patterns) for line in entry.split("\n")[1:]),
            ),
            "",
        )

    fields = {
        "batch": find_first_match(RULES.batch),
        "expiry_date": find_first_match(RULES.expiry),
    }
    return fields if any(fields.values()) else {}


def _map_texts(data, extract_fields):
    return [
        {"file_id": file_id, **extract_fields(text)} for file_id, text in _texts(data)
    ]


def _map_entries(data, extract_fields):
    return [
        {"file_id": file_id, "entry_no": entry_no, **extract_fields(entry)}
        for file_id, text in _texts(data)
        for entry_no, entry in enumerate(_split_item_entries(text), 1)
        if extract_fields(entry)
    ]


def supplier_contact_block(data):
    return _map_texts(data, _extract_supplier)


def customer_block(data):
    return _map_texts(data, _extract_customer)


def invoice_header_fields(data):
    return _map_texts(data, _extract_header)


def invoice_total_fields(data):
    return _map_texts(data, _extract_totals)


def item_sections(data):
    for file_id, text in _texts(data):
        if section := dict(_find_item_section(text)):
            bounds = {"first_line": min(section), "last_line": max(section)}
            yield {"file_id": file_id, **bounds, "section": "\n".join(section.values())}


def item_entries(data):
    return _map_entries(
        data, lambda entry: {"entry": entry, "line_count": entry.count("\n") + 1}
    )


def item_lines(data):
    return _map_entries(data, _parse_item_entry)


def item_batch_expiry(data):
    return _map_entries(data, _extract_batch_expiry)


@cache
def parse_invoices_by_rules(data):
    rows = []
    for file_id, text in _texts(data):
        invoice = {
            "file_id": file_id,
            **_extract_supplier(text),
            **_extract_customer(text),
            **_extract_header(text),
            **_extract_totals(text),
        }
        del invoice["bounded_address"]
        items = list(
            filter(
                None,
                (
                    _parse_item_entry(entry) | _extract_batch_expiry(entry)
                    for entry in _split_item_entries(text)
                ),
            )
        )
        for line_no, item in enumerate(items or [{}], 1):
            rows.append(
                {
                    **invoice,
                    "line_no": line_no,
                    **dict.fromkeys(ITEM_COLUMNS, ""),
                    **item,
                }
            )
    return rows


def configured_field_values(data):
    patterns_by_field = group_by_key(
        sorted(data.field_patterns, key=lambda row: row.pattern_id),
        lambda row: row.field_name,
    )
    for file_id, text in _texts(data):
        for name, patterns in patterns_by_field.items():
            for first_match in [
                row for row in patterns if re.search(row.pattern, text, re.IGNORECASE)
            ][:1]:
                value = extract_first_group(text, [first_match.pattern])
                yield {
                    "file_id": file_id,
                    "field_name": name,
                    "pattern_id": first_match.pattern_id,
                    "value": value,
                }


def rule_field_coverage(data):
    supplier_by_file = {
        file_id: by_content(data, text)[0] for file_id, text in _texts(data)
    }
    for supplier_type, rows in group_by_key(
        parse_invoices_by_rules(data), lambda row: supplier_by_file[row["file_id"]]
    ).items():
        checks = {
            "with_items": ("qty", "."),
            "with_batch": ("batch", "."),
            "with_number": ("invoice_number", "[0-9]"),
            "with_date": ("invoice_date", "."),
            "with_total": ("total", "."),
            "file_count": ("qty", ""),
        }
        yield {
            "supplier_type": supplier_type,
            "item_count": sum(bool(row["qty"]) for row in rows),
            "priced_item_count": sum(bool(row["price"]) for row in rows),
            **{
                name: len(
                    {row["file_id"] for row in rows if re.search(pattern, row[column])}
                )
                for name, (column, pattern) in checks.items()
            },
        }
