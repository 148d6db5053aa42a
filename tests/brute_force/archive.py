"""Reference implementations for cleaning and validating archived lines, and for workbook layout."""

import re
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import count

from billwright.schemas import INVOICE_FIELDS, ITEM_FIELDS, STANDARD_COLUMNS
from tests.brute_force.replies import expected_columns
from tests.brute_force.text import (
    edit_distance,
    sheet_name,
    title,
    standardize_date,
    standardize_time,
    standardize_date_and_time,
)
from tests.support import group_by_key


def _deduplicate_lines(data):
    return {
        (row.doc_id, row.run_no, row.line_no): row for row in data.extracted_lines
    }.values()


def _current(data):
    rows_by_doc = group_by_key(_deduplicate_lines(data), lambda row: row.doc_id)
    latest_runs = {
        doc_id: max(row.run_no for row in rows) for doc_id, rows in rows_by_doc.items()
    }
    return [
        row for row in _deduplicate_lines(data) if row.run_no == latest_runs[row.doc_id]
    ]


def _key(row):
    return {"doc_id": row.doc_id, "line_no": row.line_no}


def normalize_invoice_dates(data):
    return [
        {
            **_key(r),
            "run_no": r.run_no,
            "invoice_date": standardize_date(r.invoice_date),
        }
        for r in _deduplicate_lines(data)
    ]


def normalize_invoice_times(data):
    return [
        {
            **_key(r),
            "run_no": r.run_no,
            "invoice_time": standardize_time(r.invoice_time),
        }
        for r in _deduplicate_lines(data)
    ]


@cache
def clean_extracted_lines(data):
    lines = []
    for row in _current(data):
        supplier_type = row.supplier_type or "unknown"
        raw_values = {
            name: getattr(row, name) for name in expected_columns(data, supplier_type)
        }
        values = {
            name: (
                ""
                if raw_values.get(name) in (None, "nan", "None")
                else raw_values[name]
            )
            for name in STANDARD_COLUMNS
        }
        lineage = {"supplier_type": supplier_type, "source_file": row.source_file}
        lines.append({**_key(row), **lineage, **standardize_date_and_time(values)})
    return lines


def fill_batch_expiry(data):
    fill_enabled = {
        template.supplier_type: template.fill_from_description
        for template in data.supplier_templates
    }
    patterns = {
        "batch": r"Batch:?\s*([A-Za-z0-9-]+)",
        "expiry_date": r"Expiry Date:?\s*(\d\d?[./-]\d\d?[./-]\d{2,4})",
    }
    for row in _current(data):
        extracted = {
            name: next(iter(re.findall(pattern, row.description or "")), None)
            for name, pattern in patterns.items()
            if fill_enabled.get(row.supplier_type, fill_enabled["unknown"])
            and not getattr(row, name)
        }
        original = {
            name: getattr(row, name)
            for name in ("supplier_type", "description", *patterns)
        }
        yield {**_key(row), **original, **extracted, "filled": any(extracted.values())}


def validate_invoice_lines(data):
    required = (
        "product",
        "qty",
        "price",
        "invoice_value",
        "invoice_number",
        "invoice_date",
    )
    for line in data.sql("typed_invoice_lines"):
        problems = [f"no_{name}" for name in required if line[name] is None]
        if None not in (line["qty"], line["price"], line["invoice_value"]):
            expected_value = (
                Fraction(line["qty"])
                * Fraction(line["price"])
                * (100 - Fraction(line["discount"] or 0))
                / 100
            )
            if abs(expected_value - Fraction(line["invoice_value"])) > Fraction(1, 100):
                problems.append("value_mismatch")
        if (
            line["expiry_date"]
            and line["invoice_date"]
            and line["expiry_date"] < line["invoice_date"]
        ):
            problems.append("expired")
        yield from (
            {"doc_id": line["doc_id"], "line_no": line["line_no"], "problem": problem}
            for problem in problems
        )


def find_nearest_common_spellings(counts):
    common_spellings = [
        (product, line_count, Counter(product))
        for product, line_count in counts.items()
        if line_count >= 10
    ]
    for product, line_count in counts.items():
        char_counts = Counter(product)
        ranked = sorted(
            (edit_distance(product, candidate), -candidate_count, candidate)
            for candidate, candidate_count, candidate_char_counts in common_spellings
            if candidate_count >= 10 * line_count
            and abs(len(candidate) - len(product)) <= 2
            if (char_counts - candidate_char_counts).total() <= 2
        )
        for distance, negated_count, candidate in ranked[:1]:
            if distance <= 2:
                yield {
                    "product": product,
                    "line_count": line_count,
                    "matched_product": candidate,
                    "matched_count": -negated_count,
                    "distance": distance,
                }


def product_spelling_matches(data):
    products = [line["product"] for line in data.sql("typed_invoice_lines")]
    return find_nearest_common_spellings(Counter(filter(None, products)))


def export_lines_by_supplier(data):
    for supplier_type, lines in group_by_key(
        clean_extracted_lines(data), lambda line: line["supplier_type"]
    ).items():
        yield {
            "supplier_type": supplier_type,
            "sheet_name": sheet_name(title(supplier_type.replace("_", " "))),
            "line_count": len(lines),
            "document_count": len({line["doc_id"] for line in lines}),
            "file_name_count": len({line["source_file"] for line in lines}),
        }


def _enumerate_items(record):
    return [
        (n, item)
        for n, item in enumerate((record.invoice or {}).get("items") or [], 1)
        if item is not None
    ]


def _resolve_sheet_names(data):
    used_names = set()

    def reserve_unique_name(workbook_id, base_name):
        candidates = (f"{base_name}_{n}" if n else base_name for n in count())
        name = next(
            name for name in candidates if (workbook_id, name) not in used_names
        )
        used_names.add((workbook_id, name))
        return name

    sorted_records = sorted(data.sheet_records, key=lambda record: record.record_id)
    for (workbook_id, raw_name), records in group_by_key(
        sorted_records, lambda r: (r.workbook_id, r.sheet_name)
    ).items():
        summary_sheet = reserve_unique_name(workbook_id, sheet_name(raw_name))
        items_sheet = (
            reserve_unique_name(workbook_id, summary_sheet + "_Items")
            if any(map(_enumerate_items, records))
            else None
        )
        yield records, {
            "first_record_id": records[0].record_id,
            "workbook_id": workbook_id,
            "sheet_name": raw_name,
            "clean_name": sheet_name(raw_name),
            "summary_sheet": summary_sheet,
            "items_sheet": items_sheet,
        }


def assign_sheet_names(data):
    return [names for _, names in _resolve_sheet_names(data)]


def export_nested_workbooks(data):
    for records, names in _resolve_sheet_names(data):
        for index, record in enumerate(records):
            for item_no, item in (
                [(0, dict.fromkeys(ITEM_FIELDS)), *_enumerate_items(record)]
                if record.invoice
                else []
            ):
                yield {
                    "record_id": record.record_id,
                    "item_no": item_no,
                    "workbook_id": record.workbook_id,
                    "sheet": names["items_sheet" if item_no else "summary_sheet"],
                    "invoice_index": index,
                    **{
                        name: record.invoice[name]
                        for name in (*INVOICE_FIELDS, "raw_text")
                    },
                    **item,
                }
