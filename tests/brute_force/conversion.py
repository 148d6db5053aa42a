"""Reference implementations of the conversion and audit jobs, processing one file at a time."""

import re
from collections import Counter
from functools import cache

from billwright.schemas import STANDARD_COLUMNS
from tests.brute_force.archive import clean_extracted_lines
from tests.brute_force.documents import by_content, by_name, texts
from tests.brute_force.replies import (
    get_csv_table,
    expected_columns,
    json_reply_items,
    recency,
)
from tests.brute_force.rules import parse_invoices_by_rules
from tests.brute_force.text import (
    SCANNED_EXTENSIONS,
    file_name,
    has_extension,
    is_scanned,
    sheet_name,
    strip,
    title,
    top_folder,
    standardize_date_and_time,
)
from tests.support import group_by_key


def _group_by_file(rows):
    return group_by_key(rows, lambda row: row["file_id"])


def _get_paths_by_file_id(data):
    return {file.file_id: file.path for file in data.invoice_files}


def _conform_file_lines(data, file, supplier_type):
    _, _, header, rows = get_csv_table(data, file.file_id)
    headings = [strip(heading).lower() for heading in header]
    column_indices = {
        name: headings.index(name)
        for name in expected_columns(data, supplier_type)
        if name in headings
    }
    for line_no, row in enumerate(rows, 1):
        values = {
            name: row[column_indices[name]] if name in column_indices else ""
            for name in STANDARD_COLUMNS
        }
        yield {
            "file_id": file.file_id,
            "line_no": line_no,
            **standardize_date_and_time(values),
        }


@cache
def conform_reply_lines(data):
    file_suppliers = [(file, by_name(data, file)) for file, _, _ in texts(data)]
    return [
        {**line, "supplier_type": supplier}
        for file, supplier in file_suppliers
        for line in _conform_file_lines(data, file, supplier)
    ]


def settle_invoice_headers(data):
    header_columns = sorted(
        {*STANDARD_COLUMNS[7:28]} - {"vat_code", "vat_rate_percent"}
    )

    def clean_value(line, name):
        return (
            ""
            if strip(line[name]).lower() in ("nan", "none", "null", "n/a")
            else strip(line[name])
        )

    for lines in _group_by_file(conform_reply_lines(data)).values():
        value_counts = {
            name: Counter(filter(None, (clean_value(line, name) for line in lines)))
            for name in header_columns
        }
        most_common = {
            name: max(value_counts[name], key=value_counts[name].get, default="")
            for name in header_columns
        }
        for line in lines:
            yield {
                "file_id": line["file_id"],
                "line_no": line["line_no"],
                **{
                    name: clean_value(line, name) or most_common[name]
                    for name in header_columns
                },
                "filled": [
                    name
                    for name in header_columns
                    if most_common[name] and not clean_value(line, name)
                ],
                "conflicts": [
                    name
                    for name in header_columns
                    if clean_value(line, name) not in ("", most_common[name])
                ],
            }


def extract_canonical_lines(data):
    for file in data.invoice_files:
        if file.text:
            yield from _conform_file_lines(data, file, by_content(data, file.text)[0])


def _deduplicate_by_file_name(data, scope):
    """Return (top folder, line) pairs, keeping the scanned file with the greatest path per ``scope(path)`` and name."""
    paths = _get_paths_by_file_id(data)
    lines_with_paths = [
        (paths[line["file_id"]], line) for line in conform_reply_lines(data)
    ]
    path_by_key = {
        (scope(path), file_name(path)): path
        for path in sorted({p for p, _ in lines_with_paths if is_scanned(p)})
    }
    retained_paths = set(path_by_key.values())
    return [
        (top_folder(path), {**line, "source_file": file_name(path)})
        for path, line in lines_with_paths
        if path in retained_paths
    ]


def convert_invoice_tree(data):
    for _, line in _deduplicate_by_file_name(data, lambda path: ""):
        yield {**line, "sheet_name": title(line["supplier_type"].replace("_", " "))}


def convert_folders_to_sheets(data):
    def to_sheet_name(folder):
        unquoted = folder.replace("'", "")
        return sheet_name(unquoted if len(unquoted) <= 31 else unquoted[:28] + "...")

    lines = [
        (folder, line)
        for folder, line in _deduplicate_by_file_name(data, top_folder)
        if folder
    ]
    folder_by_sheet = {
        to_sheet_name(folder): folder
        for folder in sorted({folder for folder, _ in lines})
    }
    for folder, line in lines:
        if folder_by_sheet[to_sheet_name(folder)] == folder:
            yield {**line, "top_folder": folder, "sheet_name": to_sheet_name(folder)}


def export_supplier_folders(data):
    for folder, line in _deduplicate_by_file_name(data, top_folder):
        if "invoice" in folder.lower():
            yield {
                **line,
                "top_folder": folder,
                "sheet_name": title(line["supplier_type"]),
            }


def union_line_sources(data):
    paths = _get_paths_by_file_id(data)
    null_defaults = dict.fromkeys(
        ("supplier_type", *STANDARD_COLUMNS, "po_number", "subtotal", "tax", "total")
    )
    sources = {
        "model": conform_reply_lines,
        "rules": parse_invoices_by_rules,
        "archive": clean_extracted_lines,
    }
    for origin, get_lines in sources.items():
        for line in map(dict, get_lines(data)):
            source_id = line.pop("doc_id" if origin == "archive" else "file_id")
            lineage = {
                "origin": origin,
                "source_id": source_id,
                "source_file": file_name(paths.get(source_id, "")),
            }
            yield {**null_defaults, **lineage, **line}


def first_working_extractor(data):
    fallback_chain = {
        "csv": _group_by_file(
            line
            for line in conform_reply_lines(data)
            if line["qty"] or line["description"]
        ),
        "json": _group_by_file(json_reply_items(data)),
        "rules": _group_by_file(
            line for line in parse_invoices_by_rules(data) if line["qty"]
        ),
    }
    for file_id in _get_paths_by_file_id(data):
        name, lines = next(
            (
                (name, by_file[file_id])
                for name, by_file in fallback_chain.items()
                if by_file[file_id]
            ),
            ("none", []),
        )
        invoice_number = next(
            filter(None, (line["invoice_number"] for line in lines)), None
        )
        yield {
            "file_id": file_id,
            "extractor": name,
            "line_count": len(lines),
            "invoice_number": invoice_number,
        }


def resume_pending_requests(data):
    calls_by_file = group_by_key(
        sorted(data.csv_replies, key=recency), lambda call: call.file_id
    )
    for file, _, _ in texts(data):
        status, attempts = (
            get_csv_table(data, file.file_id)[1],
            calls_by_file[file.file_id],
        )
        if status != "ok":
            yield {
                "file_id": file.file_id,
                "reason": status,
                "attempt_count": len({call.reply_id for call in attempts}),
                "last_error": attempts[-1].call_error if attempts else None,
            }


def file_outcome_audit(data):
    ids_with_text = {file.file_id for file, _, _ in texts(data)}
    winner_ids = {
        line["source_file"]: line["file_id"] for line in convert_invoice_tree(data)
    }
    for file in data.invoice_files:
        call, status, _, rows = get_csv_table(data, file.file_id)
        winner_id = winner_ids.get(file_name(file.path))
        checks = {
            "unsupported": has_extension(file, *SCANNED_EXTENSIONS),
            "not_scanned": is_scanned(file.path),
            "no_text": file.file_id in ids_with_text,
            "no_reply": call is not None,
            "bad_reply": status == "ok",
            "overwritten": winner_id == file.file_id,
        }
        outcome = next(
            (name for name, passed in checks.items() if not passed), "converted"
        )
        yield {
            "file_id": file.file_id,
            "outcome": outcome,
            "winner_id": winner_id if outcome == "overwritten" else None,
            "line_count": len(rows) if outcome in ("converted", "overwritten") else 0,
        }


def rule_model_agreement(data):
    rule_lines_by_file = _group_by_file(parse_invoices_by_rules(data))
    for file_id, model_lines in _group_by_file(conform_reply_lines(data)).items():
        if file_id in rule_lines_by_file:
            extractions = (model_lines, rule_lines_by_file[file_id])
            model_counts, rule_counts = (
                Counter((strip(x["qty"]), strip(x["price"])) for x in lines if x["qty"])
                for lines in extractions
            )
            invoice_numbers = {
                strip(lines[0]["invoice_number"]).lower() for lines in extractions
            }
            yield {
                "file_id": file_id,
                "supplier_type": model_lines[0]["supplier_type"],
                "model_lines": model_counts.total(),
                "rule_lines": rule_counts.total(),
                "matched_lines": (model_counts & rule_counts).total(),
                "same_number": (
                    None if "" in invoice_numbers else len(invoice_numbers) == 1
                ),
            }


def stream_rule_lines(data):
    paths = _get_paths_by_file_id(data)
    return [
        {**line, "source_file": file_name(paths[line["file_id"]])}
        for line in parse_invoices_by_rules(data)
    ]


def stream_reply_lines(data):
    return [
        {**line, "reply_id": get_csv_table(data, line["file_id"])[0].reply_id}
        for line in conform_reply_lines(data)
    ]


def verify_lines_against_text(data):
    def extract_numbers(text):
        return {
            number.replace(",", "")
            for number in re.findall("[0-9]+(?:[.,][0-9]+)*", text)
        }

    texts_by_file = {
        file.file_id: (source, text, extract_numbers(text))
        for file, source, text in texts(data)
    }
    for line in conform_reply_lines(data):
        source, text, source_numbers = texts_by_file[line["file_id"]]
        numeric_columns = (
            "qty",
            "price",
            "invoice_value",
            "goods_value",
            "vat_amount",
            "total_amount",
        )
        unmatched_columns = [
            name
            for name in numeric_columns
            if not extract_numbers(line[name])
            or extract_numbers(line[name]) - source_numbers
        ]
        unmatched_columns += [
            name
            for name in ("invoice_number", "account_number", "batch")
            if strip(line[name]) not in text
        ]
        for name in unmatched_columns:
            if strip(line[name]):
                cell_key = {
                    "file_id": line["file_id"],
                    "line_no": line["line_no"],
                    "column_name": name,
                }
                yield {**cell_key, "value": line[name], "source": source}
