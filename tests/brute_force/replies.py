"""Reference reply parsers: a character-level state machine for CSV and the standard library for JSON."""

import json
from collections import Counter
from functools import cache

from billwright.functions.csv_text import NA_VALUES
from billwright.schemas import INVOICE_FIELDS, ITEM_FIELDS
from tests.brute_force.documents import by_name, get_image_transcript
from tests.brute_force.text import is_image, strip
from tests.support import group_by_key


def recency(call):
    return call.replied_at, call.reply_id


def current(calls):
    calls_by_file = group_by_key(calls, lambda call: call.file_id)
    return {
        file_id: max(
            (call for call in file_calls if call.reply is not None),
            key=recency,
            default=None,
        )
        for file_id, file_calls in calls_by_file.items()
    }


def expected_columns(data, supplier_type):
    templates = {
        template.supplier_type: template.expected_columns
        for template in data.supplier_templates
    }
    return templates.get(supplier_type, templates["unknown"])


def parse_csv_reply(reply):
    """Parse a CSV reply and return (status, records)."""
    body = strip(reply).removeprefix("```csv\n").removesuffix("\n```")
    records = []
    fields = [""]
    raw_record = ""
    state = "start"
    for character in body + "\n":
        raw_record += character
        if state == "quoted":
            state = "closing" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closing" else ""
            state = "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character in "\r\n":
            records += [fields] if strip(raw_record) else []
            fields, raw_record, state = [""], "", "start"
        else:
            fields[-1], state = fields[-1] + character, "plain"
    if state == "quoted":
        return "open_quote", []
    if len(records) < 2:
        return "no_rows", []
    return (
        ("long_record", [])
        if max(map(len, records)) > len(records[0])
        else ("ok", records)
    )


@cache
def csv_tables(data):
    """Map each file ID to its latest reply, parse status, header and rows.

    NA values become empty strings, and short rows are padded to the header length.
    """
    tables = {}
    for file_id, call in current(data.csv_replies).items():
        status, records = parse_csv_reply(call.reply) if call else ("no_reply", [])
        header, *rows = records or [[]]
        rows = [["" if cell in NA_VALUES else cell for cell in row] for row in rows]
        rows = [row + [""] * (len(header) - len(row)) for row in rows]
        tables[file_id] = (call, status, header, rows)
    return tables


def get_csv_table(data, file_id):
    return csv_tables(data).get(file_id, (None, "never_sent", [], []))


def csv_reply_status(data):
    for file_id, (call, status, _, rows) in csv_tables(data).items():
        yield {
            "file_id": file_id,
            "reply_id": call and call.reply_id,
            "status": status,
            "record_count": len(rows),
        }


def csv_reply_cells(data):
    for file_id, (_, _, header, rows) in csv_tables(data).items():
        for line_no, row in enumerate(rows, 1):
            for column_no, (heading, value) in enumerate(
                zip(header, row, strict=True), 1
            ):
                yield {
                    "file_id": file_id,
                    "line_no": line_no,
                    "column_no": column_no,
                    "heading": heading,
                    "value": value,
                }


def map_supplier_headings(data):
    mappings = group_by_key(
        sorted(data.heading_maps, key=lambda row: row.map_id),
        lambda row: row.supplier_type,
    )
    for file in data.invoice_files:
        supplier_type = by_name(data, file)
        column_map = {
            row.heading: row.column_name
            for row in mappings[supplier_type] or mappings["unknown"]
        }
        _, _, header, rows = get_csv_table(data, file.file_id)
        for line_no, row in enumerate(rows, 1):
            cells = [
                cell
                for cell in zip(map(strip, header), row, strict=True)
                if cell[0] in column_map
            ]
            for name, ((heading, value), *_) in group_by_key(
                cells, lambda cell, column_map=column_map: column_map[cell[0]]
            ).items():
                yield {
                    "file_id": file.file_id,
                    "line_no": line_no,
                    "column_name": name,
                    "supplier_type": supplier_type,
                    "heading": heading,
                    "value": value,
                }


def reply_column_drift(data):
    parsed_files = [
        file
        for file in data.invoice_files
        if get_csv_table(data, file.file_id)[1] == "ok"
    ]
    for supplier_type, files in group_by_key(
        parsed_files, lambda file: by_name(data, file)
    ).items():
        expected, counts = set(expected_columns(data, supplier_type)), Counter()
        for file in files:
            actual = {
                strip(heading).lower()
                for heading in get_csv_table(data, file.file_id)[2]
            }
            counts.update(
                ("missing" if name in expected else "extra", name)
                for name in actual ^ expected
            )
        for (problem, name), count in counts.items():
            yield {
                "supplier_type": supplier_type,
                "problem": problem,
                "column_name": name,
                "file_count": count,
                "share": count / len(files),
            }


class RawJsonInteger(str):
    """A JSON integer stored as its source text."""


def parse_json_reply(reply):
    """Parse a reply into a dict, or return None if it is not a valid, non-empty JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    fence = next((fence for fence in ("```json", "```") if fence in reply), None)
    body = reply.partition(fence)[2].partition("```")[0] if fence else reply
    try:
        value = json.loads(
            strip(body), parse_int=RawJsonInteger, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) and value else None


@cache
def _parse_invoices(data):
    return {
        file_id: call and parse_json_reply(call.reply)
        for file_id, call in current(data.json_replies).items()
    }


def _enumerate_items(invoice):
    elements = (invoice or {}).get("items")
    return (
        [(n, item) for n, item in enumerate(elements, 1) if isinstance(item, dict)]
        if type(elements) is list
        else []
    )


def _cast_fields(values, fields):
    def cast_value(value, data_type):
        if data_type == "double":
            return float(value) if isinstance(value, RawJsonInteger | float) else None
        return str(value) if isinstance(value, str) else None

    return {
        name: cast_value((values or {}).get(name), data_type)
        for name, data_type in fields.items()
    }


def json_reply_invoices(data):
    for file_id, invoice in _parse_invoices(data).items():
        header = _cast_fields(invoice, INVOICE_FIELDS)
        item_count = invoice and len(_enumerate_items(invoice))
        yield {
            "file_id": file_id,
            "parsed": bool(invoice),
            **header,
            "item_count": item_count,
        }


def json_reply_items(data):
    fields = {**ITEM_FIELDS, "batch": "string", **INVOICE_FIELDS}
    for file_id, invoice in _parse_invoices(data).items():
        for item_no, item in _enumerate_items(invoice):
            yield {
                "file_id": file_id,
                "item_no": item_no,
                **_cast_fields(invoice | item, fields),
            }


def json_key_census(data):
    type_names = {
        str: "string",
        RawJsonInteger: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    members = [
        ((level, key, type_names.get(type(value), "null")), file_id)
        for file_id, invoice in _parse_invoices(data).items()
        for level, values in [
            ("invoice", invoice or {}),
            *(("item", item) for _, item in _enumerate_items(invoice)),
        ]
        for key, value in values.items()
    ]
    for (level, key, json_type), occurrences in group_by_key(
        members, lambda member: member[0]
    ).items():
        yield {
            "level": level,
            "key_name": key,
            "json_type": json_type,
            "object_count": len(occurrences),
            "file_count": len(set(occurrences)),
        }


def extract_image_invoices(data):
    for file in data.invoice_files:
        if is_image(file) and file.content and get_image_transcript(data, file):
            invoice = _parse_invoices(data).get(file.file_id)
            yield {
                "file_id": file.file_id,
                **_cast_fields(invoice, INVOICE_FIELDS),
                "items": invoice
                and [
                    _cast_fields(invoice | item, ITEM_FIELDS)
                    for _, item in _enumerate_items(invoice)
                ],
                "raw_text": None if invoice else get_image_transcript(data, file),
            }
