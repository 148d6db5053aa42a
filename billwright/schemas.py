"""Column lists for the invoice line tables and schemas for the input tables."""

UNKNOWN_SUPPLIER = "unknown"

# Standard invoice line columns, in output order. All are strings.
STANDARD_COLUMNS = (
    "qty",
    "description",
    "pack",
    "price",
    "discount",
    "vat",
    "invoice_value",
    "invoice_number",
    "account_number",
    "invoice_date",
    "invoice_time",
    "invoice_type",
    "handled_by",
    "our_ref",
    "delivery_no",
    "your_ref",
    "supplier_name",
    "supplier_address",
    "supplier_tel",
    "supplier_fax",
    "supplier_email",
    "customer_name",
    "customer_address",
    "goods_value",
    "vat_code",
    "vat_rate_percent",
    "vat_amount",
    "total_amount",
    "batch",
    "expiry_date",
)

# Standard columns that are invoice-level rather than line-level.
INVOICE_DETAILS = (
    "invoice_number",
    "account_number",
    "invoice_date",
    "invoice_time",
    "invoice_type",
    "handled_by",
    "our_ref",
    "delivery_no",
    "your_ref",
    "supplier_name",
    "supplier_address",
    "supplier_tel",
    "supplier_fax",
    "supplier_email",
    "customer_name",
    "customer_address",
    "goods_value",
    "vat_amount",
    "total_amount",
)

# Columns populated by the rule-based parser, grouped by block, in output order. All are strings.
ITEM_COLUMNS = (
    "qty",
    "description",
    "pack",
    "price",
    "discount",
    "vat",
    "invoice_value",
    "batch",
    "expiry_date",
)
SUPPLIER_COLUMNS = (
    "supplier_name",
    "supplier_address",
    "supplier_tel",
    "supplier_fax",
    "supplier_email",
)
CUSTOMER_COLUMNS = ("customer_name", "customer_address")
HEADER_COLUMNS = ("invoice_number", "invoice_date", "po_number")
TOTAL_COLUMNS = ("subtotal", "tax", "total")

# Field names and types for a nested invoice and its items.
INVOICE_FIELDS = {
    "invoice_number": "string",
    "invoice_date": "string",
    "vendor": "string",
    "customer": "string",
    "total_amount": "double",
    "currency": "string",
    "payment_terms": "string",
}
ITEM_FIELDS = {
    "description": "string",
    "quantity": "double",
    "unit_price": "double",
    "amount": "double",
}


def to_ddl(fields: dict[str, str]) -> str:
    """Convert a mapping of field names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


REPLY_LOG_FIELDS = {
    "reply_id": "bigint",
    "file_id": "bigint",
    "replied_at": "timestamp",
    "reply": "string",
    "call_error": "string",
}

TABLE_SCHEMAS = {
    "invoice_files": {
        "file_id": "bigint",
        "path": "string",
        "modified_at": "timestamp",
        "landed_at": "timestamp",
        "supplier_hint": "string",
        "text": "string",
        "content": "binary",
    },
    "page_reads": {
        "file_id": "bigint",
        "page_no": "int",
        "native_text": "string",
        "backup_text": "string",
        "ocr_lines": "array<struct<text string, confidence double>>",
        "vision_text": "string",
    },
    "csv_replies": REPLY_LOG_FIELDS,
    "json_replies": REPLY_LOG_FIELDS,
    "supplier_labels": {"file_id": "bigint", "supplier_type": "string"},
    "extracted_lines": {
        "doc_id": "bigint",
        "run_no": "int",
        "line_no": "int",
        "extracted_at": "timestamp",
        "folder": "string",
        "source_file": "string",
        "supplier_type": "string",
        **dict.fromkeys(STANDARD_COLUMNS, "string"),
    },
    "sheet_records": {
        "record_id": "bigint",
        "workbook_id": "bigint",
        "sheet_name": "string",
        "invoice": f"struct<{to_ddl(INVOICE_FIELDS)}, items array<struct<{to_ddl(ITEM_FIELDS)}>>, raw_text string>",
    },
    "supplier_rules": {
        "rule_id": "bigint",
        "supplier_type": "string",
        "applies_to": "string",
        "pattern": "string",
    },
    "supplier_templates": {
        "supplier_type": "string",
        "guidance": "string",
        "expected_columns": "array<string>",
        "fill_from_description": "boolean",
    },
    "heading_maps": {
        "map_id": "bigint",
        "supplier_type": "string",
        "heading": "string",
        "column_name": "string",
    },
    "column_notes": {"column_name": "string", "note": "string"},
    "field_patterns": {
        "pattern_id": "bigint",
        "field_name": "string",
        "pattern": "string",
    },
}
