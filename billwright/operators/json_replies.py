"""Validate and parse the model's JSON replies, tolerating unexpected keys and types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    struct,
    transform,
    when,
)

from billwright.functions import json_text
from billwright.functions.columns import ColumnOrName
from billwright.operators.grouping import with_pushdown_barrier
from billwright.schemas import INVOICE_FIELDS, ITEM_FIELDS

_LINE_FIELDS = {**ITEM_FIELDS, "batch": "string", **INVOICE_FIELDS}


def parse(replies: DataFrame) -> DataFrame:
    """Parse ``reply`` into ``invoice`` (null unless it is a single JSON object) and its item array, ``elements``."""
    invoices = replies.withColumn(
        "invoice", json_text.parse_object(json_text.json_body("reply"))
    )
    parsed = invoices.withColumn("elements", json_text.member("invoice", "items"))
    return with_pushdown_barrier(
        parsed.withColumn("elements", json_text.object_list(col("elements"))).drop(
            "reply"
        )
    )


def _header_columns() -> list[Column]:
    return [
        json_text.scalar(json_text.member("invoice", name), data_type).alias(name)
        for name, data_type in INVOICE_FIELDS.items()
    ]


def _item_values(item: ColumnOrName, fields: dict[str, str]) -> list[Column]:
    """Read each field from the item, falling back to the invoice if the key is missing. Explicit nulls are kept."""

    def resolve_field(name: str) -> Column:
        item_value = when(json_text.has_key(item, name), json_text.member(item, name))
        return item_value.otherwise(json_text.member("invoice", name))

    return [
        json_text.scalar(resolve_field(name), data_type).alias(name)
        for name, data_type in fields.items()
    ]


def _prune_invoice_keys(parsed: DataFrame) -> DataFrame:
    """Drop the item list and other unused keys from ``invoice``, since it is scanned once per item."""
    return parsed.withColumn("invoice", json_text.only_keys("invoice", _LINE_FIELDS))


def extract_headers(parsed: DataFrame) -> DataFrame:
    """Return the ``parsed`` flag, invoice header fields and ``item_count`` for each file."""
    item_count = expr(
        "if(invoice IS NULL, NULL, size(array_compact(elements))) AS item_count"
    )
    return parsed.select(
        "file_id", isnotnull("invoice").alias("parsed"), *_header_columns(), item_count
    )


def items(parsed: DataFrame) -> DataFrame:
    """Explode item arrays into one row per JSON object, numbered by position in the original array."""
    exploded = _prune_invoice_keys(parsed).selectExpr(
        "file_id", "invoice", "posexplode(elements) AS (position, item)"
    )
    return exploded.where("item IS NOT NULL").select(
        "file_id", expr("position + 1 AS item_no"), *_item_values("item", _LINE_FIELDS)
    )


def build_nested_invoices(
    parsed: DataFrame, passthrough_cols: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Build one nested invoice per row. Unusable replies populate only ``raw_text``, copied from ``text``."""
    item_list = transform(
        array_compact("elements"), lambda item: struct(*_item_values(item, ITEM_FIELDS))
    )
    return _prune_invoice_keys(parsed).select(
        *passthrough_cols,
        *_header_columns(),
        when(isnotnull("invoice"), item_list).alias("items"),
        when(isnull("invoice"), col("text")).alias("raw_text"),
    )


def profile_keys(parsed: DataFrame) -> DataFrame:
    """Count objects and files by JSON key and value type, at both invoice and item level."""
    objects = parsed.selectExpr(
        "file_id", "posexplode(concat(array(invoice), elements)) AS (position, object)"
    )
    members = objects.selectExpr(
        "file_id", "if(position = 0, 'invoice', 'item') AS level", "explode(object)"
    )
    return members.groupBy(
        "level",
        json_text.untagged("key").alias("key_name"),
        json_text.json_type("value").alias("json_type"),
    ).agg(
        count("*").alias("object_count"), count_distinct("file_id").alias("file_count")
    )
