"""Supplier settings as plain Python values.

The rule tables are small and do not grow with invoice volume, so jobs load them once, subject to a size
check, and inline them in query plans as literals. Looking up a setting never shuffles invoice rows.
Only supplier rules may be too large to inline; they then remain a DataFrame and are joined through an index.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, try_element_at

from billwright.errors import InputError
from billwright.functions.columns import ColumnOrName, typed_literal
from billwright.schemas import UNKNOWN_SUPPLIER


@dataclass(frozen=True, order=True)
class SupplierRule:
    """A rule matching a file name substring (``applies_to='name'``) or a text pattern (``'content'``)."""

    rule_id: int
    supplier_type: str
    applies_to: str
    pattern: str


# A sequence of rules, or a DataFrame with the same fields as columns.
SupplierRules = Sequence[SupplierRule] | DataFrame


@dataclass(frozen=True)
class SupplierTemplate:
    """Prompt guidance for a supplier's invoices, and the columns to keep from them."""

    supplier_type: str
    guidance: str
    expected_columns: Sequence[str]
    fill_from_description: bool = False


@dataclass(frozen=True, order=True)
class HeadingMapping:
    """A mapping from a supplier's printed heading to a standard column."""

    map_id: int
    supplier_type: str
    heading: str
    column_name: str


@dataclass(frozen=True, order=True)
class FieldPattern:
    """A regex for extracting a user-defined field; the first capture group is the value."""

    pattern_id: int
    field_name: str
    pattern: str


@dataclass(frozen=True)
class SupplierSettings:
    """Supplier configuration for a conversion; ``notes`` holds column descriptions for the model."""

    rules: SupplierRules
    templates: Sequence[SupplierTemplate]
    notes: Mapping[str, str]


def supplier_setting(
    supplier_type: ColumnOrName, values_by_supplier: Mapping[str, Any], data_type: str
) -> Column:
    """Look up the supplier in ``values_by_supplier``, falling back to the 'unknown' entry."""
    if UNKNOWN_SUPPLIER not in values_by_supplier:
        raise InputError(
            f"The supplier settings need an entry for '{UNKNOWN_SUPPLIER}'."
        )
    lookup_map = typed_literal(dict(values_by_supplier), f"map<string, {data_type}>")
    return coalesce(
        try_element_at(lookup_map, supplier_type), lookup_map[UNKNOWN_SUPPLIER]
    )


def template_setting(
    templates: Iterable[SupplierTemplate],
    get_value: Callable[[SupplierTemplate], Any],
    data_type: str,
) -> Column:
    """Return the result of ``get_value`` for the template that applies to each row's ``supplier_type``."""
    values_by_supplier = {
        template.supplier_type: get_value(template) for template in templates
    }
    return supplier_setting("supplier_type", values_by_supplier, data_type)
