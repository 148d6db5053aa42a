"""General helpers for building column expressions."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    from_json,
    get,
    lit,
    transform,
)

ColumnOrName = Column | str

_MAX_SLICE_LENGTH = 2**30


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given array, map or struct type."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return get(transform(F.array(value), body), 0)


def drop_first(array: ColumnOrName, count: Column | int) -> Column:
    """Drop the first ``count`` elements of the array."""
    return F.slice(array, count + 1, _MAX_SLICE_LENGTH)


def first_position(array: ColumnOrName, predicate: Callable[..., Column]) -> Column:
    """Return the 1-based position of the first element that satisfies ``predicate``, or 0 if none does."""
    return array_position(transform(array, predicate), True).cast("int")


def take_until(array: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the elements before the first one that satisfies ``predicate``."""

    def take_prefix(elements: Column) -> Column:
        stop_flags = array_append(transform(elements, predicate), True)
        return F.slice(elements, 1, array_position(stop_flags, True) - 1)

    return let(array, take_prefix)
