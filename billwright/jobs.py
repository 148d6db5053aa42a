"""Job registry: public functions whose first parameters are ``spark`` and ``source``, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from billwright.plans import (
    archive,
    conversion,
    documents,
    ingestion,
    learning,
    offline,
    refresh,
    replies,
    reports,
    requests,
    rules,
    suppliers,
    workbooks,
)
from billwright.streaming import files as file_streams
from billwright.streaming import replies as reply_streams
from billwright.streaming import totals as total_streams

Job = Callable[..., DataFrame]

_MODULES = (
    conversion,
    ingestion,
    refresh,
    documents,
    requests,
    offline,
    replies,
    rules,
    suppliers,
    archive,
    reports,
    workbooks,
    learning,
    file_streams,
    reply_streams,
    total_streams,
)


def _is_job(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "source"]


JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_") and _is_job(function)
}
