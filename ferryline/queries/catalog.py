"""Registry of query functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ferryline.queries import (
    deliveries,
    insights,
    invoice_runs,
    payloads,
    queue_runs,
    streams,
    upkeep,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        queue_runs,
        payloads,
        deliveries,
        invoice_runs,
        upkeep,
        warehouse,
        streams,
        insights,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
