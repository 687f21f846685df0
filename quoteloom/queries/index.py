"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quoteloom.queries import (
    answers,
    bronze,
    dashboard,
    gold,
    research,
    silver,
    streams,
    watch_list,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        watch_list,
        bronze,
        silver,
        gold,
        dashboard,
        answers,
        streams,
        research,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
