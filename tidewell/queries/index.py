"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewell.queries import (
    catalog,
    collection,
    economy,
    files,
    lake,
    markets,
    pages,
    requests,
    sheets,
    stores,
    streams,
)

TOPICS = (
    collection,
    catalog,
    lake,
    stores,
    streams,
    sheets,
    pages,
    files,
    requests,
    economy,
    markets,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in TOPICS
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
