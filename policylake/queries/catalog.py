"""Entry point discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from policylake.queries import (
    business,
    loading,
    maintenance,
    monitoring,
    quality,
    streams,
)


def discover_entry_points() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: function
        for module in (loading, streams, maintenance, quality, monitoring, business)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
