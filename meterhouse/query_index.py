"""Query discovery. A query takes a Spark session and a dataset directory and runs one job end to end."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "plans",
    "quality",
    "reports",
    "lifecycle",
    "catalog",
    "streaming",
    "learning",
)


def discover_queries(packages: Sequence[str] = PACKAGES) -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by ``package.function``."""
    queries = {}
    for package in packages:
        module = import_module(f"meterhouse.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[f"{package}.{name}"] = function
    return queries
