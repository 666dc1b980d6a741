"""Registry of built-in queries, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "migration",
    "landing",
    "quality",
    "monitoring",
    "cutover",
    "streaming",
    "matching",
    "reports",
    "models",
    "rehearsal",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in an area's ``queries`` module, keyed by name."""
    module = importlib.import_module(f"lakeferry.{area}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all areas. Each takes a SparkSession and a data directory."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
