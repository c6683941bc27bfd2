"""Discovery of built-in queries: the (spark, data_dir) functions in each `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "functions",
    "operators",
    "plans",
    "storage",
    "loads",
    "changes",
    "streaming",
    "quality",
    "reports",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    modules = [import_module(f"starload.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
