"""Predefined queries over a directory of shop tables, using the default parameters.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Where the result can be expressed in SQL, a
reference query (DuckDB dialect, tables as views) is defined next to the function and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "ratings",
    "audits",
    "measures",
    "recommendations",
    "behavior",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the ``TOPICS`` modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
