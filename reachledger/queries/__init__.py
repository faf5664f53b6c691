"""Predefined queries over a directory of campaign tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a new
directory in the shared workspace and return the written output. The ``*_sql`` modules define equivalent
queries in DuckDB SQL, using exact integer arithmetic; the tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(__path__)
        if not info.name.endswith("_sql")
    )
    return {
        name: query
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in module_names
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
