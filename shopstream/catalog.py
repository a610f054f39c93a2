"""Discovery of queries and jobs by name, for the CLI and tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return the public functions in ``shopstream.queries`` with signature ``(spark, data_dir)``."""
    return {
        name: function
        for name, function in _public_functions("shopstream.queries").items()
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's equivalent SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def jobs() -> dict[str, Callable[..., Any]]:
    """Return the public functions in ``shopstream.jobs``."""
    return _public_functions("shopstream.jobs")


def _public_functions(package: str) -> dict[str, Callable[..., Any]]:
    functions = {}
    for module_info in pkgutil.iter_modules(importlib.import_module(package).__path__):
        module = importlib.import_module(f"{package}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                functions[name] = function
    return functions
