"""Discover named queries for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from causebridge import queries


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every function in this package that takes ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module_info in pkgutil.iter_modules(
            queries.__path__, f"{queries.__name__}."
        )
        for name, function in vars(importlib.import_module(module_info.name)).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def writes_tables(query: Callable[..., DataFrame]) -> bool:
    """Return whether the query takes an ``out_dir`` for its output tables."""
    return "out_dir" in inspect.signature(query).parameters
