"""Predefined queries that run jobs on a folder of Parquet tables. Each takes ``(spark, data_dir)``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all query functions in this package and return them keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name[0] != "_"
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
