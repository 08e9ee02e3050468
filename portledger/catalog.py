"""Registry of named queries: the `(spark, data_dir)` functions in the `queries` modules."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "report",
    "analytics",
    "market",
    "quality",
    "models",
    "streaming",
)


def get_named_queries() -> dict[str, Query]:
    """Return the queries of all packages, keyed by name, in definition order."""
    modules = [import_module(f"portledger.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }
