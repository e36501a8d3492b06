"""Query registry: discovers the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "quality",
    "descriptions",
    "market",
    "feed",
    "streaming",
    "learning",
    "sources",
    "operators",
    "functions",
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and data directory and returns a DataFrame.

    Queries that write files or keep state also accept a `folder` to store them in.
    """
    modules = (import_module(f"forecourt.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module`, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
