"""Registry of all queries by name. A query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "report",
    "jobs",
    "sources",
    "plans",
    "audits",
    "analytics",
    "sketches",
    "models",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's `queries` module, in definition order."""
    module = import_module(f"tillfold.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
