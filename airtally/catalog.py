"""Registry of the built-in flight queries, keyed by name.

Each of ``PACKAGES`` has a ``queries`` module. Its public functions take a session and a folder of
tables (see ``airtally.sources.tables``), run one job with its default settings, and return the
result. Intermediate output is written to a new folder under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "delays",
    "estimates",
    "fleet",
    "functions",
    "ingest",
    "models",
    "network",
    "operators",
    "plans",
    "quality",
    "sinks",
    "sources",
    "streaming",
    "traffic",
)


def all_queries() -> dict[str, Query]:
    modules = (import_module(f"airtally.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
