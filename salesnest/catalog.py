"""Catalog of built-in queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "salesnest.migration.queries",
    "salesnest.reports.queries",
    "salesnest.quality.queries",
    "salesnest.documents.queries",
    "salesnest.analytics.queries",
    "salesnest.learning.queries",
    "salesnest.streaming.queries",
    "salesnest.recipes.reading",
    "salesnest.recipes.selecting",
    "salesnest.recipes.joining",
    "salesnest.recipes.grouping",
    "salesnest.recipes.nesting",
    "salesnest.recipes.sorting",
    "salesnest.recipes.computing",
)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def discover_queries() -> dict[str, Query]:
    """Return all query functions by name. Each takes a session and a Parquet table directory."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB statement, or None if the query cannot be expressed in SQL.

    The statement is read from the ``sql`` directory in the query's package, and tests validate the
    query against it. A ``{{package/name}}`` placeholder includes another reference statement.
    """
    package = resources.files(
        import_module(query.__module__).__package__ or "salesnest"
    )
    return _read_sql(package / "sql" / f"{query.__name__}.sql")


def _read_sql(file: Traversable) -> str | None:
    def resolve_include(match: re.Match) -> str:
        return _read_sql(
            resources.files("salesnest") / match[1] / "sql" / f"{match[2]}.sql"
        )

    return (
        _INCLUDE_PATTERN.sub(resolve_include, file.read_text("utf-8"))
        if file.is_file()
        else None
    )
