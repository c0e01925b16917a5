"""Catalog of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stayscore.queries import (
    evaluation,
    features,
    files,
    jobs,
    monitoring,
    profiling,
    scoring,
    streams,
    training,
)

_MODULES = (
    files,
    profiling,
    features,
    training,
    scoring,
    evaluation,
    monitoring,
    jobs,
    streams,
)


def format_overview() -> str:
    """Format each query's name and docstring summary as text."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in discover_queries().items()
    )


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
