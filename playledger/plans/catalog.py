"""Registry of all predefined queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from playledger.plans import (
    charts,
    estimates,
    genres,
    graphs,
    history,
    learning,
    listeners,
    logs,
    metadata,
    rankings,
    streams,
)

_QUERY_MODULES = (
    charts,
    rankings,
    listeners,
    history,
    metadata,
    genres,
    logs,
    streams,
    graphs,
    estimates,
    learning,
)


def all_queries() -> list[Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, in definition order."""
    return [
        function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if not name.startswith("_")
        and getattr(function, "__module__", None) == module.__name__
    ]
