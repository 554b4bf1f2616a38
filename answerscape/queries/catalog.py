"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "analysis",
    "dumps",
    "posts",
    "samples",
    "clusters",
    "tuning",
    "variants",
    "updates",
    "languages",
    "streams",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (importlib.import_module(f"{__package__}.{topic}") for topic in TOPICS)
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a deterministic ``query``, or None if there is none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{query.__name__.upper()}_SQL", None
    )
