"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobmill.queries import (
    intake,
    labels,
    prediction,
    publishing,
    reports,
    streams,
    updates,
    upkeep,
    usage,
    vectors,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    intake,
    publishing,
    updates,
    labels,
    vectors,
    reports,
    usage,
    prediction,
    streams,
    upkeep,
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
