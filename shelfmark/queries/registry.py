"""Registry for looking up built-in queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfmark.queries import (
    cleaning,
    deposit,
    dump,
    exports,
    grouping,
    learning,
    maintenance,
    matching,
    profiles,
    registers,
    reviews,
    selection,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    dump,
    cleaning,
    selection,
    exports,
    registers,
    maintenance,
    matching,
    reviews,
    deposit,
    profiles,
    grouping,
    learning,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions whose first parameters are `spark` and `warehouse`, by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "warehouse"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB statement that defines the query's expected result, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
