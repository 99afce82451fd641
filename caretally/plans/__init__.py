"""Ready-to-run queries: each takes a SparkSession and a data directory, and returns a DataFrame.

A plan only selects the input tables and settings for a job defined elsewhere in the package. Plans
that write use a new store in the shared scratch space, so the data directory is never modified.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from caretally.plans import inputs, loads, models, reports, streams

Plan = Callable[[SparkSession, str], DataFrame]

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def get_catalog() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in (reports, inputs, loads, streams, models)
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return _get_sql_path(name).is_file()


def sql(name: str) -> str:
    """Return a plan's reference query: an independent DuckDB SQL implementation over a data directory's tables."""
    return expand_sql(_get_sql_path(name).read_text(encoding="utf-8"))


def expand_sql(template: str) -> str:
    """Replace each `{{name}}` placeholder with the query in `sql/<name>.sql`, as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{sql(match[1])})", template)


def _get_sql_path(name: str):
    return resources.files(__name__) / "sql" / f"{name}.sql"
