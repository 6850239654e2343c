"""Registry of jobs and queries by name, used by the CLI and tests."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources
from typing import TypeVar

from pyspark.sql import DataFrame

from tidewheel import plans

Function = TypeVar("Function", bound=Callable)

_jobs: dict[str, Callable] = {}
_queries: dict[str, Callable[..., DataFrame]] = {}


def job(function: Function) -> Function:
    """Register a job with the signature ``(spark, *inputs, output, **options)``."""
    _jobs[function.__name__] = function
    return function


def query(function: Function) -> Function:
    """Register a query with the signature ``(spark, data_dir, **options) -> DataFrame``."""
    _queries[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable]:
    """Return all registered jobs, keyed by name."""
    _import_plans()
    return dict(sorted(_jobs.items()))


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all registered queries, keyed by name."""
    _import_plans()
    return dict(sorted(_queries.items()))


def get_equivalent_sql(function: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB SQL equivalent of a query with default options, or None if it has none."""
    package = function.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{function.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _import_plans() -> None:
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
