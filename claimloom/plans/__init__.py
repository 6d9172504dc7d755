"""The runnable jobs. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Jobs only pass tables and settings to the underlying transformations; call those directly
to run on your own DataFrames.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from claimloom.plans import (
    benefits,
    loading,
    metrics,
    models,
    policies,
    quality,
    reports,
    streams,
    synthetic,
)

AREAS = (
    loading,
    synthetic,
    reports,
    metrics,
    quality,
    benefits,
    policies,
    models,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in AREAS
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL = files(__name__) / "sql"


def list_jobs_with_sql() -> list[str]:
    """List the jobs that have an equivalent reference SQL query."""
    return [name for name in JOBS if (_SQL / f"{name}.sql").is_file()]


def get_reference_sql(name: str) -> str:
    """Return a job's equivalent DuckDB query over the same tables, for validating its result on small data.

    The queries favor clear correctness over speed. An ``{{other}}`` placeholder expands to that query as a subquery.
    """
    template = (_SQL / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_reference_sql(match[1])})", template
    )
