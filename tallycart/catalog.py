"""Job discovery and lookup of the reference SQL that tests compare job results against."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

JOB_PACKAGES = ("plans", "models", "workflows", "incremental", "streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every ``run_<name>(spark, data_dir, ...)`` job function, keyed by ``<name>``."""
    jobs = {}
    for package in JOB_PACKAGES:
        for module_info in pkgutil.iter_modules(
            import_module(f"tallycart.{package}").__path__
        ):
            module = import_module(f"tallycart.{package}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("run_"):
                    jobs[name.removeprefix("run_")] = function
    return dict(sorted(jobs.items()))


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's equivalent DuckDB query over the ``shop_`` tables, if it has one."""
    for package in JOB_PACKAGES:
        sql_file = resources.files(f"tallycart.{package}") / "sql" / f"{job_name}.sql"
        if sql_file.is_file():
            return sql_file.read_text(encoding="utf-8")
    return None
