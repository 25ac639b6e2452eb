"""Job discovery: public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir)``."""

from __future__ import annotations

import importlib.util
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from tillwise import plans, streaming

Job = Callable[..., DataFrame]


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: function
        for module in _iter_job_modules()
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def get_sql_definition(job: Job) -> str | None:
    """Return DuckDB SQL for a job's full result at default settings, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    sql_module = f"{package}.sql"
    if not package or importlib.util.find_spec(sql_module) is None:
        return None
    return getattr(
        importlib.import_module(sql_module), f"{job.__name__.upper()}_SQL", None
    )
