"""Registry of all jobs that run on a folder of tables, by module and by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallygraph.plans import (
    changes,
    csv_exports,
    documents,
    duplicates,
    extracts,
    insights,
    loads,
    reads,
    streams,
    traversals,
    untyped,
    upkeep,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    csv_exports,
    extracts,
    loads,
    documents,
    reads,
    traversals,
    changes,
    upkeep,
    duplicates,
    untyped,
    streams,
    insights,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS: dict[str, Job] = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
