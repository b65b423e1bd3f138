"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from termweave import jobs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions listed in ``JOBS`` by each ``termweave.jobs`` module, keyed by name."""
    module_infos = pkgutil.iter_modules(jobs.__path__, prefix=f"{jobs.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def summary(job: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
