"""Registry of the jobs available from the CLI."""

import inspect
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from crossfoot.plans import (
    amendments,
    audits,
    counterparties,
    greetings,
    learning,
    open_items,
    reports,
    scenarios,
    stages,
    uploads,
)
from crossfoot.streaming import feeds, ledgers

_MODULES = (
    reports,
    uploads,
    stages,
    scenarios,
    amendments,
    audits,
    counterparties,
    open_items,
    learning,
    greetings,
    ledgers,
    feeds,
)


def has_parameter(job: Callable, parameter: str) -> bool:
    """Check whether a job's signature includes the named parameter."""
    return parameter in inspect.signature(job).parameters


def _discover_jobs(module: ModuleType) -> Iterator[Callable[..., DataFrame]]:
    """Yield the public functions defined in a module that take a ``data_dir`` parameter."""
    for name, member in vars(module).items():
        is_module_function = (
            inspect.isfunction(member) and member.__module__ == module.__name__
        )
        if (
            is_module_function
            and not name.startswith("_")
            and has_parameter(member, "data_dir")
        ):
            yield member


JOBS = {job.__name__: job for module in _MODULES for job in _discover_jobs(module)}
