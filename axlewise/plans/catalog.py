"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from axlewise.plans import (
    learning,
    live,
    logs,
    messages,
    places,
    refunds,
    reports,
    sensors,
    storage,
    vehicles,
    windows,
)

JOB_MODULES = (
    reports,
    storage,
    messages,
    windows,
    live,
    vehicles,
    places,
    sensors,
    learning,
    refunds,
    logs,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all job modules, keyed by name and in definition order."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
