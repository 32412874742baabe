"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sshsift.plans import (
    archive,
    detection,
    health,
    hunting,
    ingest,
    investigation,
    learning,
    reports,
    stores,
    streams,
    triage,
)

_MODULES = (
    reports,
    ingest,
    detection,
    stores,
    hunting,
    triage,
    investigation,
    health,
    archive,
    learning,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def describe_job(name: str) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(JOBS[name]).partition("\n")[0]
