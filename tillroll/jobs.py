"""Batch job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "tillroll.reports",
    "tillroll.plans",
    "tillroll.maintenance",
    "tillroll.models",
)


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``JOB_PACKAGES`` that take ``spark`` and ``source`` first, keyed by name."""
    jobs = {}
    for package in JOB_PACKAGES:
        for module in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            for name, member in vars(importlib.import_module(module.name)).items():
                is_public = (
                    inspect.isfunction(member)
                    and member.__module__ == module.name
                    and not name.startswith("_")
                )
                if is_public and list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "source",
                ]:
                    jobs[name] = member
    return jobs
