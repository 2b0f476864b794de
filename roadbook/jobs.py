"""Job registry. A job is a function that takes a SparkSession and a data directory and returns a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOBS: dict[str, Job] = {}


def job(func: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _JOBS[func.__name__] = func
    return func


def all_jobs() -> dict[str, Job]:
    """Discover and return all batch and streaming jobs, keyed by name."""
    for package in ("roadbook.plans", "roadbook.streaming"):
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
