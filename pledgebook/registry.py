"""Job discovery. A job is a public function defined in a package's ``jobs`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "pledgebook.plans",
    "pledgebook.sources",
    "pledgebook.ingest",
    "pledgebook.maintenance",
    "pledgebook.quality",
    "pledgebook.analytics",
    "pledgebook.streaming",
    "pledgebook.models",
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name. Each takes a SparkSession and an input directory."""
    modules = [import_module(f"{package}.jobs") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
