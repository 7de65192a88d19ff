"""Registry of jobs that can be run by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "reports",
    "churn",
    "revenue",
    "network",
    "quality",
    "streaming",
    "models",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in each ``jobs`` module. Each takes a SparkSession and an input directory."""
    registry = {}
    for package in PACKAGES:
        module = importlib.import_module(f"airtally.{package}.jobs")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                registry[name] = member
    return registry
