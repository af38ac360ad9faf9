"""Discover built-in jobs: public functions whose only required parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "plans",
    "streaming",
    "changes",
    "quality",
    "reports",
    "matching",
    "learning",
)


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"homestage.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            public_functions = [
                (name, f)
                for name, f in functions
                if f.__module__ == module_info.name and name[0] != "_"
            ]
            jobs.update(
                (name, function)
                for name, function in public_functions
                if _is_job(function)
            )
    return jobs
