"""Discover the built-in jobs and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from ferrylane import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            members = inspect.getmembers(module, _is_job)
            jobs.update(
                {
                    name: job
                    for name, job in members
                    if job.__module__ == module_info.name
                }
            )
    return dict(sorted(jobs.items()))


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame
