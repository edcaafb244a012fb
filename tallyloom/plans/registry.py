"""Discover batch jobs automatically, so new `run_*` functions need no registration."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyloom import plans


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every `run_<name>(spark, data_dir, ...)` function under `plans`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if name.startswith("run_") and leading_params == ["spark", "data_dir"]:
                jobs[name.removeprefix("run_")] = function
    return jobs
