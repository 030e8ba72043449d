"""Job discovery for the command line and schedulers."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from milepost import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public functions in this package that take ``(spark, root)``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if (
                is_module_function
                and not name.startswith("_")
                and _takes_spark_and_root(member)
            ):
                jobs[name] = member
    return jobs


def _takes_spark_and_root(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "root"]
