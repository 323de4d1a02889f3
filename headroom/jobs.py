"""Job registry: discovers every public function in the job packages that takes `spark` and `data`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

JOB_PACKAGES = ("headroom.plans", "headroom.streaming", "headroom.learning")


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if is_module_function and list(inspect.signature(member).parameters)[
                    :2
                ] == ["spark", "data"]:
                    jobs[name] = member
    return jobs
