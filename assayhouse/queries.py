"""Query registry. Each query is a function that takes ``(spark, input_folder)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans.layers",
    "plans.quality",
    "plans.catalog",
    "plans.privacy",
    "plans.audit",
    "plans.access",
    "plans.sketches",
    "plans.models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name in definition order."""
    modules = (import_module(f"assayhouse.{package}.queries") for package in _PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
