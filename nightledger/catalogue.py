"""Query registry that maps names to the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "quality",
    "reports",
    "jobs",
    "incremental",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = (import_module(f"nightledger.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
