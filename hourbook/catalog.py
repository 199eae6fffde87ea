"""Discovery of the library's query functions by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("plans", "audits", "reports", "streaming", "learning", "steps")


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose first parameters are `spark` and `source`, by name."""
    queries = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"hourbook.{package_name}")
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(info.name))
            queries |= {
                key: value
                for key, value in members.items()
                if _is_query(value, info.name)
            }
    return queries


def _is_query(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    )
