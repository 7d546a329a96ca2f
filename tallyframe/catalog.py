"""Discovery of jobs that run on a directory of input tables."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tallyframe import plans, streaming


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions whose only required parameters are `spark` and `tables`, keyed by name."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_table_job(function)
    }


def _is_table_job(function: Callable[..., DataFrame]) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "tables"]
