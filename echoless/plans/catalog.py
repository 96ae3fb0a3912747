"""Plan discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from echoless import plans

Plan = Callable[[SparkSession, str], DataFrame]

_SUPPORT_MODULES = {"catalog", "inputs", "sql"}


def discover_plans() -> dict[str, Plan]:
    """Return the public functions of all plan modules, keyed by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name not in _SUPPORT_MODULES:
            module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    plans_by_name[name] = function
    return plans_by_name
