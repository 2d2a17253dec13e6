"""Built-in queries: functions of ``(spark, tables)``, where ``tables`` is a folder of Parquet tables.

Each query runs the library's jobs on those tables and returns a DataFrame. Additional arguments have
defaults, defined in :mod:`airledger.plans.defaults`. Queries that write data take an ``output`` folder,
which defaults to a new folder under ``spark.checkpoint.dir``.

Queries that can be expressed in SQL are followed by a DuckDB reference query for their default
arguments. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if not module_info.name.startswith("_")
    ]
    modules = [importlib.import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
    }
