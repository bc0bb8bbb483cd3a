"""Named queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a warehouse or a plain directory of ``<table>.parquet`` exports, and is read-only.
A query that runs a job does so on a branch of it, created at ``out_dir`` if given and otherwise in
scratch space, so any job can be run against live data without modifying it.

The ``<query>.duckdb.sql`` files are independent reference implementations used by the tests.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in this package's subpackages, keyed by name."""
    subpackages = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
        if info.ispkg
    ]
    return {
        name: function
        for subpackage in subpackages
        for name, function in vars(subpackage).items()
        if inspect.isfunction(function)
        and function.__module__ == subpackage.__name__
        and not name.startswith("_")
    }
