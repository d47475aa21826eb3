"""Predefined queries over a folder of source tables.

Each query takes a SparkSession and the folder, and returns a DataFrame. Queries that write output use
a new folder under ``spark.checkpoint.dir``. Queries that run configurable jobs also accept a ``config``
with model settings and an output path, and default to the ``quick`` profile.
Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import PROFILES_DIR, Config, load_config
from shelfcast.session import get_missing_tuning_conf, session_settings
from shelfcast.sources.scratch import new_scratch_path


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(__path__)
        if not module.name.endswith("_sql")
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@contextmanager
def job(
    spark: SparkSession, purpose: str, config: Config | None, profile: str = "quick"
) -> Iterator[Config]:
    """Tune the session for one job and yield ``config``, or a packaged profile with a new shared output folder."""
    with session_settings(spark, get_missing_tuning_conf(spark)):
        yield config or replace(
            load_config(PROFILES_DIR / f"{profile}.toml"),
            output=new_scratch_path(spark, purpose),
        )
