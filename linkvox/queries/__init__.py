"""Predefined queries. Each takes a SparkSession and the input table folder, and returns a DataFrame.

Queries write any output to a new folder under `spark.checkpoint.dir`. If the underlying job reads files, the
query first exports its input table in that format. The `*_sql` modules provide equivalent queries in DuckDB SQL.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkvox.queries import (
    dumps,
    link_steps,
    models,
    ranks,
    streams,
    training,
    volumes,
    voxel_steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: func
        for module in (
            dumps,
            ranks,
            training,
            volumes,
            models,
            streams,
            link_steps,
            voxel_steps,
        )
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }
