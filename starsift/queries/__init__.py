"""Named queries over a directory of review tables, each a function of ``(spark, data_dir)``.

Queries that run a job write its outputs to a new directory under ``spark.checkpoint.dir``; call the
job in ``starsift.plans`` or ``starsift.streaming`` directly to choose the output path. Most queries have
a matching ``*_SQL`` constant: a naive DuckDB reference implementation that the tests compare against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.queries import (
    collection,
    keywords,
    models,
    reports,
    sentiment,
    streams,
    themes,
    trends,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]
QUERY_MODULES = (
    collection,
    sentiment,
    themes,
    keywords,
    warehouse,
    reports,
    trends,
    streams,
    models,
)


def catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
