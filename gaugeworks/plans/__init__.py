"""Predefined queries. Each takes a SparkSession and the directory containing the input tables.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return that output.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.plans import archive, conversion, fleet, gauges, operations, streams

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all queries by name."""
    return {
        name: function
        for module in (
            conversion,
            gauges,
            streams,
            operations,
            archive,
            fleet,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
