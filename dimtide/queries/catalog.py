"""Registry of all queries by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from dimtide.queries import (
    feeds,
    histories,
    history_reports,
    landing,
    merges,
    revenue,
    runs,
    staging,
    tables,
)

_MODULES = (
    landing,
    staging,
    merges,
    tables,
    feeds,
    histories,
    history_reports,
    revenue,
    runs,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
