"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tellerlens.queries import (
    feeds,
    jobs,
    measures,
    modelling,
    quality,
    records,
    segments,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (quality, records, measures, segments, modelling, jobs, feeds, upkeep)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
