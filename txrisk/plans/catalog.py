"""Discover the available queries and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txrisk.plans import (
    evaluation,
    features,
    ingestion,
    labelling,
    profiling,
    scoring,
    streams,
    training,
)

_QUERY_MODULES = (
    profiling,
    ingestion,
    features,
    labelling,
    training,
    evaluation,
    scoring,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }
