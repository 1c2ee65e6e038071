"""Catalog of named queries, used to list them and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pitchwork.plans import (
    checkpoints,
    consistency,
    deliveries,
    errors,
    evaluation,
    explorer,
    preparation,
    profiling,
    streams,
    training,
    trials,
)

MODULES = (
    deliveries,
    profiling,
    preparation,
    training,
    evaluation,
    trials,
    checkpoints,
    errors,
    consistency,
    explorer,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
