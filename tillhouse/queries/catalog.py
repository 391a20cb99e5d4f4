"""Look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    bronze,
    history,
    marts,
    models,
    quality,
    silver,
    streams,
    upkeep,
    warehouse,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all query modules, keyed by name and ordered by layer."""
    return {
        name: member
        for module in (
            bronze,
            silver,
            warehouse,
            history,
            upkeep,
            quality,
            marts,
            streams,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
