"""Discovery of named queries for the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardcast.plans import (
    cohort,
    features,
    history,
    ingest,
    modelling,
    monitoring,
    places,
    profile,
    scorers,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            ingest,
            history,
            cohort,
            profile,
            places,
            features,
            modelling,
            monitoring,
            scorers,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
