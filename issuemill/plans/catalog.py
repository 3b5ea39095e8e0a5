"""Registry of predefined queries by name, built from the public functions of the query modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from issuemill.plans import (
    archive,
    corpus,
    enrollments,
    entities,
    features,
    learning,
    recommendations,
    rewards,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        archive,
        corpus,
        features,
        learning,
        recommendations,
        entities,
        enrollments,
        rewards,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
