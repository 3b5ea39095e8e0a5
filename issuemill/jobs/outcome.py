"""The job result type and reporting helpers."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, lower, struct

from issuemill.domain import TIERS

log = logging.getLogger("issuemill.jobs")


@dataclass(frozen=True)
class JobResult:
    """The rows that a job produced or changed, and a summary report of the run."""

    rows: DataFrame
    report: dict[str, Any] = field(default_factory=dict)


def report_result(job_name: str, df: DataFrame, report: dict[str, Any]) -> JobResult:
    """Log a job's report and return its result."""
    log.info("%s: %s", job_name, json.dumps(report, default=str))
    return JobResult(df, report)


def compute_metrics(df: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Compute named aggregates in a single pass and return them as Python values. Structs become dicts."""
    return (
        df.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .collect()[0]
        .asDict(recursive=True)
    )


def count_by_tier(column: str) -> Column:
    """Build an aggregate for ``compute_metrics`` that counts rows per difficulty tier, ignoring case."""
    return struct(*(count_if(lower(column) == tier).alias(tier) for tier in TIERS))
