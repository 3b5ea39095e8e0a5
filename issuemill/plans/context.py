"""Shared inputs and settings for the predefined queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from issuemill.operators.webhooks import SignaturePolicy
from issuemill.sources.scratch import scratch_folder
from issuemill.sources.store import Store
from issuemill.sources.tables import Tables

# Export time of the stored tables, and cutoff time of the logs recorded after the export.
EXPORT_TIME = datetime(2025, 10, 1, tzinfo=timezone.utc)
CLOSING_TIME = datetime(2025, 12, 1, tzinfo=timezone.utc)

# Dummy secret used to sign the sample webhook log.
SAMPLE_POLICY = SignaturePolicy("made-up-hook-secret")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Tables(spark, data_dir).read(name)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [table(spark, data_dir, name) for name in names]


def load_webhook_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "webhook_deliveries")


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Tables(spark, data_dir).stream(name)


def create_scratch_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store seeded with the tables in ``data_dir``."""
    return Store(spark, scratch_folder(spark, "store"), Tables(spark, data_dir))
