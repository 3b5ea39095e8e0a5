"""Event archive partitioned by month, so jobs read only the months and payload fields they need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from issuemill.functions import payloads
from issuemill.functions.times import DateRange, utc_date
from issuemill.sources import folders
from issuemill.sources.schemas import SCHEMAS


def write_shards(events: DataFrame, archive_dir: str) -> None:
    """Overwrite the archive, partitioning all events, including late arrivals, by the UTC month of ``created_at``.

    Rebalancing splits a skewed month across tasks. Sorting by type lets scans that filter on type
    skip row groups. Raw payloads are stored alongside their shredded fields.
    """
    rebalanced = events.withColumn(
        "month", trunc(utc_date("created_at"), "month")
    ).hint("rebalance", "month")
    sorted_events = payloads.with_payload_fields(rebalanced).sortWithinPartitions(
        "month", "type", "created_at"
    )
    with folders.new_version(events.sparkSession, archive_dir) as version_dir:
        sorted_events.write.mode("append").partitionBy("month").parquet(version_dir)


def read_shards(
    spark: SparkSession,
    archive_dir: str,
    date_range: DateRange,
    event_type: str | None = None,
) -> DataFrame:
    """Read shredded events in ``date_range``, optionally filtered by type, with partition pruning on month."""
    version_dir = folders.current_version(spark, archive_dir)
    if version_dir is None:
        raise FileNotFoundError(f"There is no sharded archive at {archive_dir}")
    events = spark.read.schema(
        f"{SCHEMAS['archive_events'].ddl}, {payloads.PAYLOAD_FIELDS_SCHEMA}, month date"
    ).parquet(version_dir)
    events = events.filter(
        col("month").between(date_range.first.replace(day=1), date_range.last)
        & date_range.covers("created_at")
    )
    if event_type is not None:
        events = events.filter(col("type") == event_type)
    return events.drop("month")
