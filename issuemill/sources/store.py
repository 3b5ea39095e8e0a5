"""Working copies of the service's tables, stored as plain Parquet and hash-bucketed by lookup column.

A job passes all of its changes to ``Store.commit``, which rewrites the affected buckets and then
publishes a single marker file containing a manifest of every table's current buckets::

    store/issues/5d41402abc4b/bucket=0/      written by the first commit
    store/issues/5d41402abc4b/bucket=1/      superseded
    store/issues/7d793037a076/bucket=1/      written by the second commit
    store/_commits/v000000002/_PUBLISHED

As a result, an interrupted job changes nothing and can be rerun, reading a table takes a single scan,
and a micro-batch reads and writes only the buckets that contain its keys.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from issuemill.session import run_in_parallel
from issuemill.sources import folders
from issuemill.sources.schemas import INPUT_TABLES, SCHEMAS
from issuemill.sources.scratch import materialize_with_metrics
from issuemill.sources.tables import TableSource, conform_to_schema, empty_table

REPLACE = "replace"
INSERT = "insert"
UPSERT = "upsert"
DELETE = "delete"

BUCKET_ROWS = 50_000

# Increasing keys that differ only in this many low-order bits share a bucket, so appends touch few buckets.
_RUN_BITS = 10


class ConcurrentCommitError(RuntimeError):
    """Another job committed after this job read its snapshot of the store. No changes were applied; rerun the job."""


@dataclass(frozen=True)
class Counter:
    """A named value saved with a commit, such as a log offset. A value of None clears it."""

    name: str
    value: int | None


@dataclass(frozen=True)
class Change:
    """Rows that ``REPLACE`` a table, or that are inserted, upserted or deleted by primary key.

    Rows are matched within the bucket of their ``found_by`` value. To update that column, also delete the old row.
    """

    action: str
    table: str
    rows: DataFrame
    counter: Counter | None = None


class Store:
    """A snapshot of the tables in ``folder`` taken when it is opened, plus later commits made through this instance.

    Tables that no job has modified yet are read from the read-only ``source``. A full write of a
    table creates one bucket per ``bucket_rows`` rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: TableSource | None = None,
        bucket_rows: int = BUCKET_ROWS,
    ):
        self.spark = spark
        self.folder = folder
        self.source = source
        self.bucket_rows = bucket_rows
        self._commits = f"{folder}/_commits"
        self._version: str | None = None
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        self._version = folders.current_version(
            self.spark, self._commits, self._version
        )
        manifest = (
            json.loads(folders.read_marker(self.spark, self._version))
            if self._version
            else {}
        )
        # For each table, the ID of the commit that last wrote each bucket, or None if the bucket is empty.
        self.buckets: dict[str, list[str | None]] = manifest.get("buckets", {})
        self.counters: dict[str, int | None] = manifest.get("counters", {})

    def has(self, table: str) -> bool:
        return table in self.buckets or (
            self.source is not None and self.source.has(table)
        )

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        if table in self.buckets:
            return self._scan(table, range(len(self.buckets[table])))
        if self.source is not None and table in INPUT_TABLES:
            return self.source.read(table)
        return empty_table(self.spark, table)

    def read_or_empty(self, table: str) -> DataFrame:
        """Like ``read``, but return an empty DataFrame for a missing table, such as one a job only appends to."""
        return self.read(table) if self.has(table) else empty_table(self.spark, table)

    def read_for(self, table: str, lookup_keys: DataFrame) -> DataFrame:
        """Like ``read``, but scan only the buckets for a single-column DataFrame of ``found_by`` values.

        Partitions are pruned before file listing, whereas a join would prune them only afterwards.
        """
        num_buckets = len(self.buckets.get(table, ()))
        if num_buckets <= 1:
            return self.read(table)
        bucket_ids = (
            conform_to_schema(lookup_keys.toDF(SCHEMAS[table].found_by), table)
            .select(_bucket(table, num_buckets))
            .distinct()
        )
        return self._scan(table, bucket_ids.toArrow()["bucket"].to_pylist())

    def commit(self, *changes: Change | Counter) -> None:
        """Apply the changes atomically. A commit must contain at most one new row per key."""
        commit_id = uuid.uuid4().hex[-12:]
        changes_by_table = {}
        for change in changes:
            if isinstance(change, Change):
                changes_by_table.setdefault(change.table, []).append(change)
        updated_buckets = run_in_parallel(
            self.spark,
            lambda table: self._write(table, changes_by_table[table], commit_id),
            changes_by_table,
        )
        updated_counters = filter(
            None,
            (
                change.counter if isinstance(change, Change) else change
                for change in changes
            ),
        )
        manifest = {
            "buckets": self.buckets | dict(zip(changes_by_table, updated_buckets)),
            "counters": self.counters
            | {counter.name: counter.value for counter in updated_counters},
        }
        if not folders.publish_next_version(
            self.spark, self._commits, self._version, json.dumps(manifest)
        ):
            raise ConcurrentCommitError(
                f"Another job has changed the store at {self.folder}"
            )
        self.refresh()

    def _write(
        self, table: str, changes: Sequence[Change], commit_id: str
    ) -> list[str | None]:
        """Write the buckets affected by a table's changes and return the table's updated manifest entry."""
        change_dfs = (
            conform_to_schema(change.rows, table).withColumn(
                "_action", lit(change.action)
            )
            for change in changes
        )
        changelog = reduce(DataFrame.union, change_dfs)
        actions = {change.action for change in changes}
        if REPLACE in actions:
            if len(actions) > 1:
                raise ValueError(
                    f"A commit that replaces {table} cannot change it as well"
                )
            return self._write_buckets(
                table,
                changelog.drop("_action"),
                changelog.count() // self.bucket_rows + 1,
                commit_id,
            )

        buckets = self.buckets.get(table, [])
        bucket_col = _bucket(table, max(len(buckets), 1))
        changelog, metrics = materialize_with_metrics(
            changelog, total=count("*"), touched=collect_set(bucket_col)
        )
        if not buckets:
            existing_df = self.read_or_empty(table)
            num_buckets = (
                existing_df.count() + metrics["total"]
            ) // self.bucket_rows + 1
            return self._write_buckets(
                table,
                _apply_changes(table, existing_df, changelog),
                num_buckets,
                commit_id,
            )
        affected_buckets = set(metrics["touched"])
        if not affected_buckets:
            return buckets
        rewritten = self._write_buckets(
            table,
            _apply_changes(table, self._scan(table, affected_buckets), changelog),
            len(buckets),
            commit_id,
        )
        return [
            rewritten[bucket_id] if bucket_id in affected_buckets else prev_commit_id
            for bucket_id, prev_commit_id in enumerate(buckets)
        ]

    def _write_buckets(
        self, table: str, df: DataFrame, num_buckets: int, commit_id: str
    ) -> list[str | None]:
        folder = f"{self.folder}/{table}/{commit_id}"
        lookup_column = SCHEMAS[table].found_by
        bucketed_df = df.select("*", _bucket(table, num_buckets)).hint(
            "rebalance", "bucket"
        )
        bucketed_df.sortWithinPartitions("bucket", lookup_column).write.partitionBy(
            "bucket"
        ).parquet(folder)
        non_empty_buckets = {
            int(path.rpartition("=")[2])
            for path in folders.glob_paths(self.spark, f"{folder}/bucket=*")
        }
        return [
            commit_id if bucket_id in non_empty_buckets else None
            for bucket_id in range(num_buckets)
        ]

    def _scan(self, table: str, bucket_ids: Iterable[int]) -> DataFrame:
        commit_ids = self.buckets[table]
        paths = [
            f"{self.folder}/{table}/{commit_ids[bucket_id]}/bucket={bucket_id}"
            for bucket_id in bucket_ids
            if commit_ids[bucket_id]
        ]
        return (
            self.spark.read.schema(SCHEMAS[table].ddl).parquet(*paths)
            if paths
            else empty_table(self.spark, table)
        )


def _bucket(table: str, num_buckets: int) -> Column:
    schema = SCHEMAS[table]
    bucket_key = (
        shiftright(schema.found_by, _RUN_BITS)
        if schema.rising
        else col(schema.found_by)
    )
    return pmod(xxhash64(bucket_key), lit(num_buckets)).alias("bucket")


def _apply_changes(
    table: str, existing_df: DataFrame, changelog: DataFrame
) -> DataFrame:
    """Merge one commit's changelog into the existing rows. Keys are compared as structs for null-safe equality."""
    key = struct(*SCHEMAS[table].key).alias("_key")
    action = col("_action")
    unchanged_df = (
        existing_df.select("*", key)
        .join(changelog.filter(action != INSERT).select(key), "_key", "left_anti")
        .drop("_key")
    )
    return unchanged_df.unionByName(changelog.filter(action != DELETE).drop("_action"))
