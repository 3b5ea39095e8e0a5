"""Append-only log of enrollment commands, built from the request and webhook streams.

Each micro-batch appends one directory of Parquet files. The log is both a streaming source and the
history that is replayed when a command arrives late.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from issuemill.operators import lifecycle, webhooks
from issuemill.operators.keyed import broadcast_if_small
from issuemill.operators.webhooks import SignaturePolicy
from issuemill.sources import folders
from issuemill.sources.schemas import SCHEMAS
from issuemill.sources.scratch import materialize_with_metrics
from issuemill.sources.store import Store
from issuemill.streaming import deliveries, runner

_COMMAND_SCHEMA = SCHEMAS["enrollment_commands"].ddl
_ID_COUNT_THRESHOLD = 1_000_000


@dataclass(frozen=True)
class CommandLog:
    """Deduplicated log of a store's enrollment commands, in arrival order."""

    store: Store

    @property
    def folder(self) -> str:
        return f"{self.store.folder}/enrollment_commands"

    def record(
        self,
        requests: DataFrame,
        log: DataFrame,
        policy: SignaturePolicy,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that appends commands from the request stream and the ``seq``-ordered webhook log."""
        unique_requests = requests.dropDuplicates(["request_id"]).select(
            struct("*").alias("request")
        )
        events = deliveries.with_first_seen_rows(log, policy, ["merge"]).unionByName(
            unique_requests, allowMissingColumns=True
        )
        # Track progress in a separate store so that this query's commits never force another query to retry a batch.
        progress_store = Store(self.store.spark, f"{self.folder}/_progress")
        return runner.start(
            events,
            progress_store,
            "commands",
            partial(self._record_batch, progress_store),
            interval,
        )

    def stream(self) -> DataFrame:
        return self.store.spark.readStream.schema(_COMMAND_SCHEMA).parquet(
            f"{self.folder}/until_*"
        )

    def since(self, micros: int) -> DataFrame:
        """Read commands at or after ``micros``, pruning batches that end earlier. At least one command must match."""
        batch_paths = folders.glob_paths(self.store.spark, f"{self.folder}/until_*")
        recent_paths = [
            path
            for path in batch_paths
            if int(posixpath.basename(path).split("_")[1]) >= micros
        ]
        return (
            self.store.spark.read.schema(_COMMAND_SCHEMA)
            .parquet(*recent_paths)
            .filter(col("moment.micros") >= micros)
        )

    def _record_batch(self, progress_store: Store, batch: DataFrame) -> None:
        requests = batch.dropna(subset=["request"]).select("request.*")
        routed = deliveries.route_batch(batch.drop("request"))
        offsets = runner.log_progress(progress_store, routed)
        commands, metrics = materialize_with_metrics(
            self._commands(requests, routed),
            last=F.max("moment.micros"),
            digest=bit_xor(xxhash64("moment")),
        )
        if metrics["last"] is not None:
            # The path is deterministic, so a retried batch finds its existing directory and skips the write.
            path = f"{self.folder}/until_{metrics['last']}_{metrics['digest']}"
            folders.write_once(
                self.store.spark, path, commands.hint("rebalance").write.parquet
            )
        progress_store.commit(*offsets)

    def _commands(self, requests: DataFrame, routed: DataFrame) -> DataFrame:
        snapshot = Store(self.store.spark, self.store.folder, self.store.source)

        def read_referenced_rows(column: str, table: str) -> DataFrame:
            ids = broadcast_if_small(
                requests.select(col(column).alias("id")).distinct(), _ID_COUNT_THRESHOLD
            )
            return snapshot.read(table).join(ids, "id", "left_semi")

        merges = webhooks.get_user_merges(
            routed,
            snapshot.read_for("app_users", routed.select("merge.login").dropna()),
        )
        return lifecycle.commands(
            requests,
            merges,
            read_referenced_rows("user_id", "app_users"),
            read_referenced_rows("issue_id", "issues"),
        )
