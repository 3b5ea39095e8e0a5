"""Run streaming queries that commit to the store once per micro-batch."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from issuemill.jobs.entities import resize_tables
from issuemill.sources.scratch import materialize_with_count
from issuemill.sources.store import ConcurrentCommitError, Counter, Store

log = logging.getLogger(__name__)

_ATTEMPTS = 5
_BATCHES_BETWEEN_RESIZES = 50


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Apply a micro-batch every ``interval`` (e.g. '1 minute') or, if omitted, process all available data and stop.

    Progress and state are checkpointed in the store's directory under ``name``, so a restarted query
    resumes where it left off. Spark reruns an interrupted batch, so ``apply_batch`` must be idempotent.
    A batch is also retried if another job commits concurrently.
    Tables that have outgrown their bucket count are resized periodically.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize once; otherwise every action on the batch would rerun the stateful operators.
        batch, row_count = materialize_with_count(batch)
        if row_count:
            _retry_on_conflict(store, name, lambda: apply_batch(batch))
        if (batch_id + 1) % _BATCHES_BETWEEN_RESIZES == 0:
            _retry_on_conflict(store, name, lambda: resize_tables(store))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.folder}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def log_progress(store: Store, deliveries: DataFrame) -> list[Counter]:
    """Return counters that record the batch's first and last offsets (``seq``) in the webhook log.

    Return an empty list if the batch is empty or matches the last committed range. Any other batch
    must start after that range, or ``ValueError`` is raised.
    """
    counter_names = ("webhooks.first_seq", "webhooks.last_seq")
    first_seq, last_seq = deliveries.agg(F.min("seq"), F.max("seq")).first()
    committed_first, committed_last = map(store.counters.get, counter_names)
    if first_seq is None or (first_seq, last_seq) == (committed_first, committed_last):
        return []
    if committed_last is not None and first_seq <= committed_last:
        raise ValueError(
            f"The log is out of order: seq {first_seq} arrived after seq {committed_last}"
        )
    return list(map(Counter, counter_names, (first_seq, last_seq)))


def _retry_on_conflict(
    store: Store, name: str, operation: Callable[[], object]
) -> None:
    for attempts_left in reversed(range(_ATTEMPTS)):
        store.refresh()
        try:
            operation()
            return
        except ConcurrentCommitError:
            if not attempts_left:
                raise
            log.info(
                "Another job changed the store during a batch of the stream %s; applying it again",
                name,
            )
