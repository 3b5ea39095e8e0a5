"""Encode issues from the webhook stream and add them incrementally to a persisted vector index.

Each batch first commits its issues, their vectors and their id range to the store. It then adds those
vectors to the index, using the range as an idempotency key. If the batch is interrupted between the two
steps, a retry skips the commit and updates the index; if it is interrupted later, a retry skips both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from issuemill.functions.vectors import is_usable
from issuemill.jobs.recommendations import build_sentence_vectors
from issuemill.jobs.webhooks import build_issue_changes
from issuemill.models.encoder import Encoder
from issuemill.operators import cells
from issuemill.operators.webhooks import SignaturePolicy
from issuemill.sources.scratch import materialize, materialize_with_metrics
from issuemill.sources.store import INSERT, UPSERT, Change, Counter, Store
from issuemill.sources.vector_index import VectorIndex
from issuemill.streaming.ingest import Step, ingest_webhooks

_FIRST = "indexing.first_id"
_LAST = "indexing.last_id"


@dataclass(frozen=True)
class IndexingConfig:
    """Encoder and target vector index for new issues. An issue's ``embedding_id`` equals its id."""

    encoder: Encoder
    index: VectorIndex

    def start(
        self,
        store: Store,
        log: DataFrame,
        policy: SignaturePolicy,
        other_steps: Sequence[Step] = (),
        interval: str | None = None,
    ) -> StreamingQuery:
        """Ingest issues from the webhook stream, indexing each new issue by the text of its first delivery."""
        return ingest_webhooks(
            store,
            log,
            policy,
            [self._store_issues, *other_steps],
            interval,
            self._add_to_index,
        )

    def _store_issues(
        self, store: Store, routed: DataFrame
    ) -> Sequence[Change | Counter]:
        repo_inserts, issue_inserts, issue_updates, observed = build_issue_changes(
            store, routed
        )
        issues = materialize(issue_inserts.rows)
        embedding_id = when(
            is_usable("embedding") & lit(len(self.index.cells) > 0), col("issue_id")
        )
        vectors, id_range = materialize_with_metrics(
            build_sentence_vectors(issues, self.encoder).withColumn(
                "embedding_id", embedding_id
            ),
            first=F.min("embedding_id"),
            last=F.max("embedding_id"),
        )
        issues_with_embedding_id = issues.join(
            vectors.select(col("issue_id").alias("id"), "embedding_id"), "id"
        )
        return [
            repo_inserts,
            Change(INSERT, "issues", issues_with_embedding_id, issue_inserts.counter),
            issue_updates,
            observed,
            Change(UPSERT, "sentence_vectors", vectors),
            Counter(_FIRST, id_range["first"]),
            Counter(_LAST, id_range["last"]),
        ]

    def _add_to_index(self, store: Store) -> None:
        first_id = store.counters.get(_FIRST)
        last_id = store.counters.get(_LAST)
        if first_id is not None:
            vectors = store.read_for(
                "sentence_vectors", store.spark.range(first_id, last_id + 1)
            )
            new_vectors = vectors.filter(
                (col("encoder") == self.encoder.name)
                & col("issue_id").between(first_id, last_id)
            )
            self.index.add(
                f"{first_id}_{last_id}",
                cells.assign_nearest_cells(
                    new_vectors.withColumnRenamed("issue_id", "id"), self.index
                ),
            )
