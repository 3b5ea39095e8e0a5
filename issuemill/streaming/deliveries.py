"""Detect duplicate deliveries in a webhook stream, regardless of how late they arrive.

Spark's state store holds the minimum ``seq`` of every accepted delivery id, so a batch looks up only
its own ids without scanning earlier batches. ``dropDuplicates`` would keep an arbitrary duplicate within
a batch. A running minimum always keeps the first, and partially aggregates hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.operators import webhooks
from issuemill.operators.webhooks import SignaturePolicy
from issuemill.sources.scratch import materialize


def with_first_seen_rows(
    log: DataFrame,
    policy: SignaturePolicy,
    detail_columns: Sequence[str] = webhooks.DETAIL_COLUMNS,
) -> DataFrame:
    """Union the stream of parsed deliveries with a ``first_seq`` row for each accepted delivery id in the batch."""
    parsed = webhooks.parse_deliveries(log, policy, detail_columns)
    first_seen = (
        webhooks.get_accepted_delivery_ids(parsed)
        .groupBy("delivery_id")
        .agg(F.min("seq").alias("first_seq"))
    )
    return parsed.unionByName(first_seen, allowMissingColumns=True)


def route_batch(batch: DataFrame) -> DataFrame:
    """Route the deliveries in a ``with_first_seen_rows`` batch, marking duplicates across the entire log."""
    first_seen = batch.select("delivery_id", "first_seq").dropna()
    return materialize(
        webhooks.mark_duplicates(
            batch.dropna(subset=["seq"]).drop("first_seq"), first_seen
        )
    )
