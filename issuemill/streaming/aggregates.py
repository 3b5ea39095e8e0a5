"""Streaming aggregations over the archive, the ledger and the webhook log.

Spark's state store holds each key's aggregate and emits the keys updated by each micro-batch. The new
values are upserted rather than added to the old ones, so replaying a batch after a restart is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import StreamingQuery

from issuemill.functions.times import DateRange
from issuemill.operators import archive, points, webhooks
from issuemill.operators.webhooks import SignaturePolicy
from issuemill.sources.store import UPSERT, Change, Store
from issuemill.streaming import runner


def track_experience(
    store: Store,
    events: DataFrame,
    date_range: DateRange = archive.MERGE_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``contributor_experience`` up to date from a stream of archive events."""
    return _start_upsert_stream(
        store,
        "contributor_experience",
        archive.contributor_experience(archive.merged_prs(events, date_range)),
        interval,
    )


def track_points(
    store: Store, ledger: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep ``points_totals`` up to date from a stream of ledger entries."""
    return _start_upsert_stream(
        store, "points_totals", points.compute_ledger_totals(ledger), interval
    )


def track_deliveries(
    store: Store,
    deliveries: DataFrame,
    policy: SignaturePolicy,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``delivery_counts`` up to date from a stream of webhook deliveries. Late arrivals update past hours."""
    return _start_upsert_stream(
        store,
        "delivery_counts",
        webhooks.count_hourly_verdicts(
            webhooks.validate_deliveries(deliveries, policy)
        ),
        interval,
    )


def current_standings(store: Store) -> DataFrame:
    """Return each user's tracked points total, with a ``leaderboard_position`` for the top ten."""
    totals = points.get_user_totals(
        store.read("app_users"), store.read("points_totals")
    )
    top_users = points.leaderboard(totals).select(
        "user_id", col("position").alias("leaderboard_position")
    )
    return totals.drop("username").join(broadcast(top_users), "user_id", "left")


def _start_upsert_stream(
    store: Store, table: str, aggregated_df: DataFrame, interval: str | None
) -> StreamingQuery:
    return runner.start(
        aggregated_df,
        store,
        table,
        lambda batch_df: store.commit(Change(UPSERT, table, batch_df)),
        interval,
    )
