"""Maintain enrollments and their notifications from the request and webhook streams, using event time.

One query converts both inputs into a command log (see ``commands``). A second consumes that log with
per-user state (see ``standings``), which handles in-order commands and expiry without reading history.
A late command may invalidate the effects of those already applied, so the user's commands are replayed
from the start of the enrollment that was active at its event time.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    nullif,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from issuemill.functions.times import epoch_micros, from_epoch_micros
from issuemill.jobs.outcome import compute_metrics
from issuemill.operators import enrollments, lifecycle, notifications
from issuemill.operators.enrollments import STALE_AFTER_DAYS
from issuemill.operators.keyed import lookup_join
from issuemill.operators.webhooks import SignaturePolicy
from issuemill.sources.scratch import materialize
from issuemill.sources.store import DELETE, UPSERT, Change, Counter, Store
from issuemill.sources.tables import conform_to_schema, empty_table
from issuemill.streaming import runner, standings
from issuemill.streaming.commands import CommandLog
from issuemill.streaming.standings import (
    ACTIVE,
    PERIOD_MICROS,
    MAX_RECENT_COMMANDS,
    REPLAY,
)

_LIVE = "live_enrollments"
_OUTBOX = "enrollment_messages"
_CLOCK = "enrollments.clock"
_NEVER = datetime.max.replace(tzinfo=timezone.utc)
_BEFORE_EVERY_ID = -(2**63)


def track_enrollments(
    store: Store,
    requests: DataFrame,
    log: DataFrame,
    policy: SignaturePolicy,
    closing_time: datetime = _NEVER,
    interval: str | None = None,
) -> None:
    """Run both queries until all available data is processed or, given an ``interval``, until either terminates."""
    command_query = CommandLog(store).record(requests, log, policy, interval)
    if interval is None:
        command_query.awaitTermination()
        process_command_stream(store, closing_time).awaitTermination()
        return
    queries = [command_query, process_command_stream(store, closing_time, interval)]
    try:
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


def process_command_stream(
    store: Store,
    closing_time: datetime = _NEVER,
    interval: str | None = None,
    remembered: int = MAX_RECENT_COMMANDS,
) -> StreamingQuery:
    """Start a query that updates ``live_enrollments`` and the ``enrollment_messages`` outbox from the command log.

    Enrollments expire as event time advances, up to ``closing_time``. Each merge or expiry produces
    one message, which is retracted or replaced if a late command changes the outcome.
    """
    commands = CommandLog(store).stream()
    closing_micros = epoch_micros(closing_time)
    event_times = commands.select(
        least("moment.micros", lit(closing_micros)).alias("time")
    )
    updates = standings.track_user_enrollments(
        commands, closing_micros, remembered
    ).unionByName(event_times, allowMissingColumns=True)
    return runner.start(
        updates, store, "enrollments", partial(_apply_updates, store), interval
    )


def advance_clock(store: Store, now: datetime) -> None:
    """Expire live enrollments that are overdue at ``now``. All commands up to that time must already be processed."""
    clock = _next_clock_counter(store, epoch_micros(now))
    expired = _apply_expiry(store.read(_LIVE), clock.value).filter("expired")
    store.commit(clock, *_changes(store, expired, empty_table(store.spark, _LIVE)))


def _apply_updates(store: Store, updates: DataFrame) -> None:
    is_replay = col("kind") == REPLAY
    metrics = compute_metrics(
        updates, latest=F.max("time"), replay_from=F.min(when(is_replay, col("start")))
    )
    clock = _next_clock_counter(store, metrics["latest"])
    undone = empty_table(store.spark, _LIVE)
    changed = conform_to_schema(
        _apply_expiry(_as_enrollments(updates.filter(~is_replay)), clock.value), _LIVE
    )
    if metrics["replay_from"] is not None:
        replay_requests = updates.filter(is_replay).select("user_id", "start")
        # One expiry period of lookback is enough: any enrollment that started earlier had already ended.
        history = CommandLog(store).since(metrics["replay_from"] - PERIOD_MICROS)
        replayed, undone = _replay(
            store.read_for(_LIVE, replay_requests.select("user_id")),
            replay_requests,
            history,
            clock.value,
        )
        changed = changed.unionByName(replayed)
    store.commit(clock, *_changes(store, changed, undone))


def _replay(
    live: DataFrame, asked: DataFrame, history: DataFrame, clock_micros: int
) -> tuple[DataFrame, DataFrame]:
    """Replay commands for each user in ``asked``, beginning with the enrollment active at their ``start``.

    Return the recomputed enrollments and the live enrollments that no longer exist after the replay.
    """
    enrolled_moment = lifecycle.moment(
        unix_micros("enrolled_at"), False, col("enrollment_id")
    )
    ended_before_start = coalesce(unix_micros("ended_at") < col("start"), lit(False))
    affected = lookup_join(live, asked, "user_id", "inner").filter(~ended_before_start)
    requested_starts = asked.select(
        "user_id",
        lifecycle.moment(col("start"), False, lit(_BEFORE_EVERY_ID)).alias("restart"),
    )
    replay_starts = (
        requested_starts.union(affected.select("user_id", enrolled_moment))
        .groupBy("user_id")
        .agg(F.min("restart").alias("restart"))
    )
    commands = (
        lookup_join(history, replay_starts, "user_id", "inner")
        .filter(col("moment") >= col("restart"))
        .drop("restart")
    )
    replayed = materialize(lifecycle.replay(commands, from_epoch_micros(clock_micros)))
    return replayed, affected.join(
        replayed.select("enrollment_id"), "enrollment_id", "left_anti"
    )


def _changes(store: Store, changed: DataFrame, undone: DataFrame) -> list[Change]:
    """Build the changes that upsert ``changed`` enrollments, delete ``undone`` ones and reconcile the outbox.

    Messages that are still valid are left unchanged.
    """
    changed = materialize(changed)
    join_keys = ["user_id", "enrollment_id"]
    affected_keys = changed.select(join_keys).union(undone.select(join_keys))
    existing_messages = store.read_for(_OUTBOX, affected_keys.select("user_id")).join(
        affected_keys, join_keys, "left_semi"
    )
    expected_messages = notifications.build_outcome_notifications(
        changed, STALE_AFTER_DAYS
    )
    return [
        Change(UPSERT, _LIVE, changed),
        Change(DELETE, _LIVE, undone),
        Change(
            UPSERT,
            _OUTBOX,
            expected_messages.join(
                existing_messages, [*join_keys, "kind", "created_at"], "left_anti"
            ),
        ),
        Change(
            DELETE,
            _OUTBOX,
            existing_messages.join(expected_messages, join_keys, "left_anti"),
        ),
    ]


def _as_enrollments(updates: DataFrame) -> DataFrame:
    ended_by = nullif(col("kind"), lit(ACTIVE))
    return updates.withColumns(
        {
            "status": lifecycle.status_after(ended_by),
            "enrolled_at": timestamp_micros("start"),
            "ended_at": when(ended_by.isNotNull(), timestamp_micros("end")),
            "ended_by": ended_by,
        }
    )


def _apply_expiry(live: DataFrame, clock_micros: int) -> DataFrame:
    """Expire enrollments that are stale as of ``clock_micros``, flagging them in the ``expired`` column."""
    deadline = timestamp_micros(unix_micros("enrolled_at") + PERIOD_MICROS)
    expired = col("expired")
    return enrollments.expire_stale_enrollments(
        live, from_epoch_micros(clock_micros)
    ).withColumns(
        {
            "ended_at": when(expired, deadline).otherwise(col("ended_at")),
            "ended_by": when(expired, "expiry").otherwise(col("ended_by")),
        }
    )


def _next_clock_counter(store: Store, micros: int | None) -> Counter:
    return Counter(
        _CLOCK,
        max(time for time in (store.counters.get(_CLOCK), micros) if time is not None),
    )
