"""Rebuild enrollments by replaying requests, merges and expirations in event-time order.

An attempt's end event does not depend on whether the attempt is accepted: it is the earliest of the
user's next merge, the first later check or withdrawal that references it, and its expiry. End events
are therefore computed with joins and windows, and ``bookings`` then decides which attempts are accepted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from issuemill.functions.times import MICROS_PER_DAY, epoch_micros
from issuemill.operators.bookings import select_non_overlapping_bookings
from issuemill.operators.enrollments import STALE_AFTER_DAYS
from issuemill.operators.keyed import lookup_join
from issuemill.operators.running import (
    IS_HOT_COLUMN,
    SLICE_COLUMN,
    SlicedRows,
    with_sliced_running_aggregates,
    running_min,
    slice_hot_keys,
)
from issuemill.sources.scratch import materialize

# Final enrollment status for each kind of end event.
FINAL_STATUS = {
    "check": "completed",
    "merge": "completed",
    "withdraw": "dropped",
    "expiry": "stale",
}

_MAX_ID_SENTINEL = 2**63 - 1


def moment(micros: Column, is_merge: bool, sequence_id: Column) -> Column:
    """Build a command's replay sort key: time, then requests before merges, then request id or log order."""
    return struct(
        micros.alias("micros"), lit(is_merge).alias("is_merge"), sequence_id.alias("id")
    )


def status_after(end_kind: Column) -> Column:
    """Map an end event kind to an enrollment status. Null (not ended) maps to 'enrolled'."""
    return coalesce(
        *(when(end_kind == kind, status) for kind, status in FINAL_STATUS.items()),
        lit("enrolled"),
    )


def commands(
    requests: DataFrame, merges: DataFrame, users: DataFrame, issues: DataFrame
) -> DataFrame:
    """Union known users' deduplicated requests with merges into a single command log.

    An enroll request for an issue that is not open gets kind 'refused' and only advances the user's replay clock.
    """
    distinct_requests = (
        requests.filter(col("kind").isin("enroll", "check", "withdraw"))
        .select(
            "request_id", "requested_at", "kind", "user_id", "issue_id", "enrollment_id"
        )
        .distinct()
    )
    open_issues = issues.filter(col("state") == "open").select(
        col("id").alias("issue_id"), "state"
    )
    valid_requests = lookup_join(
        distinct_requests,
        users.select(col("id").alias("user_id")),
        "user_id",
        "left_semi",
    )
    is_refused = (col("kind") == "enroll") & col("state").isNull()
    request_commands = lookup_join(valid_requests, open_issues, "issue_id").select(
        "user_id",
        moment(unix_micros("requested_at"), False, col("request_id")).alias("moment"),
        when(is_refused, "refused").otherwise(col("kind")).alias("kind"),
        "issue_id",
        "enrollment_id",
    )
    merge_commands = merges.select(
        "user_id",
        moment(unix_micros("received_at"), True, col("seq")).alias("moment"),
        lit("merge").alias("kind"),
        "pr_url",
    )
    return request_commands.unionByName(merge_commands, allowMissingColumns=True)


def replay(
    log: DataFrame, closing_time: datetime, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Replay a ``commands`` log and return each resulting enrollment in its state as of ``closing_time``.

    A user with commands after the closing time is replayed up to their latest command.
    """
    log = materialize(log)
    closing_micros = epoch_micros(closing_time)
    user_clocks = (
        log.filter(col("moment.micros") > closing_micros)
        .groupBy("user_id")
        .agg(F.max("moment.micros").alias("clock"))
    )
    accepted = lookup_join(
        select_non_overlapping_bookings(
            _build_enrollment_attempts(log, stale_after_days), "user_id"
        ),
        user_clocks,
        "user_id",
    )
    has_ended = (col("kind") != "expiry") | (
        col("end.micros") < coalesce("clock", lit(closing_micros))
    )
    return accepted.select(
        col("start.id").alias("enrollment_id"),
        "user_id",
        "issue_id",
        status_after(when(has_ended, col("kind"))).alias("status"),
        timestamp_micros("start.micros").alias("enrolled_at"),
        when(has_ended, timestamp_micros("end.micros")).alias("ended_at"),
        when(has_ended, col("kind")).alias("ended_by"),
        "pr_url",
    )


def _build_enrollment_attempts(log: DataFrame, stale_after_days: int) -> SlicedRows:
    """Return each enroll request for an open issue, with the ``end``, ``kind`` and ``pr_url`` of its end event."""
    kind = col("kind")
    end_event = struct(col("moment").alias("end"), "kind", "pr_url")
    start_columns = (
        col("moment.id").alias("enrollment_id"),
        col("moment").alias("start"),
    )

    end_requests = lookup_join(
        log.filter(kind.isin("check", "withdraw")),
        log.filter(kind == "enroll").select("user_id", *start_columns),
        ["user_id", "enrollment_id"],
        "inner",
    )
    first_end_requests = (
        end_requests.filter(col("moment") > col("start"))
        .groupBy("enrollment_id")
        .agg(F.min(end_event).alias("named"))
    )

    next_merge = {"merged": running_min(when(kind == "merge", end_event))}
    sliced = slice_hot_keys(
        log.filter(kind.isin("enroll", "merge")), "user_id", ["moment"]
    )
    attempts = (
        with_sliced_running_aggregates(
            sliced, "user_id", ["moment"], next_merge, backwards=True
        )
        .filter(kind == "enroll")
        .select(
            "user_id", "issue_id", *start_columns, "merged", SLICE_COLUMN, IS_HOT_COLUMN
        )
        .join(first_end_requests, "enrollment_id", "left")
    )
    deadline = moment(
        col("start.micros") + stale_after_days * MICROS_PER_DAY,
        True,
        lit(_MAX_ID_SENTINEL),
    )
    expiry_event = struct(
        deadline.alias("end"),
        lit("expiry").alias("kind"),
        lit(None).cast("string").alias("pr_url"),
    )
    resolved = attempts.withColumn("ending", least("named", "merged", expiry_event))
    return SlicedRows(
        resolved.select(
            "user_id", "issue_id", "start", "ending.*", SLICE_COLUMN, IS_HOT_COLUMN
        ),
        sliced.most_slices,
    )
