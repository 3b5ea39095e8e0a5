"""Track each user's active enrollment in keyed streaming state, with an event-time timeout for expiry.

In-order commands are applied directly to the state, which emits the resulting updates. A late command,
or more commands in one batch than a single task should process, triggers a replay request instead.
Replay results are not fed back into the state, so it buffers the user's most recent commands and
recomputes the enrollment state from them. If a command predates the buffered history, the enrollment
state is unknown until the user's next merge or a full expiry period without an enrollment request,
either of which guarantees that no enrollment is active. Until then, every batch for that user is replayed.

The per-key overhead of calling Python far exceeds the cost of applying a user's commands, so several
users share one grouping key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    shiftright,
    timestamp_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from issuemill.functions.times import MICROS_PER_DAY
from issuemill.operators.enrollments import STALE_AFTER_DAYS

PERIOD_MICROS = STALE_AFTER_DAYS * MICROS_PER_DAY
MAX_RECENT_COMMANDS = 64

# Update kinds other than those that end an enrollment.
ACTIVE, REPLAY = "active", "replay"

_COMMAND_TYPE = "struct<micros: long, is_merge: boolean, id: long, kind: string, subject: long, pr_url: string>"
_USER_STATE_FIELDS = f"last: {_COMMAND_TYPE}, active: {_COMMAND_TYPE}, unknown_until: long, recent: array<{_COMMAND_TYPE}>"
_STATE_SCHEMA = f"users array<struct<user_id: long, timer: long, {_USER_STATE_FIELDS}>>"
# User ids that differ only in this many low-order bits share a key, which bounds per-key state for any user count.
_SHARED_BITS = 5
_UPDATE_SCHEMA = "user_id long, kind string, start long, enrollment_id long, issue_id long, end long, pr_url string"


class Command(NamedTuple):
    """An enrollment command that sorts in event-time order. ``subject`` is the target issue or enrollment id."""

    micros: int
    is_merge: bool
    id: int
    kind: str
    subject: int
    pr_url: str | None


class Update(NamedTuple):
    """A status update for the enrollment that began at ``start``, or a request to ``REPLAY`` from ``start``."""

    kind: str
    start: int
    enrollment_id: int = 0
    issue_id: int = 0
    end: int = 0
    pr_url: str | None = None


class EnrollmentState(NamedTuple):
    """A user's state after their ``last`` command. ``active`` is the request that opened the active enrollment, if known."""

    last: Command | None = None
    active: Command | None = None
    unknown_until: int | None = None

    def update(self, kind: str, end: int = 0, pr_url: str | None = None) -> Update:
        return Update(
            kind, self.active.micros, self.active.id, self.active.subject, end, pr_url
        )

    def ending(self, command: Command) -> Update | None:
        """Return the active enrollment's final update if it expires before ``command`` or is ended by it, else None."""
        if self.active is None:
            return None
        if command.micros > self.active.micros + PERIOD_MICROS:
            return self.update("expiry", self.active.micros + PERIOD_MICROS)
        if command.is_merge or (
            command.kind in ("check", "withdraw") and command.subject == self.active.id
        ):
            return self.update(command.kind, command.micros, command.pr_url)
        return None

    def after(self, command: Command) -> EnrollmentState:
        is_enroll = command.kind == "enroll"
        if (
            self.unknown_until is not None
            and command.micros <= self.unknown_until
            and not command.is_merge
        ):
            return EnrollmentState(
                command,
                None,
                command.micros + PERIOD_MICROS if is_enroll else self.unknown_until,
            )
        if self.active and not self.ending(command):
            return EnrollmentState(command, self.active)
        return EnrollmentState(command, command if is_enroll else None)


class UserState(NamedTuple):
    """A sorted buffer of a user's ``recent`` commands, and the enrollment state that precedes them (``settled``)."""

    settled: EnrollmentState = EnrollmentState()
    recent: tuple[Command, ...] = ()

    def standing(self) -> EnrollmentState:
        return reduce(EnrollmentState.after, self.recent, self.settled)

    def take(
        self, new_commands: list[Command], size: int
    ) -> tuple[UserState, list[Update]]:
        """Apply a batch's sorted commands and return the new state and updates, buffering at most ``size`` commands.

        If there are more than ``size`` new commands, only the first one and the last ``size + 1`` are required.
        """
        current_state = self.standing()
        base_state = self.settled
        updates = []
        is_late = (
            bool(new_commands)
            and current_state.last is not None
            and new_commands[0] < current_state.last
        )
        if (
            is_late
            or len(new_commands) > size
            or current_state.unknown_until is not None
        ):
            updates.append(
                Update(
                    REPLAY,
                    min(filter(None, [current_state.last, *new_commands[:1]])).micros,
                )
            )
        else:
            for command in new_commands:
                updates.append(current_state.ending(command))
                current_state = current_state.after(command)
            updates.append(current_state.active and current_state.update(ACTIVE))

        recent = sorted([*self.recent, *new_commands])
        if len(new_commands) > size or (
            is_late
            and base_state.last is not None
            and new_commands[0] < base_state.last
        ):
            cutoff = max(filter(None, [base_state.last, *new_commands[:-size]]))
            base_state, recent = EnrollmentState(
                cutoff, None, cutoff.micros + PERIOD_MICROS
            ), [cmd for cmd in recent if cmd > cutoff]
        user_state = UserState(
            reduce(EnrollmentState.after, recent[:-size], base_state),
            tuple(recent[-size:]),
        )
        return user_state, list(filter(None, updates))


def track_user_enrollments(
    commands: DataFrame, closing_micros: int, buffer_size: int = MAX_RECENT_COMMANDS
) -> DataFrame:
    """Return a stream of ``Update`` rows with their ``user_id``. Timeouts follow event time up to ``closing_micros``.

    When an enrollment times out, it is emitted again as ``ACTIVE`` and is overdue at that point. If a command
    in the same batch shows that an enrollment is already overdue, it may be emitted only in that batch.
    """
    subject = when(col("kind") == "enroll", col("issue_id")).otherwise(
        col("enrollment_id")
    )
    is_missing_subject = subject.isNull() & ~col("moment.is_merge")
    # Integer columns must be non-null, or pandas would cast them to float and lose precision.
    flattened = commands.select(
        "user_id",
        "moment.*",
        when(is_missing_subject, "refused").otherwise(col("kind")).alias("kind"),
        zeroifnull(subject).alias("subject"),
        "pr_url",
    )
    pruned = flattened.mapInArrow(
        partial(_prune_hot_user_commands, buffer_size), flattened.schema
    )
    # Spark drops rows behind the watermark, so duplicate each command: a timestamped copy advances
    # the watermark, and a copy with a null timestamp is passed downstream.
    event_times = array(
        timestamp_micros(least("micros", lit(closing_micros))), lit(None)
    )
    watermarked = (
        pruned.withColumn("tick", explode(event_times))
        .withWatermark("tick", "0 seconds")
        .where("tick IS NULL")
    )
    grouped = watermarked.withColumn(
        "users", shiftright("user_id", _SHARED_BITS)
    ).groupBy("users")
    update_state = partial(_update_group_state, buffer_size, closing_micros)
    return grouped.applyInPandasWithState(
        update_state,
        _UPDATE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )


def _prune_hot_user_commands(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep only the commands ``UserState.take`` needs for a hot user. The full history stays in the log for replay."""
    for batch in batches:
        batch = batch.sort_by(
            [(name, "ascending") for name in ("user_id", "micros", "is_merge", "id")]
        )
        user_ids, row_indices = batch["user_id"].to_numpy(), np.arange(len(batch))
        group_start, group_end = (
            np.searchsorted(user_ids, user_ids, side) for side in ("left", "right")
        )
        yield batch.filter(
            (row_indices == group_start) | (group_end - row_indices <= size + 1)
        )


def _update_group_state(
    size: int,
    closing_micros: int,
    _: tuple[int],
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Update the state of each user in the group who has new commands or has timed out."""
    commands_by_user: dict[int, list[Command]] = defaultdict(list)
    for chunk in chunks:
        for user_id, *fields in zip(
            *(chunk[name].tolist() for name in ("user_id", *Command._fields))
        ):
            commands_by_user[user_id].append(Command(*fields))
        for commands in commands_by_user.values():
            commands.sort()
            del commands[1 : -size - 1]

    users = {
        user_id: (timeout_ms, state_fields)
        for user_id, timeout_ms, *state_fields in (state.get[0] if state.exists else ())
    }
    watermark_ms = max(state.getCurrentWatermarkMs(), 1)
    rows = []
    max_event_time_ms = max(
        [
            watermark_ms,
            *(
                min(commands[-1].micros, closing_micros) // 1000
                for commands in commands_by_user.values()
            ),
        ]
    )
    timed_out_users = (
        user_id
        for user_id, (timeout_ms, _) in users.items()
        if timeout_ms is not None and timeout_ms < watermark_ms
    )
    for user_id in sorted({*commands_by_user, *timed_out_users}):
        user_state = (
            _deserialize_user_state(*users[user_id][1])
            if user_id in users
            else UserState()
        )
        user_state, updates = user_state.take(commands_by_user[user_id], size)
        users[user_id] = _next_timeout_ms(
            user_state.standing(), watermark_ms, max_event_time_ms
        ), [*user_state.settled, list(user_state.recent)]
        rows += ((user_id, *update) for update in updates)

    state.update(
        (
            [
                (user_id, timeout_ms, *state_fields)
                for user_id, (timeout_ms, state_fields) in users.items()
            ],
        )
    )
    if timeouts := [
        timeout_ms for timeout_ms, _ in users.values() if timeout_ms is not None
    ]:
        state.setTimeoutTimestamp(min(timeouts))
    if rows:
        yield pd.DataFrame(rows, columns=["user_id", *Update._fields])


def _next_timeout_ms(
    enrollment_state: EnrollmentState, watermark_ms: int, max_event_time_ms: int
) -> int | None:
    """Return the time in milliseconds after which a user must be re-evaluated even without new commands, or None.

    An enrollment already overdue at ``max_event_time_ms`` expires when the batch is applied, so it needs no timeout.
    """
    if (
        enrollment_state.active
        and (expiry_ms := (enrollment_state.active.micros + PERIOD_MICROS) // 1000)
        >= max_event_time_ms
    ):
        return expiry_ms
    return (
        watermark_ms
        if enrollment_state.unknown_until is not None
        and enrollment_state.unknown_until // 1000 >= watermark_ms
        else None
    )


def _deserialize_user_state(
    last: tuple | None,
    active: tuple | None,
    unknown_until: int | None,
    recent: list[tuple],
) -> UserState:
    last, active = (fields and Command(*fields) for fields in (last, active))
    return UserState(
        EnrollmentState(last, active, unknown_until),
        tuple(Command(*fields) for fields in recent),
    )
