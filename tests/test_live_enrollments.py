"""The enrollment streams match a full replay of the logs and read history only for late-arriving commands."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from issuemill.functions.times import MICROS_PER_DAY
from issuemill.plans import enrollments_sql
from issuemill.plans.context import CLOSING_TIME, SAMPLE_POLICY
from issuemill.sources.store import UPSERT, Change, Store
from issuemill.streaming import lifecycle
from issuemill.streaming.commands import CommandLog
from issuemill.streaming.standings import REPLAY, Command, UserState, EnrollmentState
from tests.builders import at, make_delivery, merge_payload, collect_tuples
from tests.comparison import assert_same_rows, run_sql
from tests.inbox import NUM_CHUNKS, dying_after_a_commit

LOGS = ("app_requests", "webhook_deliveries")


@pytest.fixture
def request_of(store):
    issue_id = store.read("issues").filter("state = 'open'").agg(F.min("id")).first()[0]

    def make_request(request_id, user_id, day, kind="enroll", **overrides):
        fields = {
            "request_id": request_id,
            "requested_at": at(day),
            "kind": kind,
            "user_id": user_id,
        }
        return {**fields, "issue_id": issue_id, **overrides}

    return make_request


@pytest.fixture
def statuses_after(store, inbox):
    def run(requests, deliveries=()):
        inbox.receive("app_requests", requests)
        inbox.receive("webhook_deliveries", deliveries)
        lifecycle.track_enrollments(store, *map(inbox.stream, LOGS), SAMPLE_POLICY)
        return dict(
            collect_tuples(store.read("live_enrollments"), "enrollment_id", "status")
        )

    return run


def read_outbox(store):
    return collect_tuples(
        store.read("enrollment_messages"),
        "enrollment_id",
        "kind",
        "created_at",
        "is_read",
    )


@pytest.mark.parametrize("remembered", [2, 64])
def test_incremental_processing_with_crashes_matches_full_replay(
    store, inbox, awkward_dir, remembered
):
    stages = (
        lambda: CommandLog(store).record(*map(inbox.stream, LOGS), SAMPLE_POLICY),
        lambda: lifecycle.process_command_stream(
            store, CLOSING_TIME, remembered=remembered
        ),
    )
    for chunk_index in range(NUM_CHUNKS):
        for table in LOGS:
            inbox.receive_piece(table, chunk_index)
        for start_query in stages:
            if chunk_index == 1:
                with dying_after_a_commit():
                    start_query().awaitTermination()
            else:
                start_query().awaitTermination()
    lifecycle.advance_clock(store, CLOSING_TIME)
    assert_same_rows(
        store.read("live_enrollments"),
        run_sql(awkward_dir, enrollments_sql.ENROLLMENT_LIFECYCLE),
    )
    assert_same_rows(
        store.read("enrollment_messages"),
        run_sql(awkward_dir, enrollments_sql.OUTCOME_MESSAGES),
    )


def test_in_order_commands_and_expiry_do_not_read_history(
    store, request_of, statuses_after, monkeypatch
):
    monkeypatch.delattr(CommandLog, "since")
    large_id = 2**60 + 1
    first_batch = [
        request_of(1, 7, 2),
        request_of(2, 10, 2),
        request_of(large_id, 11, 3),
    ]
    assert statuses_after(first_batch) == {
        1: "enrolled",
        2: "enrolled",
        large_id: "enrolled",
    }
    merge_delivery = make_delivery(
        1, "pull_request", merge_payload("ada"), received_at=at(4)
    )
    second_batch = [
        *first_batch,
        request_of(4, 11, 5, "withdraw", enrollment_id=large_id),
        request_of(5, 11, 20),
    ]
    assert statuses_after(second_batch, [merge_delivery]) == {
        1: "completed",
        2: "stale",
        large_id: "dropped",
        5: "enrolled",
    }
    assert read_outbox(store) == [
        (1, "completed", at(4), False),
        (2, "stale", at(16), False),
    ]

    marked_read_df = store.read("enrollment_messages").withColumn("is_read", lit(True))
    store.commit(Change(UPSERT, "enrollment_messages", marked_read_df))
    assert statuses_after([request_of(6, 10, 21)])[6] == "enrolled"
    assert read_outbox(store) == [
        (1, "completed", at(4), True),
        (2, "stale", at(16), True),
    ]


def test_late_commands_correct_earlier_results(store, request_of, statuses_after):
    assert statuses_after([request_of(1, 7, 2), request_of(2, 10, 2)]) == {
        1: "enrolled",
        2: "enrolled",
    }
    assert statuses_after([request_of(3, 11, 20)]) == {
        1: "stale",
        2: "stale",
        3: "enrolled",
    }
    assert read_outbox(store) == [
        (1, "stale", at(16), False),
        (2, "stale", at(16), False),
    ]
    merge_delivery = make_delivery(
        1, "pull_request", merge_payload("ada"), received_at=at(16)
    )
    assert statuses_after([request_of(4, 10, 1)], [merge_delivery]) == {
        1: "completed",
        3: "enrolled",
        4: "stale",
    }
    assert read_outbox(store) == [
        (1, "completed", at(16), False),
        (4, "stale", at(15), False),
    ]


def test_out_of_order_log_is_rejected(store, inbox):
    inbox.receive("app_requests", [])
    for seq in (2, 1):
        inbox.receive("webhook_deliveries", [make_delivery(seq, "ping", {})])
    with pytest.raises(StreamingQueryException, match="out of order"):
        lifecycle.track_enrollments(store, *map(inbox.stream, LOGS), SAMPLE_POLICY)


def test_trigger_interval_runs_both_streams_until_one_is_stopped(
    spark, store, inbox, request_of
):
    inbox.receive("app_requests", [request_of(1, 7, 2)])
    inbox.receive("webhook_deliveries", [])
    args = (store, *map(inbox.stream, LOGS), SAMPLE_POLICY)
    deadline = time.time() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lifecycle.track_enrollments, *args, interval="1 second")
        while not (
            future.done()
            or Store(spark, store.folder).has("live_enrollments")
            or time.time() > deadline
        ):
            time.sleep(0.5)
        for query in spark.streams.active[:1]:
            query.stop()
        future.result()
    assert not spark.streams.active
    assert collect_tuples(
        Store(spark, store.folder).read("live_enrollments"), "enrollment_id", "status"
    ) == [(1, "enrolled")]


_COMMAND_STRATEGY = st.tuples(
    st.integers(0, 60),
    st.sampled_from(["enroll", "enroll", "check", "merge"]),
    st.integers(0, 8),
)


@given(st.lists(st.lists(_COMMAND_STRATEGY, max_size=6), max_size=8), st.integers(1, 5))
def test_state_is_bounded_and_matches_replay_unless_marked_unknown(batches, size):
    user_state, history = UserState(), []
    for batch in batches:
        commands = sorted(
            Command(day * MICROS_PER_DAY, kind == "merge", seq, kind, subject, None)
            for seq, (day, kind, subject) in enumerate(batch, len(history))
        )
        user_state, updates = user_state.take(
            sorted({*commands[:1], *commands[-size - 1 :]}), size
        )
        if commands and (
            len(commands) > size or any(previous > commands[0] for previous in history)
        ):
            assert [
                (update.kind, update.start <= commands[0].micros) for update in updates
            ] == [(REPLAY, True)]
        history = sorted(history + commands)
        expected = reduce(EnrollmentState.after, history, EnrollmentState())
        actual = user_state.standing()
        assert len(user_state.recent) <= size and (
            actual == expected or actual.unknown_until is not None
        )


def test_enrollments_of_users_sharing_state_key_expire_independently(
    store, inbox, request_of
):
    inbox.receive("webhook_deliveries", [])

    def process_requests(*requests):
        inbox.receive("app_requests", requests)
        CommandLog(store).record(
            *map(inbox.stream, LOGS), SAMPLE_POLICY
        ).awaitTermination()
        query = lifecycle.process_command_stream(store)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
        return [
            status
            for _, status in collect_tuples(
                store.read("live_enrollments"), "enrollment_id", "status"
            )
        ]

    assert process_requests(request_of(1, 7, 2), request_of(2, 10, 12)) == [
        "enrolled",
        "enrolled",
    ]
    assert process_requests(request_of(3, 11, 20)) == ["stale", "enrolled", "enrolled"]
    assert process_requests(request_of(4, 11, 27)) == ["stale", "stale", "enrolled"]


def test_enrollment_expiring_within_its_batch_is_written_once(
    request_of, statuses_after, monkeypatch
):
    original_changes = lifecycle._changes
    written_ids = []

    def record_changes(store, changed, undone):
        written_ids.extend(collect_tuples(changed, "enrollment_id"))
        return original_changes(store, changed, undone)

    monkeypatch.setattr(lifecycle, "_changes", record_changes)
    assert statuses_after([request_of(1, 7, 2), request_of(2, 10, 20)]) == {
        1: "stale",
        2: "enrolled",
    }
    assert written_ids == [(1,), (2,)]
