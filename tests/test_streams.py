"""Tests that streaming results match the batch queries after incremental input, a crash and a restart."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from issuemill.jobs.enrollments import sweep_stale_enrollments
from issuemill.jobs.webhooks import complete_on_merge
from issuemill.operators.webhooks import route_deliveries
from issuemill.plans import archive_sql, enrollments_sql, entities_sql, rewards_sql
from issuemill.plans.context import CLOSING_TIME, SAMPLE_POLICY
from issuemill.plans.views import issues_with_repos
from issuemill.sources.store import REPLACE, Change, Store
from issuemill.streaming import aggregates, ingest, runner
from tests.builders import make_delivery, issue_payload, merge_payload, collect_tuples
from tests.comparison import assert_same_rows, run_sql
from tests.inbox import NUM_CHUNKS, LandingFolder, dying_after_a_commit


@pytest.fixture
def opened_paths(monkeypatch):
    """Record the Parquet paths opened by batch (non-streaming) reads."""
    paths, read_parquet = [], DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *args: paths.extend(args) or read_parquet(reader, *args),
    )
    return paths


@pytest.fixture
def run_with_a_crash(inbox):
    """Stream tables in chunks. The first run crashes after its commit, so Spark replays that batch on restart."""

    def run(start_query, *tables):
        for table in tables:
            inbox.receive_piece(table, 0)
        with dying_after_a_commit():
            start_query(*map(inbox.stream, tables)).awaitTermination()
        for chunk_index in range(1, NUM_CHUNKS):
            for table in tables:
                inbox.receive_piece(table, chunk_index)
        query = start_query(*map(inbox.stream, tables))
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == list(
            range(NUM_CHUNKS)
        )

    return run


def test_contributor_experience(store, awkward_dir, run_with_a_crash):
    run_with_a_crash(
        lambda events: aggregates.track_experience(store, events), "archive_events"
    )
    assert_same_rows(
        store.read("contributor_experience"),
        run_sql(awkward_dir, archive_sql.CONTRIBUTOR_EXPERIENCE),
    )


def test_stream_rebuckets_growing_table(spark, tmp_path, inbox, monkeypatch):
    monkeypatch.setattr(runner, "_BATCHES_BETWEEN_RESIZES", 2)
    store = Store(spark, str(tmp_path / "store"), bucket_rows=10)
    for num_users in (1, 45):
        inbox.receive(
            "points_log",
            [{"user_id": user_id, "points": 1} for user_id in range(num_users)],
        )
    aggregates.track_points(store, inbox.stream("points_log")).awaitTermination()
    assert (
        len(store.buckets["points_totals"]),
        store.read("points_totals").count(),
    ) == (5, 45)


def test_points_totals(store, awkward_dir, run_with_a_crash):
    run_with_a_crash(
        lambda points_log: aggregates.track_points(store, points_log), "points_log"
    )
    assert_same_rows(
        aggregates.current_standings(store),
        run_sql(awkward_dir, rewards_sql.POINTS_STANDINGS),
    )


def test_delivery_counts(store, awkward_dir, run_with_a_crash):
    run_with_a_crash(
        lambda log: aggregates.track_deliveries(store, log, SAMPLE_POLICY),
        "webhook_deliveries",
    )
    assert_same_rows(
        store.read("delivery_counts"),
        run_sql(awkward_dir, entities_sql.DELIVERY_COUNTS),
    )


def test_webhook_ingestion(store, awkward_dir, run_with_a_crash):
    run_with_a_crash(
        lambda log: ingest.ingest_webhooks(store, log, SAMPLE_POLICY),
        "webhook_deliveries",
    )
    assert_same_rows(
        issues_with_repos(store), run_sql(awkward_dir, entities_sql.INGESTED_ISSUES)
    )

    completions = run_sql(awkward_dir, enrollments_sql.COMPLETE_ON_MERGE).drop_columns(
        "seq"
    )
    changed = store.read("enrollments").exceptAll(store.source.read("enrollments"))
    assert_same_rows(
        changed.withColumnRenamed("id", "enrollment_id").select(
            completions.column_names
        ),
        completions,
    )
    new_notifications = store.read("notifications").join(
        store.source.read("notifications"), "id", "left_anti"
    )
    assert collect_tuples(new_notifications, "user_id", "created_at") == collect_tuples(
        changed, "user_id", "completed_at"
    )
    rejected_sql = f"SELECT seq FROM ({entities_sql.ROUTE_EVENTS}) WHERE route IN ('rejected', 'incomplete')"
    assert_same_rows(
        store.read("rejected_deliveries").select("seq"),
        run_sql(awkward_dir, rejected_sql),
    )
    assert complete_on_merge(
        store, store.read("webhook_deliveries"), SAMPLE_POLICY
    ).rows.isEmpty()


def test_out_of_order_deliveries_are_rejected(store):
    routed = route_deliveries(store.read("webhook_deliveries"), SAMPLE_POLICY)
    ingest.apply_deliveries(store, routed.filter("seq >= 600"), steps=[])
    with pytest.raises(ValueError, match="out of order"):
        ingest.apply_deliveries(store, routed.filter("seq < 600"), steps=[])


def test_rows_read_by_small_batch_do_not_scale_with_table_size(
    spark, tmp_path, opened_paths
):
    def count_rows_read(size):
        store = Store(spark, str(tmp_path / f"store{size}"), bucket_rows=1000)
        inbox = LandingFolder(spark, tmp_path / f"inbox{size}")
        columns = (
            "id",
            "github_issue_id",
            "github_repo_id",
            "repo_id",
            "user_id",
            "issue_id",
            "github_username",
        )
        df = spark.range(size).selectExpr(
            *(f"id AS {column}" for column in columns), "'enrolled' AS status"
        )
        tables = ("issues", "repos", "app_users", "enrollments", "notifications")
        store.commit(*(Change(REPLACE, table, df) for table in tables))
        for seq in (10, 20):
            closed_issue = issue_payload(seq, seq, state="closed")
            merged_pr = merge_payload(str(seq))
            log = [
                make_delivery(seq, "issues", closed_issue),
                make_delivery(seq + 1, "pull_request", merged_pr),
            ]
            inbox.receive("webhook_deliveries", log)
            opened_paths.clear()
            ingest.ingest_webhooks(
                store, inbox.stream("webhook_deliveries"), SAMPLE_POLICY
            ).awaitTermination()
        rows_read = sum(
            pq.read_metadata(file).num_rows
            for path in opened_paths
            for file in Path(path).glob("*.parquet")
        )
        assert collect_tuples(
            store.read("issues").filter("state = 'closed'"), "id"
        ) == [(10,), (20,)]
        assert collect_tuples(
            store.read("enrollments").filter("status = 'completed'"), "id"
        ) == [(10,), (20,)]
        return rows_read

    assert 0 < count_rows_read(29_000) < 1.2 * count_rows_read(2_900)


def test_large_batch_detects_duplicates_after_restart_without_table_reads(
    store, inbox, opened_paths
):
    routes = []

    def record_routes(_, routed):
        routes.extend(collect_tuples(routed, "seq", "route"))
        return []

    for start_seq in (0, 5000):
        log = [
            make_delivery(seq, "ping", {}, delivery_id=f"d{seq // 2 % 4000}")
            for seq in range(start_seq, start_seq + 5000)
        ]
        inbox.receive("webhook_deliveries", log[::-1])
        stream = inbox.stream("webhook_deliveries")
        ingest.ingest_webhooks(
            store, stream, SAMPLE_POLICY, [record_routes]
        ).awaitTermination()
    assert routes == [
        (seq, "duplicate" if seq % 2 or seq >= 8000 else "ignored")
        for seq in range(10_000)
    ]
    assert not opened_paths


def test_concurrent_sweep_does_not_stop_stream(spark, store, inbox):
    sweeps = []

    def run_concurrent_sweep(*_):
        if not sweeps:
            sweeps.append(
                sweep_stale_enrollments(
                    Store(spark, store.folder, store.source), CLOSING_TIME
                )
            )
        return []

    inbox.receive(
        "webhook_deliveries", [make_delivery(1, "issues", issue_payload(7000, 1))]
    )
    steps = [run_concurrent_sweep, ingest.store_issues]
    ingest.ingest_webhooks(
        store, inbox.stream("webhook_deliveries"), SAMPLE_POLICY, steps
    ).awaitTermination()
    assert store.read("issues").filter("github_issue_id = 7000").count() == 1
    assert (
        store.read("enrollments")
        .filter("status = 'enrolled' AND enrolled_at IS NOT NULL")
        .isEmpty()
    )
