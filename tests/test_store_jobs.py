"""Tests that jobs write the expected rows to the store and are idempotent."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from issuemill.jobs import enrollments, entities, rewards, webhooks
from issuemill.operators.badges import BADGE_CATALOG
from issuemill.operators.webhooks import SignaturePolicy, validate_deliveries
from issuemill.plans import entities as entity_plans
from issuemill.plans.context import CLOSING_TIME, EXPORT_TIME, SAMPLE_POLICY
from issuemill.sources.schemas import ENTITY_TABLES, SCHEMAS
from issuemill.sources.store import INSERT, REPLACE, Change, Store
from issuemill.sources.tables import Tables
from tests.awkward import USER_IDS
from tests.builders import (
    at,
    make_delivery,
    make_df,
    issue_payload,
    merge_payload,
    make_table_df,
    collect_tuples,
    write_table,
)
from tests.comparison import assert_same_rows


def bind_webhook_log(job, *args):
    return lambda store: job(
        store, store.read("webhook_deliveries"), SAMPLE_POLICY, *args
    )


def bind_table(job, table):
    return lambda store: job(store, store.read(table))


JOBS = {
    "route_events": bind_webhook_log(webhooks.route_events),
    "upsert_issues": bind_webhook_log(webhooks.upsert_issues),
    "complete_on_merge": bind_webhook_log(webhooks.complete_on_merge),
    "notify_transitions": bind_webhook_log(
        enrollments.notify_transitions, CLOSING_TIME
    ),
    "upsert_users": bind_table(entities.upsert_users, "app_requests"),
    "update_preferences": bind_table(entities.update_preferences, "app_requests"),
    "sync_tracked_repos": bind_table(entities.sync_tracked_repos, "repo_listings"),
    "enroll_users": bind_table(enrollments.enroll_users, "app_requests"),
    "withdraw_enrollments": bind_table(
        enrollments.withdraw_enrollments, "app_requests"
    ),
    "sweep_stale_enrollments": lambda store: enrollments.sweep_stale_enrollments(
        store, EXPORT_TIME
    ),
    "settle_rewards": bind_table(rewards.settle_rewards, "app_requests"),
    "backfill_milestone_badges": rewards.backfill_milestone_badges,
    "award_participation_badges": rewards.award_participation_badges,
    "award_streak_badges": rewards.award_streak_badges,
    "award_streak_points": rewards.award_streak_points,
    "promote_mentors": rewards.promote_mentors,
}


def written_tables(store):
    return {table: store.read(table).toArrow() for table in store.buckets}


def get_added_rows(store, table):
    return store.read(table).exceptAll(store.source.read(table))


def make_store(spark, folder, **tables):
    store = Store(spark, str(folder), bucket_rows=2)
    store.commit(
        *(
            Change(REPLACE, table, make_table_df(spark, table, rows))
            for table, rows in tables.items()
        )
    )
    return store


@pytest.mark.parametrize("job", JOBS)
def test_job_keeps_keys_unique_and_is_idempotent(store, job):
    JOBS[job](store)
    after_first_run = written_tables(store)
    assert after_first_run
    for table, rows in after_first_run.items():
        assert (
            rows.group_by(list(SCHEMAS[table].key)).aggregate([]).num_rows
            == rows.num_rows
        )
        assert not any(rows[column].null_count for column in SCHEMAS[table].required)
    JOBS[job](store)
    for table, rows in written_tables(store).items():
        assert_same_rows(rows, after_first_run[table])


def test_seeding_copies_full_tables_and_skips_non_empty_targets(spark, store, tmp_path):
    target = make_store(spark, tmp_path / "target", repos=[{"id": 1}], issues=[])
    stats = {
        entry["table_name"]: entry
        for entry in entities.seed_tables(target, store.source).report["tables"]
    }
    assert (stats["repos"]["rows_written"], stats["repos"]["rows_after"]) == (0, 1)
    for table in set(ENTITY_TABLES) - {"repos"}:
        assert target.read(table).exceptAll(store.read(table)).isEmpty()
        assert stats[table]["rows_written"] == store.read(table).count()
    assert (
        entities.seed_badges(target).rows.count()
        == entities.seed_badges(target, BADGE_CATALOG[:1]).rows.count()
        == 8
    )


def test_starter_issues_resolve_repo_by_index_and_are_seeded_once(spark, tmp_path):
    store = make_store(spark, tmp_path, repos=[{"id": 30}, {"id": 7}])
    starter_issues = make_df(
        spark,
        "id bigint, title string, repo_index int",
        [(1, "a", 1), (2, "b", 0), (3, "c", 2)],
    )
    with pytest.raises(ValueError, match="no repo"):
        entities.seed_starter_data(store, starter_issues)
    first, second = (
        entities.seed_starter_data(store, df)
        for df in (starter_issues.where("id < 3"), starter_issues)
    )
    assert collect_tuples(second.rows, "id", "title", "repo_id", "state") == [
        (1, "a", 30, "open"),
        (2, "b", 7, "open"),
    ]
    for table, num_rows in (("badges", 8), ("issues", 2)):
        assert first.report[table] == {"rows_found": 0, "rows_written": num_rows}
        assert second.report[table] == {"rows_found": num_rows, "rows_written": 0}


def test_upsert_users_replaces_username_for_lookups(spark, tmp_path):
    users = [{"id": n, "github_id": n, "github_username": f"old{n}"} for n in range(12)]
    store = make_store(spark, tmp_path, app_users=users)
    login = {"requested_at": at(), "kind": "login"}
    requests = [
        {**login, "request_id": n, "github_id": n, "github_username": f"new{n}"}
        for n in (1, 2)
    ]
    result = entities.upsert_users(
        store, make_table_df(spark, "app_requests", requests)
    ).rows
    assert collect_tuples(result, "id", "github_username") == [
        (n, f"new{n}" if n in (1, 2) else f"old{n}") for n in range(12)
    ]
    assert (1,) in collect_tuples(
        store.read_for("app_users", make_df(spark, "name string", [("new1",)])), "id"
    )


def test_max_id_accounts_for_rows_seeded_later(spark, store, tmp_path):
    target = Store(spark, str(tmp_path / "target"))
    webhooks.upsert_repos(
        target, make_table_df(spark, "webhook_deliveries", []), SAMPLE_POLICY
    )
    entities.seed_tables(target, store.source, ["repos"])
    assert entities.get_max_id(target, "repos") == 8


def test_seed_entity_tables_is_idempotent(spark, store, awkward_dir):
    row_counts = {table: store.read(table).count() for table in ENTITY_TABLES}
    expected = [
        row
        for table, count in row_counts.items()
        for row in ((table, 1, 0, count, count), (table, 2, count, 0, count))
    ]
    assert collect_tuples(
        entity_plans.seed_entity_tables(spark, awkward_dir), "*"
    ) == sorted(expected)


# The secret and the forged signature are dummy test values.
@pytest.mark.parametrize(
    "policy, accepted",
    [
        (SAMPLE_POLICY, [True, True, False]),
        (
            SignaturePolicy(SAMPLE_POLICY.secret, allow_unsigned=False),
            [True, False, False],
        ),
        (SignaturePolicy("another secret"), [False, True, False]),
        (SignaturePolicy("", allow_unsigned=False), [True, True, True]),
    ],
)
def test_validate_deliveries_applies_signature_policy(spark, policy, accepted):
    log = [
        make_delivery(1, "ping", {}),
        make_delivery(2, "ping", {}, signature=""),
        make_delivery(3, "ping", {}, signature="sha256=0"),
    ]
    validated = validate_deliveries(
        make_table_df(spark, "webhook_deliveries", log), policy
    )
    assert [
        is_accepted for _, is_accepted in collect_tuples(validated, "seq", "accepted")
    ] == accepted


def test_invalid_deliveries_are_quarantined_with_reason_and_create_no_entities(
    spark, tmp_path
):
    # Synthetic deliveries; the first three are deliberately invalid.
    rows = [
        make_delivery(1, "issues", '{"action": "op'),
        make_delivery(2, "issues", issue_payload(1, 1), signature="sha256=0"),
        make_delivery(3, "issues", issue_payload(2, 2, title=None)),
        make_delivery(4, "ping", {}),
    ]
    store = Store(spark, str(tmp_path))
    log = make_table_df(spark, "webhook_deliveries", rows)
    webhooks.route_events(store, log, SAMPLE_POLICY)
    reasons = ("bad_json", "bad_signature", "incomplete")
    assert collect_tuples(store.read("rejected_deliveries"), "reason", "body") == [
        (reason, row["body"]) for reason, row in zip(reasons, rows)
    ]
    assert (
        webhooks.upsert_issues(store, log, SAMPLE_POLICY).rows.isEmpty()
        and store.read("repos").isEmpty()
    )


def test_merge_event_is_not_reprocessed_even_if_no_enrollment_matched(spark, tmp_path):
    store = make_store(spark, tmp_path, app_users=[{"id": 1, "github_username": "ada"}])
    first, redelivered = (
        make_delivery(seq, "pull_request", merge_payload("ada"), delivery_id="same")
        for seq in (1, 2)
    )
    webhooks.complete_on_merge(
        store, make_table_df(spark, "webhook_deliveries", [first]), SAMPLE_POLICY
    )
    enrollment = make_table_df(
        spark,
        "enrollments",
        [{"id": 1, "user_id": 1, "issue_id": 1, "status": "enrolled"}],
    )
    store.commit(Change(INSERT, "enrollments", enrollment))
    for row in (first, redelivered):
        log = make_table_df(spark, "webhook_deliveries", [row])
        assert webhooks.complete_on_merge(store, log, SAMPLE_POLICY).rows.isEmpty()


def test_each_transition_updates_one_enrollment_and_sends_one_notification(store):
    notifications = JOBS["notify_transitions"](store).rows
    changed = get_added_rows(store, "enrollments").select(
        col("id").alias("enrollment_id"), col("status").alias("kind")
    )
    assert_same_rows(changed, notifications.select("enrollment_id", "kind"))
    assert_same_rows(
        get_added_rows(store, "notifications").drop("id"),
        notifications.drop("enrollment_id", "kind"),
    )


def test_enrollment_goes_stale_only_after_full_period(spark, tmp_path):
    enrolled_at = {1: at(days=-3), 2: at(days=-3, seconds=-1e-6), 3: None}
    rows = [
        {
            "id": n,
            "user_id": n,
            "issue_id": 1000 * n,
            "status": "enrolled",
            "enrolled_at": enrolled_at[n],
        }
        for n in enrolled_at
    ]
    store = make_store(spark, tmp_path, enrollments=rows)
    enrollments.sweep_stale_enrollments(store, at(), days=3)
    assert collect_tuples(store.read("enrollments"), "id", "status") == [
        (1, "enrolled"),
        (2, "stale"),
        (3, "enrolled"),
    ]
    [(user_id, message, is_read)] = collect_tuples(
        store.read("notifications"), "user_id", "message", "is_read"
    )
    assert (user_id, is_read) == (
        2,
        False,
    ) and "issue #2000 has been marked stale after 3 days" in message


def test_missing_outbox_starts_empty_but_missing_input_raises(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"), Tables(spark, str(tmp_path)))
    with pytest.raises(AnalysisException, match="enrollments"):
        enrollments.sweep_stale_enrollments(store, at())
    overdue = {
        "id": 1,
        "user_id": 2,
        "issue_id": 3,
        "status": "enrolled",
        "enrolled_at": at(-20),
    }
    write_table(tmp_path / "enrollments.parquet", "enrollments", [overdue])
    enrollments.sweep_stale_enrollments(store, at())
    assert collect_tuples(store.read("notifications"), "id", "user_id") == [(1, 2)]


def test_accepted_requests_become_enrollments(store):
    accepted = (
        JOBS["enroll_users"](store)
        .rows.where("status_code = 201")
        .withColumnRenamed("request_id", "id")
    )
    columns = ("id", "user_id", "issue_id", "enrolled_at")
    assert not accepted.isEmpty()
    assert_same_rows(
        get_added_rows(store, "enrollments")
        .where("status = 'enrolled'")
        .select(*columns),
        accepted.select(*columns),
    )


def test_enroll_users_rejects_id_collision_but_allows_rerun(spark, tmp_path):
    store = make_store(
        spark,
        tmp_path,
        app_users=[{"id": 1}],
        issues=[{"id": 2, "state": "open"}],
        enrollments=[
            {
                "id": 9,
                "user_id": 1,
                "issue_id": 2,
                "status": "dropped",
                "enrolled_at": at(),
            }
        ],
    )
    request = {"request_id": 9, "kind": "enroll", "user_id": 1, "issue_id": 2}
    with pytest.raises(ValueError, match="Request 9"):
        enrollments.enroll_users(
            store,
            make_table_df(spark, "app_requests", [{**request, "requested_at": at(1)}]),
        )
    assert not store.has("enrollment_verdicts")
    enrollments.enroll_users(
        store, make_table_df(spark, "app_requests", [{**request, "requested_at": at()}])
    )
    assert collect_tuples(store.read("enrollments"), "id", "status") == [(9, "dropped")]


def test_weekly_streak_points_are_awarded_once_and_trigger_badges_and_promotion(
    spark, tmp_path
):
    times = [*(at(day, 60) for day in range(22)), at(13, 5)]
    store = make_store(
        spark,
        tmp_path,
        app_users=[{"id": 1, "is_mentor": False}],
        enrollments=[
            {"user_id": 1, "status": "completed", "completed_at": time}
            for time in times
        ],
        points_log=[
            {
                "id": 4,
                "user_id": 1,
                "points": 470,
                "reason": "streak",
                "created_at": at(6, 86_399),
            }
        ],
        user_badges=[{"id": 1, "user_id": 1, "badge": "5_prs_merged"}],
    )
    assert collect_tuples(
        rewards.award_streak_points(store).rows,
        "created_at",
        "points_total",
        "new_badges",
        "is_mentor",
    ) == [
        (at(13, 5), 490, "first_pr_merged,10_prs_merged", False),
        (at(20, 60), 510, "mentor_promoted", True),
    ]
    assert rewards.award_streak_points(store).rows.isEmpty()
    assert collect_tuples(store.read("points_log"), "id", "points") == [
        (4, 470),
        (5, 20),
        (6, 20),
    ]
    assert collect_tuples(store.read("user_standings"), "*") == [(1, 510, True)]
    assert (
        collect_tuples(store.read("app_users"), "is_mentor") == [(True,)]
        and store.read("user_badges").count() == 4
    )
    assert (
        collect_tuples(store.read("reward_events"), "event_type")
        == [("badge_earned",)] * 3 + [("streak",)] * 2
    )


def test_settle_rewards_keeps_tables_consistent(store):
    summary = JOBS["settle_rewards"](store).rows
    events = store.read("reward_events")
    completed = get_added_rows(store, "enrollments")
    merge_rewards = events.where("event_type = 'merged_pr'")
    known_user_completions = completed.where(col("user_id").isin(*USER_IDS))
    assert collect_tuples(
        known_user_completions, "user_id", "completed_at", "status"
    ) == collect_tuples(merge_rewards, "user_id", "created_at", lit("completed"))
    assert (
        completed.select("id", "pr_url")
        .exceptAll(store.source.read("enrollments").select("id", "pr_url"))
        .isEmpty()
    )
    point_events = events.dropna(subset=["points"])
    badge_events = events.dropna(subset=["badge"])
    assert collect_tuples(
        get_added_rows(store, "points_log"), "user_id", "reason", "points"
    ) == collect_tuples(point_events, "user_id", "event_type", "points")
    assert collect_tuples(
        get_added_rows(store, "user_badges"), "user_id", "badge"
    ) == collect_tuples(badge_events, "user_id", "badge")
    assert collect_tuples(store.read("app_users"), "id", "is_mentor") == collect_tuples(
        summary, "user_id", "is_mentor"
    )
    totals = (
        store.read("points_log")
        .where(col("user_id").isin(*USER_IDS))
        .groupBy("user_id")
        .agg(F.sum("points"))
    )
    assert set(collect_tuples(totals, "*")) <= set(
        collect_tuples(store.read("user_standings"), "user_id", "points_total")
    )


def test_ten_verified_contributions_promote_user_to_mentor(spark, tmp_path):
    user_enrollments = [
        (user_id, i + 100 * user_id) for user_id in (1, 5, 10) for i in range(user_id)
    ]
    store = make_store(
        spark,
        tmp_path,
        app_users=[{"id": user_id, "is_mentor": False} for user_id in (1, 5, 10)],
        enrollments=[
            {"id": enrollment_id, "user_id": user_id, "status": "enrolled"}
            for user_id, enrollment_id in user_enrollments
        ],
    )
    requests = [
        {
            "request_id": enrollment_id,
            "requested_at": at(),
            "kind": "check",
            "user_id": user_id,
            "enrollment_id": enrollment_id,
        }
        for user_id, enrollment_id in user_enrollments
    ]
    summary = rewards.settle_rewards(
        store, make_table_df(spark, "app_requests", requests)
    ).rows
    assert collect_tuples(
        summary, "completed", "points_total", "new_badges", "is_mentor"
    ) == [
        (1, 150, "first_pr_merged", False),
        (5, 550, "first_pr_merged,5_prs_merged", False),
        (10, 1050, "first_pr_merged,5_prs_merged,10_prs_merged,mentor_promoted", True),
    ]


def test_badge_missing_from_catalog_is_skipped_with_warning(store, caplog):
    entities.seed_badges(
        store, [entry for entry in BADGE_CATALOG if entry.badge != "5_prs_merged"]
    )
    rewards.backfill_milestone_badges(store)
    assert set(collect_tuples(get_added_rows(store, "user_badges"), "badge")) == {
        ("first_pr_merged",),
        ("10_prs_merged",),
    }
    assert "5_prs_merged is not in the catalog" in caplog.text


def make_listing(page_id, day, *items, **overrides):
    items = [
        {"title": "Listed", "state": "closed", "html_url": f"u{item['id']}", **item}
        for item in items
    ]
    return {
        "page_id": page_id,
        "repo_id": 1,
        "http_status": 200,
        "fetched_at": at(day),
        "items": items,
        **overrides,
    }


def test_sync_inserts_missing_issues_updates_stale_states_and_reports_skipped_items(
    spark, tmp_path
):
    base_issue = {"repo_id": 1, "title": "Stored", "state": "open"}
    store = make_store(
        spark,
        tmp_path,
        repos=[
            {"id": 1, "full_name": "o/r", "stars": 1, "last_synced_at": at(1)},
            {"id": 2, "full_name": "o/quiet"},
        ],
        issues=[
            {
                **base_issue,
                "id": 1,
                "github_issue_id": 11,
                "github_url": "u11",
                "comment_count": 4,
            },
            {**base_issue, "id": 2, "github_issue_id": 12, "github_url": "u12"},
        ],
    )
    invalid_items = [
        {"id": None},
        {"id": 11, "state": "?"},
        {"id": 17, "html_url": None},
        {"id": 18, "title": None},
    ]
    pages = [
        make_listing(
            1,
            3,
            {"id": 13, "state": "open", "title": "Edited"},
            {"id": 15, "is_pull_request": True},
            *invalid_items,
        ),
        make_listing(
            2,
            2,
            {"id": 11},
            {"id": 12},
            {"id": 13},
            {"id": 14, "comments": 2},
            stars=70,
        ),
        make_listing(3, 4, {"id": 16}, http_status=502, stars=0),
        make_listing(4, 4, {"id": 19}, repo_id=99),
    ]
    report = entities.sync_tracked_repos(
        store, make_table_df(spark, "repo_listings", pages)
    ).rows
    assert collect_tuples(report, "*") == [
        (1, 70, at(3), 2, 2, 2, 4, 1, 2),
        (2, None, None, 0, 0, 0, 0, 0, 0),
    ]
    assert collect_tuples(
        store.read("issues"), "id", "github_issue_id", "title", "state", "comment_count"
    ) == [
        (1, 11, "Stored", "closed", 0),
        (2, 12, "Stored", "closed", 0),
        (3, 14, "Listed", "closed", 2),
        (4, 13, "Listed", "open", 0),
    ]
    assert collect_tuples(
        store.read("rejected_listing_items"), "item_no", "reason"
    ) == [(3, "no_host_id"), (4, "unknown_state"), (5, "incomplete"), (6, "incomplete")]


def test_stale_listing_does_not_overwrite_webhook_or_duplicate_issues(spark, tmp_path):
    def deliver_webhook(seq, day, issue_id, state):
        payload = issue_payload(issue_id, 50, state=state, html_url=f"u{issue_id}")
        log = make_table_df(
            spark,
            "webhook_deliveries",
            [make_delivery(seq, "issues", payload, received_at=at(day))],
        )
        webhooks.upsert_issues(store, log, SAMPLE_POLICY)

    store = make_store(spark, tmp_path, repos=[{"id": 1, "github_repo_id": 50}])
    deliver_webhook(1, 20, 11, "closed")
    page = make_listing(
        1, 10, {"id": 11, "state": "open"}, {"id": None, "html_url": "u12"}
    )
    entities.sync_tracked_repos(store, make_table_df(spark, "repo_listings", [page]))
    deliver_webhook(2, 21, 12, "open")
    assert collect_tuples(store.read("issues"), "github_url", "state") == [
        ("u11", "closed"),
        ("u12", "open"),
    ]


def test_sync_report_covers_every_sample_repo(spark, samples, sample_dir):
    report = entity_plans.sync_tracked_repos(spark, sample_dir).toPandas()
    success_counts = (
        samples.read("repo_listings")
        .where("http_status = 200")
        .groupBy("repo_id")
        .count()
    )
    expected_pages = {
        repo_id: 0 for (repo_id,) in collect_tuples(samples.read("repos"), "id")
    }
    expected_pages |= {
        repo_id: count
        for repo_id, count in success_counts.collect()
        if repo_id in expected_pages
    }
    assert dict(zip(report.repo_id, report.pages_read)) == expected_pages
    assert (
        report[["issues_added", "issues_corrected", "items_rejected"]].sum().gt(0).all()
    )
