"""Test the built-in queries on small datasets against hand-calculated results."""

from __future__ import annotations

import json
import math

import pytest

from issuemill.plans.catalog import QUERIES
from issuemill.sources.schemas import INPUT_TABLES, SCHEMAS
from tests.builders import (
    at,
    make_delivery,
    issue_payload,
    merge_payload,
    collect_tuples,
    write_table,
)

OPEN = {"difficulty": "beginner", "state": "open"}
USER = {"github_username": "ada", "skill_level": "beginner", "is_mentor": False}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a query runner. Omitted tables are empty, and missing keys default to the 1-based row number."""

    def run_query(query_name, **tables):
        for table in INPUT_TABLES:
            rows = [
                {SCHEMAS[table].key[0]: row_id, **row}
                for row_id, row in enumerate(tables.get(table, ()), 1)
            ]
            write_table(tmp_path / f"{table}.parquet", table, rows)
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def request(kind, day, user_id=1, **fields):
    return {"kind": kind, "requested_at": at(day), "user_id": user_id, **fields}


def make_completion(day, user_id=1, **overrides):
    return {
        "user_id": user_id,
        "issue_id": 1,
        "status": "completed",
        "completed_at": at(day),
        **overrides,
    }


def entry(points, day=0, user_id=1, reason="merged_pr"):
    return {
        "user_id": user_id,
        "points": points,
        "reason": reason,
        "created_at": at(day),
    }


def test_enroll_checks_active_enrollment_before_validating_issue(ask):
    attempts = [(1, 404), (1, 2), (1, 1), (1, 404), (9, 1)]
    requests = [
        request("enroll", day, user_id, issue_id=issue_id)
        for day, (user_id, issue_id) in enumerate(attempts)
    ]
    result_df = ask(
        "enroll_users",
        app_requests=requests,
        app_users=[USER],
        issues=[OPEN, {"state": "closed"}],
    )
    assert collect_tuples(result_df, "request_id", "status_code") == [
        (1, 404),
        (2, 400),
        (3, 201),
        (4, 409),
        (5, 401),
    ]


def test_verify_checks_ownership_before_enrollment_status(ask):
    attempts = [(2, 1), (1, 1), (1, 2), (1, 2), (1, 404)]
    requests = [
        request("check", day, user_id, enrollment_id=enrollment_id)
        for day, (user_id, enrollment_id) in enumerate(attempts)
    ]
    enrollments = [make_completion(0), {"user_id": 1, "status": "enrolled"}]
    result_df = ask(
        "verify_contributions", app_requests=requests, enrollments=enrollments
    )
    assert collect_tuples(result_df, "request_id", "status_code") == [
        (1, 403),
        (2, 400),
        (3, 200),
        (4, 400),
        (5, 404),
    ]


def test_merged_pr_matches_only_referenced_issue_in_same_repo(ask):
    urls = [
        f"https://code.example/{path}"
        for path in ("o/r/issues/12", "o/r/issues/1", "o/other/issues/12")
    ]
    payload = merge_payload("ada", body="Fixes #12", html_url="pull/1") | {
        "repository": {"full_name": "o/r"}
    }
    matched_df = ask(
        "match_prs_by_reference",
        app_users=[USER],
        issues=[{"github_url": url} for url in urls],
        enrollments=[
            {"user_id": 1, "issue_id": issue_id, "status": "enrolled"}
            for issue_id in (1, 2, 3)
        ],
        webhook_deliveries=[make_delivery(7, "pull_request", payload)],
    )
    assert collect_tuples(matched_df, "enrollment_id", "seq", "pr_url") == [
        (1, 7, "pull/1")
    ]


def test_first_completion_via_merge_webhook_earns_no_points_and_forfeits_bonus(ask):
    requests = [
        request("enroll", day, user_id, issue_id=1)
        for day, user_id in ((0, 1), (2, 1), (2, 2))
    ]
    requests += [
        request("check", 3, 1, enrollment_id=2),
        request("check", 3, 2, enrollment_id=3),
    ]
    ledger_df = ask(
        "points_ledger",
        app_users=[USER, {"github_username": "bo"}],
        issues=[OPEN],
        app_requests=requests,
        webhook_deliveries=[
            make_delivery(1, "pull_request", merge_payload("ada"), received_at=at(1))
        ],
    )
    assert collect_tuples(ledger_df, "user_id", "entry_no", "reason", "balance") == [
        (1, 1, "merged_pr", 100),
        (2, 1, "first_contribution", 50),
        (2, 2, "merged_pr", 150),
    ]


def test_first_pr_badge_is_awarded_on_first_verified_completion(ask):
    badges_df = ask(
        "milestone_badges",
        app_users=[USER],
        enrollments=[make_completion(1, pr_url="pull/1"), make_completion(2)],
    )
    assert collect_tuples(badges_df, "badge", "completions", "earned_at") == [
        ("first_pr_merged", 2, at(2))
    ]


def test_reconciliation_detects_missing_and_duplicate_awards(ask):
    completions = [
        make_completion(1),
        make_completion(2),
        make_completion(1, 2, pr_url=""),
        make_completion(2, 2),
        make_completion(1, 3),
    ]
    ledger = [
        entry(150),
        entry(20, reason="streak"),
        *[entry(100, user_id=2)] * 2,
        entry(150, user_id=3),
    ]
    assert collect_tuples(
        ask("reconcile_points", enrollments=completions, points_log=ledger), "*"
    ) == [(1, 250, 150, 100), (2, 100, 200, -100)]


def test_streak_requires_seven_consecutive_days(ask):
    completions = [
        make_completion(day + 0.5) for day in (*range(6), *range(7, 22), 13.25)
    ]
    assert collect_tuples(
        ask("contribution_streaks", enrollments=completions), "*"
    ) == [(1, at(7).date(), at(21).date(), 15, 40)]
    assert collect_tuples(
        ask("streak_badges", enrollments=completions, app_users=[USER]), "*"
    ) == [(1, "7_day_streak", at(13.5))]


def test_mentor_promotion_requires_points_and_completion_thresholds_at_same_award(ask):
    ledger = [
        entry(600, 8),
        entry(-200, 10, reason="correction"),
        entry(50, 11),
        entry(90, 12, reason="correction"),
    ]
    promotions_df = ask(
        "mentor_promotions",
        app_users=[USER],
        enrollments=[make_completion(day) for day in range(10)],
        points_log=[*ledger, entry(20, 13, reason="streak"), entry(100, 14)],
    )
    assert collect_tuples(promotions_df, "*") == [(1, 5, at(13), 560, 10)]


def test_language_badge_is_awarded_on_third_distinct_language(ask):
    issues = [{"language": language} for language in ("Go", "Go", "", "C", "Lua", "R")]
    completions = [
        make_completion(i, issue_id=i, enrolled_at=at(-i)) for i in range(1, 7)
    ]
    assert collect_tuples(
        ask(
            "participation_badges",
            app_users=[USER],
            issues=issues,
            enrollments=completions,
        ),
        "*",
    ) == [(1, "3_languages_contributed", at(5)), (1, "first_enrollment", at(-6))]


def test_leaderboard_returns_top_ten_and_breaks_ties_by_user_id(ask):
    ledger = [
        entry(-5),
        entry(70, user_id=12),
        entry(30, user_id=12),
        entry(100, user_id=4),
        entry(900, user_id=99),
    ]
    leaders = collect_tuples(
        ask("leaderboard", app_users=[USER] * 12, points_log=ledger),
        "position",
        "user_id",
    )
    assert leaders == list(enumerate([4, 12, 2, 3, 5, 6, 7, 8, 9, 10], 1))


def test_constraint_violations_are_counted_per_table_and_rule(ask):
    users = [{**USER, "github_id": 1}, {**USER, "github_id": 1, "skill_level": "guru"}]
    users.append({**USER, "github_username": "n" * 101})
    enrollments = [
        {"user_id": user_id, "issue_id": 404, "status": "enrolled"}
        for user_id in (1, 1, 404)
    ]
    assert collect_tuples(
        ask("check_constraints", app_users=users, enrollments=enrollments).filter(
            "violations > 0"
        ),
        "*",
    ) == [
        *(("app_users", rule, 1) for rule in ("enum", "length", "not_null", "unique")),
        ("enrollments", "foreign_key", 3),
        ("enrollments", "unique", 1),
    ]


def test_noise_flags_match_substrings_and_non_ascii_ratio_above_thirty_percent(ask):
    titles = [
        "Apply this update now",
        "Site",
        "ééé4567890",
        "éééé567890",
        "Dependency Dashboard",
    ]
    rows = [{"title": title, "body": "is down"} for title in titles]
    assert collect_tuples(ask("flag_corpus_noise", labeled_issues=rows), "*") == [
        (1, False, True, False, False),
        (2, False, False, False, False),
        (3, False, False, False, False),
        (4, False, False, False, True),
        (5, True, False, False, False),
    ]


def test_clean_corpus_filters_short_rows_before_deduplicating(ask):
    row = {"title": "t" * 10, "difficulty_label": "Beginner", "url": "same"}
    rows = [
        {**row, "body": "b" * 149 + " "},
        {**row, "body": "b" * 150},
        {**row, "body": "b" * 151},
    ]
    assert collect_tuples(
        ask("clean_corpus", labeled_issues=rows), "row_no", "difficulty_label"
    ) == [(2, "Beginner")]


def test_leakage_from_later_merges_shifts_label_from_beginner_to_intermediate(ask):
    def make_event(day, event_type, **payload):
        payload_json = json.dumps(
            {"action": "closed", "sender": {"login": "ada"}, **payload}
        )
        return {
            "type": event_type,
            "actor": {"login": "ada"},
            "created_at": at(day).replace(year=2019),
            "payload": payload_json,
        }

    issue = {"title": "t" * 11, "body": "b" * 21, "state_reason": "completed"}
    merge_events = [
        make_event(day, "PullRequestEvent", pull_request={"merged": True})
        for day in range(4)
    ]
    close_events = [make_event(day, "IssuesEvent", issue=issue) for day in (3, 4, 5, 6)]
    matrix_df = ask("label_leakage_matrix", archive_events=merge_events + close_events)
    assert collect_tuples(matrix_df.filter("issue_rows > 0"), "*") == [
        ("intermediate", "beginner", 1, 0.25),
        ("intermediate", "intermediate", 3, 0.75),
    ]


def test_refresh_replaces_closed_issue_with_next_candidate(ask):
    changes_df = ask(
        "refresh_recommendations",
        app_users=[USER],
        issues=[
            {**OPEN, "github_issue_id": 100 + issue_id} for issue_id in range(1, 13)
        ],
        webhook_deliveries=[
            make_delivery(1, "issues", issue_payload(103, 1, "closed", state="closed"))
        ],
    )
    assert collect_tuples(changes_df, "*") == [
        (1, 3, "removed", 3),
        (1, 11, "added", 10),
    ]


def test_recommendations_match_skill_level_and_language_with_fallback(ask):
    issue_ids_by_language = {
        "Python": {
            "beginner": (1, 2, 3, 19, 20),
            "intermediate": (4, 5, 6),
            "advanced": (7,),
        },
        "JavaScript": {"beginner": (8, 9, 10), "intermediate": (11, 12)},
        "TypeScript": {"beginner": (13, 14), "intermediate": (15,)},
        "Go": {"beginner": (16,), "intermediate": (17,)},
        "C": {"advanced": (18,)},
    }
    cases = [
        ("beginner", "Python", [1, 2, 3, 19, 20]),
        ("intermediate", "JavaScript", [11, 12]),
        ("advanced", "C", [18]),
        ("advanced", "C", [7]),
        ("beginner", None, [1, 2, 3, 8, 9, 10, 13, 14, 16, 19]),
    ]
    recommendations_df = ask(
        "recommend_issues",
        app_users=[
            {"skill_level": level, "primary_language": language}
            for level, language, _ in cases
        ],
        issues=[
            {"id": issue_id, "language": language, "difficulty": level, "state": "open"}
            for language, issue_ids_by_level in issue_ids_by_language.items()
            for level, issue_ids in issue_ids_by_level.items()
            for issue_id in issue_ids
        ],
        enrollments=[{"user_id": 4, "issue_id": 18, "status": "dropped"}],
    )
    assert collect_tuples(recommendations_df, "user_id", "position", "issue_id") == [
        (user_id, *ranked_issue)
        for user_id, (_, _, expected_ids) in enumerate(cases, 1)
        for ranked_issue in enumerate(expected_ids, 1)
    ]


def test_recommendation_cards_report_total_matches_and_whole_days_open(ask):
    timestamps = [at(-3), at(-3, seconds=1), at(2), None, *[at()] * 8]
    issues = [
        {**OPEN, "language": "Go", "repo_id": n, "created_at": created_at}
        for n, created_at in enumerate(timestamps, 1)
    ]
    cards_df = ask(
        "recommendation_cards",
        app_users=[{**USER, "primary_language": "Go"}],
        issues=[*issues, {**OPEN, "language": "C"}],
        repos=[{"full_name": "o/r", "stars": 5}],
        enrollments=[{"user_id": 1, "issue_id": 12}] * 2,
    )
    actual = collect_tuples(
        cards_df, "position", "total", "days_open", "repo_full_name", "repo_stars"
    )
    assert actual == [
        (1, 11, 3, "o/r", 5),
        (2, 11, 2, None, None),
        *((n, 11, 0, None, None) for n in range(3, 11)),
    ]


def test_enrollments_are_numbered_within_their_status(spark, ask, tmp_path):
    status_timestamps = [
        ("stale", at(1)),
        ("stale", at(2)),
        ("stale", None),
        ("dropped", at(3)),
        ("Stale", at(4)),
    ]
    enrollments = [
        {"user_id": 1, "issue_id": 404, "status": status, "enrolled_at": enrolled_at}
        for status, enrolled_at in status_timestamps
    ]
    result_df = ask(
        "enrollments_by_status",
        app_users=[USER],
        enrollments=[*enrollments, {**enrollments[0], "user_id": 9}],
    )
    assert collect_tuples(
        result_df, "enrollment_id", "position", "total", "difficulty"
    ) == [
        (1, 3, 3, "unknown"),
        (2, 2, 3, "unknown"),
        (3, 1, 3, "unknown"),
        (4, 1, 1, "unknown"),
    ]
    assert collect_tuples(
        QUERIES["enrollments_by_status"](spark, str(tmp_path), ["dropped"]),
        "enrollment_id",
    ) == [(4,)]
    with pytest.raises(ValueError, match="'Stale' is none"):
        QUERIES["enrollments_by_status"](spark, str(tmp_path), ["Stale"])


def test_backtest_favors_recommender_that_ranks_requested_issue_higher(ask):
    # User 1 enrolled in issue 13, which is similar only to issue 12. User 2 has no history, so both feeds are identical.
    issues = [
        {**OPEN, "embedding": [1.0 if issue_id >= 12 else -1.0] * 32}
        for issue_id in range(1, 14)
    ]
    attempts = [(1, 12), (1, 12), (1, 4), (1, 13), (2, 11)]
    metrics_df = ask(
        "backtest_recommendations",
        app_users=[USER] * 3,
        issues=issues,
        enrollments=[{"user_id": 1, "issue_id": 13}],
        app_requests=[
            request("enroll", 0, user_id, issue_id=issue_id)
            for user_id, issue_id in attempts
        ],
    )
    assert collect_tuples(metrics_df, "*") == [
        ("rules", "beginner", 2, 3, 1, 0.5, 1 / 3, 1 / 8),
        ("similarity", "beginner", 2, 3, 2, 0.5, 2 / 3, 1 / 2),
    ]
