"""Small edge-case tables that satisfy the input contract but make no other guarantees.

All data is synthetic, including the malformed JSON and the invalid signatures.
Values are drawn from small pools to produce many ties and duplicates. Keys are skewed: the first
value in a key's pool accounts for a third of the rows.
"""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from typing import Any

from issuemill.domain import TIERS
from tests.builders import Record, at, make_delivery, issue_payload, merge_payload

USER_IDS = (7, -3, 0, *range(10, 30), 2**40)
ISSUE_IDS = (5, -1, *range(10, 400, 3), 2**41)
LOGINS = ("ada", "Ada", "bo", "", *(f"user{number}" for number in range(16)))
LANGUAGES = ("Python", "Python", "JavaScript", "Go", "python", "Go,Python", "", None)

_WORDS = "fix typo kernel cache retry docs parser slow flaky a x_1 multi-part".split()
_EDGE_CASE_FRAGMENTS = (
    *(
        "```",
        "```py\ncode #9\n```",
        "````",
        "#12",
        "#٣",
        "#fff",
        "http",
        "seehttp://a.example/b c",
        '"q", \\',
    ),
    *(
        "\r\n\r\n\r\n",
        "\r",
        "\r\0\n",
        '\0"',
        "\n\n\n\n",
        " ",
        "\x1f",
        "\x85",
        "​",
        "🐞",
        "É",
        "İ",
        "K",
    ),
)
_NOISE = (
    "Dependency Dashboard",
    "this update",
    "[BOUNTY]",
    "required reviews",
    "日本語のタイトルです" * 3,
)


class _RandomData(random.Random):
    def hot(self, pool: Sequence[Any]) -> Any:
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def mostly(self, default: Any, *edge_cases: Any) -> Any:
        return default if self.random() < 0.85 else self.choice(edge_cases)

    def text(self, max_words: int) -> str | None:
        fragments = [
            self.mostly(self.choice(_WORDS), *_EDGE_CASE_FRAGMENTS)
            for _ in range(self.randint(max_words // 2, max_words))
        ]
        padding = self.mostly("", " ", "　\x1c", "\n")
        return self.mostly(
            padding + " ".join([*fragments, self.mostly("end", *_NOISE)]) + padding,
            None,
            "",
            "NA",
            " \t",
        )

    def moment(self, first_day: int, last_day: int) -> datetime:
        return at(
            days=self.randint(first_day, last_day), seconds=self.mostly(0, 1, -1e-6)
        )

    def without_some_key(self, record: Record) -> Record:
        dropped_key = self.mostly(None, *record)
        return {key: value for key, value in record.items() if key != dropped_key}

    def as_json(self, value: Any) -> str | None:
        text = json.dumps(value, ensure_ascii=self.random() < 0.5)
        return self.mostly(
            text, text[:-1], text + "}", f" {text}\n", f"[{text}]", "", "null", None
        )


def tables(seed: int = 1) -> dict[str, list[Record]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomData(seed)
    rows_by_table = {
        "archive_events": _with_duplicates(
            rng, [_make_event(rng, i) for i in range(700)]
        ),
        "api_pages": [_make_page(rng, i) for i in range(60)],
        "labeled_issues": [_make_corpus_row(rng, i * 2 - 9) for i in range(260)],
        "webhook_deliveries": [_make_delivery(rng, i * 3) for i in range(400)],
        "app_requests": _with_duplicates(rng, _make_requests(rng)),
        "app_users": [_make_user(rng, user_id) for user_id in USER_IDS],
        "repos": [_make_repo(rng, repo_id) for repo_id in range(1, 9)],
        "issues": [_make_issue(rng, issue_id) for issue_id in ISSUE_IDS],
        "enrollments": [_make_enrollment(rng, i) for i in range(500)],
        "points_log": [_make_ledger_entry(rng, i) for i in range(400)],
        "user_badges": [_make_badge(rng, i) for i in range(50)],
        "notifications": [_make_notification(rng, i) for i in range(260)],
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table | {
        "repo_listings": [_make_listing(rng, i) for i in range(50)],
        "encoder_tokens": [_make_token(rng, i) for i in range(30)],
    }


def _with_duplicates(rng: _RandomData, rows: list[Record]) -> list[Record]:
    return rows + rng.choices(rows[::10], k=len(rows) // 4)


def _make_event(rng: _RandomData, event_id: int) -> Record:
    year_start = datetime(
        rng.choice((2015, 2018, 2019, 2019, 2020)), 1, 1, tzinfo=timezone.utc
    )
    opened_timestamps = (
        "2018-01-01T23:00:00Z",
        "2018-12-31T20:30:00-08:00",
        "2019-01-03T01:00:00.5+05:30",
    )
    issue = {
        "id": rng.mostly(rng.hot(range(80)), None, "", "x1", {"a": 1}),
        "title": rng.text(4),
        "body": rng.mostly(
            rng.text(12), "long ``` #1 " * 1000, ["a list of some length"]
        ),
        "user": {"login": rng.choice(LOGINS)},
        "comments": rng.mostly(rng.randint(0, 9), "7", "many", 2.5, " 3", True, None),
        "created_at": rng.mostly(
            rng.choice(opened_timestamps),
            "",
            "unknown",
            "2018-02-30T00:00:00Z",
            "2018-03-01T00:00:00",
        ),
        "state_reason": rng.mostly("completed", "Completed", None),
    }
    payload = {
        "action": rng.mostly("closed", "opened", "Closed"),
        "sender": {"login": rng.mostly(rng.hot(LOGINS[:8]), None)},
        "issue": rng.without_some_key(issue),
        "pull_request": {"merged": rng.mostly(True, "true", "True", False, None, 1)},
    }
    return {
        "event_id": event_id,
        "type": rng.mostly(
            rng.choice(("IssuesEvent", "PullRequestEvent")), "PushEvent", "issuesevent"
        ),
        "actor": rng.mostly({"login": rng.hot(LOGINS[:12])}, None, {"login": None}),
        "repo": rng.mostly({"name": f"o/r{rng.randint(1, 5)}"}, None, {"name": ""}),
        "created_at": year_start
        + rng.choice(
            (timedelta(), timedelta(microseconds=-1), timedelta(rng.randint(0, 9)))
        ),
        "payload": rng.as_json(rng.without_some_key(payload)),
    }


def _make_url(rng: _RandomData) -> str | None:
    url = f"https://code.example/o/r1/issues/{rng.hot(range(300))}"
    return rng.mostly(url, None, "", f" {url} ", url.upper())


def _make_page(rng: _RandomData, page_id: int) -> Record:
    tags = (
        "easy",
        "Good First Issue",
        "help wanted",
        "HARD",
        "expert",
        "bug",
        " easy",
        "easy,hard",
        None,
    )

    def make_item() -> Record:
        record = {
            "html_url": _make_url(rng),
            "repository_url": rng.mostly(
                "https://api.example/repos/o/r2", "https://api.example/a/b//", "x", None
            ),
            "number": rng.mostly(rng.randint(1, 99), "12", "n/a", None),
            "title": rng.text(4),
            "body": rng.text(36),
            "labels": rng.mostly(
                [{"name": rng.choice(tags)} for _ in range(rng.randint(0, 3))], None
            ),
            "state": rng.choice(("open", "closed")),
            "created_at": rng.mostly(
                "2023-05-01T00:00:00Z",
                "2024-12-31T23:00:00-02:00",
                "2022-01-01T00:00:00Z",
                "?",
            ),
        }
        return rng.without_some_key(record) | rng.mostly(
            {}, {"pull_request": None}, {"pull_request": {}}
        )

    endpoint = rng.mostly(rng.hot(("search", "repo")), "other")
    items = [make_item() for _ in range(rng.randint(0, 14))]
    return {
        "page_id": page_id,
        "crawl": rng.choice(("first", "top_up")),
        "endpoint": endpoint,
        "tag": rng.choice(tags),
        "repo_name": rng.mostly(f"o/r{rng.randint(1, 3)}", None, ""),
        "page_no": 1,
        "http_status": rng.mostly(200, 403, None),
        "fetched_at": rng.moment(0, 5),
        "body": rng.as_json(items if endpoint == "repo" else {"items": items}),
    }


def _make_corpus_row(rng: _RandomData, row_no: int) -> Record:
    is_duplicate = rng.random() < 0.15
    return {
        "row_no": row_no,
        "title": "fix the same typo" if is_duplicate else rng.text(5),
        "body": (
            "retry docs " * 20
            if is_duplicate
            else rng.mostly(rng.text(60), "cache ``` #1 " * 1000)
        ),
        "labels": rng.mostly("bug,easy", "", None),
        "repo_name": rng.mostly("o/r1", "null", None),
        "issue_number": rng.mostly(row_no, None, 2**62 + 1),
        "difficulty_label": rng.mostly(
            rng.hot(TIERS), "Advanced", " beginner\t", "Missing", "é", "", None
        ),
        "url": _make_url(rng),
    }


def _make_delivery(rng: _RandomData, seq: int) -> Record:
    event = rng.mostly(rng.choice(("issues", "pull_request")), "ping", "Issues")
    if event == "pull_request":
        body = rng.mostly(
            " ".join(f"#{rng.randint(1, 12)}" for _ in range(4)), None, "#01 #120"
        )
        payload = merge_payload(
            rng.mostly(rng.hot(LOGINS), None),
            body=body,
            html_url=rng.mostly(f"pr/{seq}", None),
        )
        payload["pull_request"]["merged"] = rng.mostly(True, False, "true", None)
        payload["repository"] = {
            "full_name": rng.mostly("o/r1", "r1", "p/r1", "", None)
        }
    else:
        issue = {
            "body": rng.text(8),
            "state": rng.mostly(rng.choice(("open", "closed")), "OPEN", None),
            "comments": rng.mostly(rng.randint(0, 9), None),
        }
        action = rng.choice(("opened", "edited", "closed", "reopened", "labeled"))
        payload = issue_payload(
            rng.mostly(rng.hot(range(90, 150)), "91", 9.5),
            rng.hot(range(1, 14)),
            action,
            **issue,
        )
        repo_fields = {
            "language": rng.choice(LANGUAGES),
            "stargazers_count": rng.mostly(seq, None),
            "description": rng.text(3),
        }
        payload["issue"] = rng.without_some_key(payload["issue"])
        payload["repository"] = rng.without_some_key(
            payload["repository"] | repo_fields
        )
    body = rng.as_json(payload)
    row = make_delivery(
        seq, event, body or "", body=body, received_at=rng.moment(0, 70)
    )
    signature = rng.mostly(
        row["signature"], None, "", row["signature"].upper(), row["signature"] + " "
    )
    return row | {
        "signature": signature,
        "delivery_id": rng.mostly(f"d{rng.randint(0, 900)}", None, "", "hot"),
    }


def _make_requests(rng: _RandomData) -> list[Record]:
    rows, enrollment_ids_by_user = [], {}
    for number in range(1200):
        request_id, user_id = 10_000 + number * 7919 % 1201, rng.mostly(
            rng.hot(USER_IDS), None, 999
        )
        kind = rng.choice(
            ("enroll", "enroll", "check", "check", "withdraw", "login", "profile")
        )
        stored_enrollment_id = rng.choice(
            [i for i in range(500) if _enrollment_user_id(i) == user_id] or [0]
        )
        rows.append(
            {
                "request_id": request_id,
                "requested_at": rng.moment(number // 16, number // 16),
                "kind": kind,
                "user_id": user_id,
                "issue_id": rng.mostly(rng.hot(ISSUE_IDS), None, 999),
                "enrollment_id": rng.mostly(
                    rng.choice(
                        [
                            *enrollment_ids_by_user.get(user_id, [])[-2:],
                            stored_enrollment_id,
                        ]
                    ),
                    None,
                    3,
                ),
                "github_id": rng.mostly(rng.hot(range(40)), None),
                "github_username": rng.mostly(rng.choice(LOGINS), None),
                "email": rng.choice((f"m{number}@mail.example", "", " ", None)),
                "avatar_url": rng.choice((f"a{number}", "", None, None)),
                "skill_level": rng.mostly(rng.choice(TIERS), "Advanced", None),
                "primary_language": rng.choice(
                    (*LANGUAGES, " Go , ,JavaScript,Go", "Lua,\tGo")
                ),
            }
        )
        if kind == "enroll":
            enrollment_ids_by_user.setdefault(user_id, []).append(request_id)
    return rows


def _make_user(rng: _RandomData, user_id: int) -> Record:
    return {
        "id": user_id,
        "github_username": (
            "ada"
            if user_id == USER_IDS[0]
            else rng.mostly(rng.choice(LOGINS[1:]), "n" * 101)
        ),
        "github_id": rng.randint(0, 25),
        "email": rng.choice(("old@mail.example", "", None)),
        "skill_level": rng.mostly(rng.choice(TIERS), "expert"),
        "primary_language": rng.choice((*LANGUAGES, "Lua")),
        "is_mentor": rng.mostly(False, True) and user_id != USER_IDS[0],
        "created_at": rng.mostly(rng.moment(-400, -300), None),
    }


def _make_repo(rng: _RandomData, repo_id: int) -> Record:
    name = f"r{rng.randint(1, 6)}"
    return {
        "id": repo_id,
        "github_repo_id": rng.randint(1, 6),
        "owner": "o",
        "name": name,
        "full_name": f"o/{name}",
    }


def _make_issue(rng: _RandomData, issue_id: int) -> Record:
    vector = [rng.gauss(0, 1) for _ in range(32)]
    short_vector = [1.0] * 31
    invalid_vectors = (
        None,
        [0.0] * 32,
        short_vector,
        [*short_vector, None],
        [*short_vector, float("nan")],
        [*short_vector, float("-inf")],
    )
    return {
        "id": issue_id,
        "github_issue_id": rng.randint(0, 120),
        "repo_id": rng.hot(range(1, 11)),
        "title": rng.mostly(rng.text(5) or "", "t" * 501),
        "description": rng.text(20),
        "difficulty": rng.mostly(rng.hot(TIERS), None, "expert", "Beginner"),
        "language": rng.choice(LANGUAGES),
        "state": rng.mostly("open", "closed", "closed", "Open", None),
        "embedding": rng.mostly(
            rng.hot(([rng.choice((1.0, 2.0, -1.0))] * 32, vector, vector)),
            *invalid_vectors,
        ),
        "github_url": rng.mostly(
            f"https://code.example/o/r1/issues/{rng.randint(1, 12)}",
            None,
            "o/r1/issues/1",
        ),
        "comment_count": rng.mostly(1, None),
    }


def _make_listing(rng: _RandomData, page_id: int) -> Record:
    def make_item() -> Record | None:
        github_issue_id = rng.hot(range(80, 170))
        record = {
            "id": github_issue_id,
            "title": rng.text(4),
            "body": rng.text(9),
            "state": rng.mostly(rng.choice(("open", "closed")), "Open"),
            "html_url": f"https://code.example/o/r1/issues/{rng.mostly(github_issue_id, 1, 999)}",
            "comments": rng.randint(0, 3),
            "is_pull_request": rng.mostly(False, True),
        }
        return rng.mostly(rng.without_some_key(record), None)

    return {
        "page_id": page_id,
        "repo_id": rng.hot(range(1, 11)),
        "page_no": 1,
        "http_status": rng.mostly(200, 502, None),
        "fetched_at": rng.moment(0, 9),
        "stars": rng.mostly(page_id, None),
        "items": rng.mostly([make_item() for _ in range(rng.randint(0, 12))], None),
    }


def _make_token(rng: _RandomData, token_id: int) -> Record:
    word = rng.hot(_WORDS)
    vector = [rng.gauss(0, 1) for _ in range(32)]
    return {
        "token_id": token_id,
        "token": rng.mostly(word, word.title(), None),
        "vector": rng.mostly(vector, None, [0.0] * 32, vector[1:]),
    }


def _enrollment_user_id(enrollment_id: int) -> int:
    return (
        USER_IDS[0]
        if enrollment_id % 3 == 0
        else (*USER_IDS[:18], 999)[enrollment_id % 19]
    )


def _make_enrollment(rng: _RandomData, enrollment_id: int) -> Record:
    is_new_user = _enrollment_user_id(enrollment_id) in USER_IDS[15:]
    return {
        "id": enrollment_id,
        "user_id": _enrollment_user_id(enrollment_id),
        "issue_id": rng.mostly(rng.hot(ISSUE_IDS), 999),
        "status": rng.mostly(
            "enrolled" if is_new_user else rng.hot(("completed", "enrolled")),
            "stale",
            "dropped",
            "done",
            None,
        ),
        "pr_url": rng.choice((None, None, "", "pr/1")),
        "enrolled_at": rng.mostly(rng.moment(-25, -5), None),
        "completed_at": rng.mostly(rng.moment(-20, -1), None),
    }


def _make_ledger_entry(rng: _RandomData, entry_id: int) -> Record:
    return {
        "id": entry_id,
        "user_id": rng.mostly(rng.hot(USER_IDS), 999),
        "points": rng.choice((100, 100, 100, 50, 20, -150)),
        "reason": rng.hot(("merged_pr", "first_contribution", "streak", "correction")),
        "created_at": rng.mostly(rng.moment(-20, 0), None),
    }


def _make_badge(rng: _RandomData, badge_id: int) -> Record:
    names = (
        "first_enrollment",
        "first_pr_merged",
        "5_prs_merged",
        "mentor_promoted",
        "First_PR_Merged",
        "unheard_of",
    )
    return {
        "id": badge_id,
        "user_id": rng.mostly(rng.hot(USER_IDS), 999),
        "badge": rng.choice(names),
        "earned_at": rng.mostly(rng.moment(-3, 0), None),
    }


def _make_notification(rng: _RandomData, notification_id: int) -> Record:
    message = rng.mostly(rng.text(30) or "", "🎉" * 90)
    return {
        "id": notification_id,
        "user_id": rng.hot((*USER_IDS, 999)),
        "message": message,
        "is_read": rng.random() < 0.5,
    }
