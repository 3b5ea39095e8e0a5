"""The queries on webhooks, users, repos and issues in plain SQL for DuckDB."""

from issuemill.plans.context import SAMPLE_POLICY
from issuemill.plans.fragments_sql import TIERS, parse_integer, scalar, valid_json


def _hmac_key_pad(mask: int) -> str:
    key = SAMPLE_POLICY.secret.encode().ljust(64, b"\0")
    return f"unhex('{bytes(byte ^ mask for byte in key).hex()}')"


_VERIFIED_DELIVERIES = f"""(
    SELECT *, verdict IN ('ok', 'unsigned') AS accepted
    FROM (
        SELECT *, {valid_json('body')} AS doc,
               CASE WHEN signature <> '' AND signature <> 'sha256=' || sha256(
                             {_hmac_key_pad(0x5C)} || unhex(sha256({_hmac_key_pad(0x36)} || encode(coalesce(body, '')))))
                         THEN 'bad_signature'
                    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                    WHEN coalesce(signature, '') = '' THEN 'unsigned'
                    ELSE 'ok' END AS verdict
        FROM webhook_deliveries
    )
)"""

_ROUTED_DELIVERIES = f"""(
    SELECT *, CASE WHEN accepted THEN coalesce({scalar('doc', 'action')}, '') END AS action,
           CASE WHEN NOT accepted THEN 'rejected'
                WHEN delivery_id IS NOT NULL AND seq > min(seq) OVER (PARTITION BY delivery_id, accepted)
                     THEN 'duplicate'
                WHEN event = 'issues' AND action IN ('opened', 'edited', 'reopened', 'closed') THEN
                    CASE WHEN json_type(doc, '$.issue.id') IN ('BIGINT', 'UBIGINT')
                          AND json_type(doc, '$.repository.id') IN ('BIGINT', 'UBIGINT')
                          AND {scalar('doc', 'issue.state')} IN ('open', 'closed')
                          AND {scalar('doc', 'issue.title')} IS NOT NULL
                          AND {scalar('doc', 'issue.html_url')} IS NOT NULL
                          AND {scalar('doc', 'repository.name')} IS NOT NULL
                          AND {scalar('doc', 'repository.full_name')} IS NOT NULL
                          AND {scalar('doc', 'repository.owner.login')} IS NOT NULL
                         THEN 'issue' ELSE 'incomplete' END
                WHEN event = 'pull_request' AND action = 'closed'
                 AND json_extract(doc, '$.pull_request.merged')::VARCHAR = 'true' THEN 'pr_merged'
                ELSE 'ignored' END AS route
    FROM {_VERIFIED_DELIVERIES}
)"""

SCREEN_DELIVERIES = (
    f"SELECT seq, delivery_id, verdict, accepted FROM {_VERIFIED_DELIVERIES}"
)

DELIVERY_COUNTS = f"""
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, event,
       count(*) AS deliveries, count(*) FILTER (verdict = 'ok') AS ok_count,
       count(*) FILTER (verdict = 'unsigned') AS unsigned_count,
       count(*) FILTER (verdict = 'bad_signature') AS bad_signature_count,
       count(*) FILTER (verdict = 'bad_json') AS bad_json_count
FROM {_VERIFIED_DELIVERIES}
GROUP BY ALL
"""

ROUTE_EVENTS = f"SELECT seq, event, action, route FROM {_ROUTED_DELIVERIES}"

REJECTED_DELIVERIES = f"""
SELECT seq, delivery_id, received_at, event, if(route = 'rejected', verdict, route) AS reason, body
FROM {_ROUTED_DELIVERIES}
WHERE route IN ('rejected', 'incomplete')
"""

USER_MERGES = f"""
SELECT user_id, seq, received_at, coalesce({scalar('doc', 'pull_request.html_url')}, '') AS pr_url,
       {scalar('doc', 'pull_request.body')} AS pr_body, {scalar('doc', 'repository.full_name')} AS full_name
FROM {_ROUTED_DELIVERIES} JOIN (SELECT github_username, min(id) AS user_id FROM app_users GROUP BY ALL)
  ON github_username = {scalar('doc', 'pull_request.user.login')}
WHERE route = 'pr_merged'
"""

ISSUE_DELIVERIES = f"""(
    SELECT seq, doc, {parse_integer(scalar('doc', 'issue.id'))} AS github_issue_id,
           {parse_integer(scalar('doc', 'repository.id'))} AS github_repo_id
    FROM {_ROUTED_DELIVERIES}
    WHERE route = 'issue'
)"""

UPSERT_REPOS = f"""
SELECT github_repo_id, id AS stored_id, owner, name, full_name, language, stars, description FROM repos
UNION ALL
SELECT github_repo_id, NULL, {scalar('doc', 'repository.owner.login')}, {scalar('doc', 'repository.name')},
       {scalar('doc', 'repository.full_name')}, {scalar('doc', 'repository.language')},
       coalesce({parse_integer(scalar('doc', 'repository.stargazers_count'))}, 0), {scalar('doc', 'repository.description')}
FROM {ISSUE_DELIVERIES} ANTI JOIN repos USING (github_repo_id)
QUALIFY row_number() OVER (PARTITION BY github_repo_id ORDER BY seq) = 1
"""

INGESTED_ISSUES = f"""
WITH deliveries AS MATERIALIZED {ISSUE_DELIVERIES},
latest AS (
    SELECT github_issue_id, {scalar('doc', 'issue.state')} AS state,
           coalesce({parse_integer(scalar('doc', 'issue.comments'))}, 0) AS comment_count
    FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY github_issue_id ORDER BY seq DESC) = 1
)
SELECT github_issue_id, i.id AS stored_id, r.github_repo_id, title, i.description, difficulty, i.language,
       coalesce(l.state, i.state) AS state, github_url, coalesce(l.comment_count, i.comment_count) AS comment_count,
       r.full_name AS repo_full_name
FROM issues i LEFT JOIN latest l USING (github_issue_id) LEFT JOIN repos r ON r.id = i.repo_id
UNION ALL
SELECT github_issue_id, NULL, github_repo_id, {scalar('doc', 'issue.title')},
       CASE WHEN json_exists(doc, '$.issue.body') THEN {scalar('doc', 'issue.body')} ELSE '' END, NULL,
       {scalar('doc', 'repository.language')}, l.state, {scalar('doc', 'issue.html_url')}, l.comment_count, r.full_name
FROM deliveries ANTI JOIN issues USING (github_issue_id)
JOIN latest l USING (github_issue_id) JOIN ({UPSERT_REPOS}) r USING (github_repo_id)
QUALIFY row_number() OVER (PARTITION BY github_issue_id ORDER BY seq, r.stored_id) = 1
"""

UPSERT_ISSUES = f"SELECT * EXCLUDE (repo_full_name) FROM ({INGESTED_ISSUES})"

UPSERT_USERS = """
WITH logins AS (
    SELECT github_id, min(requested_at) AS first_at,
           last(github_username ORDER BY requested_at, request_id) AS name,
           last(email ORDER BY requested_at, request_id) FILTER (email <> '') AS last_email,
           last(avatar_url ORDER BY requested_at, request_id) FILTER (avatar_url <> '') AS last_avatar,
           first(email ORDER BY requested_at, request_id) AS first_email,
           first(avatar_url ORDER BY requested_at, request_id) AS first_avatar
    FROM app_requests
    WHERE kind = 'login' AND github_id IS NOT NULL AND github_username IS NOT NULL
    GROUP BY github_id
)
SELECT github_id, id AS stored_id, coalesce(name, github_username) AS github_username,
       coalesce(last_email, if(id IS NULL, first_email, email)) AS email,
       coalesce(last_avatar, if(id IS NULL, first_avatar, avatar_url)) AS avatar_url,
       coalesce(skill_level, 'beginner') AS skill_level, primary_language, coalesce(is_mentor, false) AS is_mentor,
       if(id IS NULL, first_at, created_at) AS created_at
FROM app_users FULL JOIN logins USING (github_id)
"""

UPDATE_PREFERENCES = f"""
SELECT u.id AS user_id, coalesce(r.skill_level, u.skill_level) AS skill_level,
       if(request_id IS NULL, u.primary_language, r.primary_language) AS primary_language, requested_at AS changed_at
FROM app_users u
LEFT JOIN app_requests r ON r.user_id = u.id AND kind = 'profile' AND r.skill_level IN {TIERS}
QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY requested_at DESC, request_id DESC) = 1
"""


def _count_violations(
    table: str,
    required_columns: str,
    length_violation: str,
    enum_violation: str,
    unique_violation: str,
    fk_violation: str,
) -> str:
    return f"""
    SELECT '{table}' AS table_name,
           count(*) FILTER ({' OR '.join(f'{column} IS NULL' for column in required_columns.split())}) AS not_null,
           count(*) FILTER ({length_violation}) AS length, count(*) FILTER ({enum_violation}) AS enum,
           count(*) FILTER (EXISTS (FROM {table} o WHERE o.id < t.id AND ({unique_violation}))) AS "unique",
           count(*) FILTER ({fk_violation}) AS foreign_key
    FROM {table} t"""


_IS_ORPHAN_USER_ID = "user_id NOT IN (SELECT id FROM app_users)"
_TABLE_VIOLATIONS = (
    _count_violations(
        "app_users",
        "id github_username github_id skill_level is_mentor",
        "length(github_username) > 100 OR length(email) > 255 "
        "OR length(avatar_url) > 500 OR length(primary_language) > 50",
        f"skill_level NOT IN {TIERS}",
        "o.github_username = t.github_username OR o.github_id = t.github_id",
        "false",
    ),
    _count_violations(
        "repos",
        "id github_repo_id owner name full_name",
        "length(owner) > 100 OR length(name) > 100 OR length(full_name) > 200 OR length(language) > 50",
        "false",
        "o.github_repo_id = t.github_repo_id",
        "false",
    ),
    _count_violations(
        "issues",
        "id github_issue_id repo_id title",
        "length(title) > 500 OR length(language) > 50 OR length(github_url) > 500",
        f"difficulty NOT IN {TIERS} OR state NOT IN ('open', 'closed')",
        "o.github_issue_id = t.github_issue_id",
        "repo_id NOT IN (SELECT id FROM repos)",
    ),
    _count_violations(
        "enrollments",
        "id user_id issue_id",
        "length(pr_url) > 500",
        "status NOT IN ('enrolled', 'completed', 'dropped', 'stale')",
        "o.user_id = t.user_id AND o.status = 'enrolled' AND t.status = 'enrolled'",
        f"{_IS_ORPHAN_USER_ID} OR issue_id NOT IN (SELECT id FROM issues)",
    ),
    _count_violations(
        "points_log",
        "id user_id points reason",
        "length(reason) > 100",
        "false",
        "false",
        _IS_ORPHAN_USER_ID,
    ),
    _count_violations(
        "user_badges",
        "id user_id badge",
        "false",
        "false",
        "o.user_id = t.user_id AND o.badge = t.badge",
        _IS_ORPHAN_USER_ID,
    ),
    _count_violations(
        "notifications",
        "id user_id message is_read",
        "false",
        "false",
        "false",
        _IS_ORPHAN_USER_ID,
    ),
)

CHECK_CONSTRAINTS = f"""
SELECT * FROM (
    UNPIVOT ({' UNION ALL '.join(_TABLE_VIOLATIONS)}) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule VALUE violations
)
"""

SYNC_TRACKED_REPOS = """
WITH pages AS (SELECT * FROM repo_listings WHERE http_status = 200 AND repo_id IN (SELECT id FROM repos)),
items AS (
    SELECT repo_id, item, row_number() OVER (ORDER BY fetched_at, page_id, place) AS turn,
           coalesce(item.id IS NOT NULL AND item.title IS NOT NULL AND item.html_url IS NOT NULL
                    AND item.state IN ('open', 'closed'), false) AS is_usable
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM pages)
    WHERE item.is_pull_request IS NOT TRUE
),
listed AS (
    SELECT item.id AS github_issue_id, min_by(repo_id, turn) AS repo_id, max_by(item.state, turn) AS state,
           max_by(coalesce(item.comments, 0), turn) AS comment_count
    FROM items WHERE is_usable GROUP BY 1
),
synced AS (
    SELECT coalesce(i.repo_id, l.repo_id) AS repo_id, coalesce(l.state, i.state) AS state,
           coalesce(l.comment_count, i.comment_count) AS comment_count, i.id IS NULL AS is_added,
           i.id IS NOT NULL AND l.state IS NOT NULL
               AND (l.state IS DISTINCT FROM i.state
                    OR l.comment_count IS DISTINCT FROM i.comment_count) AS is_corrected
    FROM issues i FULL JOIN listed l USING (github_issue_id)
)
SELECT id AS repo_id,
       coalesce((SELECT last(p.stars ORDER BY fetched_at, page_id) FROM pages p
                 WHERE p.repo_id = r.id AND p.stars IS NOT NULL), r.stars) AS stars,
       coalesce((SELECT max(fetched_at) FROM pages p WHERE p.repo_id = r.id), r.last_synced_at) AS last_synced_at,
       (SELECT count(*) FROM pages p WHERE p.repo_id = r.id) AS pages_read,
       (SELECT count(*) FROM synced s WHERE s.repo_id = r.id AND is_added) AS issues_added,
       (SELECT count(*) FROM synced s WHERE s.repo_id = r.id AND is_corrected) AS issues_corrected,
       (SELECT count(*) FROM items i WHERE i.repo_id = r.id AND NOT is_usable) AS items_rejected,
       (SELECT count(*) FROM synced s WHERE s.repo_id = r.id AND state = 'open') AS open_issues,
       coalesce((SELECT sum(comment_count) FROM synced s WHERE s.repo_id = r.id), 0)::BIGINT AS total_comments
FROM repos r
"""
