"""The enrollment and notification queries in plain SQL for DuckDB."""

from issuemill.plans.entities_sql import USER_MERGES

_STALE_INTERVAL = "INTERVAL 336 HOURS"
_EXPORT_TIME = "TIMESTAMPTZ '2025-10-01 00:00:00+00'"
_CLOSING_TIME = "TIMESTAMPTZ '2025-12-01 00:00:00+00'"

ENROLL_USERS = """
SELECT * EXCLUDE (requested_at), CASE WHEN status_code = 201 THEN requested_at END AS enrolled_at
FROM (
    SELECT request_id, r.user_id, r.issue_id, requested_at,
           CASE WHEN u.id IS NULL THEN 401
                WHEN u.id IN (SELECT e.user_id FROM enrollments e WHERE status = 'enrolled')
                  OR bool_or(state = 'open') OVER earlier THEN 409
                WHEN i.id IS NULL THEN 404
                WHEN state IS DISTINCT FROM 'open' THEN 400
                ELSE 201 END AS status_code
    FROM (SELECT DISTINCT * FROM app_requests WHERE kind = 'enroll') r
    LEFT JOIN app_users u ON u.id = r.user_id LEFT JOIN issues i ON i.id = r.issue_id
    WINDOW earlier AS (
        PARTITION BY u.id ORDER BY requested_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
"""

VERIFY_CONTRIBUTIONS = """
SELECT request_id, r.user_id, enrollment_id,
       CASE WHEN e.id IS NULL THEN 404
            WHEN r.user_id IS DISTINCT FROM e.user_id THEN 403
            WHEN status IS DISTINCT FROM 'enrolled'
              OR row_number() OVER (PARTITION BY e.id, r.user_id ORDER BY requested_at, request_id) > 1 THEN 400
            ELSE 200 END AS status_code,
       CASE WHEN status_code = 200 THEN requested_at END AS completed_at
FROM (SELECT DISTINCT * FROM app_requests WHERE kind = 'check') r LEFT JOIN enrollments e ON e.id = enrollment_id
"""

WITHDRAW_ENROLLMENTS = """
SELECT e.id AS enrollment_id, e.user_id, e.issue_id, if(count(request_id) > 0, 'dropped', e.status) AS status,
       min(requested_at) AS withdrawn_at
FROM enrollments e
LEFT JOIN app_requests r
  ON kind = 'withdraw' AND r.enrollment_id = e.id AND r.user_id = e.user_id AND e.status = 'enrolled'
GROUP BY e.id, e.user_id, e.issue_id, e.status
"""

SWEEP_STALE_ENROLLMENTS = f"""
SELECT * REPLACE (if(expired, 'stale', status) AS status)
FROM (
    SELECT *, (status = 'enrolled' AND enrolled_at + {_STALE_INTERVAL} < {_EXPORT_TIME}) IS TRUE AS expired
    FROM enrollments
)
"""

COMPLETE_ON_MERGE = f"""
SELECT id AS enrollment_id, user_id, issue_id, 'completed' AS status, seq, m.pr_url, received_at AS completed_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS turn FROM ({USER_MERGES})) m
JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id) AS turn FROM enrollments WHERE status = 'enrolled')
USING (user_id, turn)
"""

MATCH_PRS_BY_REFERENCE = f"""
SELECT e.id AS enrollment_id, user_id, issue_id, seq, m.pr_url, received_at AS completed_at
FROM (SELECT *, unnest(regexp_extract_all(pr_body, '#([0-9]+)', 1)) AS number FROM ({USER_MERGES})) m
JOIN enrollments e USING (user_id) JOIN issues i ON i.id = issue_id
WHERE status = 'enrolled' AND ends_with(github_url, '/' || full_name || '/issues/' || number)
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY seq) = 1
"""

# The recursive CTE processes each user's commands in order, tracking the active enrollment as state.
ENROLLMENT_LIFECYCLE = f"""
WITH RECURSIVE commands AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY kind = 'close', ts, kind = 'merge', number) AS step
    FROM (
        SELECT DISTINCT user_id, requested_at AS ts, request_id AS number, kind, issue_id, enrollment_id AS named,
               NULL::VARCHAR AS pr_url,
               (kind = 'enroll' AND issue_id IN (SELECT id FROM issues WHERE state = 'open')) IS TRUE AS can_open
        FROM app_requests
        WHERE kind IN ('enroll', 'check', 'withdraw') AND user_id IN (SELECT id FROM app_users)
        UNION ALL SELECT user_id, received_at, seq, 'merge', NULL, NULL, pr_url, false FROM ({USER_MERGES})
        UNION ALL SELECT id, {_CLOSING_TIME}, 0, 'close', NULL, NULL, NULL, false FROM app_users
    )
),
states AS (
    SELECT id AS user_id, 0::BIGINT AS step, NULL::STRUCT(id BIGINT, issue BIGINT, since TIMESTAMPTZ) AS active,
           active AS previous, NULL::VARCHAR AS ended_by, NULL::TIMESTAMPTZ AS ts, NULL::VARCHAR AS pr_url
    FROM app_users
    UNION ALL
    SELECT user_id, step,
           CASE WHEN previous IS NOT NULL AND ended_by IS NULL THEN previous
                WHEN can_open THEN {{'id': number, 'issue': issue_id, 'since': ts}} END,
           previous, ended_by, ts, pr_url
    FROM (
        SELECT c.*, s.active AS previous,
               CASE WHEN s.active.since + {_STALE_INTERVAL} < c.ts THEN 'expiry'
                    WHEN s.active IS NOT NULL AND kind = 'merge' THEN kind
                    WHEN s.active.id = named AND kind IN ('check', 'withdraw') THEN kind END AS ended_by
        FROM states s JOIN commands c ON c.user_id = s.user_id AND c.step = s.step + 1
    )
)
SELECT opened.active.id AS enrollment_id, opened.user_id, opened.active.issue AS issue_id,
       CASE ended_by WHEN 'expiry' THEN 'stale' WHEN 'withdraw' THEN 'dropped' WHEN 'check' THEN 'completed'
                     WHEN 'merge' THEN 'completed' ELSE 'enrolled' END AS status,
       opened.active.since AS enrolled_at, if(ended_by = 'expiry', opened.active.since + {_STALE_INTERVAL}, ts) AS ended_at,
       ended_by, if(ended_by = 'merge', pr_url, NULL) AS pr_url
FROM (SELECT DISTINCT user_id, active FROM states WHERE active IS NOT NULL) opened
LEFT JOIN (SELECT * FROM states WHERE ended_by IS NOT NULL) ended ON ended.previous.id = opened.active.id
"""

ENROLLMENT_HISTORY = """
SELECT e.id AS enrollment_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY enrolled_at DESC NULLS FIRST, e.id) AS position,
       status, enrolled_at, issue_id, title, coalesce(difficulty, 'unknown') AS difficulty,
       count(*) OVER (PARTITION BY user_id) AS user_total, count(*) OVER (PARTITION BY user_id, status) AS status_total
FROM enrollments e LEFT JOIN issues i ON i.id = issue_id
"""

ENROLLMENTS_BY_STATUS = """
SELECT e.id AS enrollment_id, user_id, status,
       row_number() OVER (PARTITION BY user_id, status ORDER BY enrolled_at DESC NULLS FIRST, e.id) AS position,
       count(*) OVER (PARTITION BY user_id, status) AS total, issue_id, pr_url, enrolled_at, completed_at, title,
       coalesce(difficulty, 'unknown') AS difficulty, i.language, github_url, full_name AS repo_full_name
FROM enrollments e LEFT JOIN issues i ON i.id = issue_id LEFT JOIN repos r ON r.id = repo_id
WHERE status IN ('enrolled', 'completed', 'dropped', 'stale') AND user_id IN (SELECT id FROM app_users)
"""

TRANSITION_NOTIFICATIONS = f"""
SELECT e.id AS enrollment_id, e.user_id, if(seq IS NULL, 'stale', 'completed') AS kind,
       if(seq IS NULL,
          'Your enrollment in issue #' || e.issue_id || ' has been marked stale after 14 days of inactivity. '
              || 'Pick it back up or enroll in a new issue!',
          'Congratulations! Your PR was merged. Points have been awarded.') AS message,
       false AS is_read, coalesce(c.completed_at, {_CLOSING_TIME}) AS created_at
FROM enrollments e LEFT JOIN ({COMPLETE_ON_MERGE}) c ON c.enrollment_id = e.id
WHERE seq IS NOT NULL OR (e.status = 'enrolled' AND enrolled_at + {_STALE_INTERVAL} < {_CLOSING_TIME})
"""

PENDING_NOTIFICATIONS = """
SELECT id AS notification_id, user_id, left(message, 80) AS preview
FROM notifications
WHERE NOT is_read
ORDER BY id
LIMIT 100
"""

OUTCOME_MESSAGES = f"""
SELECT enrollment_id, user_id, status AS kind,
       if(ended_by = 'expiry',
          'Your enrollment in issue #' || issue_id || ' has been marked stale after 14 days of inactivity. '
              || 'Pick it back up or enroll in a new issue!',
          'Congratulations! Your PR was merged. Points have been awarded.') AS message,
       false AS is_read, ended_at AS created_at
FROM ({ENROLLMENT_LIFECYCLE})
WHERE ended_by IN ('expiry', 'merge')
"""
