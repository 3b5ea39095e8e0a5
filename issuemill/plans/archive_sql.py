"""DuckDB reference SQL for the archive queries."""

from issuemill.plans.fragments_sql import (
    TIERS,
    count_code_fences,
    in_year_range,
    parse_timestamp,
    parse_integer,
    normalize_text,
    scalar,
    tier,
    valid_json,
)

_EVENTS = f"(SELECT *, {valid_json('payload')} AS doc FROM archive_events)"

SCAN_EVENT_ARCHIVE = f"""
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS event_rows,
       count(DISTINCT event_id) AS distinct_events, sum(coalesce(length(payload), 0))::BIGINT AS payload_chars,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM archive_events
WHERE type = 'IssuesEvent' AND {in_year_range('created_at', 2018, 2019)}
GROUP BY 1
"""

EXTRACT_PAYLOAD_FIELDS = f"""
SELECT event_id, type, coalesce(json_type(doc) = 'OBJECT', false) AS valid_payload,
       {scalar('doc', 'action')} AS action, {scalar('doc', 'issue.id')} AS github_issue_id,
       {scalar('doc', 'issue.state_reason')} AS state_reason, {scalar('doc', 'issue.user.login')} AS issue_author,
       {scalar('doc', 'sender.login')} AS sender, {scalar('doc', 'pull_request.merged')} AS merged,
       {parse_integer(scalar('doc', 'issue.comments'))} AS comment_count,
       {parse_timestamp(scalar('doc', 'issue.created_at'))} AS issue_opened_at
FROM {_EVENTS}
"""

CLOSED_ISSUES = f"""
SELECT *, trunc((epoch_us(closed_at) - epoch_us({parse_timestamp('issue_created_at')})) / 86400e6)::BIGINT AS days_open
FROM (
    SELECT event_id, {scalar('doc', 'issue.id')} AS github_issue_id, {scalar('doc', 'issue.title')} AS title,
           {scalar('doc', 'issue.body')} AS description, {scalar('doc', 'issue.user.login')} AS issue_author,
           {scalar('doc', 'sender.login')} AS resolver, repo.name AS repo_full_name,
           {parse_integer(scalar('doc', 'issue.comments'))} AS comment_count,
           {scalar('doc', 'issue.created_at')} AS issue_created_at, created_at AS closed_at
    FROM {_EVENTS}
    WHERE type = 'IssuesEvent' AND {in_year_range('created_at', 2018, 2019)}
      AND {scalar('doc', 'action')} = 'closed' AND {scalar('doc', 'issue.state_reason')} = 'completed'
)
WHERE title IS NOT NULL AND description IS NOT NULL
"""

_MERGES = f"""(
    SELECT actor.login AS contributor, created_at
    FROM {_EVENTS}
    WHERE type = 'PullRequestEvent' AND {in_year_range('created_at', 2015, 2019)}
      AND {scalar('doc', 'action')} = 'closed' AND {scalar('doc', 'pull_request.merged')} = 'true'
)"""

CONTRIBUTOR_EXPERIENCE = f"""
SELECT contributor, count(*) AS merged_prs, min(created_at) AS first_pr_at, max(created_at) AS last_pr_at,
       {tier('count(*)')} AS tier
FROM {_MERGES}
GROUP BY contributor
"""

LABEL_ARCHIVE = f"""
SELECT event_id, github_issue_id, title, description, repo_full_name, resolver,
       coalesce(merged_prs, 0) AS resolver_prior_prs, coalesce(tier, 'beginner') AS difficulty,
       length(title) AS title_length, length(description) AS description_length,
       ({count_code_fences('description')} + 1) // 2 AS code_block_count, comment_count, days_open, issue_created_at, closed_at
FROM ({CLOSED_ISSUES}) LEFT JOIN ({CONTRIBUTOR_EXPERIENCE}) ON contributor = resolver
WHERE length(title) > 10 AND length(description) > 20
"""

_LABELLED_AS_OF = f"""(
    SELECT *, (SELECT count(*) FROM {_MERGES} m
               WHERE m.contributor = l.resolver AND m.created_at < l.closed_at) AS prior_prs
    FROM ({LABEL_ARCHIVE}) l
)"""

EXPERIENCE_AS_OF = f"""
SELECT event_id, github_issue_id, resolver, closed_at, prior_prs, {tier('prior_prs')} AS difficulty
FROM {_LABELLED_AS_OF}
"""

LABEL_LEAKAGE_MATRIX = f"""
WITH tiers AS (SELECT unnest(['beginner', 'intermediate', 'advanced']) AS name),
counted AS (SELECT difficulty, {tier('prior_prs')} AS earlier, count(*) AS n FROM {_LABELLED_AS_OF} GROUP BY ALL)
SELECT a.name AS all_time_label, b.name AS as_of_label, coalesce(n, 0) AS issue_rows,
       coalesce(n / sum(n) OVER (PARTITION BY a.name), 0)::DOUBLE AS share
FROM tiers a CROSS JOIN tiers b LEFT JOIN counted ON difficulty = a.name AND earlier = b.name
"""

EXPORT_NULL_PROFILE = f"""
SELECT column_name, total_rows, total_rows - filled AS null_rows
FROM (
    UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM ({LABEL_ARCHIVE}))
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled
)
"""

PREPARE_TRAINING_DATA = rf"""
WITH cleaned AS (
    SELECT * REPLACE (
        nullif(github_issue_id, '') AS github_issue_id, {normalize_text('title')} AS title,
        left({normalize_text('description')}, 10000) AS description, nullif(repo_full_name, '') AS repo_full_name,
        nullif(resolver, '') AS resolver, nullif(issue_created_at, '') AS issue_created_at,
        coalesce(comment_count, 0) AS comment_count, coalesce(days_open, 0) AS days_open)
    FROM ({LABEL_ARCHIVE})
)
SELECT * REPLACE ({count_code_fences('description')} // 2 AS code_block_count),
       length(title) AS title_char_count, length(description) AS description_char_count,
       len(regexp_extract_all(description, '#\p{{Nd}}')) AS linked_issue_count
FROM cleaned
WHERE length(title) >= 10 AND length(description) >= 20 AND difficulty IN {TIERS}
QUALIFY row_number() OVER (PARTITION BY github_issue_id ORDER BY closed_at, event_id) = 1
"""

DATASET_STATS = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (difficulty = 'beginner') AS beginner_rows,
       count(*) FILTER (difficulty = 'intermediate') AS intermediate_rows,
       count(*) FILTER (difficulty = 'advanced') AS advanced_rows,
       100 * avg((difficulty = 'beginner')::INT) AS beginner_pct,
       100 * avg((difficulty = 'intermediate')::INT) AS intermediate_pct,
       100 * avg((difficulty = 'advanced')::INT) AS advanced_pct,
       avg(title_char_count) AS avg_title_length, avg(description_char_count) AS avg_description_length,
       avg(code_block_count) AS avg_code_blocks, avg(days_open) AS avg_days_open,
       avg(comment_count) AS avg_comment_count
FROM ({PREPARE_TRAINING_DATA})
"""
