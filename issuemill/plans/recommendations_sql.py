"""DuckDB SQL equivalents of the recommendation queries, joining each user to all issues at their skill level."""

from issuemill.plans.entities_sql import UPDATE_PREFERENCES, UPSERT_ISSUES


def _unenrolled_issues(users: str = "app_users", issues: str = "issues") -> str:
    return f"""(
        SELECT u.id AS user_id, primary_language, i.id AS issue_id, difficulty, language
        FROM {users} u JOIN {issues} i ON state = 'open' AND difficulty = skill_level
        ANTI JOIN enrollments e ON e.user_id = u.id AND e.issue_id = i.id
    )"""


def _candidates(
    unenrolled: str,
    match_condition: str = "language <> '' AND language = primary_language",
) -> str:
    return f"""(
        SELECT *, ({match_condition}) IS TRUE AS in_list FROM {unenrolled}
        QUALIFY in_list = bool_or(in_list) OVER (PARTITION BY user_id)
    )"""


def _top_ten_per_user(candidates: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY issue_id)::INT AS position FROM {candidates}
        QUALIFY position <= 10
    )"""


_FEEDS = _top_ten_per_user(_candidates(_unenrolled_issues()))
_DETAILS = """(
    SELECT i.id AS issue_id, title, name AS repo_name, owner AS repo_owner
    FROM issues i LEFT JOIN repos r ON r.id = repo_id
)"""

RECOMMEND_ISSUES = f"""
SELECT user_id, position, issue_id, title, difficulty, language, repo_name, repo_owner
FROM {_FEEDS} JOIN {_DETAILS} USING (issue_id)
"""

PAGE_RECOMMENDATIONS = f"""
SELECT id AS user_id, coalesce(len(ids), 0) AS total, coalesce(len(ids[6:15]), 0)::INT AS page_size,
       coalesce(array_to_string(ids[6:15], ','), '') AS issue_ids
FROM app_users
LEFT JOIN (
    SELECT user_id, list(issue_id ORDER BY issue_id) AS ids FROM {_unenrolled_issues()} WHERE language = 'Python' GROUP BY ALL
) m ON m.user_id = id
"""

RECOMMENDATION_CARDS = f"""
SELECT user_id, position, total, issue_id, title, i.description, i.difficulty, i.language, state, github_url,
       comment_count, greatest(epoch_us(TIMESTAMPTZ '2025-10-01 00:00:00Z') - epoch_us(i.created_at), 0) // 86400000000
       AS days_open, full_name AS repo_full_name, stars AS repo_stars
FROM {_top_ten_per_user(f"(SELECT *, count(*) OVER (PARTITION BY user_id) AS total FROM {_candidates(_unenrolled_issues())})")}
JOIN issues i ON i.id = issue_id
LEFT JOIN repos r ON r.id = repo_id
"""

FILTER_FEED = f"""
SELECT difficulty_facet, language_facet, user_id, position, issue_id, difficulty, language
FROM {_FEEDS}
JOIN (VALUES ('beginner', 'all'), ('all', 'Python'), ('intermediate', 'JavaScript'))
     facets(difficulty_facet, language_facet)
  ON (difficulty_facet = 'all' OR difficulty_facet = lower(difficulty))
 AND (language_facet = 'all' OR language_facet = language)
"""

FEED_LANGUAGES = f"""
SELECT user_id, language, min(position) AS first_position FROM {_FEEDS} WHERE language <> '' GROUP BY ALL
"""

_ONBOARDED_USERS = (
    f"(SELECT user_id AS id, skill_level, primary_language FROM ({UPDATE_PREFERENCES}))"
)
_IS_LISTED = "language <> '' AND list_contains([trim(x, ' ') FOR x IN string_split(primary_language, ',')], language)"

RECOMMEND_BY_LANGUAGE_LIST = f"""
SELECT user_id, position, issue_id, language, in_list
FROM {_top_ten_per_user(_candidates(_unenrolled_issues(users=_ONBOARDED_USERS), _IS_LISTED))}
"""

_VALID_VECTORS = """(
    SELECT id AS issue_id, embedding::DOUBLE[] AS v
    FROM issues
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
      AND len([x FOR x IN embedding IF x <> 0]) > 0
)"""

# Exact ranking of every pair that the similar-issue search can return.
ALL_SIMILAR_ISSUES = f"""
SELECT q.issue_id, c.issue_id AS similar_issue_id, (1 + list_cosine_similarity(q.v, c.v)) / 2 AS match_score,
       row_number() OVER (PARTITION BY q.issue_id ORDER BY round(match_score, 6) DESC, c.issue_id)::INT AS position
FROM {_VALID_VECTORS} q JOIN {_VALID_VECTORS} c ON q.issue_id <> c.issue_id
WHERE c.issue_id IN (SELECT id FROM issues WHERE state = 'open')
"""

RANK_BY_SIMILARITY = f"""
WITH usable AS MATERIALIZED {_VALID_VECTORS},
profiles AS (
    SELECT user_id, list(mean ORDER BY dimension) AS p
    FROM (
        SELECT user_id, dimension, avg(v[dimension]) AS mean
        FROM (SELECT DISTINCT user_id, issue_id FROM enrollments) JOIN usable USING (issue_id),
             range(1, 33) r(dimension)
        GROUP BY ALL
    )
    GROUP BY user_id
    HAVING bool_or(mean <> 0)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(match_score, 6) DESC, issue_id)::INT AS position,
       issue_id, match_score
FROM (
    SELECT user_id, issue_id, (1 + list_cosine_similarity(p, v)) / 2 AS match_score
    FROM {_candidates(_unenrolled_issues())} JOIN usable USING (issue_id) JOIN profiles USING (user_id)
)
QUALIFY position <= 10
"""

RECOMMEND_WITH_FALLBACK = f"""
WITH ranked AS MATERIALIZED ({RANK_BY_SIMILARITY})
SELECT user_id, position, issue_id, source, match_score, title, repo_name, repo_owner
FROM (
    SELECT user_id, position, issue_id, 'model' AS source, match_score FROM ranked
    UNION ALL
    SELECT user_id, position, issue_id, 'rules', NULL FROM {_FEEDS} ANTI JOIN ranked USING (user_id)
) JOIN {_DETAILS} USING (issue_id)
"""

BACKTEST_RECOMMENDATIONS = f"""
WITH picks AS (
    SELECT DISTINCT user_id, issue_id
    FROM app_requests ANTI JOIN enrollments USING (user_id, issue_id)
    WHERE kind = 'enroll' AND issue_id IN (SELECT id FROM issues WHERE state = 'open')
),
per_user AS (
    SELECT 'rules' AS method, user_id, count(*) AS picked, count(position) AS shown, min(position) AS first_hit
    FROM picks LEFT JOIN {_FEEDS} USING (user_id, issue_id) GROUP BY ALL
    UNION ALL
    SELECT 'similarity', user_id, count(*), count(position), min(position)
    FROM picks LEFT JOIN ({RECOMMEND_WITH_FALLBACK}) USING (user_id, issue_id) GROUP BY ALL
)
SELECT method, skill_level, count(*) AS users, sum(picked)::BIGINT AS picks, sum(shown)::BIGINT AS hits,
       avg((shown > 0)::INT) AS hit_rate, hits / picks AS recall,
       avg(coalesce(1 / first_hit, 0)) AS mean_reciprocal_rank
FROM per_user JOIN app_users ON id = user_id
GROUP BY method, skill_level
"""

_REFRESHED_ISSUES = (
    f"(SELECT stored_id AS id, difficulty, language, state FROM ({UPSERT_ISSUES}))"
)

REFRESH_RECOMMENDATIONS = f"""
WITH earlier AS {_FEEDS}, later AS {_top_ten_per_user(_candidates(_unenrolled_issues(issues=_REFRESHED_ISSUES)))}
SELECT user_id, issue_id, if(later.position IS NULL, 'removed', 'added') AS change,
       coalesce(earlier.position, later.position) AS position
FROM earlier FULL JOIN later USING (user_id, issue_id)
WHERE earlier.position IS NULL OR later.position IS NULL
"""
