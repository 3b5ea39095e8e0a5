"""DuckDB SQL equivalent of the merge success training table. Model training has no SQL equivalent."""

PR_SUCCESS_FEATURES = """
SELECT e.id AS enrollment_id, user_id, issue_id, skill_level,
       (SELECT count(*) FROM enrollments o
        WHERE o.user_id = e.user_id AND o.id <> e.id AND o.status = 'completed' AND o.completed_at < e.enrolled_at
       ) AS prior_merged,
       coalesce(difficulty, 'unknown') AS difficulty, language,
       (language <> '' AND language = primary_language) IS TRUE AS language_match, status = 'completed' AS merged
FROM enrollments e JOIN app_users u ON u.id = user_id JOIN issues i ON i.id = issue_id
WHERE status IN ('completed', 'dropped', 'stale') AND enrolled_at IS NOT NULL
"""
