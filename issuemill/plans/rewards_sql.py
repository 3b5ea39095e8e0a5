"""DuckDB SQL equivalents of the points, badge and mentor queries."""

from issuemill.plans.enrollments_sql import ENROLLMENT_LIFECYCLE, VERIFY_CONTRIBUTIONS

POINTS_TOTALS = """
SELECT u.id AS user_id, github_username AS username, coalesce(sum(points), 0)::BIGINT AS points_total,
       count(p.id) AS entries
FROM app_users u LEFT JOIN points_log p ON p.user_id = u.id
GROUP BY u.id, github_username
"""

LEADERBOARD = f"""
SELECT row_number() OVER (ORDER BY points_total DESC, user_id)::INT AS position, user_id, username, points_total
FROM ({POINTS_TOTALS})
QUALIFY position <= 10
"""

POINTS_STANDINGS = f"""
SELECT user_id, t.points_total, entries, position AS leaderboard_position
FROM ({POINTS_TOTALS}) t LEFT JOIN ({LEADERBOARD}) USING (user_id)
"""

USER_PROFILES = """
SELECT u.id AS user_id, github_username AS username, skill_level, primary_language, is_mentor,
       (SELECT coalesce(sum(points), 0)::BIGINT FROM points_log p WHERE p.user_id = u.id) AS points_total,
       (SELECT count(*) FROM enrollments e WHERE e.user_id = u.id AND status = 'completed') AS completed_contributions,
       (SELECT count(*) FROM enrollments e WHERE e.user_id = u.id AND status = 'enrolled') AS active_enrollments,
       (SELECT count(*) FROM user_badges b WHERE b.user_id = u.id) AS badges_earned
FROM app_users u
"""

EARNED_BADGES = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY earned_at DESC NULLS FIRST, id)::INT AS position,
       badge_id, name, earned_at
FROM user_badges JOIN (
    VALUES ('first_enrollment', 1, 'First Step'), ('first_pr_merged', 2, 'First Merge'),
           ('5_prs_merged', 3, 'On a Roll'), ('10_prs_merged', 4, 'Open Source Hero'), ('mentor_promoted', 5, 'Mentor'),
           ('7_day_streak', 6, 'Week Warrior'), ('helped_mentee', 7, 'Helper'),
           ('3_languages_contributed', 8, 'Polyglot')
) catalog(badge, badge_id, name) USING (badge)
"""

POINTS_LEDGER = f"""
SELECT user_id, row_number() OVER entries AS entry_no, enrollment_id, reason, points::BIGINT AS points,
       ended_at AS created_at, (sum(points) OVER entries)::BIGINT AS balance
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ended_at, enrolled_at, enrollment_id) AS n
    FROM ({ENROLLMENT_LIFECYCLE})
    WHERE status = 'completed'
) JOIN (VALUES ('first_contribution', 50), ('merged_pr', 100)) awards(reason, points) ON n = 1 OR reason = 'merged_pr'
WHERE ended_by = 'check'
WINDOW entries AS (PARTITION BY user_id ORDER BY n, reason)
"""

RECONCILE_POINTS = """
SELECT user_id, coalesce(due, 0)::BIGINT AS expected_points, coalesce(logged, 0)::BIGINT AS logged_points,
       expected_points - logged_points AS difference
FROM (
    SELECT user_id,
           100 * count_if(pr_url IS NULL) + 50 * first(pr_url IS NULL ORDER BY completed_at NULLS LAST, id)::INT AS due
    FROM enrollments
    WHERE status = 'completed'
    GROUP BY user_id
) FULL JOIN (
    SELECT user_id, sum(points) AS logged
    FROM points_log
    WHERE reason IN ('merged_pr', 'first_contribution')
    GROUP BY ALL
) USING (user_id)
WHERE difference <> 0
"""

CONTRIBUTION_STREAKS = """
SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS streak_days,
       count(*) // 7 * 20 AS streak_points
FROM (
    SELECT DISTINCT user_id, (completed_at AT TIME ZONE 'UTC')::DATE AS day,
           day - dense_rank() OVER (PARTITION BY user_id ORDER BY day)::INT AS run
    FROM enrollments
    WHERE status = 'completed' AND completed_at IS NOT NULL
)
GROUP BY user_id, run
HAVING count(*) >= 7
"""

AWARD_STREAK_POINTS = f"""
WITH due AS (
    SELECT user_id, first_day + unnest(range(6, streak_days, 7))::INT AS award_day FROM ({CONTRIBUTION_STREAKS})
    EXCEPT
    SELECT user_id, (created_at AT TIME ZONE 'UTC')::DATE FROM points_log WHERE reason = 'streak'
),
awards AS MATERIALIZED (
    SELECT *, points_total + 20 * row_number() OVER (PARTITION BY user_id ORDER BY award_day) AS balance
    FROM due JOIN ({USER_PROFILES}) USING (user_id)
),
gains AS (
    SELECT user_id, place, badge, min(award_day) AS award_day
    FROM awards
    JOIN (VALUES (1, 'first_pr_merged', 1), (2, '5_prs_merged', 5), (3, '10_prs_merged', 10),
                 (4, 'mentor_promoted', 10)) rules(place, badge, needed)
      ON completed_contributions >= needed AND (badge <> 'mentor_promoted' OR balance >= 500)
    ANTI JOIN user_badges USING (user_id, badge)
    GROUP BY ALL
)
SELECT user_id, award_day, 20::BIGINT AS points,
       (SELECT min(completed_at) FROM enrollments e
        WHERE e.user_id = a.user_id AND status = 'completed' AND (completed_at AT TIME ZONE 'UTC')::DATE = award_day
       ) AS created_at,
       balance AS points_total, coalesce(names, '') AS new_badges,
       a.is_mentor OR (completed_contributions >= 10 AND balance >= 500) AS is_mentor
FROM awards a
LEFT JOIN (SELECT user_id, award_day, string_agg(badge, ',' ORDER BY place) AS names FROM gains GROUP BY ALL)
USING (user_id, award_day)
"""

_SETTLEMENT = f"""
WITH profiles AS MATERIALIZED ({USER_PROFILES}),
counted AS (
    SELECT *, completed_contributions + row_number() OVER (PARTITION BY user_id ORDER BY completed_at, request_id) AS n
    FROM ({VERIFY_CONTRIBUTIONS}) JOIN profiles USING (user_id)
    WHERE status_code = 200
),
checks AS MATERIALIZED (
    SELECT *, points_total + sum(if(n = 1, 150, 100)) OVER (PARTITION BY user_id ORDER BY n) AS balance FROM counted
),
awards AS (
    SELECT request_id, user_id, completed_at, 1 AS place, 'first_contribution' AS event_type, 50::BIGINT AS points,
           NULL::VARCHAR AS badge
    FROM checks
    WHERE n = 1
    UNION ALL
    SELECT request_id, user_id, completed_at, 2, 'merged_pr', 100, NULL FROM checks
    UNION ALL
    SELECT request_id, user_id, completed_at, place, 'badge_earned', NULL, badge
    FROM checks
    JOIN (VALUES (3, 'first_pr_merged', 1), (4, '5_prs_merged', 5), (5, '10_prs_merged', 10),
                 (6, 'mentor_promoted', 10)) rules(place, badge, needed)
      ON n >= needed AND (badge <> 'mentor_promoted' OR balance >= 500)
    ANTI JOIN user_badges USING (user_id, badge)
    QUALIFY row_number() OVER (PARTITION BY user_id, badge ORDER BY n) = 1
)"""

REWARD_EVENTS = f"""{_SETTLEMENT}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY place)::INT AS event_no, user_id, event_type,
       points, badge, completed_at AS created_at
FROM awards
"""

SETTLE_REWARDS = f"""{_SETTLEMENT}
SELECT user_id, completed_contributions + count(*) FILTER (event_type = 'merged_pr') AS completed,
       coalesce(sum(points), 0)::BIGINT AS points_added, p.points_total + points_added AS points_total,
       coalesce(string_agg(badge, ',' ORDER BY place), '') AS new_badges,
       p.is_mentor OR user_id IN (SELECT c.user_id FROM checks c WHERE n >= 10 AND balance >= 500) AS is_mentor
FROM profiles p LEFT JOIN awards USING (user_id)
GROUP BY user_id, completed_contributions, p.points_total, p.is_mentor
"""

MILESTONE_BADGES = """
SELECT user_id, badge, done.id AS enrollment_id, completions, completed_at AS earned_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY completed_at NULLS LAST, id) AS completions
    FROM enrollments
    WHERE status = 'completed' AND user_id IN (SELECT id FROM app_users)
) done
JOIN (VALUES ('first_pr_merged', 1), ('5_prs_merged', 5), ('10_prs_merged', 10)) rules(badge, needed)
  ON completions >= needed AND pr_url IS NULL
ANTI JOIN user_badges USING (user_id, badge)
QUALIFY row_number() OVER (PARTITION BY user_id, badge ORDER BY completions) = 1
"""

PARTICIPATION_BADGES = """
SELECT *
FROM (
    SELECT user_id, 'first_enrollment' AS badge, min(enrolled_at) AS earned_at FROM enrollments GROUP BY user_id
    UNION ALL
    SELECT user_id, '3_languages_contributed', min(completed_at)
    FROM enrollments JOIN issues ON issues.id = issue_id
    WHERE status = 'completed' AND completed_at IS NOT NULL AND language <> ''
    GROUP BY user_id, language
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY min(completed_at)) = 3
) ANTI JOIN user_badges USING (user_id, badge)
WHERE earned_at IS NOT NULL AND user_id IN (SELECT id FROM app_users)
"""

STREAK_BADGES = f"""
SELECT *
FROM (
    SELECT user_id, '7_day_streak' AS badge, min(completed_at) AS earned_at
    FROM enrollments JOIN ({CONTRIBUTION_STREAKS}) USING (user_id)
    WHERE status = 'completed' AND (completed_at AT TIME ZONE 'UTC')::DATE = first_day + 6
    GROUP BY user_id
) ANTI JOIN user_badges USING (user_id, badge)
WHERE user_id IN (SELECT id FROM app_users)
"""

MENTOR_PROMOTIONS = """
SELECT user_id, id AS entry_id, created_at AS promoted_at, balance, completions
FROM (
    SELECT *, (sum(points) OVER (PARTITION BY user_id ORDER BY created_at, id))::BIGINT AS balance,
           (SELECT count(*) FROM enrollments e
            WHERE e.user_id = p.user_id AND status = 'completed' AND completed_at <= p.created_at) AS completions
    FROM points_log p
    WHERE created_at IS NOT NULL AND user_id IN (SELECT id FROM app_users WHERE NOT is_mentor)
)
WHERE reason IN ('merged_pr', 'streak') AND balance >= 500 AND completions >= 10
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) = 1
"""
