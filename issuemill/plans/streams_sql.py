"""DuckDB SQL equivalents of the streaming queries, which match batch results once all input is processed."""

from issuemill.plans import archive_sql, enrollments_sql, entities_sql, rewards_sql

INGEST_WEBHOOK_STREAM = entities_sql.INGESTED_ISSUES
STREAM_ENROLLMENT_LIFECYCLE = enrollments_sql.ENROLLMENT_LIFECYCLE
STREAM_ENROLLMENT_NOTIFICATIONS = enrollments_sql.OUTCOME_MESSAGES
STREAM_CONTRIBUTOR_EXPERIENCE = archive_sql.CONTRIBUTOR_EXPERIENCE
STREAM_POINTS_TOTALS = rewards_sql.POINTS_STANDINGS
STREAM_DELIVERY_COUNTS = entities_sql.DELIVERY_COUNTS
