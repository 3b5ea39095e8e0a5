"""Enumerated values and constants shared across the service."""

# Issue difficulty tiers, easiest first. Also used as user skill levels.
TIERS = ("beginner", "intermediate", "advanced")

ISSUE_STATES = ("open", "closed")

ENROLLMENT_STATUSES = ("enrolled", "completed", "dropped", "stale")

DEFAULT_SEED = 42
