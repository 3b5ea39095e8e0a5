"""Point awards, running balances, totals, the leaderboard and ledger reconciliation.

A contribution earns points when its user claims it with a check. One completed by a merge webhook
counts as a completion but earns nothing; in the stored table it has a non-null ``pr_url``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from issuemill.functions.times import utc_date
from issuemill.operators.running import (
    with_running_aggregates,
    running_min,
    running_sum,
)
from issuemill.sources.scratch import materialize

# Points awarded per ledger reason.
POINTS = {"merged_pr": 100, "first_contribution": 50, "streak": 20}

STREAK_DAYS = 7
LEADERBOARD_SIZE = 10


def completions(enrollments: DataFrame) -> DataFrame:
    return enrollments.filter(col("status") == "completed")


def is_rewarded() -> Column:
    """Return whether a stored completion earned points."""
    return col("pr_url").isNull()


def completion_order() -> list[Column]:
    """Return the sort keys for a user's stored completions: completion time with nulls last, then id."""
    return [col("completed_at").isNull(), col("completed_at"), col("id")]


def compute_ledger_totals(ledger: DataFrame) -> DataFrame:
    """Sum points and count ledger entries per user. Also supports streaming DataFrames."""
    return ledger.groupBy("user_id").agg(
        F.sum("points").alias("points_total"), count("*").alias("entries")
    )


def get_user_totals(users: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join users to the output of ``compute_ledger_totals``, filling in zeros for users without entries."""
    usernames = users.select(
        col("id").alias("user_id"), col("github_username").alias("username")
    )
    return usernames.join(totals, "user_id", "left").fillna(
        0, ["points_total", "entries"]
    )


def leaderboard(user_totals: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top users by points, ranked from 1. The limit is applied first to keep the window small."""
    order_by = (desc("points_total"), "user_id")
    top_users = user_totals.orderBy(*order_by).limit(size)
    position = F.row_number().over(Window.orderBy(*order_by))
    return top_users.select(
        position.alias("position"), "user_id", "username", "points_total"
    )


def points_ledger(replayed: DataFrame) -> DataFrame:
    """Build the points ledger from replayed enrollments, with per-user entry numbers and running balances."""
    order_by = ["ended_at", "enrolled_at", "enrollment_id"]
    completed = materialize(
        completions(replayed).select(
            "user_id", *order_by, (col("ended_by") == "check").alias("paid")
        )
    )
    aggregates = {
        "checks": running_sum(col("paid")),
        "first": running_min(struct(*order_by, "paid")),
    }
    rewarded = with_running_aggregates(
        completed, "user_id", order_by, aggregates
    ).filter("paid")

    def build_entry(reason: str, entry_no: Column, balance: Column) -> Column:
        return struct(
            entry_no.cast("bigint").alias("entry_no"),
            "enrollment_id",
            lit(reason).alias("reason"),
            lit(POINTS[reason]).cast("bigint").alias("points"),
            col("ended_at").alias("created_at"),
            balance.cast("bigint").alias("balance"),
        )

    # A user whose first completion was a merge never gets the bonus.
    bonus_count = col("first.paid").cast("int")
    bonus_entry = build_entry(
        "first_contribution", lit(1), lit(POINTS["first_contribution"])
    )
    balance = (
        col("checks") * POINTS["merged_pr"] + bonus_count * POINTS["first_contribution"]
    )
    award_entry = build_entry("merged_pr", col("checks") + bonus_count, balance)
    is_first = col("enrollment_id") == col("first.enrollment_id")
    entries = when(is_first, array(bonus_entry, award_entry)).otherwise(
        array(award_entry)
    )
    return rewarded.select("user_id", inline(entries))


def reconcile_points(enrollments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return users whose logged contribution points differ from the points expected for their completions."""
    is_first_rewarded = min_by(is_rewarded(), struct(*completion_order()))
    expected_points = (
        count_if(is_rewarded()) * POINTS["merged_pr"]
        + is_first_rewarded.cast("int") * POINTS["first_contribution"]
    )
    expected = (
        completions(enrollments)
        .groupBy("user_id")
        .agg(expected_points.alias("expected_points"))
    )
    awards = ledger.filter(col("reason").isin("merged_pr", "first_contribution"))
    logged = awards.groupBy("user_id").agg(F.sum("points").alias("logged_points"))
    return (
        expected.join(logged, "user_id", "full")
        .fillna(0, ["expected_points", "logged_points"])
        .withColumn("difference", col("expected_points") - col("logged_points"))
        .filter(col("difference") != 0)
    )


def contribution_streaks(
    enrollments: DataFrame, min_days: int = STREAK_DAYS
) -> DataFrame:
    """Return each user's streaks of consecutive UTC days with a completion, and the points they earn."""
    return (
        _get_active_days(enrollments)
        .groupBy("user_id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("streak_days"),
        )
        .filter(col("streak_days") >= min_days)
        .withColumn(
            "streak_points", floor(col("streak_days") / STREAK_DAYS) * POINTS["streak"]
        )
        .drop("run")
    )


def compute_streak_weeks(enrollments: DataFrame) -> DataFrame:
    """Return each full streak week's last day (``award_day``) and that day's first completion time (``created_at``)."""
    day_no = F.row_number().over(Window.partitionBy("user_id", "run").orderBy("day"))
    award_days = (
        _get_active_days(enrollments)
        .withColumn("day_no", day_no)
        .filter(col("day_no") % STREAK_DAYS == 0)
    )
    return award_days.select("user_id", col("day").alias("award_day"), "created_at")


def get_unrewarded_streak_weeks(enrollments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ``compute_streak_weeks`` rows with no 'streak' ledger entry for the same user and day."""
    rewarded = ledger.filter(col("reason") == "streak").select(
        "user_id", utc_date("created_at").alias("award_day")
    )
    return compute_streak_weeks(enrollments).join(
        rewarded.distinct(), ["user_id", "award_day"], "left_anti"
    )


def _get_active_days(enrollments: DataFrame) -> DataFrame:
    """Return each user's days with a completion. Consecutive days share a ``run`` value (gaps and islands).

    The window has one row per user and day, so the date range bounds partition size even for the most active user.
    """
    completed = completions(enrollments).dropna(subset=["completed_at"])
    active_days = completed.groupBy(
        "user_id", utc_date("completed_at").alias("day")
    ).agg(F.min("completed_at").alias("created_at"))
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    return active_days.withColumn("run", unix_date("day") - row_number)
