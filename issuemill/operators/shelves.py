"""Find the first issues that each user has not enrolled in, without cross joining users and issues.

Open issues are grouped into candidate pools ordered by id: one pool per difficulty and language, and
one per difficulty for ``ANY_LANGUAGE``. For a user with n enrollments, the first k available issues
are among a pool's first k + n, so the cost scales with users plus enrollments plus issues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    least,
    lit,
    sequence,
    size,
    sort_array,
    zeroifnull,
)

from issuemill.functions.text import null_to_empty
from issuemill.operators.keyed import (
    MAX_TOP_ROWS,
    Keys,
    broadcast_if_small,
    lookup_join,
    top_per_key,
)
from issuemill.operators.running import number_rows
from issuemill.session import shuffle_partitions
from issuemill.sources.scratch import materialize, materialize_with_metrics

POOL_KEYS = ("difficulty", "shelf_language")
ANY_LANGUAGE = ""

# Broadcast pool prefixes for up to this many pools (at most one million ids).
_MAX_BROADCAST_POOLS = 1000

# Number of pool positions per chunk. Each chunk is a single row until it is exploded.
_STRETCH = 10_000


def build_candidate_pools(issues: DataFrame, *columns: str) -> DataFrame:
    """Return one row per open issue and pool it belongs to, with the given issue columns."""
    languages = array_distinct(array(lit(ANY_LANGUAGE), null_to_empty("language")))
    return issues.filter(
        (col("state") == "open") & col("difficulty").isNotNull()
    ).select(
        "difficulty",
        explode(languages).alias("shelf_language"),
        col("id").alias("issue_id"),
        *columns,
    )


def get_first_available_issues(
    requests: DataFrame,
    pools: DataFrame,
    enrollments: DataFrame,
    count: int,
    skip: int = 0,
    front: int = MAX_TOP_ROWS,
) -> DataFrame:
    """Return the first ``count`` available ``issue_ids`` at offset ``skip`` for each user and pool in ``requests``.

    A request with no matches gets an empty array or no row. Requests are resolved from a prefix of at
    most ``front`` issues per pool. A pool is ranked in full only if a user has enrolled in nearly
    all of its prefix. The result is materialized, so it can be read multiple times.
    """
    enrolled = enrollments.select("user_id", "issue_id")
    prefix_results, metrics = materialize_with_metrics(
        _select_from_pool_prefix(requests, pools, enrolled, count, skip, front),
        wants=count_if("ran_out"),
    )
    resolved = prefix_results.filter(~col("ran_out")).drop("ran_out")
    if not metrics["wants"]:
        return resolved
    unresolved = prefix_results.filter("ran_out").select("user_id", *POOL_KEYS)
    return resolved.unionByName(
        materialize(_select_by_position(unresolved, pools, enrolled, count, skip))
    )


def _select_from_pool_prefix(
    requests: DataFrame,
    pools: DataFrame,
    enrolled: DataFrame,
    count: int,
    skip: int,
    prefix_size: int,
) -> DataFrame:
    """Resolve requests by removing enrolled ids from each pool's prefix, using arrays of at most ``prefix_size`` ids."""
    top_issues = top_per_key(pools, POOL_KEYS, ["issue_id"], prefix_size)
    prefixes = broadcast_if_small(
        top_issues.groupBy(*POOL_KEYS).agg(_collect_sorted_ids().alias("front")),
        _MAX_BROADCAST_POOLS,
    )
    enrolled_in_prefix = lookup_join(
        enrolled,
        prefixes.select(*POOL_KEYS, explode("front").alias("issue_id")),
        "issue_id",
        "inner",
    )
    exclusions = enrolled_in_prefix.groupBy("user_id", *POOL_KEYS).agg(
        collect_set("issue_id").alias("gaps")
    )
    enrolled_ids = coalesce("gaps", array().cast("array<bigint>"))
    available_ids = array_except(
        F.slice("front", 1, skip + count + size(enrolled_ids)), enrolled_ids
    )
    return (
        lookup_join(
            requests.join(exclusions, ["user_id", *POOL_KEYS], "left"),
            prefixes,
            POOL_KEYS,
            "inner",
        )
        .withColumn("issue_ids", F.slice(available_ids, skip + 1, count))
        .withColumn(
            "ran_out", (size("issue_ids") < count) & (size("front") == prefix_size)
        )
        .select("user_id", *POOL_KEYS, "issue_ids", "ran_out")
    )


def _select_by_position(
    requests: DataFrame, pools: DataFrame, enrolled: DataFrame, count: int, skip: int
) -> DataFrame:
    """Resolve requests by exploding them to one row per candidate position and joining to the ranked pools."""
    requested_pools = lookup_join(
        pools,
        broadcast_if_small(requests.select(*POOL_KEYS).distinct()),
        POOL_KEYS,
        "left_semi",
    )
    ranked_pools = number_rows(
        materialize(requested_pools), POOL_KEYS, ["issue_id"], "place"
    )
    exclusions = materialize(
        lookup_join(
            enrolled.distinct(),
            requests.select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
    )
    search_limits = requests.join(
        exclusions.groupBy("user_id").count(), "user_id", "left"
    ).select("user_id", *POOL_KEYS, (skip + count + zeroifnull("count")).alias("reach"))
    # Explode positions in chunks to spread a single user's range across many tasks.
    chunk_start = col("first")
    chunk_end = least(col("first") + _STRETCH - 1, col("reach"))
    chunks = search_limits.withColumn(
        "first", explode(sequence(lit(1), "reach", lit(_STRETCH)))
    )
    positions = chunks.repartition(
        shuffle_partitions(requests.sparkSession), "user_id", "first"
    ).select(
        "user_id", *POOL_KEYS, explode(sequence(chunk_start, chunk_end)).alias("place")
    )
    # Spark estimates the positions at their pre-explode size and would broadcast them without the merge hint.
    candidates = lookup_join(
        positions.hint("merge"), ranked_pools, [*POOL_KEYS, "place"], "inner"
    )
    available = _limit_per_key(
        candidates.join(exclusions, ["user_id", "issue_id"], "left_anti"),
        ["user_id", *POOL_KEYS],
        skip + count,
    )
    return (
        available.filter(col("position") > skip)
        .groupBy("user_id", *POOL_KEYS)
        .agg(_collect_sorted_ids().alias("issue_ids"))
    )


def _collect_sorted_ids() -> Column:
    return sort_array(collect_list("issue_id"))


def _limit_per_key(df: DataFrame, keys: Keys, count: int) -> DataFrame:
    if count <= MAX_TOP_ROWS:
        return top_per_key(df, keys, ["issue_id"], count)
    return number_rows(materialize(df), keys, ["issue_id"], "position").filter(
        col("position") <= count
    )
