"""Splitting a hot key distributes its rows across slices without changing results."""

from __future__ import annotations

import random

import pytest
from pyspark import SparkContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    repeat,
    struct,
    when,
    xxhash64,
)

from issuemill.operators import keyed, running
from issuemill.operators.bookings import select_non_overlapping_bookings
from tests.builders import make_df, collect_tuples
from tests.comparison import assert_same_rows, executed_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the keys are 0, many are null, and ``rank`` has ties and nulls."""
    rng = random.Random(3)
    rows = [
        (
            row_id,
            rng.choice((0, 0, None, *[rng.randint(1, 200)] * 3)),
            rng.choice((None, 1, row_id)),
            rng.randint(-5, 9),
        )
        for row_id in range(1500)
    ]
    return make_df(spark, "id bigint, key bigint, rank bigint, value bigint", rows)


def test_hot_key_is_sliced_evenly_with_equal_timestamps(spark):
    df = spark.range(900_000).select(
        "id", when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000).alias("key")
    )
    sliced = running.slice_hot_keys(
        df.withColumn("time", lit(7)), "key", ["time", "id"]
    )
    slice_sizes_df = sliced.rows.groupBy("key", running.SLICE_COLUMN).count()
    assert sliced.most_slices >= 8
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 60_000
    assert slice_sizes_df.filter(f"key >= 0 AND {running.SLICE_COLUMN} > 0").isEmpty()


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_match_window_functions(
    skewed, tiny_slices, keys, backwards
):
    frame_bounds = (
        (0, Window.unboundedFollowing) if backwards else (Window.unboundedPreceding, 0)
    )
    window = Window.partitionBy(*keys).orderBy("rank", "id").rowsBetween(*frame_bounds)
    sparse_id = when(col("value") == 9, col("id"))
    aggregates = {
        "total": running.running_sum(col("value")),
        "least": running.running_min(sparse_id),
    }
    expected_df = skewed.withColumns(
        {"total": F.sum("value").over(window), "least": F.min(sparse_id).over(window)}
    )
    assert_same_rows(
        running.with_running_aggregates(
            skewed, keys, ["rank", "id"], aggregates, backwards
        ),
        expected_df,
    )


def test_count_prior_events_matches_brute_force(skewed, tiny_slices):
    df = skewed.filter("value > 2")
    events_df = skewed.filter("value < 5")
    events = collect_tuples(events_df.dropna(), "key", "rank")
    expected = [
        (
            row_id,
            sum(
                event_key == key and rank is not None and event_rank < rank
                for event_key, event_rank in events
            ),
        )
        for row_id, key, rank in collect_tuples(df, "id", "key", "rank")
    ]
    assert (
        collect_tuples(
            running.count_prior_events(df, events_df, "key", "rank", "earlier"),
            "id",
            "earlier",
        )
        == expected
    )


@pytest.mark.parametrize("lengths", [(1, 1), (1, 12), (150, 150), (1, 700)], ids=str)
def test_non_overlapping_bookings_match_sequential_scan_per_key(
    spark, tiny_slices, configure, lengths
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    rng = random.Random(5)
    bookings = [
        (
            rng.choice((0, 0, 0, 1, rng.randint(2, 60))),
            start,
            start + rng.randint(*lengths),
        )
        for start in range(1500)
    ]
    expected, last_end_by_key = [], {}
    for key, start, end in bookings:
        if start > last_end_by_key.get(key, -1):
            last_end_by_key[key] = end
            expected.append((start, key))

    df = make_df(spark, "key bigint, start bigint, end bigint", bookings)
    struct_df = df.withColumns(
        {bound: struct(col(bound).alias("at")) for bound in ("start", "end")}
    )
    sliced = running.slice_hot_keys(struct_df, "key", ["start"])
    assert (
        sliced.most_slices > 1
        and collect_tuples(
            select_non_overlapping_bookings(sliced, "key"), "start.at", "key"
        )
        == expected
    )


def test_lookup_join_allows_skew_join_optimization_against_aggregate(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", 64)
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = spark.range(0, 200_000, 1, 8).select(xxhash64("id").alias("payload"), join_key)
    counts_df = spark.range(5000).groupBy(join_key).count()
    assert "skew=true" not in executed_plan(df.join(counts_df, "key", "left"))
    assert "skew=true" in executed_plan(keyed.lookup_join(df, counts_df, "key"))


def test_top_per_key_limits_rows_before_shuffle(skewed):
    assert ", 3, Partial" in executed_plan(keyed.top_per_key(skewed, "key", ["id"], 3))
    with pytest.raises(ValueError, match="At most"):
        keyed.top_per_key(skewed, "key", ["id"], keyed.MAX_TOP_ROWS + 1)


def test_broadcast_if_small_respects_row_limit(spark, skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.range(11).toDF("key")
    assert "BroadcastHashJoin" in executed_plan(
        keyed.lookup_join(skewed, keyed.broadcast_if_small(lookup_df, 11), "key")
    )
    assert "BroadcastHashJoin" not in executed_plan(
        keyed.lookup_join(skewed, keyed.broadcast_if_small(lookup_df, 10), "key")
    )


def test_broadcast_if_small_skips_table_with_large_text_values(
    spark, skewed, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.range(70).select(
        col("id").alias("key"), repeat(lit("x"), 1 << 20).alias("text")
    )
    joined_df = keyed.lookup_join(
        skewed, keyed.broadcast_if_small(lookup_df), "key"
    ).select(length("text"))
    assert "BroadcastHashJoin" not in executed_plan(joined_df)


def test_deterministic_repartition_is_independent_of_parallelism_and_input_partitioning(
    spark, monkeypatch
):
    def collect_repartitioned(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        ordered_df = keyed.repartition_deterministically(
            spark.range(0, 50_000, 1, num_cores), ["id"], 50_000
        )
        return ordered_df.withColumn("place", monotonically_increasing_id()).toArrow()

    assert collect_repartitioned(2) == collect_repartitioned(4)
