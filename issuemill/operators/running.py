"""Running aggregates, row numbers and as-of counts per key, for skewed data.

A window sends all rows of a key to one task, which a hot key can overload. Hot keys are therefore
range-partitioned into slices along the window's sort order. Each slice is its own window partition,
and the aggregate of the preceding slices is joined in from a small table with one row per slice.
Other keys stay in a single slice, and without hot keys the plan is a plain window.

The input is counted and sampled to detect hot keys, so materialize it if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from issuemill.operators.keyed import Keys, to_key_list, lookup_join
from issuemill.session import shuffle_partitions
from issuemill.sources.scratch import materialize

SLICE_COLUMN = "_slice"
IS_HOT_COLUMN = "_is_hot"

# Session config: lower bound on the target number of rows per slice.
MIN_SLICE_ROWS_CONF = "spark.issuemill.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 5_000

# Hot key detection is not worth its cost for inputs that fit in this many slices.
_FEW_SLICES = 8

# Bounds the sample size, slice boundaries and carry-over aggregates, regardless of input size.
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value``, with a ``combine`` function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        coalesce(value.cast("bigint"), lit(0)),
        F.sum,
        lambda slice_sum, offset: slice_sum + zeroifnull(offset),
    )


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class SlicedRows:
    """A DataFrame with ``SLICE_COLUMN`` and ``IS_HOT_COLUMN``, and the maximum number of slices per key."""

    rows: DataFrame
    most_slices: int


def slice_hot_keys(
    df: DataFrame, keys: Keys, order_by: Sequence[Column | str]
) -> SlicedRows:
    """Range-partition each hot key's rows by ``order_by`` into slices of roughly equal size."""
    key_hash = xxhash64(lit(0), *to_key_list(keys))
    sort_key = _place(order_by)
    single_slice = df.withColumns({SLICE_COLUMN: lit(0), IS_HOT_COLUMN: lit(False)})
    row_count = df.count()
    min_slice_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    rows_per_slice = max(min_slice_rows, row_count // _get_slice_count(df), 1)
    if row_count <= _FEW_SLICES * min_slice_rows:
        return SlicedRows(single_slice, 1)

    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.select(key_hash.alias("_hot_key"), sort_key.alias("_place")).sample(
        step / rows_per_slice, seed=0
    )
    boundary_array = F.filter(
        sort_array(collect_list("_place")),
        lambda _, index: (index > 0) & (index % step == 0),
    )
    # Collect to the driver so that every evaluation of the sliced rows uses the same boundaries.
    boundaries = (
        sample.groupBy("_hot_key")
        .agg(boundary_array.alias("_cuts"))
        .filter(size("_cuts") > 0)
        .toArrow()
    )
    if boundaries.num_rows == 0:
        return SlicedRows(single_slice, 1)

    max_boundaries = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()
    sliced = single_slice.join(
        broadcast(df.sparkSession.createDataFrame(boundaries)),
        key_hash == col("_hot_key"),
        "left",
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        # One step of a binary search for the number of boundaries at or before the row's sort key.
        candidate_slice = col(SLICE_COLUMN) + (1 << bit)
        reaches_boundary = try_element_at("_cuts", candidate_slice) <= sort_key
        sliced = sliced.withColumn(
            SLICE_COLUMN,
            when(reaches_boundary, candidate_slice).otherwise(col(SLICE_COLUMN)),
        )
    return SlicedRows(
        sliced.withColumn(IS_HOT_COLUMN, col("_hot_key").isNotNull()).drop(
            "_hot_key", "_cuts"
        ),
        max_boundaries + 1,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    backwards: bool = False,
) -> DataFrame:
    """Add each aggregate over the key's rows up to the current row or, if ``backwards``, from the current row on.

    ``order_by`` sorts ascending with nulls first and should be unique within a key.
    """
    sliced = slice_hot_keys(df, keys, order_by)
    return with_sliced_running_aggregates(
        sliced, keys, order_by, aggregates, backwards
    ).drop(SLICE_COLUMN, IS_HOT_COLUMN)


def number_rows(
    df: DataFrame, keys: Keys, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, or a global one if ``keys`` is empty."""
    return with_running_aggregates(
        df, keys, order_by, {output_col: running_sum(lit(1))}
    )


def number_rows_by_random_key(
    df: DataFrame,
    keys: Keys,
    random_key: Column,
    tie_breakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number ordered by a uniform 64-bit ``random_key``, for low-cardinality ``keys``.

    The random key's high bits already give evenly sized slices, so no count or sample is needed.
    """
    slice_bits = (_get_slice_count(df) - 1).bit_length()
    sliced = df.withColumns(
        {
            SLICE_COLUMN: shiftright(random_key, 64 - slice_bits),
            IS_HOT_COLUMN: lit(True),
        }
    )
    aggregates = {output_col: running_sum(lit(1))}
    return with_sliced_running_aggregates(
        SlicedRows(sliced, 1 << slice_bits),
        keys,
        [random_key, *tie_breakers],
        aggregates,
    ).drop(SLICE_COLUMN, IS_HOT_COLUMN)


def with_new_ids(
    df: DataFrame,
    max_existing_id: int,
    order_by: Sequence[Column | str],
    output_col: str = "id",
) -> DataFrame:
    """Assign consecutive ids starting at ``max_existing_id + 1``."""
    return number_rows(df, [], order_by, output_col).withColumn(
        output_col, col(output_col) + max_existing_id
    )


def count_prior_events(
    df: DataFrame, events: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Add an as-of count to each row: the number of events with the same key and a strictly earlier time.

    Both inputs need the ``key`` and ``time_col`` columns; a null in either matches nothing. They are
    pre-aggregated to one timeline row per key and timestamp, so duplicates do not enlarge the window.
    """
    increments = df.select(key, time_col, lit(0).alias("_events")).union(
        events.select(key, time_col, lit(1))
    )
    timeline = (
        increments.dropna()
        .groupBy(key, time_col)
        .agg(F.sum("_events").alias("_events"), F.min("_events").alias("_least"))
    )
    timeline = with_running_aggregates(
        materialize(timeline), key, [time_col], {"_so_far": running_sum(col("_events"))}
    )
    counts = timeline.filter(col("_least") == 0).select(
        key, time_col, (col("_so_far") - col("_events")).alias(output_col)
    )
    return lookup_join(df, counts, [key, time_col]).withColumn(
        output_col, zeroifnull(output_col)
    )


def with_sliced_running_aggregates(
    sliced: SlicedRows,
    keys: Keys,
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    backwards: bool = False,
) -> DataFrame:
    """Like ``with_running_aggregates``, but take pre-sliced rows and keep the slice columns."""
    keys = to_key_list(keys)
    direction = desc if backwards else asc
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(
        *map(direction, order_by)
    )
    slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = sliced.rows.withColumns(
        {
            name: agg.aggregate(agg.value).over(slice_window)
            for name, agg in aggregates.items()
        }
    )
    if sliced.most_slices > 1:
        slice_key = struct(*keys, SLICE_COLUMN)
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(direction(SLICE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_aggs = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        ]
        preceding_aggs = [
            agg.aggregate(col(name)).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        ]
        carry_over = (
            sliced.rows.filter(IS_HOT_COLUMN)
            .groupBy(*keys, SLICE_COLUMN)
            .agg(*slice_aggs)
            .select(
                slice_key.alias("_slice_key"), struct(*preceding_aggs).alias("_carried")
            )
        )
        # Safe to broadcast: one row per slice of a hot key, bounded by ``_MAX_SLICES``.
        df = df.join(
            broadcast(carry_over), slice_key == col("_slice_key"), "left"
        ).withColumns(
            {
                name: agg.combine(col(name), col("_carried")[name])
                for name, agg in aggregates.items()
            }
        )
    return df.drop("_slice_key", "_carried")


def _get_slice_count(df: DataFrame) -> int:
    """Return the target slice count: a few per shuffle partition, capped at ``_MAX_SLICES``."""
    return min(4 * shuffle_partitions(df.sparkSession), _MAX_SLICES)


def _place(order_by: Sequence[Column | str]) -> Column:
    columns = (
        col(column) if isinstance(column, str) else column for column in order_by
    )
    return struct(*(column.alias(f"_{index}") for index, column in enumerate(columns)))
