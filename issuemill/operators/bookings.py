"""Select non-overlapping bookings for each key, greedily in start order.

A booking is accepted if it starts after the previously accepted one ends. This takes one sequential
scan per key, which is sufficient for keys of ordinary size. A hot key is split into slices that are
scanned in parallel once each slice's entry point (its first accepted booking) is known:

1. Link each booking to its successor, the first booking that starts after it ends.
2. Within each slice, follow the successor pointers until they leave the slice.
3. Use pointer doubling to mark the links reachable from the key's first booking. The number of
   iterations is logarithmic in the number of slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
)

from issuemill.operators.keyed import lookup_join
from issuemill.operators.running import (
    IS_HOT_COLUMN,
    SLICE_COLUMN,
    SlicedRows,
    with_running_aggregates,
    running_sum,
)
from issuemill.sources.scratch import materialize


def select_non_overlapping_bookings(sliced: SlicedRows, key: str) -> DataFrame:
    """Return the accepted bookings. Hot keys must already be sliced in start order.

    ``start`` and ``end`` must be structs of the same type with non-null numeric fields. Each booking must end
    after it starts, and starts must be unique within a key.
    """
    candidates = sliced.rows
    if sliced.most_slices > 1:
        candidates = materialize(candidates)
        hot_bookings = materialize(candidates.filter(IS_HOT_COLUMN))
        # Safe to broadcast: at most one row per slice.
        entry_points = broadcast(
            _find_slice_entry_points(hot_bookings, key, sliced.most_slices)
        )
        hot_candidates = (
            hot_bookings.join(entry_points, [key, SLICE_COLUMN])
            .filter(col("start") >= col("entry"))
            .drop("entry")
        )
        candidates = candidates.filter(~col(IS_HOT_COLUMN)).unionByName(hot_candidates)
    sorted_df = (
        candidates.repartition(key, SLICE_COLUMN)
        .sortWithinPartitions(key, "start")
        .drop(SLICE_COLUMN, IS_HOT_COLUMN)
    )
    return sorted_df.mapInArrow(partial(_scan_sorted_bookings, key), sorted_df.schema)


def _scan_sorted_bookings(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the accepted bookings of each sorted batch, carrying the last accepted one into the next batch."""
    last_accepted: list[pa.RecordBatch] = []
    for batch in batches:
        bookings = pa.concat_batches([*last_accepted, batch])
        accepted = bookings.take(_trace_successor_path(_find_successors(bookings, key)))
        yield accepted[len(last_accepted) :]
        last_accepted = [accepted[-1:]]


def _find_successors(bookings: pa.RecordBatch, key: str) -> np.ndarray:
    """Return the row index of each booking's successor, or the index just past its key's rows if it has none."""
    key_codes = (
        bookings[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    endpoints = pa.concat_arrays(
        [bookings["start"], bookings["end"].cast(bookings["start"].type)]
    )
    fields = [field.to_numpy(zero_copy_only=False) for field in endpoints.flatten()]
    order = np.lexsort([*reversed(fields), np.tile(key_codes, 2)])
    cumulative_starts = np.empty_like(order)
    cumulative_starts[order] = np.cumsum(order < len(bookings))
    return cumulative_starts[len(bookings) :]


def _trace_successor_path(successors: np.ndarray) -> np.ndarray:
    """Return the row indices reachable from row 0. Each iteration doubles the path length and the jump distance."""
    end = len(successors)
    path = np.zeros(1, int)
    jumps = np.append(successors, end)
    while path[-1] < end:
        path = np.append(path, jumps[path])
        jumps = jumps[jumps]
    return path[path < end]


def _find_slice_entry_points(
    hot_bookings: DataFrame, key: str, max_slices: int
) -> DataFrame:
    """Return the start of each slice's first accepted booking as ``entry``, omitting slices that have none."""
    links = _link_successors(hot_bookings, key)
    exits = materialize(
        links.groupBy(key, "part").applyInArrow(_resolve_slice_exits, links.schema)
    )
    targets = exits.select(
        key, explode(array("follower", lit(1))).alias("number")
    ).distinct()
    hops = exits.join(targets, [key, "number"]).withColumn(
        "reached", col("number") == 1
    )
    for _ in range((max_slices - 1).bit_length()):
        hops = materialize(hops)
        # Safe to broadcast: the path enters a slice at most once, so there is at most one row per slice.
        reached_targets = hops.filter("reached").select(
            key, col("follower").alias("number"), lit(True).alias("arrived")
        )
        next_hops = hops.select(
            key, col("number").alias("follower"), col("follower").alias("onward")
        )
        doubled = lookup_join(
            hops.join(broadcast(reached_targets), [key, "number"], "left"),
            next_hops,
            [key, "follower"],
        )
        hops = doubled.withColumns(
            {"follower": col("onward"), "reached": coalesce("arrived", "reached")}
        )
        hops = hops.drop("arrived", "onward")
    return hops.filter("reached").select(
        key, col("part").alias(SLICE_COLUMN), col("start").alias("entry")
    )


def _link_successors(hot_bookings: DataFrame, key: str) -> DataFrame:
    """Return each booking's row ``number`` within its key, its slice (``part``) and its successor's number (``follower``)."""
    endpoints = array(
        *(
            struct(col(endpoint).alias("place"), lit(endpoint == "end").alias("is_end"))
            for endpoint in ("start", "end")
        )
    )
    events = hot_bookings.select(
        key, col(SLICE_COLUMN).alias("part"), "start", inline(endpoints)
    )
    running_counts = with_running_aggregates(
        events,
        key,
        ["place", "is_end", "start"],
        {"started": running_sum(~col("is_end"))},
    )
    return running_counts.groupBy(key, "part", "start").agg(
        F.min("started").alias("number"), (F.max("started") + 1).alias("follower")
    )


def _resolve_slice_exits(links: pa.Table) -> pa.Table:
    """Replace each booking's ``follower`` with its first transitive successor outside this slice."""
    links = links.sort_by("number")
    row_indices = np.arange(links.num_rows)
    successor_indices = links["follower"].to_numpy() - links["number"][0].as_py()
    last_in_slice = np.where(
        successor_indices < links.num_rows, successor_indices, row_indices
    )
    for _ in range(links.num_rows.bit_length()):
        last_in_slice = last_in_slice[last_in_slice]
    column_index = links.schema.get_field_index("follower")
    return links.set_column(
        column_index,
        links.schema.field(column_index),
        links["follower"].take(last_in_slice),
    )
