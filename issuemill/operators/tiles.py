"""Find each query's top-k items within its group by scoring in tiles of bounded size.

A group's queries and items are each hash-partitioned into a number of parts based on their row counts.
Each task scores one query part against one item part with a matrix product and returns only the top
matches per query. This avoids a cross join and limits each task to one tile, regardless of group size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
)

from issuemill.operators.keyed import (
    Keys,
    broadcast_if_small,
    to_key_list,
    lookup_join,
    top_per_key,
)
from issuemill.session import shuffle_partitions

# Scores are rounded to this many decimals for comparison; ties are broken by lowest item id.
SCORE_DECIMALS = 6

MATCH_SCHEMA = "query_id bigint, item_id bigint, score double, rounded double"

# Number of scores held in memory per batch.
BATCH_CELLS = 1 << 21
_STRIPE_WIDTH = 64


@dataclass(frozen=True)
class TileSize:
    """Approximate maximum number of queries and items per tile."""

    queries: int
    items: int


def cogroup_by_tile(
    queries: DataFrame,
    items: DataFrame,
    keys: Keys,
    tile_size: TileSize,
    excluded_pairs: DataFrame | None = None,
) -> PandasCogroupedOps:
    """Cogroup query rows (with a ``query_id``) and item rows (with an ``item_id``) by tile.

    Each ``excluded_pairs`` row has the keys and both ids. It is appended to the item side of that
    pair's tile, where only exclusions have a ``query_id``. Queries and items are read twice, so
    materialize them if they are expensive to compute.
    """
    keys = to_key_list(keys)
    members = queries.select(*keys, lit(True).alias("is_query")).union(
        items.select(*keys, lit(False))
    )
    part_counts = members.groupBy(*keys).agg(
        ceil(count_if("is_query") / tile_size.queries).cast("int").alias("query_parts"),
        ceil(count_if(~col("is_query")) / tile_size.items)
        .cast("int")
        .alias("item_parts"),
    )
    tile_grid = broadcast_if_small(
        part_counts.where(least("query_parts", "item_parts") > 0)
    )

    def assign_tiles(df: DataFrame) -> DataFrame:
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        columns = [col(name).alias(name) for name in df.columns]
        return lookup_join(df, tile_grid, keys, "inner").select(
            *columns, _part(df, "query"), _part(df, "item")
        )

    left, right = assign_tiles(queries), assign_tiles(items)
    if excluded_pairs is not None:
        right = right.unionByName(
            assign_tiles(excluded_pairs), allowMissingColumns=True
        )
    # Tiles are compute-heavy for their size in bytes, so adaptive query execution must not coalesce the partitions.
    num_partitions = shuffle_partitions(queries.sparkSession)
    tile_keys = (*keys, "query_part", "item_part")
    left, right = (
        side.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for side in (left, right)
    )
    return left.cogroup(right)


def best_matches(matches: DataFrame, count: int) -> DataFrame:
    """Return each query's top ``count`` matches with a 1-based ``position``. Expects distinct ``MATCH_SCHEMA`` rows."""
    return top_per_key(matches, "query_id", [desc("rounded"), "item_id"], count)


def top_k_pairs(
    query_ids: np.ndarray, item_ids: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate scored pairs within a task and keep each query's top ``count``, ordered as in ``best_matches``."""
    order = np.lexsort((-scores, item_ids, -scores.round(SCORE_DECIMALS), query_ids))
    is_new_pair = np.ones(len(order), bool)
    is_new_pair[1:] = (query_ids[order[1:]] != query_ids[order[:-1]]) | (
        item_ids[order[1:]] != item_ids[order[:-1]]
    )
    order = order[is_new_pair]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
        < count
    ]
    return query_ids[order], item_ids[order], scores[order]


def build_match_table(
    query_ids: np.ndarray, item_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Convert scored pairs to an Arrow table that conforms to ``MATCH_SCHEMA``."""
    rounded = scores.round(SCORE_DECIMALS)
    return pa.table(
        {
            "query_id": query_ids,
            "item_id": item_ids,
            "score": scores,
            "rounded": rounded,
        }
    )


def _part(df: DataFrame, side: str) -> Column:
    """Hash each row to one part of ``side`` if it has that side's id column; otherwise replicate it to every part."""
    num_parts = col(f"{side}_parts")
    if f"{side}_id" in df.columns:
        return pmod(F.hash(f"{side}_id"), num_parts).alias(f"{side}_part")
    return explode(sequence(lit(0), num_parts - 1)).alias(f"{side}_part")


def top_k_columns(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top ``count`` scores.

    The search is first narrowed to the column stripes with the highest maxima, which must contain those scores.
    """
    width = scores.shape[1]
    stripe_starts = np.arange(0, width, _STRIPE_WIDTH)
    top_stripe_starts = stripe_starts[
        _top_k_indices(np.maximum.reduceat(scores, stripe_starts, axis=1), count)
    ]
    columns = (top_stripe_starts[:, :, None] + np.arange(_STRIPE_WIDTH)).reshape(
        len(scores), -1
    )
    values = np.where(
        columns < width,
        np.take_along_axis(scores, np.minimum(columns, width - 1), axis=1),
        -np.inf,
    )
    top_indices = _top_k_indices(values, count)
    return np.take_along_axis(columns, top_indices, axis=1).clip(
        max=width - 1
    ), np.take_along_axis(values, top_indices, axis=1)


def _top_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted column indices of each row's top ``count`` rounded values, breaking ties by lowest index."""
    width = values.shape[1]
    sort_keys = np.arange(width) - np.rint(values * 10**SCORE_DECIMALS) * width
    return np.sort(
        np.argpartition(sort_keys, min(count, width) - 1, axis=1)[:, :count], axis=1
    )
