"""Cross join query blocks with index shards in a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

# Broadcast query blocks if their total term count is at most this threshold (a few tens of megabytes).
BROADCAST_TERMS = 1_000_000


def cross_join_query_blocks(
    shards: DataFrame, shard_count: int, blocks: DataFrame, block_count: int, terms: int
) -> DataFrame:
    """Return the cross join of ``shards`` and ``blocks``. The ``block`` column must number the blocks from 0.

    Small query sets are broadcast to avoid shuffling the shards. Otherwise both sides are replicated
    and repartitioned for a sort-merge join, with about one task per shard and block pair.
    """

    def replicate_rows(df: DataFrame, index_column: str, num_copies: int) -> DataFrame:
        return df.withColumn(
            index_column, explode(sequence(lit(0), lit(num_copies - 1)))
        )

    if terms <= BROADCAST_TERMS:
        return replicate_rows(shards, "block", block_count).join(
            broadcast(blocks), "block"
        )
    num_buckets = max(shard_count, 1)
    join_keys = ["lane", "block"]
    bucketed_shards = shards.withColumn(
        "lane", pmod(F.hash("doc_ids"), lit(num_buckets))
    )
    left, right = (
        side.repartition(num_buckets * block_count, *join_keys).hint("merge")
        for side in (
            replicate_rows(bucketed_shards, "block", block_count),
            replicate_rows(blocks, "lane", num_buckets),
        )
    )
    return left.join(right, join_keys)
