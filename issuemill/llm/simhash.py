"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from issuemill.llm import arrays
from issuemill.llm.columns import (
    WORD_PATTERN,
    ascii_lower,
    doc_id_nulls_last,
    limit_arrow_batches,
    named,
    text_or_empty,
)
from issuemill.llm.components import connected_components
from issuemill.llm.golay import find_spanning_edges
from issuemill.operators.keyed import lookup_join, top_per_key
from issuemill.sources.scratch import materialize

# Selects one bit in each 32-bit lane of a 64-bit integer, so one addition counts two bit positions.
_TWO_LANE_MASK = np.uint64(1 << 32 | 1)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` for every row.

    Text is ASCII-lowercased, and each shingle of ``shingle_words`` words is joined with spaces and
    hashed with XXH64 (seed 42). Each bit is a majority vote over the hashes, with ties resolved to 0.
    A shorter text forms a single shingle, and a text that is null or has no words gets fingerprint 0.
    """

    @arrow_udf("long")
    def bitwise_majority(hash_lists: pa.Array) -> pa.Array:
        hashes, offsets = arrays.unpack_lists(hash_lists)
        lanes = np.zeros((len(hash_lists), 2), np.uint32)
        for bit in range(32):
            votes = (
                arrays.row_sums(
                    (hashes.view(np.uint64) >> bit) & _TWO_LANE_MASK, offsets
                )
                .view(np.uint32)
                .reshape(-1, 2)
            )
            lanes |= (votes > np.diff(offsets)[:, None] // 2).astype(np.uint32) << bit
        return pa.array(lanes.view(np.int64).ravel())

    limit_arrow_batches(docs.sparkSession)
    # Exploding a single-element array stops the optimiser from re-tokenising the text for every shingle.
    words = explode(
        array(regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0))
    )
    starts = sequence(lit(1), greatest(size("words") - shingle_words + 1, lit(1)))
    hashes = transform(
        starts,
        lambda start: xxhash64(concat_ws(" ", F.slice("words", start, shingle_words))),
    )
    words_df = docs.select("doc_id", words.alias("words"))
    return words_df.select(
        "doc_id", bitwise_majority(when(size("words") > 0, hashes)).alias("fingerprint")
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and is null only if all of its ids are null. Null and empty
    texts share fingerprint 0 and are linked like any other. Other columns are ignored. Empty input
    produces empty output. Each text is hashed by a single task and must fit in its memory.
    """
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    clustered_df = _cluster_fingerprints(fingerprints_df, max_distance)
    component_ids_df = clustered_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labels_df = lookup_join(clustered_df, component_ids_df, "root").select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints_df, labels_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, the one with the smallest ``doc_id``, with all its columns.

    Null ids sort last. Rows with the same id are clustered independently by their text; ties within
    a cluster are broken by a hash of the text, then by the other columns.
    """
    key = struct(doc_id_nulls_last().alias("id"), xxhash64("text").alias("digest"))
    fingerprints_df = compute_fingerprints(
        docs.select(key.alias("doc_id"), "text"), shingle_words
    )
    min_keys_df = (
        _cluster_fingerprints(fingerprints_df, max_distance)
        .groupBy("root")
        .agg(F.min("first_id").alias("key"))
        .select("key.*")
    )
    other_cols = struct(*(named(name) for name in docs.columns if name != "text"))
    keyed_df = docs.select(key.alias("key"), "text", other_cols.alias("others")).select(
        "key.*", "text", "others"
    )
    # Deduplicate map-side before the only shuffle of the texts; the join then reuses that partitioning.
    keyed_df = top_per_key(
        keyed_df, min_keys_df.columns, [col("others").cast("string")], 1
    )
    return (
        keyed_df.join(min_keys_df, min_keys_df.columns, "left_semi")
        .select("text", "others.*")
        .select(*map(named, docs.columns))
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest document id (``first_id``) and its cluster's ``root``."""
    # Deduplicate first so that exact copies of a text add only one fingerprint to the search.
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return lookup_join(distinct_df, roots_df, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )
