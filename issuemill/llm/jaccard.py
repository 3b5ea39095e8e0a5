"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Compute a parity sketch for each document in each of its size bands (see ``parity``).
2. Join sketches on just enough of their rarest segments to guarantee that similar documents share a key.
3. Assign documents that share a segment to the candidate group (``circle``) of the smallest ``doc_id``
   among them. A document that shares hundreds of segments with its near-duplicates therefore belongs
   to only one or two groups, and candidate pairs are never enumerated.
4. Verify each group against the original texts and emit the edges of a spanning forest.

A group that is too large for one task is verified in random partitions, which is enough to merge a
large cluster of near-duplicates. Only the members left outside the group's largest component are
then compared with all other members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from issuemill.llm import arrays, parity
from issuemill.llm.columns import limit_arrow_batches
from issuemill.llm.components import EDGE_SCHEMA, connected_components
from issuemill.llm.runs import hashed_shingles, numbered_shingles
from issuemill.operators.keyed import broadcast_if_small, lookup_join
from issuemill.sources.scratch import materialize, materialize_with_metrics

_SKETCHES = "doc_id long, n_shingles long, load long, keys binary"
_FEW_MEMBERS = 1_000_000
# Per-row memory overhead in a task, excluding the text.
_ROW_BYTES = 64


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity settings, plus two memory limits that do not affect the result.

    ``common_keys`` is the number of most frequent segment keys sent to every task. ``part_bytes`` is
    the approximate amount of a candidate group's text that is verified at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    common_keys: int = 250_000
    part_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "The similarity must be from 1 to 100 percent, of shingles of at least one word"
            )


def cluster_similar_documents(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Each row is represented by the distinct shingles of its full ``text``, after ASCII lowercasing; a text
    shorter than ``shingle_words`` is a single shingle. Rows are linked if their Jaccard similarity is
    at least ``percent`` percent, and ``component_id`` is the smallest ``doc_id`` in the connected component.

    A text that is null or has no words has no shingles and no links. Rows that share a ``doc_id`` keep their
    own shingle counts and share a component. A row with a null ``doc_id`` is never linked and has a null
    component. Other columns are ignored, and empty input gives empty output. Texts are never truncated:
    a task needs about twenty times a text's size in memory.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, join), _SKETCHES)
    )
    members, metrics = materialize_with_metrics(
        _build_candidate_groups(sketches.dropna(subset=["doc_id"]), join),
        total=zeroifnull(F.sum("load")),
        parts=F.max("parts"),
    )
    # Partition large groups twice, with different salts, so components can merge across partitions.
    salted = members.withColumn(
        "deal", explode(sequence(lit(1), least("parts", lit(2))))
    )
    tiles = salted.withColumn(
        "tile", xxhash64("circle", "deal", _part(col("parts"), "deal"))
    )
    roots = connected_components(
        _verify(tiles.withColumn("label", col("doc_id")), texts, metrics["total"], join)
    )
    if (metrics["parts"] or 0) > 1:
        large_groups = _with_root(members.where(col("parts") > 1), roots, "label")
        tiles, metrics = materialize_with_metrics(
            _build_unmatched_tiles(large_groups, join), total=F.sum("load")
        )
        if metrics["total"]:
            roots = connected_components(
                roots.union(_verify(tiles, texts, metrics["total"], join))
            )
    return _with_root(sketches.select("doc_id", "n_shingles"), roots, "component_id")


def _build_candidate_groups(sketches: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return ``circle``, ``doc_id``, ``load`` and the partition count ``parts`` for members of groups of two or more."""
    duplicate_keys = sketches.mapInArrow(
        _find_duplicate_keys, "key long, uses long, first long"
    )
    key_counts = duplicate_keys.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.min("first").alias("first")
    )
    common = materialize(
        key_counts.orderBy(desc("uses"), "key").limit(join.common_keys)
    ).toArrow()

    # Common keys already have a known leader, so their documents are not collected into one window partition.
    probes = sketches.mapInArrow(
        partial(_generate_join_keys, join, common), "doc_id long, key long, leader long"
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("key"))
    assigned = probes.withColumn("first", min_doc_id).where(
        col("leader").isNotNull() | (col("first") != col("doc_id"))
    )
    leader = coalesce("leader", "first").alias("leader")
    assigned = materialize(
        assigned.select(
            leader, explode(array("doc_id", "first")).alias("doc_id")
        ).distinct()
    )

    # Merge each leader's members into the group of the smallest leader it is itself assigned to.
    parents = assigned.groupBy(col("doc_id").alias("leader")).agg(
        F.min("leader").alias("circle")
    )
    joined = (
        lookup_join(assigned, parents, "leader")
        .select(coalesce("circle", "leader").alias("circle"), "doc_id")
        .distinct()
    )
    doc_sizes = sketches.groupBy("doc_id").agg(F.sum("load").alias("load"))
    members = materialize(lookup_join(joined, doc_sizes, "doc_id"))
    num_partitions = ceil(F.sum("load") / join.part_bytes).alias("parts")
    group_sizes = (
        members.groupBy("circle")
        .agg(num_partitions, count("*").alias("size"))
        .where(col("size") > 1)
    )
    return lookup_join(members, group_sizes.drop("size"), "circle", "inner")


def _build_unmatched_tiles(
    large_groups: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Build tiles that pair each member outside a group's largest component with every other member."""
    large_groups = materialize(large_groups)
    components = large_groups.groupBy("circle", "label").agg(
        F.sum("load").alias("load")
    )
    group_stats = components.groupBy("circle").agg(
        F.max(struct("load", "label"))["label"].alias("main"),
        ceil((F.sum("load") - F.max("load")) / join.part_bytes).alias("stray_parts"),
        ceil(F.max("load") / join.part_bytes).alias("main_parts"),
    )
    unmatched_parts = col("stray_parts")
    main_parts = col("main_parts")
    is_main = col("label") == col("main")
    members = lookup_join(
        large_groups, group_stats.where(unmatched_parts > 0), "circle", "inner"
    )
    members = members.withColumn(
        "own",
        when(is_main, unmatched_parts + _part(main_parts)).otherwise(
            _part(unmatched_parts)
        ),
    )
    other_parts = array_remove(
        sequence(
            lit(0),
            when(is_main, unmatched_parts).otherwise(unmatched_parts + main_parts) - 1,
        ),
        col("own"),
    )
    tile_id = xxhash64("circle", least("own", "other"), greatest("own", "other"))
    return members.withColumn("other", explode(other_parts)).select(
        "doc_id", "label", "load", tile_id.alias("tile")
    )


def _part(parts: Column, *salts: str) -> Column:
    return pmod(xxhash64("doc_id", "circle", *salts), parts)


def _verify(
    tiles: DataFrame, texts: DataFrame, load: int, join: JaccardJoinConfig
) -> DataFrame:
    """Return edges between the ``label`` values of similar documents that share a ``tile``."""
    assignments = tiles.select("doc_id", "label", "tile")
    num_buckets = max(
        load // join.part_bytes + 1, texts.sparkSession.sparkContext.defaultParallelism
    )
    candidates = lookup_join(
        texts, broadcast_if_small(assignments, _FEW_MEMBERS), "doc_id", "inner"
    ).select("label", "tile", "text")
    by_bucket = candidates.groupBy(pmod("tile", lit(num_buckets)).alias("lot"))
    return by_bucket.applyInArrow(
        lambda lot: _verify_candidates(join, lot), EDGE_SCHEMA
    )


def _with_root(rows: DataFrame, roots: DataFrame, name: str) -> DataFrame:
    joined = lookup_join(rows, roots.withColumnRenamed("node", "doc_id"), "doc_id")
    return joined.withColumn(name, coalesce("root", "doc_id")).drop("root")


def _compute_sketches(
    join: JaccardJoinConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, offsets = hashed_shingles(batch["text"], join.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "load": arrays.byte_lengths(batch["text"]).astype(np.int64)
                + _ROW_BYTES,
                "keys": arrays.pack_bytes(
                    *parity.segment_keys(hashes, offsets, join.percent)
                ),
            }
        )


def _find_duplicate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the keys that repeat within each batch. A key that is common in the corpus repeats in many batches."""
    for batch in batches:
        keys, offsets = arrays.unpack_bytes(batch["keys"], np.int64)
        order = np.argsort(keys)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))[order]
        run_offsets = arrays.run_offsets(keys[order])
        key_counts = {
            "key": keys[order[run_offsets[:-1]]],
            "uses": np.diff(run_offsets),
        }
        key_counts["first"] = np.minimum.reduceat(doc_ids, run_offsets[:-1])
        yield pa.record_batch(key_counts).filter(key_counts["uses"] > 1)


def _generate_join_keys(
    join: JaccardJoinConfig, common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's join keys, replacing a common key with its leader and a per-document placeholder key."""
    common_keys = pd.Index(common["key"].to_numpy())
    counts, leaders = (
        np.append(common[name].to_numpy(), 0) for name in ("uses", "first")
    )
    for batch in batches:
        keys, _ = arrays.unpack_bytes(batch["keys"], np.int64)
        common_indices = common_keys.get_indexer(keys)
        rows, selected = parity.select_join_keys(
            keys, batch["n_shingles"].to_numpy(), counts[common_indices], join.percent
        )
        doc_ids = batch["doc_id"].to_numpy()[rows]
        common_indices = common_indices[selected]
        # Real keys are never negative, so setting the sign bit avoids collisions with them.
        placeholder_keys = arrays.mix64(doc_ids).view(np.int64) | np.iinfo(np.int64).min
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "key": np.where(common_indices < 0, keys[selected], placeholder_keys),
                "leader": pa.array(leaders[common_indices], mask=common_indices < 0),
            }
        )


def _verify_candidates(join: JaccardJoinConfig, lot: pa.Table) -> pa.Table:
    _, order, tile_offsets = arrays.group_by_key(lot["tile"].to_numpy())
    edges = []
    for block in arrays.blocks(
        arrays.row_sums(arrays.byte_lengths(lot["text"])[order], tile_offsets),
        join.part_bytes,
    ):
        arrays.release_memory()
        rows = lot.take(order[tile_offsets[block.start] : tile_offsets[block.stop]])
        tokens, offsets = numbered_shingles(rows["text"], join.shingle_words)
        labels = rows["label"].to_numpy()
        token_mask = np.zeros(tokens.max(initial=0) + 1, bool)
        for start, stop in pairwise(
            tile_offsets[block.start : block.stop + 1] - tile_offsets[block.start]
        ):
            tile_tokens = tokens[offsets[start] : offsets[stop]]
            sizes = np.diff(offsets[start : stop + 1])
            if len(tile_tokens):
                doc_offsets = arrays.lengths_to_offsets(sizes[sizes > 0])
                edges += parity.find_verified_edges(
                    tile_tokens,
                    doc_offsets,
                    labels[start:stop][sizes > 0],
                    join.percent,
                    token_mask,
                )
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"])
