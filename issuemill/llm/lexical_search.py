"""Ranked lexical search using integer BM25 over a compressed, sharded inverted index.

Shards are built within the input partitions, and terms are weighted using corpus-wide statistics.
Each shard is searched with Block-Max MaxScore, and merging the top-k heaps gives the exact global
top k. Neither documents nor queries are collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
)

from issuemill.llm import arrays
from issuemill.llm.columns import ascii_lower, limit_arrow_batches
from issuemill.llm.maxscore import TopKHeap, Postings
from issuemill.llm.query_blocks import cross_join_query_blocks
from issuemill.llm.runs import tokenize
from issuemill.operators.keyed import broadcast_if_small, lookup_join, top_per_key
from issuemill.sources.scratch import materialize_with_count

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SHARD_SCHEMA = (
    "doc_ids array<long>, terms array<string>, holders array<int>, "
    + ", ".join(f"{name} binary" for name in Postings.PARTS)
)
_MAX_BROADCAST_TERMS = 200_000
# Per-row overhead in a shard, excluding the text.
_ROW_BYTES = 16


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters (k1 in tenths, b in hundredths) and the corpus's total document and term counts."""

    k1_tenths: int
    b_percent: int
    documents: int
    terms: int

    def impacts(
        self, term_freqs: np.ndarray, doc_indices: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's saturated, length-normalized term frequency, in millionths."""
        relative_lengths = [
            self.b_percent * length * self.documents // self.terms
            for length in doc_lengths.tolist()
        ]
        length_norms = self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )
        return (
            10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices])
        ).astype(np.uint32)


@dataclass(frozen=True)
class LexicalIndex:
    """Index shards (one per row), the shard count, and the BM25 parameters used to compute their impacts."""

    shards: DataFrame
    shard_count: int
    scoring: BM25Params


def build_lexical_index(
    docs: DataFrame,
    k1_tenths: int = 12,
    b_percent: int = 25,
    shard_bytes: int = 12 << 20,
) -> LexicalIndex:
    """Build an inverted index on ``text``, in shards of about ``shard_bytes`` of text, without a shuffle.

    Rows with a null ``doc_id``, null text or no terms are excluded from results and corpus statistics.
    Duplicate rows are separate documents, and other columns are ignored. Empty input gives an empty
    index. Texts are never truncated: a task needs about twenty times a text's size in memory.
    """
    limit_arrow_batches(docs.sparkSession)
    valid_docs = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    totals = (
        valid_docs.select("text")
        .mapInArrow(_count_terms, "documents long, terms long")
        .groupBy()
        .sum()
        .first()
    )
    scoring = BM25Params(k1_tenths, b_percent, *(total or 0 for total in totals))
    shards = valid_docs.mapInArrow(
        partial(_build_shards, scoring, shard_bytes), _SHARD_SCHEMA
    )
    return LexicalIndex(*materialize_with_count(shards), scoring)


def rank_documents(
    index: LexicalIndex, queries: DataFrame, count: int = 20, block_terms: int = 500_000
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` for the top ``count`` documents per query.

    Each term occurrence in the query's full ``text`` adds ``w * (10**9 * tf // (1000 * tf + k1 * m))``, where
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m = 100 - b + b * length * N // total_terms``.
    Only positive scores are returned, so a null or empty query has no rows. Ties go to the smaller ``doc_id``.
    Distinct texts with the same ``query_id`` form one query. Rows with a null ``query_id`` are ignored,
    as are other columns.

    Queries are batched into blocks of about ``block_terms`` terms and requested hits combined. Each task
    reuses its heaps across shards, so pruning thresholds carry over from one shard to the next.
    """
    if count < 1:
        raise ValueError("At least one document must be asked for")
    terms, total_size = _weight_query_terms(index, queries, count)
    block_count = total_size // block_terms + 1
    block_id = pmod(F.hash("query_id"), lit(block_count)).alias("block")
    blocks = terms.groupBy(block_id).agg(
        sort_array(collect_list(struct(*terms.columns))).alias("asked")
    )
    tiles = cross_join_query_blocks(
        index.shards.drop("holders"), index.shard_count, blocks, block_count, total_size
    )
    hits = tiles.mapInArrow(
        partial(_search_tiles, count), "query_id long, doc_id long, score long"
    )
    top_hits = top_per_key(hits, "query_id", [desc("score"), "doc_id"], count)
    return top_hits.select("query_id", col("position").alias("rank"), "doc_id", "score")


def _weight_query_terms(
    index: LexicalIndex, queries: DataFrame, count: int
) -> tuple[DataFrame, int]:
    """Return the query terms with a positive ``weight``, and an upper bound on total query terms plus hits."""
    texts = (
        queries.filter(col("query_id").isNotNull())
        .select(col("query_id").cast("long"), "text")
        .distinct()
    )
    term = explode(
        regexp_extract_all(ascii_lower(col("text")), lit(TERM_PATTERN), 0)
    ).alias("term")
    query_terms, term_count = materialize_with_count(
        texts.select("query_id", term).groupBy("query_id", "term").count()
    )
    index_terms = index.shards.select(
        inline(arrays_zip("terms", "holders")).alias("term", "holders")
    )
    matched = index_terms.join(
        broadcast_if_small(query_terms.select("term").distinct(), _MAX_BROADCAST_TERMS),
        "term",
        "left_semi",
    )
    idf = floor(
        1000 * log((2 * index.scoring.documents + 2) / (2 * F.sum("holders") + 1))
    )
    idf_by_term = (
        matched.groupBy("term").agg(idf.alias("rarity")).filter(col("rarity") > 0)
    )
    weighted = lookup_join(query_terms, idf_by_term, "term", "inner").withColumn(
        "weight", col("count") * col("rarity")
    )
    return (
        weighted.select("query_id", "term", "weight"),
        term_count + count * queries.count(),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_lengths = np.diff(tokenize(batch["text"], TERM_PATTERN)[1])
        yield pa.record_batch(
            {"documents": [np.count_nonzero(doc_lengths)], "terms": [doc_lengths.sum()]}
        )


def _build_shards(
    scoring: BM25Params, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        terms, offsets = tokenize(batch["text"], TERM_PATTERN)
        if len(terms):
            buffer.append((batch["doc_id"].to_numpy().copy(), np.diff(offsets), terms))
            buffered_bytes += batch.nbytes + _ROW_BYTES * len(batch)
        if buffered_bytes >= shard_bytes:
            yield _build_inverted_shard(scoring, *zip(*buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_inverted_shard(scoring, *zip(*buffer))


def _build_inverted_shard(
    scoring: BM25Params,
    doc_ids: tuple[np.ndarray, ...],
    doc_lengths: tuple[np.ndarray, ...],
    terms: tuple[pa.Array, ...],
) -> pa.RecordBatch:
    """Build one shard from document batches, sorted longest first so that adjacent postings have similar impacts."""
    arrays.release_memory()
    doc_ids = np.concatenate(doc_ids)
    doc_lengths = np.concatenate(doc_lengths)
    order = np.lexsort((doc_ids, -doc_lengths))
    encoded_terms = pa.chunked_array(terms).dictionary_encode().combine_chunks()
    postings = np.repeat(np.argsort(order), doc_lengths)
    postings |= np.left_shift(encoded_terms.indices.to_numpy(), 32, dtype=np.int64)
    postings, term_freqs = np.unique(postings, return_counts=True)
    doc_freqs = np.bincount(postings >> 32)
    doc_indices = postings.astype(np.uint32)
    parts = Postings.compress(
        doc_freqs,
        doc_indices,
        scoring.impacts(term_freqs, doc_indices, doc_lengths[order]),
    )
    return pa.record_batch(
        {
            "doc_ids": arrays.pack_lists(doc_ids[order]),
            "terms": arrays.pack_lists(encoded_terms.dictionary.view(pa.string())),
            "holders": arrays.pack_lists(doc_freqs.astype(np.int32)),
            **{name: arrays.pack_bytes(part) for name, part in parts.items()},
        }
    )


def _search_tiles(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    heaps: dict[int, TopKHeap] = defaultdict(partial(TopKHeap, count))
    for tile in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        arrays.release_memory()
        parts = {
            name: arrays.unpack_bytes(tile[name], dtype)[0]
            for name, dtype in Postings.PARTS.items()
        }
        postings = Postings(arrays.unpack_lists(tile["doc_ids"])[0], parts)
        query_ids, terms, weights = tile["asked"].flatten().flatten()
        term_ids = pc.index_in(terms, tile["terms"].flatten()).cast(pa.int64())
        query_ids, weights, term_ids = (
            array.filter(term_ids.is_valid()).to_numpy()
            for array in (query_ids, weights, term_ids)
        )
        for start, stop in pairwise(arrays.run_offsets(query_ids)):
            postings.search(
                term_ids[start:stop], weights[start:stop], heaps[int(query_ids[start])]
            )
    hits = [
        (query_id, -negated_id, score)
        for query_id, heap in heaps.items()
        for score, negated_id in heap.hits
    ]
    yield pa.record_batch(
        list(np.array(hits, np.int64).reshape(-1, 3).T), ["query_id", "doc_id", "score"]
    )
