"""Exact BM25 top-k search over a sharded inverted index.

Each shard is searched independently with block-max WAND, using the corpus-wide document count,
mean length and document frequencies. Scores are therefore comparable across shards, and merging
the per-shard top-k gives the exact global top-k.

Queries are packed into blocks on the executors. Each task reads one block and one index partition
from shared storage, so neither has to be replicated, and queries are never collected to the
driver. Partitions are searched in waves, each several times larger than the previous one and
seeded with its score thresholds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    avg,
    col,
    collect_set,
    desc,
    explode,
    inline,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    size,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from issuemill.llm import arrays
from issuemill.llm.columns import limit_arrow_batches, text_or_empty
from issuemill.llm.wand import SCORE_STEP, PostingLists, TopHits
from issuemill.operators.keyed import lookup_join, top_per_key
from issuemill.sources.scratch import materialize, materialize_with_metrics

_SHARDS = "doc_ids array<long>, lengths array<long>, terms array<string>, holders array<int>, docs binary, uses binary"
_BLOCKS = "query_ids array<long>, floors binary, offsets binary, numbers binary, asked array<string>, rarities binary"
_HITS = "query_id long, doc_id long, score double"
# Factor by which the searched fraction of the index grows with each wave.
_WAVE_GROWTH = 8
_STEP_TERMS = 200_000


@dataclass(frozen=True)
class SearchIndex:
    """Index shards (one row each, in ``parts`` partitions), document frequencies (``holders``) and corpus statistics."""

    shards: DataFrame
    holders: DataFrame
    n_docs: int
    mean_length: float
    parts: int


def extract_terms(text: Column) -> Column:
    """Lowercase the text and tokenize it into runs of letters, marks and digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def build_search_index(docs: DataFrame, shard_terms: int = 5_000_000) -> SearchIndex:
    """Index each full ``text``. Shards of about ``shard_terms`` terms are built per partition, without a shuffle.

    A null or empty text is a document of length 0. Duplicate rows are separate documents, rows with
    a null ``doc_id`` are dropped, and other columns are ignored. Empty input gives an index that matches
    nothing. A text is never split across shards, so it must fit in one task's memory.
    """
    limit_arrow_batches(docs.sparkSession)
    rows = docs.filter(col("doc_id").isNotNull())
    rows = rows.select(
        col("doc_id").cast("long"), extract_terms(text_or_empty()).alias("terms")
    )
    build_shards = partial(_build_shards, shard_terms=shard_terms)
    shards = materialize(
        rows.mapInArrow(build_shards, _SHARDS).withColumn("part", spark_partition_id())
    )
    lengths = shards.select("part", explode("lengths").alias("length"))
    n_docs, mean_length, n_partitions = lengths.agg(
        F.count("*"), avg("length"), F.max("part") + 1
    ).first()
    shard_doc_freqs = shards.select(
        inline(arrays_zip("terms", "holders")).alias("term", "holders")
    )
    doc_freqs = materialize(
        shard_doc_freqs.groupBy("term").agg(F.sum("holders").alias("holders"))
    )
    return SearchIndex(shards, doc_freqs, n_docs, mean_length or 0.0, n_partitions or 1)


def search_top_k(
    index: SearchIndex,
    queries: DataFrame,
    count: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 5_000_000,
    block_docs: int = 2,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` of the top ``count`` hits for each query's full ``text``.

    Each distinct term shared by query and document adds ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length /
    mean length))``, rounded up to a multiple of 2 ** -30, with ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``.
    Ties go to the smaller ``doc_id``. A document must share a term to match, so a null or empty query
    has no hits. Rows with the same ``query_id`` form one query, and rows with a null one are ignored.

    The last two parameters only affect performance. ``block_terms`` is the approximate limit on terms plus
    requested hits per query block. Posting lists store a maximum score for every ``block_docs`` documents.
    The default suits document-length queries, whose hundreds of terms leave little to prune in larger blocks.
    """
    if min(count, block_terms, block_docs) < 1:
        raise ValueError("count, block_terms and block_docs must be at least 1")
    terms, stats = materialize_with_metrics(
        _get_indexed_query_terms(index, queries), load=F.sum(size("terms") + count)
    )
    min_blocks = (stats["load"] or 0) // block_terms + 1
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    search = partial(
        _search_partition,
        count,
        partial(_search_shard, k1, b, index.mean_length, block_docs),
    )

    top_k = queries.sparkSession.createDataFrame([], f"{_HITS}, position int").limit(0)
    for shards, n_partitions in _iter_shard_batches(index):
        thresholds = top_k.filter(col("position") == count).select(
            "query_id", col("score").alias("floor")
        )
        # Use smaller query blocks when a wave has few partitions, so that every core has a task.
        blocks = _build_query_blocks(
            terms.join(thresholds, "query_id", "left"),
            max(min_blocks, -(-n_cores // n_partitions)),
        )
        hits = (
            shards.join(blocks.hint("shuffle_replicate_nl"))
            .mapInArrow(search, _HITS)
            .union(top_k.drop("position"))
        )
        top_k = materialize(
            top_per_key(hits, "query_id", [desc("score"), "doc_id"], count)
        )
    return top_k.select("query_id", col("position").alias("rank"), "doc_id", "score")


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_terms: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_terms = [], 0
    for batch in batches:
        buffer.append(batch)
        n_terms += len(batch["terms"].flatten()) + len(batch)
        if n_terms >= shard_terms:
            yield _build_inverted_shard(pa.Table.from_batches(buffer))
            buffer, n_terms = [], 0
    if buffer:
        yield _build_inverted_shard(pa.Table.from_batches(buffer))
    buffer.clear()
    arrays.release_memory()


def _build_inverted_shard(rows: pa.Table) -> pa.RecordBatch:
    """Build one inverted index shard. Documents are numbered by length to keep scores within a block similar."""
    lengths = pc.list_value_length(rows["terms"]).to_numpy().astype(np.int64)
    length_order = np.argsort(lengths, kind="stable")
    terms = pc.list_flatten(rows["terms"]).dictionary_encode().combine_chunks()
    postings = np.repeat(np.argsort(length_order), lengths)
    postings |= np.left_shift(terms.indices.to_numpy(), 32, dtype=np.int64)
    postings.sort()
    runs = arrays.run_offsets(postings)
    postings = postings[runs[:-1]]
    return pa.record_batch(
        {
            "doc_ids": arrays.pack_lists(rows["doc_id"].to_numpy()[length_order]),
            "lengths": arrays.pack_lists(lengths[length_order]),
            "terms": arrays.pack_lists(terms.dictionary),
            "holders": arrays.pack_lists(np.bincount(postings >> 32).astype(np.int32)),
            "docs": _compress_array(postings.astype(np.uint32)),
            "uses": _compress_array(np.diff(runs).astype(np.uint32)),
        }
    )


def _get_indexed_query_terms(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Return each query's distinct ``terms`` that occur in the index, with their inverse document frequencies."""
    term = explode(array_distinct(extract_terms(text_or_empty()))).alias("term")
    query_terms = queries.filter(col("query_id").isNotNull()).select(
        col("query_id").cast("long"), term
    )
    matched_terms = lookup_join(
        query_terms, index.holders, "term", "inner"
    ).repartition("query_id")
    matched_terms = matched_terms.groupBy("query_id").agg(
        collect_set(struct("term", "holders")).alias("known")
    )
    idfs = transform(
        "known.holders",
        lambda doc_freq: log1p((index.n_docs - doc_freq + 0.5) / (doc_freq + 0.5)),
    )
    return matched_terms.select(
        "query_id", col("known.term").alias("terms"), idfs.alias("rarities")
    )


def _iter_shard_batches(index: SearchIndex) -> Iterator[tuple[DataFrame, int]]:
    """Yield each wave's shards, sampled evenly across the index, and their partition count."""
    stride, is_pending = 1, lit(True)
    while stride * _WAVE_GROWTH <= index.parts:
        stride *= _WAVE_GROWTH
    while stride > 1:
        in_wave = col("part") % stride == 0
        n_parts = -(-index.parts // stride)
        yield index.shards.filter(in_wave & is_pending).repartitionById(
            n_parts, (col("part") / stride).cast("int")
        ), n_parts
        stride = stride // _WAVE_GROWTH
        is_pending = ~in_wave
    yield index.shards.filter(is_pending), index.parts


def _build_query_blocks(asked: DataFrame, blocks: int) -> DataFrame:
    """Pack the queries into at most ``blocks`` rows, one per partition."""
    partitioned = asked.repartitionById(
        blocks, pmod(xxhash64("query_id"), lit(blocks)).cast("int")
    )
    return materialize(partitioned.mapInArrow(_pack_queries, _BLOCKS))


def _pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's queries into one row. Terms are dictionary-encoded: ``numbers`` indexes into ``asked``."""
    non_empty_batches = [batch for batch in batches if len(batch)]
    if not non_empty_batches:
        return
    rows = pa.Table.from_batches(non_empty_batches)
    terms = pc.list_flatten(rows["terms"]).dictionary_encode().combine_chunks()
    (query_idfs, offsets), term_ids = (
        arrays.unpack_lists(rows["rarities"]),
        terms.indices.to_numpy(),
    )
    idfs = np.zeros(len(terms.dictionary))
    idfs[term_ids] = query_idfs
    yield pa.record_batch(
        {
            "query_ids": arrays.pack_lists(rows["query_id"].to_numpy()),
            "floors": _compress_array(rows["floor"].fill_null(0).to_numpy()),
            "offsets": _compress_array(offsets),
            "numbers": _compress_array(term_ids),
            "asked": arrays.pack_lists(terms.dictionary),
            "rarities": _compress_array(idfs),
        }
    )


def _search_partition(
    count: int,
    search_shard: Callable[[pa.RecordBatch, TopHits], None],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the top hits in a partition's shards that meet each query's score threshold.

    Each row pairs a shard with the task's single query block, whose thresholds carry over between shards.
    """
    top = query_ids = None
    for tile in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        arrays.release_memory()
        if top is None:
            query_ids = tile["query_ids"].flatten().to_numpy().copy()
            top = TopHits(_decompress_array(tile["floors"], np.float64), count)
        search_shard(tile, top)
    if top is not None:
        hits = np.nonzero(top.scores)
        yield pa.record_batch(
            {
                "query_id": query_ids[hits[0]],
                "doc_id": top.doc_ids[hits],
                "score": top.scores[hits],
            }
        )


def _search_shard(
    k1: float,
    b: float,
    mean_length: float,
    block_docs: int,
    tile: pa.RecordBatch,
    top: TopHits,
) -> None:
    term_to_list = (
        pc.index_in(tile["asked"].flatten(), tile["terms"].flatten())
        .fill_null(-1)
        .to_numpy()
    )
    in_shard = term_to_list >= 0
    if not in_shard.any():
        return
    arrays.release_memory()
    # Score only the posting lists of terms that occur in a query.
    idfs = _decompress_array(tile["rarities"], np.float64)[in_shard]
    postings = PostingLists(
        *_score_postings(tile, term_to_list[in_shard], idfs, k1, b, mean_length),
        block_docs,
    )
    arrays.release_memory()

    term_to_list = np.where(in_shard, np.cumsum(in_shard) - 1, -1)
    term_ids = _decompress_array(tile["numbers"], np.int32)
    offsets = _decompress_array(tile["offsets"], np.int64)
    for chunk in arrays.blocks(np.diff(offsets), _STEP_TERMS):
        chunk_offsets = offsets[chunk.start : chunk.stop + 1]
        list_ids = term_to_list[term_ids[chunk_offsets[0] : chunk_offsets[-1]]]
        present = np.flatnonzero(list_ids >= 0)
        postings.search(
            list_ids[present],
            np.searchsorted(present, chunk_offsets - chunk_offsets[0]),
            top,
            chunk.start,
        )


def _score_postings(
    shard: pa.RecordBatch,
    list_ids: np.ndarray,
    rarities: np.ndarray,
    k1: float,
    b: float,
    mean_length: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard's document ids, and the offsets, documents and impact scores of the selected posting lists."""
    doc_ids, lengths, doc_freqs = (
        shard[name].flatten().to_numpy() for name in ("doc_ids", "lengths", "holders")
    )
    posting_indices = arrays.concat_ranges(
        arrays.lengths_to_offsets(doc_freqs)[list_ids], doc_freqs[list_ids]
    )
    docs, term_freqs = (
        _decompress_array(shard[name], np.uint32)[posting_indices]
        for name in ("docs", "uses")
    )
    impacts = (
        term_freqs
        * (k1 + 1)
        / (term_freqs + (k1 * (1 - b + b * lengths / mean_length))[docs])
    )
    impacts *= np.repeat(rarities / SCORE_STEP, doc_freqs[list_ids])
    return (
        doc_ids,
        arrays.lengths_to_offsets(doc_freqs[list_ids]),
        docs,
        np.ceil(impacts, out=impacts) * SCORE_STEP,
    )


def _compress_array(numbers: np.ndarray) -> pa.Array:
    """Serialize an array as one binary value, compressed because rows are copied several times on the way to Python."""
    return pa.array([zstandard.compress(numbers.tobytes(), level=1)], pa.binary())


def _decompress_array(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(column[0].as_buffer()), dtype)
