"""Vectorised block-max WAND (Ding and Suel, 2011) over one shard's posting lists.

WAND scores a document only if the upper bounds on its term scores reach the threshold, which is the
k-th best score so far. Block-max WAND takes those bounds from the posting list block that contains
the document. A query here may be a whole document with hundreds of terms, so instead of advancing
cursors one posting at a time, the same checks are applied to all of a shard's blocks at once:

1. Skip the shard if the maxima of a query's lists sum to less than its threshold.
2. All lists share the same block boundaries and store a maximum per block. Skip the postings in
   blocks where the maxima of a query's lists do not reach the threshold (the shallow move).
3. Read the short lists in the remaining blocks. A document is a pivot if it can still reach the
   threshold given the block maxima of the long lists.
4. Read the long lists for pivots only (the deep move). If there are many pivots, score the most
   promising first to raise the threshold.

A short list has nearly as many block maxima as postings, and summing many such maxima prunes little.
A query with many short lists therefore reads them in one pass instead of two, and only skips blocks
of the long lists.
"""

from __future__ import annotations

import numpy as np

from issuemill.llm import arrays

# Scores are quantised to this step, so sums are exact in any order and identical documents tie on any shard.
SCORE_STEP = 2.0**-30

# Size limits for the dense matrix that stores the longest lists, with one row per document.
_LONG_LISTS, _TABLE_CELLS = 256, 1 << 22
# Long-list maxima are summed in float32, so they are scaled up by more than the possible rounding error.
_ROUNDING = 1.0001
_STEP_QUERIES = 256
# Scoring a batch of pivots first to raise the threshold pays off if the total exceeds the batch size by this factor.
_GROWTH = 4
# The block index is only used for queries with at most this many short lists.
_FEW_LISTS = 16
_POSTING = np.dtype([("impact", np.float64), ("doc", np.uint32)])


class TopHits:
    """Running top-k hits for each query in a batch, by descending score then ascending id. Score 0 means no hit."""

    def __init__(self, floors: np.ndarray, count: int):
        self.thresholds = np.maximum(floors, SCORE_STEP)
        self.scores = np.zeros((len(floors), count))
        self.doc_ids = np.zeros((len(floors), count), np.int64)

    def offer(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        meets_threshold = scores >= self.thresholds[queries]
        count = self.scores.shape[1]
        affected_queries = np.unique(queries[meets_threshold])
        queries = np.concatenate(
            [queries[meets_threshold], np.repeat(affected_queries, count)]
        )
        doc_ids = np.concatenate(
            [doc_ids[meets_threshold], self.doc_ids[affected_queries].ravel()]
        )
        scores = np.concatenate(
            [scores[meets_threshold], self.scores[affected_queries].ravel()]
        )
        order = np.lexsort((doc_ids, -scores, queries))
        top_indexes = order[
            np.searchsorted(queries[order], affected_queries)[:, None]
            + np.arange(count)
        ]
        self.scores[affected_queries], self.doc_ids[affected_queries] = (
            scores[top_indexes],
            doc_ids[top_indexes],
        )
        self.thresholds[affected_queries] = np.maximum(
            self.thresholds[affected_queries], self.scores[affected_queries, -1]
        )


class _PackedLists:
    """Numeric lists stored as one bytes object each, the fastest layout for concatenating a few hundred of them."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.dtype = values.dtype
        self.packed = arrays.pack_bytes(values, offsets).to_numpy(zero_copy_only=False)

    def join(self, list_ids: np.ndarray) -> np.ndarray:
        return np.frombuffer(b"".join(self.packed[list_ids].tolist()), self.dtype)


class _ShortLists:
    """Posting lists with a block index that stores the id and maximum impact of each non-empty block."""

    def __init__(
        self,
        offsets: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
        block_docs: int,
    ):
        self.postings = np.empty(len(docs), _POSTING)
        self.postings["impact"], self.postings["doc"] = impacts, docs
        self.whole = _PackedLists(self.postings, offsets)
        block_ids = (docs // block_docs).astype(np.min_scalar_type(docs.max(initial=0)))
        is_boundary = np.ones(len(docs) + 1, bool)
        is_boundary[1:-1] = block_ids[1:] != block_ids[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        self.edges = boundaries.astype(np.int32)
        self.entries = np.searchsorted(boundaries, offsets)
        self.blocks = block_ids[boundaries[:-1]]
        self.maxima = np.maximum.reduceat(impacts, boundaries[:-1])

    def read(self, list_ids: np.ndarray, required_scores: np.ndarray) -> np.ndarray:
        """Return the lists' postings, covering at least the blocks whose summed maxima reach ``required_scores``."""
        if len(list_ids) > _FEW_LISTS:
            return self.whole.join(list_ids)
        entry_starts = self.entries.take(list_ids)
        entries = arrays.concat_ranges(
            entry_starts, self.entries.take(list_ids + 1) - entry_starts
        )
        block_ids = self.blocks.take(entries)
        entries = entries[
            (
                np.bincount(block_ids, self.maxima.take(entries), len(required_scores))
                >= required_scores
            ).take(block_ids)
        ]
        posting_starts = self.edges.take(entries)
        return self.postings.take(
            arrays.concat_ranges(
                posting_starts, self.edges.take(entries + 1) - posting_starts
            )
        )


class PostingLists:
    """A shard's posting lists, each of which must be non-empty and sorted by document.

    A posting holds a document index and its impact (score contribution). ``postings_read`` and
    ``pivots_scored`` are cumulative counters of the work that searches could not skip.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        offsets: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
        block_docs: int = 2,
    ):
        # Pad the last block with empty documents.
        self.doc_ids = np.pad(doc_ids, (0, -len(doc_ids) % block_docs))
        self.block_docs = block_docs
        self.postings_read = self.pivots_scored = 0
        self.list_maxima = np.maximum.reduceat(impacts, offsets[:-1])
        lengths = np.diff(offsets)
        long_list_ids = np.argsort(-lengths, kind="stable")[
            : min(_LONG_LISTS, _TABLE_CELLS // len(doc_ids) + 1)
        ]
        self.long_number = np.full(len(lengths), -1, np.int16)
        self.long_number[long_list_ids] = np.arange(len(long_list_ids))

        is_short = self.long_number < 0
        in_short_list = np.repeat(is_short, lengths)
        self.short = _ShortLists(
            arrays.lengths_to_offsets(lengths * is_short),
            docs[in_short_list],
            impacts[in_short_list],
            block_docs,
        )

        self.long_impacts = np.zeros((len(self.doc_ids), len(long_list_ids)))
        for column, list_slice in enumerate(
            map(slice, offsets[long_list_ids], offsets[long_list_ids + 1])
        ):
            self.long_impacts[docs[list_slice], column] = impacts[list_slice]
        blocks = self.long_impacts.reshape(-1, block_docs, len(long_list_ids))
        self.long_maxima = (blocks.max(axis=1).astype(np.float32) * _ROUNDING).T

    def search(
        self,
        list_ids: np.ndarray,
        offsets: np.ndarray,
        top_hits: TopHits,
        first: int = 0,
    ) -> None:
        """Update ``top_hits`` with every top-k candidate, given the list ids of queries numbered from ``first``."""
        list_counts = np.diff(offsets)
        eligible_queries = np.flatnonzero(
            arrays.row_sums(self.list_maxima[list_ids], offsets)
            >= top_hits.thresholds[first:][: len(list_counts)]
        )
        for batch_slice in arrays.chunk_slices(
            len(eligible_queries),
            min(_STEP_QUERIES, _TABLE_CELLS // len(self.doc_ids) + 1),
        ):
            queries = eligible_queries[batch_slice]
            query_positions = np.repeat(np.arange(len(queries)), list_counts[queries])
            self._search_some(
                queries + first,
                query_positions,
                list_ids[arrays.concat_ranges(offsets[queries], list_counts[queries])],
                top_hits,
            )

    def _search_some(
        self,
        queries: np.ndarray,
        query_positions: np.ndarray,
        list_ids: np.ndarray,
        top_hits: TopHits,
    ) -> None:
        is_long = self.long_number[list_ids] >= 0
        long_list_mask = np.zeros((len(queries), len(self.long_maxima)), np.float32)
        long_list_mask[
            query_positions[is_long], self.long_number[list_ids[is_long]]
        ] = 1
        short_list_ids = np.split(
            list_ids[~is_long],
            np.searchsorted(query_positions[~is_long], np.arange(1, len(queries))),
        )
        results = [
            self._search_one(*query_args, top_hits.scores.shape[1])
            for query_args in zip(
                short_list_ids,
                long_list_mask > 0,
                long_list_mask @ self.long_maxima,
                top_hits.thresholds[queries],
            )
        ]
        docs, scores = map(np.concatenate, zip(*results))
        top_hits.offer(
            np.repeat(queries, [len(pivots) for pivots, _ in results]),
            self.doc_ids[docs],
            scores,
        )

    def _search_one(
        self,
        short_list_ids: np.ndarray,
        long_list_mask: np.ndarray,
        long_bounds: np.ndarray,
        threshold: float,
        count: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document indexes and scores of one query's pivots."""
        required_scores = np.subtract(threshold, long_bounds, dtype=np.float64)
        postings = self.short.read(short_list_ids, required_scores)
        self.postings_read += len(postings)
        partial_scores = np.bincount(
            postings["doc"], postings["impact"], len(self.long_impacts)
        )
        block_size = self.block_docs
        pivots = np.concatenate(
            [
                (partial_scores[offset::block_size] >= required_scores).nonzero()[0]
                * block_size
                + offset
                for offset in range(block_size)
            ]
        )
        if not len(pivots):
            return pivots, np.zeros(0)
        partial_scores = partial_scores.take(pivots)
        upper_bounds = partial_scores + long_bounds.take(pivots // block_size)
        long_list_columns = np.flatnonzero(long_list_mask)

        def score_pivots(pivot_indexes: np.ndarray) -> np.ndarray:
            return partial_scores[pivot_indexes] + self._read_long(
                pivots[pivot_indexes], long_list_columns
            )

        pending = np.flatnonzero(upper_bounds >= threshold)
        batch_size = 2 * count
        scored, scores = pending[:0], np.zeros(0)
        while len(pending) > _GROWTH * batch_size:
            order = pending[
                np.argpartition(
                    partial_scores[pending] + upper_bounds[pending], -batch_size
                )
            ]
            pending = order[:-batch_size]
            batch = order[-batch_size:]
            scored = np.append(scored, batch)
            scores = np.append(scores, score_pivots(batch))
            pending = pending[upper_bounds[pending] >= np.sort(scores)[-count]]
            batch_size = _GROWTH * batch_size
        return pivots[np.concatenate([scored, pending])], np.concatenate(
            [scores, score_pivots(pending)]
        )

    def _read_long(self, docs: np.ndarray, long_list_columns: np.ndarray) -> np.ndarray:
        impacts = self.long_impacts.take(
            docs[:, None] * self.long_impacts.shape[1] + long_list_columns
        )
        self.pivots_scored += len(docs)
        self.postings_read += np.count_nonzero(impacts > 0)
        return impacts.sum(axis=1)
