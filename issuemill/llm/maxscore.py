"""Block-Max MaxScore (Turtle and Flood, 1995; Chakrabarti et al., 2011) over one shard's compressed postings.

A query's posting lists are sorted by their maximum score contribution. The lowest-scoring lists, whose
combined upper bound is below the top-k threshold, are *non-essential*: documents that appear only in
them are skipped. A shard is searched in windows of documents, and the split is recomputed per window:

1. Decompress the essential lists within the window. Their documents are the candidates.
2. Prune candidates that cannot reach the threshold even with the non-essential lists' maxima.
3. Prune again using the maxima of the blocks that could contain each candidate, read from the skip data.
4. Decompress only the blocks that still have a candidate, highest-scoring lists first. Exact scores
   replace the upper bounds, which prunes more candidates before the lower-scoring lists are read.

Scores are 64-bit integers, so identical documents get identical scores on any shard.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

from issuemill.llm import arrays

BLOCK_POSTINGS = 32

# Variable-byte encoding: seven payload bits and one continuation bit per byte.
_DIGIT_BITS, _GOES_ON = 7, 0x80
# Windows start small to establish a threshold early, then grow with the number of documents searched.
_FIRST_WINDOW, _WINDOW_GROWTH = 512, 7
# Maximum number of (document, posting list) upper bounds held per window.
_MAX_BOUNDS_PER_WINDOW = 1 << 21
# The non-essential lists are probed in this many steps.
_PROBING_STEPS = 4


@dataclass
class TopKHeap:
    """Min-heap of a query's top hits as (score, negated doc ID), with a count of the documents searched so far."""

    count: int
    hits: list[tuple[int, int]] = field(default_factory=list)
    documents_met: int = 0

    @property
    def threshold(self) -> int:
        """Minimum score needed to enter the heap. A document tied with the worst hit enters if its ID is smaller."""
        return self.hits[0][0] if len(self.hits) == self.count else 1

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        top_indices = np.lexsort((doc_ids, -scores))[: self.count]
        for score, doc_id in zip(
            scores[top_indices].tolist(), doc_ids[top_indices].tolist()
        ):
            push = heapq.heappush if len(self.hits) < self.count else heapq.heappushpop
            push(self.hits, (score, -doc_id))


class Postings:
    """Posting lists of (document index, impact), stored as blocks of variable-byte encoded gaps and impacts.

    The skip data (each block's last document, byte size and maximum impact) is stored uncompressed.
    """

    PARTS = {
        "list_blocks": "<u4",
        "last_docs": "<u4",
        "block_bytes": "<u2",
        "block_maxima": "<u4",
        "packed": "u1",
    }

    def __init__(self, doc_ids: np.ndarray, parts: dict[str, np.ndarray]):
        self.doc_ids, self.blocks_read = doc_ids, 0
        self._packed = parts["packed"]
        self._block_maxima = parts["block_maxima"]
        self._first_blocks = arrays.lengths_to_offsets(parts["list_blocks"])
        self._byte_offsets = arrays.lengths_to_offsets(parts["block_bytes"])
        self._list_maxima = np.maximum.reduceat(
            self._block_maxima, self._first_blocks[:-1]
        )
        block_term_ids = np.repeat(
            np.arange(len(self._list_maxima)), parts["list_blocks"]
        )
        self._skip_keys = block_term_ids << 32 | parts["last_docs"]

    @classmethod
    def compress(
        cls, lengths: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compress posting lists of the given lengths into ``PARTS``. Each must be non-empty and sorted by document."""
        list_blocks = -(-lengths // BLOCK_POSTINGS)
        list_starts = np.repeat(arrays.lengths_to_offsets(lengths)[:-1], list_blocks)
        block_offsets = np.append(
            list_starts + arrays.concat_ranges(0, list_blocks) * BLOCK_POSTINGS,
            len(docs),
        )
        values = np.empty((len(docs), 2), np.uint32)
        values[1:, 0], values[:, 1] = np.diff(docs), impacts
        values[block_offsets[:-1], 0] = docs[block_offsets[:-1]]
        packed, widths = _encode_varbyte(values.ravel())
        parts = {
            "list_blocks": list_blocks,
            "last_docs": docs[block_offsets[1:] - 1],
            "block_bytes": np.add.reduceat(
                widths, 2 * block_offsets[:-1], dtype=np.uint16
            ),
            "block_maxima": np.maximum.reduceat(impacts, block_offsets[:-1]),
            "packed": packed,
        }
        return {
            name: parts[name].astype(dtype, copy=False)
            for name, dtype in cls.PARTS.items()
        }

    def search(self, term_ids: np.ndarray, weights: np.ndarray, heap: TopKHeap) -> None:
        """Update the heap with this shard's top hits. Each term contributes its weight times the document's impact."""
        order = np.argsort(weights * self._list_maxima[term_ids])
        term_ids = term_ids[order]
        weights = weights[order]
        cumulative_bounds = arrays.lengths_to_offsets(
            weights * self._list_maxima[term_ids]
        )
        start = 0
        while start < len(self.doc_ids) and cumulative_bounds[-1] >= heap.threshold:
            size = min(
                _FIRST_WINDOW + _WINDOW_GROWTH * (heap.documents_met + start),
                _MAX_BOUNDS_PER_WINDOW // len(term_ids) + 1,
            )
            stop = min(start + size, len(self.doc_ids))
            pivot = np.searchsorted(cumulative_bounds, heap.threshold) - 1
            scores = self._accumulate(term_ids[pivot:], weights[pivot:], start, stop)
            candidates = np.flatnonzero(
                scores + cumulative_bounds[pivot] >= heap.threshold
            )
            docs, scores = self._probe(
                term_ids[:pivot],
                weights[:pivot],
                start + candidates,
                scores[candidates],
                heap.threshold,
            )
            heap.offer(self.doc_ids[docs], scores)
            start = stop
        heap.documents_met += len(self.doc_ids)

    def _accumulate(
        self, term_ids: np.ndarray, weights: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Sum the terms' score contributions for each document in the window ``[start, stop)``."""
        start_blocks = np.searchsorted(self._skip_keys, term_ids << 32 | start)
        stop_blocks = np.minimum(
            np.searchsorted(self._skip_keys, term_ids << 32 | stop - 1) + 1,
            self._first_blocks[term_ids + 1],
        )
        block_indices, docs, impacts = self._decompress(
            arrays.concat_ranges(start_blocks, stop_blocks - start_blocks)
        )
        in_window = (docs >= start) & (docs < stop)
        scores = np.zeros(stop - start, np.int64)
        np.add.at(
            scores,
            docs[in_window] - start,
            (np.repeat(weights, stop_blocks - start_blocks)[block_indices] * impacts)[
                in_window
            ],
        )
        return scores

    def _probe(
        self,
        term_ids: np.ndarray,
        weights: np.ndarray,
        docs: np.ndarray,
        scores: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Probe the non-essential lists and return the candidates that reach the threshold, with their final scores."""
        blocks = np.searchsorted(self._skip_keys, term_ids[:, None] << 32 | docs)
        has_block = blocks < self._first_blocks[term_ids + 1, None]
        upper_bounds = (
            weights[:, None] * self._block_maxima.take(blocks, mode="clip") * has_block
        )
        scores = scores + upper_bounds.sum(axis=0)
        for chunk in reversed(
            arrays.chunk_slices(len(term_ids), len(term_ids) // _PROBING_STEPS + 1)
        ):
            rows, columns = np.nonzero(has_block[chunk] & (scores >= threshold))
            if len(rows):
                rows += chunk.start
                contributions = weights[rows] * self._impacts_at(
                    blocks[rows, columns], docs[columns]
                )
                np.add.at(scores, columns, contributions - upper_bounds[rows, columns])
        return docs[scores >= threshold], scores[scores >= threshold]

    def _impacts_at(self, blocks: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return each document's impact in its block, or 0 if absent. The block must not end before the document."""
        unique_blocks, inverse = np.unique(blocks, return_inverse=True)
        block_indices, posting_docs, impacts = self._decompress(unique_blocks)
        positions = np.searchsorted(
            block_indices << 32 | posting_docs, inverse << 32 | docs
        )
        return impacts[positions] * (posting_docs[positions] == docs)

    def _decompress(
        self, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode the blocks and return each posting's index into ``blocks``, document index and impact."""
        self.blocks_read += len(blocks)
        sizes = self._byte_offsets[blocks + 1] - self._byte_offsets[blocks]
        values, starts = _decode_varbyte(
            self._packed[arrays.concat_ranges(self._byte_offsets[blocks], sizes)]
        )
        offsets = np.searchsorted(starts, arrays.lengths_to_offsets(sizes)) // 2
        block_indices = np.repeat(np.arange(len(blocks)), np.diff(offsets))
        gap_sums = arrays.lengths_to_offsets(values[::2])
        return (
            block_indices,
            gap_sums[1:] - gap_sums[offsets[block_indices]],
            values[1::2],
        )


def _encode_varbyte(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variable-byte encode uint32 values, low bits first. Return the bytes and each value's encoded length."""
    widths = np.ones(len(values), np.uint8)
    digits = np.zeros((len(values), 5), np.uint8)
    for byte_index in range(digits.shape[1]):
        digits[:, byte_index] = values & (_GOES_ON - 1)
        values = values >> _DIGIT_BITS
        digits[:, byte_index] |= (values > 0) * np.uint8(_GOES_ON)
        widths += values > 0
    return digits[np.arange(digits.shape[1], dtype=np.uint8) < widths[:, None]], widths


def _decode_varbyte(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode variable-byte data. Return the values and their starting byte offsets."""
    offsets = np.append(0, np.flatnonzero(packed < _GOES_ON) + 1)
    digits = (packed & (_GOES_ON - 1)) << _DIGIT_BITS * arrays.concat_ranges(
        0, np.diff(offsets)
    )
    return np.diff(arrays.lengths_to_offsets(digits)[offsets]), offsets[:-1]
