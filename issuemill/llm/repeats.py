"""Exact substring deduplication across documents, using longest previous factors (LPF).

Building a global suffix array would shuffle many times the size of the corpus. However, only
suffixes that start with the same byte window need to be compared, and equal windows have equal
anchors. The documents are therefore sharded once and processed in three passes:

1. Each shard reports its anchor counts to find which anchors occur more than once in the corpus.
2. The window runs ("pieces") around those anchors are bucketed by anchor. Each bucket sorts their
   suffixes and computes the longest previous factors.
3. Each shard removes the windows whose factor reaches the minimum length.

Hashes are only used for partitioning; matches are compared byte by byte, so the result is exact.
Pieces are deduplicated within each shard before the shuffle, and windows around a hot anchor are
partitioned individually, so even a passage that occurs in every document does not skew the buckets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from issuemill.llm import arrays
from issuemill.llm.anchors import (
    WindowRuns,
    split_into_runs,
    max_windows_per_anchor,
    explode_windows,
)
from issuemill.llm.columns import doc_id_nulls_last, named, shard_count, text_or_empty
from issuemill.llm.suffix_arrays import (
    longest_previous_factors,
    extract_padded_substrings,
)

_TAG_COUNT_SCHEMA = "bucket long, shard long, tags binary, uses binary"
_VERDICT_SCHEMA = "bucket long, shard long, verdicts binary"
_CANDIDATE_SCHEMA = "bucket long, shard long, pieces binary, copies binary"
_MARK_SCHEMA = "shard long, marks binary, copies binary"
_RESULT_SCHEMA = (
    "n_bytes long, kept binary, spans array<struct<start: long, end: long>>"
)
_UNIQUE, _SHARED, _HOT = range(3)
# Marks are windows found in an earlier document; copies are duplicates within a shard. Positions are shard-relative.
_MARK_DTYPE = np.dtype([("start", "<u4"), ("windows", "<u4")])
_COPY_DTYPE = np.dtype([("start", "<u4"), ("original", "<u4"), ("windows", "<u2")])


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    shard_bytes: int = 8 << 20,
    hot_anchor: int = 4096,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    ``text`` is replaced by its UTF-8 length ``n_bytes``, the remaining bytes ``kept``, and the maximal
    removed ``spans`` as ``[start, end)`` ranges. Existing columns with those names are overwritten; all
    others are preserved. Substrings are matched against the original input and never cross document
    boundaries; duplicates within a document are ignored. With ``whole_characters``, partially covered
    characters are retained so that ``kept`` is valid UTF-8.

    No rows are dropped. Null text is treated as empty. Rows with the same id are not deduplicated
    against each other, and null ids sort last. An anchor is hot if it occurs at least ``hot_anchor``
    times; neither this nor ``shard_bytes`` affects the result. Empty input produces empty output.
    A text is never split across shards, so it must fit in one task's memory.
    """
    if not 1 <= min_bytes <= np.iinfo(np.uint16).max:
        raise ValueError("min_bytes must be from 1 to 65,535")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_cols = [
        named(name)
        for name in docs.columns
        if name.lower() not in ("text", *result_schema.names)
    ]
    search = _DuplicateSearch(
        min_bytes, whole_characters, shard_count(docs, shard_bytes), hot_anchor
    )
    sharded_df = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(search.shards)).alias("shard"),
        doc_id_nulls_last().alias("time"),
        text_or_empty().cast("binary").alias("text"),
        struct(*passthrough_cols).alias("row"),
    )
    # All three passes read the same columns, so that Spark shuffles the documents only once.
    shards = sharded_df.groupBy("shard")

    anchor_counts = shards.applyInArrow(
        lambda shard: search.report_anchors(shard), _TAG_COUNT_SCHEMA
    ).groupBy("bucket")
    verdicts = anchor_counts.applyInArrow(
        lambda bucket: search.judge_anchors(bucket), _VERDICT_SCHEMA
    ).groupBy("shard")
    candidates_df = shards.cogroup(verdicts).applyInArrow(
        lambda left, right: search.send_pieces(left, right), _CANDIDATE_SCHEMA
    )
    marks = (
        candidates_df.groupBy("bucket")
        .applyInArrow(lambda bucket: search.mark_repeats(bucket), _MARK_SCHEMA)
        .groupBy("shard")
    )
    output_schema = StructType([sharded_df.schema["row"], *result_schema])
    deduplicated_df = shards.cogroup(marks).applyInArrow(
        lambda left, right: search.cut(left, right), output_schema
    )
    return deduplicated_df.select("row.*", *result_schema.names)


class _Shard:
    """A shard's texts, concatenated in document order. The order is deterministic across passes and retries."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("time", "ascending"), ("text", "ascending")])
        self.number, self.times = rows["shard"][0].as_py(), self.rows["time"].to_numpy()
        self.data, self.offsets = arrays.unpack_bytes(self.rows["text"])
        arrays.release_memory()

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def message(self, buckets: np.ndarray, **columns: pa.Array) -> pa.Table:
        return pa.table(
            {
                "bucket": buckets.astype(np.int64),
                "shard": np.full(len(buckets), self.number),
                **columns,
            }
        )


@dataclass(frozen=True)
class _DuplicateSearch:
    """The stages of a duplicate search. Intermediate rows hold one shard's data for one bucket as packed records."""

    window: int
    whole_characters: bool
    shards: int
    hot_anchor: int

    @property
    def width(self) -> int:
        return self.window + max_windows_per_anchor(self.window) - 1

    @property
    def piece_type(self) -> np.dtype:
        return np.dtype(
            [
                ("time", "<i8"),
                ("start", "<u4"),
                ("windows", "<u2"),
                ("bytes", "u1", (self.width,)),
            ]
        )

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        addresses, counts = np.unique(
            self._addresses(self._pieces(shard)), return_counts=True
        )
        offsets = arrays.run_offsets(addresses >> 32)
        tags, counts = (
            arrays.pack_bytes(values.astype(np.uint32), offsets)
            for values in (addresses, counts)
        )
        return shard.message(addresses[offsets[:-1]] >> 32, tags=tags, uses=counts)

    def judge_anchors(self, anchor_counts: pa.Table) -> pa.Table:
        """Classify each row's anchors as unique, shared or hot by their global count, preserving their order."""
        (tags, offsets), (counts, _) = (
            arrays.unpack_bytes(anchor_counts[name], np.uint32)
            for name in ("tags", "uses")
        )
        _, anchor_idx = np.unique(tags, return_inverse=True)
        verdicts = np.digitize(
            np.bincount(anchor_idx, counts), [2, max(self.hot_anchor, 2)]
        ).astype(np.uint8)
        packed_verdicts = arrays.pack_bytes(verdicts[anchor_idx], offsets)
        return anchor_counts.select(["bucket", "shard"]).append_column(
            "verdicts", packed_verdicts
        )

    def send_pieces(self, rows: pa.Table, verdict_rows: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        pieces = self._pieces(shard)
        verdicts, _ = arrays.unpack_bytes(verdict_rows.sort_by("bucket")["verdicts"])
        verdicts = verdicts[np.unique(self._addresses(pieces), return_inverse=True)[1]]
        pieces = pieces[verdicts != _UNIQUE]
        verdicts = verdicts[verdicts != _UNIQUE]

        is_first, copies_row = self._fold_copies(shard, pieces)
        messages = [
            copies_row,
            self._parcels(shard, pieces[is_first & (verdicts == _SHARED)]),
        ]
        hot_pieces = pieces[is_first & (verdicts == _HOT)]
        for chunk in arrays.blocks(hot_pieces.windows, 1 << 18):
            single_windows = explode_windows(shard.data, hot_pieces[chunk], self.window)
            is_first, copies_row = self._fold_copies(shard, single_windows)
            messages += [copies_row, self._parcels(shard, single_windows[is_first])]
        return pa.concat_tables(messages, promote_options="default")

    def mark_repeats(self, candidates: pa.Table) -> pa.Table:
        """Mark each candidate row's runs of windows that have a previous factor. ``copies`` is passed through."""
        decompressed = _map_binary(
            zstandard.ZstdDecompressor().decompress, candidates["pieces"]
        )
        pieces, offsets = arrays.unpack_bytes(decompressed, self.piece_type)
        window_counts = pieces["windows"].astype(np.int32)
        piece_idx = np.repeat(np.arange(len(pieces)), window_counts)
        window_idx = arrays.concat_ranges(0, window_counts)
        lengths = (window_counts[piece_idx] + self.window - 1 - window_idx).astype(
            np.int32
        )
        suffixes = extract_padded_substrings(
            pieces["bytes"].ravel(),
            piece_idx * self.width + window_idx,
            lengths,
            self.width,
        )
        is_duplicate = (
            longest_previous_factors(
                suffixes, lengths, pieces["time"][piece_idx], self.window
            )
            > 0
        )

        row_idx = np.repeat(np.arange(len(candidates)), np.diff(offsets))
        positions = (row_idx << 32 | pieces["start"])[
            piece_idx[is_duplicate]
        ] + window_idx[is_duplicate]
        run_offsets = arrays.run_offsets(positions - np.arange(len(positions)))
        positions = positions[run_offsets[:-1]]
        marks = np.rec.fromarrays(
            [positions.astype(np.uint32), np.diff(run_offsets)], _MARK_DTYPE
        )
        marks = arrays.pack_bytes(
            marks, np.searchsorted(positions >> 32, np.arange(len(candidates) + 1))
        )
        return candidates.select(["shard", "copies"]).append_column("marks", marks)

    def cut(self, rows: pa.Table, mark_rows: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        starts, ends = self._spans(shard, self._repeated_windows(shard, mark_rows))
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(shard.data)
        )
        kept_bytes = shard.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = np.searchsorted(starts, shard.offsets)
        doc_starts = shard.offsets[shard.row_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "row": shard.rows["row"],
                "n_bytes": np.diff(shard.offsets),
                "kept": arrays.pack_bytes(
                    kept_bytes,
                    shard.offsets
                    - arrays.lengths_to_offsets(ends - starts)[span_offsets],
                ),
                "spans": arrays.pack_lists(spans, span_offsets),
            }
        )

    def _pieces(self, shard: _Shard) -> WindowRuns:
        return split_into_runs(shard.data, shard.offsets, self.window)

    def _addresses(self, pieces: WindowRuns) -> np.ndarray:
        """Return each anchor's aggregation key: the bucket in the high bits and a tag in the low 32 bits."""
        return pieces.keys % np.uint64(self.shards << 32)

    def _bytes(self, shard: _Shard, pieces: WindowRuns) -> np.ndarray:
        return extract_padded_substrings(
            shard.data, pieces.starts, pieces.windows + self.window - 1, self.width
        )

    def _fold_copies(
        self, shard: _Shard, pieces: WindowRuns
    ) -> tuple[np.ndarray, pa.Table]:
        """Deduplicate a shard's pieces. Return a first-occurrence mask and a row mapping copies to their originals."""
        contents = arrays.pack_bytes(
            self._bytes(shard, pieces).ravel(),
            np.arange(len(pieces.keys) + 1) * self.width,
        )
        dedup_keys = (
            contents.dictionary_encode().indices.to_numpy().astype(np.int64)
            * (self.width + 1)
            + pieces.windows
        )
        _, first_idx, group_idx = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        copies = np.rec.fromarrays(
            [pieces.starts, pieces.starts[first_idx[group_idx]], pieces.windows],
            _COPY_DTYPE,
        )
        is_first = copies["start"] == copies["original"]
        return is_first, shard.message(
            np.array([shard.number]), copies=arrays.pack_bytes(copies[~is_first])
        )

    def _parcels(self, shard: _Shard, pieces: WindowRuns) -> pa.Table:
        # A suffix takes far more memory than a byte of text, so there are more buckets than shards.
        buckets, order, offsets = arrays.group_by_key(
            pieces.keys % np.uint64(8 * self.shards)
        )
        pieces = pieces[order]
        fields = [
            shard.times[shard.row_at(pieces.starts)],
            pieces.starts,
            pieces.windows,
            self._bytes(shard, pieces),
        ]
        packed = arrays.pack_bytes(np.rec.fromarrays(fields, self.piece_type), offsets)
        # Use zstd: the shuffle codec only compresses repeated sequences, which are rare across unrelated pieces.
        return shard.message(
            buckets,
            pieces=_map_binary(zstandard.ZstdCompressor(level=1).compress, packed),
        )

    def _repeated_windows(self, shard: _Shard, mark_rows: pa.Table) -> np.ndarray:
        """Return a mask of the shard positions that start a window also found in an earlier document."""
        marks, _ = arrays.unpack_bytes(mark_rows["marks"], _MARK_DTYPE)
        copies, _ = arrays.unpack_bytes(mark_rows["copies"], _COPY_DTYPE)
        is_later = (
            shard.times[shard.row_at(copies["start"])]
            > shard.times[shard.row_at(copies["original"])]
        )
        is_duplicate = np.zeros(len(shard.data), bool)
        for runs in (marks, copies[is_later]):
            is_duplicate[arrays.concat_ranges(runs["start"], runs["windows"])] = True
        # A copy within one document inherits the flags of its original, whose windows may themselves be copies.
        same_doc = copies[~is_later]
        targets, originals = (
            arrays.concat_ranges(same_doc[field], same_doc["windows"])
            for field in ("start", "original")
        )
        for _ in range(2):
            is_duplicate[targets] = is_duplicate[originals]
        return is_duplicate

    def _spans(
        self, shard: _Shard, is_duplicate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge duplicate windows into maximal spans within each document and return their starts and ends."""
        continues_run = np.zeros(len(is_duplicate) + 1, bool)
        continues_run[1:-1] = is_duplicate[1:] & is_duplicate[:-1]
        continues_run[shard.offsets] = False
        starts = np.flatnonzero(is_duplicate & ~continues_run[:-1])
        ends = np.flatnonzero(is_duplicate & ~continues_run[1:]) + self.window
        merge_idx = np.flatnonzero(
            (starts[1:] <= ends[:-1]) & (np.diff(shard.row_at(starts)) == 0)
        )
        starts = np.delete(starts, merge_idx + 1)
        ends = np.delete(ends, merge_idx)
        if self.whole_characters:
            is_continuation = np.append(shard.data & 0xC0 == 0x80, False)
            for _ in range(3):
                starts = starts + is_continuation[starts]
                ends = ends - is_continuation[ends]
        return starts[starts < ends], ends[starts < ends]


def _map_binary(
    transform: Callable[[bytes], bytes], column: arrays.ArrowColumn
) -> pa.Array:
    return pa.array(
        [value and transform(value) for value in column.to_pylist()], pa.binary()
    )
