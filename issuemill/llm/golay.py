"""Find all 64-bit fingerprints within Hamming distance 4 of each other using Golay-code fuzzy hashing.

The binary Golay code is perfect: every 23-bit word lies within three bits of exactly one of its
4,096 codewords. A word's *nearby codewords* are those that it decodes to with up to one bit
flipped; there are one or six. Words that differ in up to two bits share one, because a word
halfway between them is a single flip from both.

A fingerprint is split into three segments. With four bit errors, either each segment has at most two,
or one segment has none and another has at most two. Each case has its own key layout, so two
matching fingerprints are guaranteed to share a key. Unrelated fingerprints collide about twice per
million pairs, and an exact Hamming distance check removes these false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    explode_outer,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from issuemill.llm import arrays
from issuemill.llm.components import EDGE_SCHEMA, union_sets
from issuemill.operators.keyed import broadcast_if_small, lookup_join

MAX_DISTANCE = 4

# The generator polynomial of the (23, 12) Golay code. A codeword is its 12-bit index followed by 11 check bits.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_LAYOUTS = (("decoded",) * 3, *permutations(("whole", "decoded", "ignored")))
_MEAN_KEYS_PER_FINGERPRINT = 183
_FINGERPRINTS_PER_CHUNK = 4096
_ENTRY_DTYPE = np.dtype([("tag", "<u4"), ("fingerprint", "<i8")])
# Hot keys (at least _CROWD fingerprints) are labeled by flood fill, in steps of about _STEP_PAIRS comparisons.
_CROWD, _STEP_PAIRS = 512, 1 << 17


def _compute_check_bits() -> np.ndarray:
    """Compute each codeword's check bits: its shifted index modulo the generator polynomial."""
    remainders = np.arange(1 << _INDEX_BITS) << _CHECK_BITS
    for shift in reversed(range(_INDEX_BITS)):
        remainders ^= (remainders >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return remainders


_CHECK_BITS_TABLE = _compute_check_bits()


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    return _CHECK_BITS_TABLE[words >> _CHECK_BITS] ^ (words & ((1 << _CHECK_BITS) - 1))


def _build_correction_table() -> tuple[np.ndarray, np.ndarray]:
    """Return per-syndrome XOR masks from a word's index bits to its nearby codewords', as flat values and offsets."""
    flips = 1 << np.arange(_WORD_BITS)
    errors = np.array(
        [
            sum(bits)
            for weight in range(4)
            for bits in combinations(flips.tolist(), weight)
        ]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    corrections = [
        np.unique((flips ^ errors[_compute_syndromes(error ^ flips)]) >> _CHECK_BITS)
        for error in errors
    ]
    return np.concatenate(corrections), arrays.lengths_to_offsets(
        np.array([len(masks) for masks in corrections])
    )


_CORRECTIONS, _CORRECTION_OFFSETS = _build_correction_table()


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of (word position, codeword index) for the nearby codewords of each 23-bit word."""
    syndromes = _compute_syndromes(words)
    counts = np.diff(_CORRECTION_OFFSETS)[syndromes]
    rows = np.repeat(np.arange(len(words)), counts)
    return (
        rows,
        (words[rows] >> _CHECK_BITS)
        ^ _CORRECTIONS[arrays.concat_ranges(_CORRECTION_OFFSETS[syndromes], counts)],
    )


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of (fingerprint position, key) for all keys of each fingerprint."""
    segments = [
        (fingerprints >> bit_offset) & ((1 << width) - 1)
        for bit_offset, width in _SEGMENTS
    ]
    layout_keys = []
    for layout_id, layout in enumerate(_LAYOUTS):
        rows = np.arange(len(fingerprints))
        keys = np.zeros(len(fingerprints), np.int64)
        for segment, mode in zip(segments, layout):
            if mode == "whole":
                keys = keys << _WORD_BITS | segment[rows]
            elif mode == "decoded":
                positions, codeword_ids = nearby_codewords(segment[rows])
                rows = rows[positions]
                keys = keys[positions] << _INDEX_BITS | codeword_ids
        layout_keys.append((rows, keys * len(_LAYOUTS) + layout_id))
    rows, keys = np.concatenate(layout_keys, axis=1)
    return rows, keys


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, cell_keys: int = 250_000
) -> DataFrame:
    """Return (``node``, ``root``) edges spanning the connected components formed by pairs within ``max_distance``.

    The input is read twice, and its ``fingerprint`` values must be distinct. Keys are hashed into cells
    of about ``cell_keys``. A cell skewed by many near-duplicates is split by salting, and each pair of
    splits is compared in its own tile. Each tile returns a spanning forest rather than all matching pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys are only certain to find distances of 0 to {MAX_DISTANCE} bits"
        )
    fingerprints = fingerprints.select("fingerprint")
    n_cells = fingerprints.count() * _MEAN_KEYS_PER_FINGERPRINT // cell_keys + 1
    # Repartition explicitly: a small input expands into many keys, so adaptive execution would use too few tasks.
    # Sort so that a retried task emits the same rows and assigns each fingerprint the same salt.
    partitioned = fingerprints.repartition(
        n_cells // 8 + 1, "fingerprint"
    ).sortWithinPartitions("fingerprint")
    entries = partitioned.mapInArrow(
        partial(_partition_keys, cells=n_cells), "cell long, entries binary"
    )

    n_splits = ceil(F.sum(length("entries")) / (_ENTRY_DTYPE.itemsize * cell_keys))
    skewed = broadcast_if_small(
        entries.groupBy("cell").agg(n_splits.alias("parts")).filter(col("parts") > 2)
    )
    salt = pmod(xxhash64("entries"), col("parts"))
    other_salts = array_remove(sequence(lit(0), col("parts") - 1), salt)
    tiled = lookup_join(entries, skewed, "cell").select(
        "cell", "entries", salt.alias("own"), explode_outer(other_salts)
    )
    tiled = tiled.select(
        "cell",
        least("own", "col").alias("low"),
        greatest("own", "col").alias("high"),
        "entries",
    )
    return tiled.groupBy("cell", "low", "high").applyInArrow(
        lambda tile: _find_tile_edges(tile, max_distance), EDGE_SCHEMA
    )


def label_components(bits: np.ndarray, max_distance: int) -> np.ndarray:
    """Label each unsigned fingerprint with the smallest index in its connected component.

    Each fingerprint is compared only with unvisited ones. In a cluster of near-duplicates few stay
    unvisited for long, so the work grows linearly rather than quadratically with cluster size.
    """
    labels = np.arange(len(bits))
    unvisited = np.arange(len(bits))
    while len(unvisited):
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            frontier, chunk = np.split(frontier, [-(_STEP_PAIRS // len(unvisited) + 1)])
            is_match = (
                np.bitwise_count(bits[chunk, None] ^ bits[unvisited]) <= max_distance
            ).any(axis=0)
            labels[unvisited[is_match]] = root
            frontier = np.concatenate([unvisited[is_match], frontier])
            unvisited = unvisited[~is_match]
    return labels


def _partition_keys(
    batches: Iterator[pa.RecordBatch], cells: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row of packed entries per chunk and cell. Within a cell, a key is represented by 32 bits of its hash."""
    for chunk in (
        batch[span]
        for batch in batches
        for span in arrays.chunk_slices(len(batch), _FINGERPRINTS_PER_CHUNK)
    ):
        arrays.release_memory()
        fingerprints = chunk["fingerprint"].to_numpy()
        rows, keys = fuzzy_keys(fingerprints)
        hashes = arrays.mix64(keys)
        cell_ids, order, offsets = arrays.group_by_key(
            (hashes >> 32).astype(np.int64) % cells
        )
        entries = np.rec.fromarrays(
            [hashes[order].astype(np.uint32), fingerprints[rows[order]]], _ENTRY_DTYPE
        )
        yield pa.record_batch(
            {"cell": cell_ids, "entries": arrays.pack_bytes(entries, offsets)}
        )


def _find_tile_edges(tile: pa.Table, max_distance: int) -> pa.Table:
    entries, _ = arrays.unpack_bytes(tile["entries"], _ENTRY_DTYPE)
    _, order, offsets = arrays.group_by_key(entries["tag"])
    sizes = np.diff(offsets)
    starts = offsets[:-1][sizes > 1]
    sizes = sizes[sizes > 1]
    fingerprints = entries["fingerprint"][order[arrays.concat_ranges(starts, sizes)]]
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    ends = np.cumsum(sizes)

    labels = np.arange(len(bits))
    for hot_key_slice in map(
        slice, (ends - sizes)[sizes >= _CROWD], ends[sizes >= _CROWD]
    ):
        labels[hot_key_slice] = hot_key_slice.start + label_components(
            bits[hot_key_slice], max_distance
        )
    roots = union_sets(np.arange(len(nodes)), node_indices, node_indices[labels])

    # For the remaining keys, compare all pairs of entries that share a key, one index gap at a time.
    left = np.flatnonzero(np.repeat(sizes < _CROWD, sizes))
    ends = np.repeat(ends, sizes)
    for gap in range(1, sizes[sizes < _CROWD].max(initial=0)):
        left = left[left + gap < ends[left]]
        matches = left[np.bitwise_count(bits[left] ^ bits[left + gap]) <= max_distance]
        roots = union_sets(roots, node_indices[matches], node_indices[matches + gap])
    has_parent = nodes != nodes[roots]
    return pa.table({"node": nodes[has_parent], "root": nodes[roots[has_parent]]})
