"""Parity sketches for bounding the Jaccard similarity of sets.

Each token flips one bit of its set's sketch, chosen by the token's hash. Shared tokens cancel out, so
the Hamming distance between two sketches is at most the size of the sets' symmetric difference. When
sketches are split into segments, the same bound applies to the number of differing segments.

The join uses sketches wide enough that bit collisions are rare, and never materialises them: each
segment is represented by its *key*, the XOR of its token hashes. Sets of similar size use the same
segmentation. For pairwise comparison, sketches are folded to a few bits per token, which preserves the bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from issuemill.llm import arrays

# Ratio of a band's segment count to the number of segments that may differ. The surplus lets the join skip frequent keys.
_SEGMENT_REDUNDANCY_FACTOR = 1.5
# A key's high bits decrease with the segment's token count, which is capped at ``_FULL_SEGMENT``.
_FULL_SEGMENT, _COUNT_SHIFT = 15, 59
_SKETCH_BITS_PER_TOKEN = 8


def max_symmetric_difference(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return, for each set size, the largest symmetric difference that can still meet the Jaccard threshold."""
    return sizes * (100 - threshold_pct) // threshold_pct


def assign_size_bands(
    sizes: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (set index, band) pairs for every band that could contain a similar set of equal or smaller size.

    Band ``b`` covers sizes with bit length ``b``. Empty sets are in band 0.
    """
    min_band, max_band = (
        np.frexp(bound)[1].astype(np.int64)
        for bound in (-(-sizes * threshold_pct // 100), sizes)
    )
    return np.repeat(
        np.arange(len(sizes)), max_band - min_band + 1
    ), arrays.concat_ranges(min_band, max_band - min_band + 1)


def segment_counts(bands: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the number of segments per sketch for each band."""
    return (
        (max_symmetric_difference(2**bands - 1, threshold_pct) + 1)
        * _SEGMENT_REDUNDANCY_FACTOR
    ).astype(np.int64) * (bands > 0)


def segment_keys(
    hashes: np.ndarray, offsets: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's segment keys, ordered by band, and the per-set offsets into them.

    Each set's hashes must be sorted in ascending order. Smaller keys belong to segments with more
    tokens, which unrelated sets are less likely to share.
    """
    set_indices, bands = assign_size_bands(np.diff(offsets), threshold_pct)
    sizes = np.diff(offsets)[set_indices]
    num_segments = segment_counts(bands, threshold_pct)
    segment_offsets = arrays.lengths_to_offsets(num_segments)
    tokens = hashes[arrays.concat_ranges(offsets[set_indices], sizes)]
    segment_indices = (
        (tokens >> 33).view(np.int64) * np.repeat(num_segments, sizes)
    ) >> 31
    token_counts = np.bincount(
        segment_indices + np.repeat(segment_offsets[:-1], sizes),
        minlength=segment_offsets[-1],
    )
    prefix_xor = np.append(np.uint64(0), np.bitwise_xor.accumulate(tokens))[
        arrays.lengths_to_offsets(token_counts)
    ]
    digests = (
        prefix_xor[1:]
        ^ prefix_xor[:-1]
        ^ arrays.mix64(arrays.concat_ranges(bands << 40, num_segments))
    )
    keys = (_FULL_SEGMENT - np.minimum(token_counts, _FULL_SEGMENT)) << _COUNT_SHIFT
    keys |= digests.view(np.int64) & ((1 << _COUNT_SHIFT) - 1)
    return keys, segment_offsets[np.searchsorted(set_indices, np.arange(len(offsets)))]


def select_join_keys(
    keys: np.ndarray, sizes: np.ndarray, frequencies: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select join keys from ``segment_keys`` by prefix filtering, returning (set index, key index) pairs.

    All sketches use the same key order: by ``frequencies``, then by value. If at most ``d`` segments
    differ, the first key that two sketches share is among the first ``d + 1`` of each.
    """
    set_indices, bands = assign_size_bands(sizes, threshold_pct)
    num_segments = segment_counts(bands, threshold_pct)
    prefix_lengths = np.minimum(
        max_symmetric_difference(sizes[set_indices], threshold_pct) + 1, num_segments
    )
    order = np.argsort(keys)
    order = order[
        np.argsort(
            (np.repeat(np.arange(len(num_segments)), num_segments) << 40 | frequencies)[
                order
            ],
            kind="stable",
        )
    ]
    return (
        np.repeat(set_indices, prefix_lengths),
        order[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(num_segments)[:-1], prefix_lengths
            )
        ],
    )


def build_parity_sketches(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a parity sketch for each set of integer tokens, as one row of 64-bit words per set."""
    sizes = np.diff(offsets)
    num_words = int(sizes.mean() * _SKETCH_BITS_PER_TOKEN) // 64 + 1
    hashes = arrays.mix64(tokens)
    sketches = np.zeros(len(sizes) * num_words, np.uint64)
    word_indices = np.repeat(np.arange(len(sizes)) * num_words, sizes) + (
        ((hashes >> 33).view(np.int64) * num_words) >> 31
    )
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (hashes & 63))
    return sketches.reshape(len(sizes), num_words)


def find_verified_edges(
    tokens: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    threshold_pct: int,
    token_mask: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield label pairs that span the connected components of the similarity graph. All sets must be non-empty.

    Each set is compared only with unvisited sets, and exact similarity is computed only for pairs that
    pass the sketch filter. The cost is therefore linear rather than quadratic in the number of near duplicates.
    ``token_mask`` is a scratch buffer indexed by token. It must be all false, and is reset after use.
    """
    sizes = np.diff(offsets)
    sketches = build_parity_sketches(tokens, offsets)
    unvisited = np.arange(len(labels))

    def find_similar_sets(set_index: int, candidates: np.ndarray) -> np.ndarray:
        hamming_distances = np.bitwise_count(
            sketches[candidates] ^ sketches[set_index]
        ).sum(axis=1, dtype=np.int64)
        candidates = candidates[
            hamming_distances * (100 + threshold_pct)
            <= (sizes[candidates] + sizes[set_index]) * (100 - threshold_pct)
        ]
        if not len(candidates):
            return candidates
        token_mask[tokens[offsets[set_index] : offsets[set_index + 1]]] = True
        is_shared = token_mask[
            tokens[arrays.concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        token_mask[tokens[offsets[set_index] : offsets[set_index + 1]]] = False
        overlaps = np.add.reduceat(
            is_shared, arrays.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            100 * overlaps
            >= threshold_pct * (sizes[candidates] + sizes[set_index] - overlaps)
        ]

    while len(unvisited):
        root_label = labels[unvisited[0]]
        frontier = unvisited[labels[unvisited] == root_label].tolist()
        unvisited = unvisited[labels[unvisited] != root_label]
        while frontier and len(unvisited):
            if len(
                reached_labels := np.unique(
                    labels[find_similar_sets(frontier.pop(), unvisited)]
                )
            ):
                yield from ((label, root_label) for label in reached_labels.tolist())
                is_reached = np.isin(labels[unvisited], reached_labels, kind="sort")
                frontier += unvisited[is_reached].tolist()
                unvisited = unvisited[~is_reached]
