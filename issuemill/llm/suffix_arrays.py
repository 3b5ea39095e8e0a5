"""Suffix arrays and longest previous factors (Crochemore and Ilie, 2008) over short substrings."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from issuemill.llm import arrays

_ROWS_PER_CHUNK = 1 << 14


def extract_padded_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return byte substrings as the rows of a matrix, zero-padded to ``width``."""
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    masks = np.tri(width + 1, width, -1, np.uint8)
    for chunk in arrays.chunk_slices(len(rows), _ROWS_PER_CHUNK):
        rows[chunk] *= masks[lengths[chunk]]
    return rows


def build_suffix_array(
    suffixes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) array for suffixes given as rows of bytes."""
    count, width = suffixes.shape
    order = np.argsort(suffixes.view(f"V{width}").ravel(), kind="stable")
    lcp = np.zeros(count, np.int32)
    for chunk in arrays.chunk_slices(count - 1, _ROWS_PER_CHUNK):
        rows = suffixes[order[chunk.start : chunk.stop + 1]]
        is_mismatch = np.ones((len(rows) - 1, width + 1), bool)
        np.not_equal(rows[1:], rows[:-1], out=is_mismatch[:, :width])
        lcp[1:][chunk] = is_mismatch.argmax(axis=1)
    # Rows may compare equal only because of padding, in which case the shorter suffix sorts first.
    order = order[
        np.argsort(np.cumsum(lcp < width) * (width + 1) + lengths[order], kind="stable")
    ]
    return order, np.minimum(
        lcp, np.minimum(lengths[order], np.roll(lengths[order], 1))
    )


def longest_previous_factors(
    suffixes: np.ndarray, lengths: np.ndarray, times: np.ndarray, least: int
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix that has a smaller time, or 0 if below ``least``.

    No suffix may be shorter than ``least``. The best match is the nearest suffix with a smaller time
    on either side in the suffix array, i.e. the previous or next smaller value (PSV/NSV).
    """
    order, lcp = build_suffix_array(suffixes, lengths)
    times = times[order]
    previous_lcp = _lcp_with_previous_smaller(times, lcp, least)
    next_lcp = _lcp_with_previous_smaller(times[::-1], np.roll(lcp, -1)[::-1], least)[
        ::-1
    ]
    factors = np.empty_like(lcp)
    factors[order] = np.maximum(previous_lcp, next_lcp)
    return factors


def _lcp_with_previous_smaller(
    times: np.ndarray, lcp: np.ndarray, least: int
) -> np.ndarray:
    """Find each entry's previous smaller time by pointer jumping, tracking the minimum LCP along the path."""
    pointers = np.arange(len(times)) - 1
    lcp = lcp.copy()
    active = np.flatnonzero(lcp >= least)
    while len(active := active[times[pointers[active]] >= times[active]]):
        skipped = pointers[active]
        lcp[active], pointers[active] = (
            np.minimum(lcp[active], lcp[skipped]),
            pointers[skipped],
        )
        active = active[lcp[active] >= least]
    return np.where(lcp >= least, lcp, 0)
