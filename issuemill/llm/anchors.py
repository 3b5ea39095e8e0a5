"""Content-defined chunking of texts, so that identical byte windows fall in runs with the same key.

A window's anchor is its minimiser: the smallest hash among its substrings of half the window size.
It therefore depends only on the window's content. Adjacent windows usually share an anchor, and
consecutive windows that do are grouped into a run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from issuemill.llm import arrays

# Small enough for the hashes to fit in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 15
# 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WindowRuns:
    """Runs of consecutive windows, each with a start offset, a window count and a shared key."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> WindowRuns:
        return WindowRuns(self.starts[index], self.windows[index], self.keys[index])


def max_windows_per_anchor(window_size: int) -> int:
    """Return how many windows can share one occurrence of an anchor, which is also the maximum run length."""
    return window_size // 2 + 1


def split_into_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> WindowRuns:
    """Split the texts into runs keyed by anchor, covering every window within a text exactly once."""
    words = _sliding_uint64_view(data)
    span = max_windows_per_anchor(window_size)
    # Runs also break at the start of each text and after its last full window.
    boundaries = np.sort(np.concatenate([offsets, offsets[1:] - window_size + 1]))
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk in arrays.chunk_slices(len(data) - window_size + 1, _WINDOWS_PER_CHUNK):
        hashes = _hash_substrings(
            words, slice(chunk.start, chunk.stop + span - 1), window_size - span + 1
        )
        minimisers = _sliding_minimum(hashes, span)
        is_start = np.r_[True, minimisers[1:] != minimisers[:-1]]
        is_start[
            boundaries[slice(*np.searchsorted(boundaries, [chunk.start, chunk.stop]))]
            - chunk.start
        ] = True
        starts.append(np.flatnonzero(is_start) + chunk.start)
        anchors.append(minimisers[is_start])
    starts = np.concatenate(starts)
    runs = WindowRuns(
        starts,
        np.diff(starts, append=len(data) - window_size + 1),
        arrays.mix64(np.concatenate(anchors)),
    )
    return _split_long_runs(
        runs[
            starts + window_size <= offsets[np.searchsorted(offsets, starts, "right")]
        ],
        span,
    )


def explode_windows(data: np.ndarray, runs: WindowRuns, window_size: int) -> WindowRuns:
    """Explode runs into single-window runs, each keyed by a hash of the full window."""
    starts = arrays.concat_ranges(runs.starts, runs.windows)
    return WindowRuns(
        starts,
        np.ones_like(starts),
        arrays.mix64(_hash_substrings(_sliding_uint64_view(data), starts, window_size)),
    )


def _split_long_runs(runs: WindowRuns, max_windows: int) -> WindowRuns:
    """Split runs longer than ``max_windows``, which occur when periodic text repeats the same anchor."""
    counts = -(-runs.windows // max_windows)
    offsets = arrays.concat_ranges(0, counts) * max_windows
    runs = runs[np.repeat(np.arange(len(counts)), counts)]
    return WindowRuns(
        runs.starts + offsets,
        np.minimum(runs.windows - offsets, max_windows),
        runs.keys,
    )


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _hash_substrings(
    words: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the ``length``-byte substrings at ``starts``, eight bytes at a time."""
    hashes = (words[starts] << np.uint64(8 * max(8 - length, 0))) * _HASH_MULTIPLIER
    for offset in range(8, length, 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[min(offset, length - 8) :][starts]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
