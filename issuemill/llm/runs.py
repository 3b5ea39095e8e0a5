"""Task-local helpers that split texts into lowercased tokens and build sets of word shingles."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from issuemill.llm import arrays
from issuemill.llm.columns import WORD_PATTERN

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def tokenize(texts: arrays.ArrowColumn, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased matches of a pattern like ``[^...]+`` as a flat array with per-text offsets.

    The pattern is applied to UTF-8 bytes, so it may only exclude ASCII characters.
    """
    is_token_byte = np.array(
        [re.fullmatch(pattern, chr(byte)) is not None for byte in range(256)]
    )
    data, offsets = arrays.unpack_bytes(texts)
    in_token = is_token_byte[data]
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[offsets] = False
    first_idx = np.flatnonzero(in_token & ~continues_token[:-1])
    last_idx = np.flatnonzero(in_token & ~continues_token[1:])
    tokens = arrays.pack_bytes(
        _LOWERCASE_TABLE[data[in_token]],
        arrays.lengths_to_offsets(last_idx - first_idx + 1),
    )
    return tokens, np.searchsorted(first_idx, offsets)


def hashed_shingles(
    texts: arrays.ArrowColumn, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, stable across tasks, in a flat array with offsets."""
    words, offsets = tokenize(texts, WORD_PATTERN)
    words = words.dictionary_encode()
    hashes = pd.util.hash_array(
        words.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    codes = hashes[words.indices.to_numpy()]
    return _build_shingle_sets(
        codes, offsets, width, lambda acc, code: arrays.mix64(acc) + code
    )


def numbered_shingles(
    texts: arrays.ArrowColumn, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hashed_shingles``, but return small collision-free ids that are only comparable within one call."""
    words, offsets = tokenize(texts, WORD_PATTERN)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    return _build_shingle_sets(
        codes, offsets, width, lambda acc, code: pd.factorize(acc << 32 | code)[0]
    )


def _build_shingle_sets(
    codes: np.ndarray,
    offsets: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Combine each window of ``width`` codes into a shingle. Shorter texts are zero-padded; empty texts have none."""
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = arrays.concat_ranges(offsets[:-1], shingle_counts)
    shingle_offsets = arrays.lengths_to_offsets(shingle_counts)

    def get_codes_at(position: int) -> np.ndarray:
        word_codes = codes.take(starts + position, mode="clip")
        word_codes[
            shingle_offsets[:-1][(word_counts > 0) & (word_counts <= position)]
        ] = 0
        return word_codes

    shingles = reduce(combine, map(get_codes_at, range(width)))
    for start, end in pairwise(shingle_offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[shingle_offsets[:-1][shingle_counts > 0]] = True
    distinct_idx = np.flatnonzero(is_first)
    return shingles[distinct_idx], np.searchsorted(distinct_idx, shingle_offsets)
