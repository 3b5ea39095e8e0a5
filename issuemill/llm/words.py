"""Word-level text encoding with a cache, so that each task encodes a distinct word only once."""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import filterfalse

import numpy as np
import pyarrow as pa

from issuemill.llm import arrays
from issuemill.llm.columns import BATCH_BYTES

# Punctuation that is split from a preceding letter. Excludes the characters used in special tokens.
PUNCTUATION = "".join(char for char in string.punctuation if char not in "<>[]|_")

_MAX_KNOWN_WORDS = 1_200_000
_BLANK, _MARK = 1, 2


def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of the boundary type each byte triggers and the types allowed after each UTF-8 byte pair."""
    boundary_types = np.zeros(256, np.uint8)
    allowed_types = np.full((256, 256), _BLANK, np.uint8)
    boundary_types[list(b" \n")], boundary_types[list(PUNCTUATION.encode())] = (
        _BLANK,
        _MARK,
    )
    # Every character below U+0800 fits in two bytes, and U+3000 is the highest whitespace code point.
    # "İ" is not treated as a letter: lowercased, it ends in a combining dot, which groups with punctuation.
    letters = (char for char in map(chr, range(0x800)) if char.lower().isalpha())
    whitespace = filter(str.isspace, map(chr, range(0x3001)))
    for characters, flags in ((letters, _BLANK | _MARK), (whitespace, 0)):
        for encoded in map(str.encode, characters):
            allowed_types[
                encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]
            ] = flags
    return boundary_types, allowed_types


_ASKED_CUT, _ALLOWED_CUTS = _build_boundary_tables()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where a space or newline starts a whitespace run, and between a letter and punctuation.

    Returns the words and each text's offset into them. The split is lossless: words keep their leading whitespace.
    """
    data, offsets = arrays.unpack_bytes(texts)
    candidates = np.flatnonzero(_ASKED_CUT.astype(bool)[data[2:]]) + 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        _ASKED_CUT[data[candidates]]
        & _ALLOWED_CUTS[data[candidates - 2], data[candidates - 1]]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.pack_bytes(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class WordEncoder:
    """Encodes texts as lists of token ids, calling ``encode_words`` only for uncached words.

    To bound memory, texts are processed in batches of ``block_bytes`` and the cache is cleared when it grows too large.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.Array],
        block_bytes: int = BATCH_BYTES,
    ):
        self._encode_words = encode_words
        self._block_bytes = block_bytes
        self._packed_ids: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        block_slices = arrays.blocks(arrays.byte_lengths(texts), self._block_bytes)
        encoded_blocks = (
            self._encode_block(texts[block_slice]) for block_slice in block_slices
        )
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded_blocks])

    def _encode_block(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        arrays.release_memory()
        packed_ids = self._look_up(_as_list(dict_encoded.dictionary)).take(
            dict_encoded.indices
        )
        token_ids, word_offsets = arrays.unpack_bytes(packed_ids, np.int32)
        arrays.release_memory()
        return arrays.pack_lists(token_ids, word_offsets[text_offsets])

    def _look_up(self, words: list[str]) -> pa.Array:
        if len(self._packed_ids) > _MAX_KNOWN_WORDS:
            self._packed_ids.clear()
        if uncached_words := list(filterfalse(self._packed_ids.__contains__, words)):
            packed_ids = arrays.pack_bytes(
                *arrays.unpack_lists(self._encode_words(uncached_words))
            )
            self._packed_ids.update(zip(uncached_words, _as_list(packed_ids)))
        return pa.array(list(map(self._packed_ids.get, words)), pa.binary())


def _as_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list, several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()
