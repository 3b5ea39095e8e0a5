"""Byte-level byte-pair encoding (BPE) by merge replay, and decoding.

A conventional encoder repeatedly scans one word for its lowest-ranked pair. Here each task collects
all previously unseen words in a batch and applies the merges to them together, in rank order.
An inverted index from each pair to its positions locates where a merge applies, and only the
pairs adjacent to a merged token are looked up again.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Regex, pre_tokenizers

from issuemill.llm import arrays
from issuemill.llm.columns import limit_arrow_batches, text_or_empty
from issuemill.llm.words import WordEncoder

# Pre-tokenization pattern for the rank files. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NONE = -1
# Bytes of text whose unseen words are merged in one pass. The pair index is many times larger than those words.
_MERGE_BLOCK_BYTES = 2200 << 10


@dataclass(frozen=True)
class MergeRanks:
    """A vocabulary whose ids are merge ranks: two tokens merge into the token for their concatenated bytes."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> MergeRanks:
        """Read a ``.tiktoken`` file with a base64 token and its rank on each line. Every byte must be a token."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = sorted(
            (ids[token[:split_pos]] << 32 | ids[token[split_pos:]], rank)
            for token, rank in ids.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ids and token[split_pos:] in ids
        )
        # Append a sentinel so that binary search results stay in bounds.
        pairs, merged_ids = np.array(
            [*merges, (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()
        tokens_by_rank = {rank: token for token, rank in ids.items()}
        tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        return cls(
            tokens,
            np.array([ids[bytes([byte])] for byte in range(256)], np.int32),
            pairs,
            merged_ids,
        )

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair of ids, or -1 if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.merged_ids[indices], _NONE)


def encode(docs: DataFrame, ranks: MergeRanks) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full ``text``, without special tokens. Does not shuffle.

    A null or empty text has no ids. All rows, including duplicates, and all other columns are preserved;
    an existing ``ids`` column is replaced. Empty input gives empty output. Each text is encoded by
    a single task and must fit in its memory.
    """

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(batches, ranks)

    limit_arrow_batches(docs.sparkSession)
    return docs.withColumn("ids", encode_texts(text_or_empty()))


def decode(encoded: DataFrame, ranks: MergeRanks) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column, replacing any column of that name.

    The output is binary because a token sequence may end mid-character. A null list decodes to
    no bytes; an out-of-vocabulary id raises an error.
    """

    @arrow_udf("binary")
    def decode_lists(id_lists: pa.Array) -> pa.Array:
        return decode_ids(id_lists, ranks.tokens)

    limit_arrow_batches(encoded.sparkSession)
    return encoded.withColumn("decoded", decode_lists("ids"))


def round_trip(docs: DataFrame, ranks: MergeRanks, packed: bool = False) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single UDF, using one Python worker per task instead of two.

    If ``packed``, ``ids`` is a binary column of little-endian unsigned 32-bit integers instead of an array.
    """

    @arrow_udf(f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: binary>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in _encode_batches(batches, ranks):
            flat_ids, offsets = arrays.unpack_lists(id_lists)
            ids = (
                arrays.pack_bytes(flat_ids.astype("<u4"), offsets)
                if packed
                else id_lists
            )
            yield pa.StructArray.from_arrays(
                [ids, decode_ids(id_lists, ranks.tokens)], ["ids", "decoded"]
            )

    limit_arrow_batches(docs.sparkSession)
    result = docs.withColumn("ids", encode_texts(text_or_empty()))
    return result.withColumns({name: col("ids")[name] for name in ("ids", "decoded")})


def decode_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Return the concatenated token bytes for each list of ids."""
    ids, offsets = arrays.unpack_lists(id_lists)
    token_bytes = tokens.take(ids)
    if token_bytes.null_count:
        raise ValueError("An id is not in the vocabulary")
    data, token_offsets = arrays.unpack_bytes(token_bytes)
    arrays.release_memory()
    return arrays.pack_bytes(data, token_offsets[offsets])


def encode_words(words: list[str], ranks: MergeRanks) -> pa.Array:
    """Return each word's token ids by encoding its pre-tokens and concatenating the results."""
    matches = _pre_tokenize(words)
    pre_tokens = pa.array(chain.from_iterable(matches), pa.string()).dictionary_encode()
    merged = _MergeState(pre_tokens.dictionary, ranks).run()
    ids, offsets = arrays.unpack_lists(merged.take(pre_tokens.indices))
    return arrays.pack_lists(
        ids,
        offsets[arrays.lengths_to_offsets(np.fromiter(map(len, matches), np.int64))],
    )


def _pre_tokenize(words: list[str]) -> list[list[str]]:
    """Split each word into pre-tokens using ``SPLIT_PATTERN``.

    The ``regex`` package adopts new Unicode versions sooner than the tokenizer libraries do. To match their
    output, the rare word with a recently added character falls back to the slower ``tokenizers`` engine.
    """
    find_all = regex.compile(SPLIT_PATTERN).findall
    splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    return [
        (
            find_all(word)
            if word.isprintable() or "Cn" not in map(unicodedata.category, word)
            else [match for match, _ in splitter.pre_tokenize_str(word)]
        )
        for word in words
    ]


def _encode_batches(
    batches: Iterator[pa.Array], ranks: MergeRanks
) -> Iterator[pa.Array]:
    return map(
        WordEncoder(partial(encode_words, ranks=ranks), _MERGE_BLOCK_BYTES).encode,
        batches,
    )


class _MergeState:
    """Pre-tokens as doubly linked lists of tokens. Each token is stored at the position of its first byte."""

    def __init__(self, pre_tokens: pa.Array, ranks: MergeRanks):
        data, self.offsets = arrays.unpack_bytes(pre_tokens)
        positions = np.arange(len(data), dtype=np.int32)
        self.ranks = ranks
        self.token = ranks.byte_ids[data]
        self.before = positions - 1
        self.after = positions + 1
        self.before[self.offsets[:-1]] = self.after[self.offsets[1:] - 1] = _NONE
        # Pending merge rank for the pair at each position. Index entries that do not match it are stale.
        self.awaited = np.full(len(data), _NONE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.pending: list[int] = []
        self._post(positions[self.after != _NONE])

    def run(self) -> pa.Array:
        """Apply all applicable merges in rank order and return each pre-token's ids."""
        while self.pending:
            rank = heapq.heappop(self.pending)
            self._merge(self._positions_of(rank), rank)
            if self.pending and self.pending[0] < rank:
                raise ValueError(
                    f"The ranks are no merge order: token {self.pending[0]} is made of the later {rank}"
                )
        token_positions = np.flatnonzero(self.token != _NONE)
        return arrays.pack_lists(
            self.token[token_positions], np.searchsorted(token_positions, self.offsets)
        )

    def _positions_of(self, rank: int) -> np.ndarray:
        """Return the positions to merge. For overlapping pairs, as in "aaaa", take every other one from the left."""
        candidates = np.concatenate(self.index.pop(rank))
        candidates = np.sort(candidates[self.awaited[candidates] == rank])
        positions = candidates[arrays.run_offsets(candidates)[:-1]]
        is_disjoint = self.after[positions[:-1]] != positions[1:]
        if is_disjoint.all():
            return positions
        chain_lengths = np.diff(np.flatnonzero(np.r_[True, is_disjoint, True]))
        return positions[arrays.concat_ranges(0, chain_lengths) % 2 == 0]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        self.token[positions], self.token[right_positions] = rank, _NONE
        self.awaited[positions] = self.awaited[right_positions] = _NONE
        self.after[positions] = self.after[right_positions]
        non_tail_positions = positions[self.after[positions] != _NONE]
        self.before[self.after[non_tail_positions]] = non_tail_positions
        prev_positions = self.before[positions]
        self._post(
            np.concatenate(
                [prev_positions[prev_positions != _NONE], non_tail_positions]
            )
        )

    def _post(self, positions: np.ndarray) -> None:
        """Add the pairs starting at these positions to the index."""
        self.awaited[positions] = self.ranks.merge_of(
            self.token[positions], self.token[self.after[positions]]
        )
        positions = positions[self.awaited[positions] != _NONE]
        merges, order, offsets = arrays.group_by_key(self.awaited[positions])
        positions = positions[order]
        for rank, (start, end) in zip(merges.tolist(), pairwise(offsets.tolist())):
            if rank not in self.index:
                heapq.heappush(self.pending, rank)
            self.index.setdefault(rank, []).append(positions[start:end])
