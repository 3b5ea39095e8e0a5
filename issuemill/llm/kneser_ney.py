"""Character 4-gram language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

A character is a UTF-16 code unit, so a 4-gram packs into one 64-bit integer with its first character in
the lowest bits. Shifting an n-gram right drops its first character; masking it extracts its context.

Above the unigram order, all lookups for an n-gram share the last character of its context, the *pivot*.
A model can therefore be partitioned by pivot, and each partition scores its n-grams independently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count_if,
    element_at,
    expr,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    when,
)

from issuemill.llm import arrays
from issuemill.operators.keyed import lookup_join
from issuemill.sources.scratch import materialize

ORDER = 4

_CHARACTER_BITS = 16
_LEAD_IN = " " * (ORDER - 1)
_BLOCK_CHARACTERS = 1 << 19
_LEAST_DISCOUNT, _MOST_DISCOUNT = 0.1, 0.9


def iter_ngram_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each character of the lowercased texts, in bounded blocks with per-text offsets."""
    arrays.release_memory()
    encoded = [
        (_LEAD_IN + (text or "")).encode("utf-16-le")
        for text in pc.utf8_lower(texts).to_pylist()
    ]
    offsets = arrays.lengths_to_offsets(np.fromiter(map(len, encoded), np.int64) // 2)
    ngrams = np.ndarray(
        max(offsets[-1] - len(_LEAD_IN), 0), "<u8", b"".join(encoded), strides=(2,)
    )
    for block in arrays.chunk_slices(len(ngrams), _BLOCK_CHARACTERS):
        starts, ends = (
            bounds.clip(block.start, block.stop)
            for bounds in (offsets[:-1], offsets[1:] - len(_LEAD_IN))
        )
        yield ngrams[
            arrays.concat_ranges(starts, ends - starts)
        ], arrays.lengths_to_offsets(ends - starts)


@dataclass(frozen=True)
class NgramTable:
    """Lookup table from n-gram to value, using binary search over sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> NgramTable:
        hashes = arrays.mix64(ngrams)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order])

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(ngrams), default)
        hashes = arrays.mix64(ngrams)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """One partition of a language model, covering the n-grams where ``pivot % parts == remainder``.

    ``orders`` holds the discounted n-gram probabilities and context backoff weights for each order, starting at 1.
    """

    orders: tuple[tuple[NgramTable, NgramTable], ...]
    remainder: int
    parts: int

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each n-gram's last character, or 0 for n-grams in other partitions."""
        in_partition = (
            _extract_contexts(ngrams, ORDER) >> _CHARACTER_BITS * (ORDER - 2)
        ) % self.parts == self.remainder
        probabilities = np.full(in_partition.sum(), 2.0**-_CHARACTER_BITS)
        surprisal = np.zeros(len(ngrams))
        for order, (discounted, backoff) in enumerate(self.orders, 1):
            suffixes = ngrams[in_partition] >> _CHARACTER_BITS * (ORDER - order)
            probabilities = (
                discounted.get(suffixes, 0.0)
                + backoff.get(_extract_contexts(suffixes, order), 1.0) * probabilities
            )
        surprisal[in_partition] = -np.log2(probabilities)
        return surprisal


@dataclass(frozen=True)
class PartitionedModels:
    """Per-language models from ``fit_kneser_ney``, split into ``parts`` partitions that each fit on one machine."""

    entries: DataFrame
    languages: Sequence[str]
    parts: int

    def part(self, number: int) -> list[CharacterModel]:
        """Load one partition of each model. Remainders are offset by language to spread the skew from space pivots."""
        shift = array_position(lit(list(self.languages)), col("lang"))
        in_partition = col("pivot").isNull() | (
            col("pivot") % self.parts == (number + shift) % self.parts
        )
        partition = self.entries.filter(in_partition).select(
            shift.cast("int").alias("shift"), "table", "gram", "value"
        )
        collected = partition.toArrow().sort_by(
            [("shift", "ascending"), ("table", "ascending")]
        )
        shifts, table_ids, ngrams, values = (
            column.to_numpy() for column in collected.columns
        )
        offsets = np.searchsorted(
            (shifts - 1) * 2 * ORDER + table_ids,
            np.arange(len(self.languages) * 2 * ORDER + 1),
        )
        tables = (
            NgramTable.of(ngrams[start:stop], values[start:stop])
            for start, stop in pairwise(offsets)
        )
        return [
            CharacterModel(
                tuple((next(tables), next(tables)) for _ in range(ORDER)),
                shift % self.parts,
                self.parts,
            )
            for shift in range(number + 1, number + len(self.languages) + 1)
        ]


def fit_kneser_ney(counts: DataFrame, model: Sequence[str]) -> DataFrame:
    """Fit one model per value of the ``model`` columns, from the count (``uses``) of each distinct top-order ``gram``.

    Each output row holds the ``value`` of a ``gram`` in one ``table``. Tables are numbered by ascending order,
    with n-gram probabilities before context backoff weights. ``pivot`` is null at the unigram order, which
    every partition needs.
    """
    count = col("uses")
    order = col("order")
    discount = col("discount")
    counts_by_order = [counts.withColumn("order", lit(ORDER))]
    for _ in range(ORDER - 1):
        # Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
        suffix_keys = shiftrightunsigned("gram", _CHARACTER_BITS).alias("gram"), (
            order - 1
        ).alias("order")
        counts_by_order.append(
            counts_by_order[-1]
            .groupBy(*model, *suffix_keys)
            .agg(F.count("*").alias("uses"))
        )
    mask = element_at(lit([_context_mask(n) for n in range(1, ORDER + 1)]), order)
    ngrams = materialize(
        reduce(DataFrame.unionByName, counts_by_order).withColumn(
            "context", col("gram").bitwiseAND(mask)
        )
    )

    totals = F.sum(count).alias("total"), F.count("*").alias("followers")
    counts_of_counts = count_if(count == 1).alias("once"), count_if(count == 2).alias(
        "twice"
    )
    contexts = materialize(
        ngrams.groupBy(*model, "order", "context").agg(*totals, *counts_of_counts)
    )
    raw_discount = F.sum("once") / greatest(F.sum("once") + 2 * F.sum("twice"), lit(1))
    clipped_discount = least(
        greatest(raw_discount, lit(_LEAST_DISCOUNT)), lit(_MOST_DISCOUNT)
    ).alias("discount")
    contexts = contexts.join(
        broadcast(contexts.groupBy(*model, "order").agg(clipped_discount)),
        [*model, "order"],
    )

    def build_table(
        df: DataFrame, number: Column, ngram_column: str, value: Column
    ) -> DataFrame:
        pivot = when(
            order > 1, expr(f"shiftright(context, {_CHARACTER_BITS} * (`order` - 2))")
        )
        entries = df.select(
            *model, number.cast("byte"), ngram_column, value.cast("float"), pivot
        )
        return entries.toDF(*model, "table", "gram", "value", "pivot")

    with_context = lookup_join(ngrams, contexts, [*model, "order", "context"])
    discounted = build_table(
        with_context, 2 * order - 2, "gram", (count - discount) / col("total")
    )
    return discounted.union(
        build_table(
            contexts,
            2 * order - 1,
            "context",
            discount * col("followers") / col("total"),
        )
    )


def _extract_contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64(_context_mask(order))


def _context_mask(order: int) -> int:
    return (1 << _CHARACTER_BITS * (order - 1)) - 1
