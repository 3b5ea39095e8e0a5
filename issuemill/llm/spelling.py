"""Group rare spelling variants under much more frequent words at edit distance 1.

The vocabulary is never collected on one machine. If a word of ``n`` characters is one edit from a word
of ``n`` or ``n + 1``, either its first or its second half is unchanged. Words are therefore partitioned
by each half, and each partition is the initial state from which an acceptor reads the other half (see
``automata``). Partitions that are too large or too deep are split recursively in the same way.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from issuemill.llm import arrays
from issuemill.llm.automata import Acceptor
from issuemill.llm.columns import ascii_lower
from issuemill.operators.keyed import lookup_join
from issuemill.sources.scratch import materialize, materialize_with_metrics

# ASCII letters and the code points from À to ÿ.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# Maximum characters per word passed to an acceptor, which is built one level at a time.
_MAX_DEPTH = 64


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for every match of ``pattern`` in the full ``text``.

    Null and empty texts produce no rows, duplicate rows are not removed, and other columns are ignored.
    """
    matches_df = docs.select(
        "doc_id", explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    )
    return matches_df.withColumn("word", ascii_lower(col("word")))


def count_words(
    occurrences_df: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences."""
    counts_df = (
        occurrences_df.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts_df.filter(col("n") >= min_count)


def group_variants(
    words: DataFrame, min_frequency_ratio: float = 5, task_words: int = 40_000
) -> DataFrame:
    """Compute ``form``, ``root``, ``n_near`` and ``form_n`` for each ``word`` with count ``n``.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution.
    ``form`` is a word's most frequent neighbour (ties broken by code point order) if that is at least
    ``min_frequency_ratio`` times as frequent, and null otherwise. ``root`` is the end of the chain of
    forms. Counts for duplicate words are summed. Rows with a null word or without a positive count are
    dropped, as are other columns. Words may be empty or of any length. Empty input produces empty output.
    """
    if min_frequency_ratio <= 1:
        raise ValueError(
            "A form must be commoner than its variants, or following forms might never end"
        )
    valid_df = words.filter(col("word").isNotNull() & (col("n") > 0))
    vocabulary_df = materialize(valid_df.groupBy("word").agg(F.sum("n").alias("n")))
    both_directions = array(
        struct(
            "word",
            struct((-col("other_n")).alias("rarity"), col("other").alias("word")).alias(
                "near"
            ),
        ),
        struct(
            col("other").alias("word"),
            struct((-col("n")).alias("rarity"), "word").alias("near"),
        ),
    )
    neighbours_df = find_one_edit_pairs(vocabulary_df, task_words).select(
        inline(both_directions)
    )
    summary_df = neighbours_df.groupBy("word").agg(
        count("*").alias("n_near"), F.min("near").alias("best")
    )
    best_form = when(-col("best.rarity") >= col("n") * min_frequency_ratio, col("best"))
    forms_df = vocabulary_df.join(summary_df, "word", "left").withColumns(
        {
            "form": best_form["word"],
            "form_n": -best_form["rarity"],
            "n_near": zeroifnull("n_near"),
        }
    )
    return _with_roots(materialize(forms_df.drop("best"))).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    vocabulary_df: DataFrame, task_words: int = 40_000
) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once, as ``word``, ``n``, ``other`` and ``other_n``.

    Each task processes partitions totalling about ``task_words`` words.
    """
    # Words are compared at equal and adjacent lengths, so ``span`` is a word's length or one less.
    span = explode(array(length("word"), length("word") - 1)).alias("span")
    entries = vocabulary_df.select("word", "n", col("word").alias("rest"), span).filter(
        col("span") >= 0
    )
    entries = entries.withColumn("start", col("span").cast("string"))
    leaf_dfs = []
    total_entries = 0
    while True:
        split_df = _split_entries(entries)
        sizes_df = (
            split_df.groupBy("start")
            .agg(count("*").alias("size"))
            .filter(col("size") > 1)
        )
        needs_split = (col("span") > _MAX_DEPTH) | (
            (col("size") > task_words) & (col("span") > 1)
        )
        candidates_df = (
            lookup_join(split_df, sizes_df, "start", "inner")
            .withColumn("is_unwieldy", needs_split)
            .drop("size")
        )
        candidates_df, metrics = materialize_with_metrics(
            candidates_df, entries=count("*"), unwieldy=count_if("is_unwieldy")
        )
        leaf_dfs.append(candidates_df.filter(~col("is_unwieldy")))
        entries = candidates_df.filter("is_unwieldy")
        total_entries = total_entries + metrics["entries"] - metrics["unwieldy"]
        if not metrics["unwieldy"]:
            break
    num_tasks = max(
        total_entries // task_words + 1,
        vocabulary_df.sparkSession.sparkContext.defaultParallelism,
    )
    assigned_df = reduce(DataFrame.union, leaf_dfs).withColumn(
        "task", pmod(xxhash64("start"), lit(num_tasks))
    )
    # This stage is CPU-heavy despite its small input, so AQE must not coalesce the partitions.
    by_task = assigned_df.repartition(num_tasks, "task").groupBy("task")
    return by_task.applyInArrow(
        _find_accepted_pairs, "word string, n long, other string, other_n long"
    ).distinct()


def _split_entries(entries: DataFrame) -> DataFrame:
    """Emit two rows per entry, moving either the first or the second half of ``rest`` into the key ``start``."""
    rest, span = col("rest"), col("span")
    head_length = shiftright(span, 1)
    tail_length = span - head_length
    halves = (
        struct(
            concat("start", lit(marker), key_part).alias("start"),
            remainder.alias("rest"),
            new_span.alias("span"),
        )
        for marker, key_part, remainder, new_span in (
            (
                ">",
                F.left(rest, head_length),
                substr(rest, head_length + 1),
                tail_length,
            ),
            (
                "<",
                F.right(rest, tail_length),
                F.left(rest, length(rest) - tail_length),
                head_length,
            ),
        )
    )
    return entries.select("word", "n", inline(array(*halves)))


def _find_accepted_pairs(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by([("start", "ascending"), ("rest", "ascending")])
    partitions = (
        entries["start"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    code_points = np.frombuffer(
        "".join(entries["rest"].to_numpy()).encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(entries["rest"]).to_numpy()
    left, right = Acceptor.minimal(
        partitions, code_points, arrays.lengths_to_offsets(lengths)
    ).near_pairs()
    # Skip pairs where both words are longer than ``span``; they are also found in the partitions for their own length.
    matches_span = lengths[left] == entries["span"].to_numpy()[left]
    pair_columns = (
        entries[name].take(side[matches_span])
        for side in (left, right)
        for name in ("word", "n")
    )
    return pa.table(list(pair_columns), ["word", "n", "other", "other_n"])


def _with_roots(forms_df: DataFrame) -> DataFrame:
    """Add ``root`` by pointer doubling. Counts grow geometrically along a chain, so few iterations are needed."""
    pointers_df = forms_df.select("word", col("form").alias("root")).dropna()
    while True:
        next_hop_df = pointers_df.select(
            col("word").alias("root"), col("root").alias("onward")
        )
        joined_df, metrics = materialize_with_metrics(
            lookup_join(pointers_df, next_hop_df, "root"), words=count("onward")
        )
        pointers_df = joined_df.select("word", coalesce("onward", "root").alias("root"))
        if not metrics["words"]:
            return forms_df.join(pointers_df, "word", "left").withColumn(
                "root", coalesce("root", "word")
            )
