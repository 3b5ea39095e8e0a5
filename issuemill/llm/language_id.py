"""Language identification using one character language model per language.

Each text is assigned the language whose model gives the lowest cross-entropy (bits per character).
The text is rejected if that entropy is far above what is typical for the language. The rejection
threshold is calibrated on labelled texts held out from a separate calibration (``trial``) model.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    create_map,
    element_at,
    greatest,
    inline,
    lit,
    pmod,
    sha2,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from issuemill.llm import arrays
from issuemill.llm.columns import limit_arrow_batches, named, text_or_empty
from issuemill.llm.kneser_ney import (
    CharacterModel,
    PartitionedModels,
    fit_kneser_ney,
    iter_ngram_blocks,
)
from issuemill.operators.keyed import lookup_join
from issuemill.sources.scratch import materialize, materialize_with_metrics

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
# Text length at which sampling noise and writing style contribute equally to the variance of entropy.
_SHORT_TEXT_CHARS = 200
# Surprisal is rounded to multiples of this value so that sums do not depend on how texts are batched.
_BITS_RESOLUTION = 2.0**-20
# Initial hash table size for a block's distinct n-grams, used instead of the block length. It grows as needed.
_MAX_COMMON_NGRAMS = 1 << 16
_COUNT_COLUMNS = ("uses", "trial_uses")
_BEST_LANGUAGE_SCHEMA = (
    "struct<lang: string, entropy: double, probability: double, characters: long>"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, typical entropies and rejection margins for long texts, in bits per character."""

    models: PartitionedModels
    typical_bits: Mapping[str, float]
    margins: Mapping[str, float]


def train_identifier(
    labelled: DataFrame,
    false_rejections: float = 0.001,
    least_margin: float = 0.5,
    part_entries: int = 4_000_000,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row that has a non-null ``lang`` and at least one letter.

    Margins target a per-language false rejection rate of at most about ``false_rejections``, and are never
    below ``least_margin`` bits. Texts are not deduplicated and n-grams are not pruned.
    Models are fitted in Spark and sent to tasks as arrays, in partitions of about ``part_entries`` entries.
    This bounds task memory without affecting the result, but each partition requires one scan of the texts.
    """
    limit_arrow_batches(labelled.sparkSession)
    # Duplicate texts hash to the same fold, so holdout texts cannot leak into the calibration models.
    is_holdout = (pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0).alias(
        "held_back"
    )
    examples = labelled.where(col("lang").isNotNull() & has_letter()).select(
        "lang", "text", is_holdout
    )
    counts = examples.mapInArrow(
        _count_ngrams, "lang string, gram long, uses long, trial_uses long"
    )
    counts = counts.groupBy("lang", "gram").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    count_structs = (
        struct(lit(name == "trial_uses").alias("trial"), col(name).alias("uses"))
        for name in _COUNT_COLUMNS
    )
    counts = materialize(
        counts.select("lang", "gram", inline(array(*count_structs))).where(
            col("uses") > 0
        )
    )
    entries, metrics = materialize_with_metrics(
        fit_kneser_ney(counts, ["trial", "lang"]),
        size=count_if(~col("trial")),
        languages=collect_set("lang"),
        tried=collect_set(when(col("trial"), col("lang"))),
    )
    num_partitions = metrics["size"] // part_entries + 1
    models = PartitionedModels(
        entries.where("NOT trial"), sorted(metrics["languages"]), num_partitions
    )
    calibration_models = PartitionedModels(
        entries.where("trial"), sorted(metrics["tried"]), num_partitions
    )

    typical_bits, margins = {}, {}
    for lang, histogram in _entropy_histogram(
        examples.where("held_back"), calibration_models
    ).groupby("lang"):
        quantile_kwargs = {"weights": histogram["count"], "method": "inverted_cdf"}
        typical_bits[lang] = float(
            np.quantile(histogram["entropy"], 0.5, **quantile_kwargs)
        )
        excess = (histogram["entropy"] - typical_bits[lang]) / histogram["leeway"]
        margins[lang] = max(
            float(np.quantile(excess, 1 - false_rejections, **quantile_kwargs)),
            least_margin,
        )
    return LanguageIdentifier(models, typical_bits, margins)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, ``entropy`` (bits per character), ``score`` and ``rejected``, based only on each ``text``.

    The score ranges from 0 to 1 and is the language's probability among the trained languages times a
    goodness-of-fit factor. That factor is 1 up to the typical entropy and 0.5 at the margin, beyond which
    the text is rejected; a language without calibration data never rejects. Ties are broken by language
    name, ascending. A text that is null or has no letters is labelled ``und``, scored 0 and rejected,
    as is every text if no language was trained.

    All rows and other columns are preserved; existing columns with the four output names are overwritten.
    Empty input gives empty output. Texts are never truncated: a task needs a few times a text's size in memory.
    """
    limit_arrow_batches(docs.sparkSession)
    # Store the intermediate struct in a column that is overwritten anyway, to avoid name collisions.
    best = col("score")
    typical, margin = (
        _lookup_by_language(values, best["lang"])
        for values in (identifier.typical_bits, identifier.margins)
    )
    excess_ratio = greatest(
        (best["entropy"] - typical)
        / (margin * _entropy_margin_scale(best["characters"])),
        lit(0.0),
    )
    return _with_best_language(docs, "score", identifier.models).withColumns(
        {
            "lang_pred": coalesce(best["lang"], lit(UNDETERMINED)),
            "entropy": best["entropy"],
            "score": coalesce(
                best["probability"] * F.pow(0.5, excess_ratio * excess_ratio), lit(0.0)
            ),
            "rejected": best["lang"].isNull() | (excess_ratio > 1),
        }
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            batch.select(["lang", "held_back"])
            .to_pandas()
            .groupby(["lang", "held_back"])
        )
        for (lang, is_holdout), row_indices in groups.indices.items():
            for ngrams, _ in iter_ngram_blocks(batch["text"].take(row_indices)):
                unique_ngrams, counts = pc.value_counts(ngrams.view(np.int64)).flatten()
                train_counts = pc.multiply(counts, int(not is_holdout))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "gram": unique_ngrams,
                        "uses": counts,
                        "trial_uses": train_counts,
                    }
                )


def _entropy_histogram(labelled: DataFrame, models: PartitionedModels) -> pd.DataFrame:
    """Count correctly classified texts by language, rounded entropy and rounded margin scale (``leeway``)."""
    scored = _with_best_language(labelled, "best", models).select(
        col("lang").alias("label"), "best.*"
    )
    bins = F.round("entropy", 2).alias("entropy"), F.round(
        _entropy_margin_scale(col("characters")), 1
    ).alias("leeway")
    histogram = scored.groupBy("lang", *bins).agg(
        count_if(col("lang") == col("label")).alias("count")
    )
    return histogram.where(col("count") > 0).toArrow().to_pandas()


def _with_best_language(
    docs: DataFrame, output_column: str, models: PartitionedModels
) -> DataFrame:
    """Add a struct with the lowest cross-entropy language and its statistics, or null for a text with no letters."""
    if not models.languages:
        return docs.withColumn(output_column, lit(None).cast(_BEST_LANGUAGE_SCHEMA))
    scored = docs.withColumn(output_column, _surprisal(models.part(0)))
    bits = col(output_column)["bits"]
    columns = list(map(named, scored.columns))
    # Each remaining model partition scores the texts map-side, so only the partial sums are shuffled.
    digest_column, partials_column = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("digest", "bits")
    )
    partial_sums = [
        materialize(
            docs.select(
                _text_digest(),
                lit(partition_id),
                _surprisal(models.part(partition_id))["bits"],
            ).distinct()
        )
        for partition_id in range(1, models.parts)
    ]
    if partial_sums:
        by_text = (
            reduce(DataFrame.union, partial_sums)
            .toDF(digest_column, "part", "bits")
            .groupBy(digest_column)
        )
        partials_by_text = by_text.agg(collect_list("bits").alias(partials_column))
        scored = lookup_join(
            scored.withColumn(digest_column, _text_digest()),
            partials_by_text,
            digest_column,
        )
        bits = aggregate(
            partials_column,
            bits,
            lambda acc, x: zip_with(acc, x, lambda left, right: left + right),
        )

    char_count = col(output_column)["characters"]
    scored = scored.withColumn(output_column, struct(bits.alias("bits"), char_count))
    bits = col(output_column)["bits"]
    min_bits = array_min(bits)
    best = struct(
        element_at(
            lit(list(models.languages)), array_position(bits, min_bits).cast("int")
        ),
        min_bits / char_count,
        1 / aggregate(bits, lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)),
        char_count,
    )
    return scored.withColumn(
        output_column, when(char_count > 0, best.cast(_BEST_LANGUAGE_SCHEMA))
    ).select(columns)


def _surprisal(models: Sequence[CharacterModel]) -> Column:
    """Return a struct of the text's total surprisal per model partition (``bits``) and its length (``characters``)."""

    @arrow_udf("struct<bits: array<double>, characters: long>")
    def compute_surprisal(texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), len(models)))
        char_counts = np.zeros(len(texts), np.int64)
        for ngrams, offsets in iter_ngram_blocks(texts):
            codes, uniques = pd.factorize(ngrams, size_hint=_MAX_COMMON_NGRAMS)
            char_counts += np.diff(offsets)
            for total, model in zip(bits.T, models):
                total += arrays.row_sums(
                    (
                        np.round(model.bits(uniques) / _BITS_RESOLUTION)
                        * _BITS_RESOLUTION
                    )[codes],
                    offsets,
                )
        bits_per_text = arrays.pack_lists(
            bits.ravel(), np.arange(len(texts) + 1) * len(models)
        )
        return pa.StructArray.from_arrays(
            [bits_per_text, char_counts], ["bits", "characters"]
        )

    return compute_surprisal(when(has_letter(), col("text")))


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _entropy_margin_scale(char_count: Column) -> Column:
    """Return the standard deviation of entropy at this text length, relative to that of a long text."""
    return sqrt(1 + try_divide(lit(_SHORT_TEXT_CHARS), char_count))


def _lookup_by_language(values: Mapping[str, float], language: Column) -> Column:
    lookup_map = create_map(
        *(lit(item) for entry in values.items() for item in entry)
    ).cast("map<string, double>")
    return try_element_at(lookup_map, language)
