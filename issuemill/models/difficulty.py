"""Classifiers that label issues as beginner, intermediate or advanced."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from issuemill.domain import TIERS
from issuemill.models.boosting import (
    BoostingSettings,
    TextClassifier,
    fit_boosters,
    fitted_examples,
    fitting_rows,
)
from issuemill.models.features import build_feature_stages, with_term_vectors
from issuemill.operators import oversampling, terms
from issuemill.operators.neighbours import nearest_neighbours
from issuemill.operators.sampling import stratified_split
from issuemill.sources.scratch import materialize

log = logging.getLogger(__name__)

# Default prediction when there is no text or no model.
FALLBACK_LABEL = "Beginner"

# Numeric features for the archive classifier. Resolver attributes are excluded to avoid label leakage.
ARCHIVE_FEATURES = (
    "title_char_count",
    "description_char_count",
    "code_block_count",
    "linked_issue_count",
    "comment_count",
    "days_open",
)

_EXAMPLE_COLUMNS = ["row_no", "is_synthetic", "label"]


@dataclass(frozen=True)
class TrainingResult:
    """A fitted classifier and its non-synthetic rows, with their ``split`` and ``features``.

    The counts are training rows per label: before balancing, after balancing, and in the sample used for fitting.
    """

    classifier: TextClassifier
    rows: DataFrame
    real_counts: dict[str, int]
    balanced_counts: dict[str, int]
    fitted_counts: dict[str, int]

    def predictions(self) -> DataFrame:
        return self.classifier.predict_features(self.rows)


def train_on_corpus(
    clean_corpus_df: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> TrainingResult:
    """Train a text-only classifier on the tag-based labels, oversampling the minority classes."""
    return _train_model(
        terms.build_training_rows(clean_corpus_df).drop("label_code"),
        terms.LABELS,
        (),
        settings,
        balance=True,
    )


def train_on_archive(
    training_df: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> TrainingResult:
    """Train on the experience-based labels using the full text and numeric features; ``row_no`` is the event id."""
    documents_df = terms.with_model_text(
        training_df, "description", body_chars=None
    ).select(
        col("event_id").alias("row_no"),
        col("difficulty").alias("label"),
        "text",
        *ARCHIVE_FEATURES,
    )
    return _train_model(documents_df, TIERS, ARCHIVE_FEATURES, settings, balance=False)


def classify_issues(
    issues_df: DataFrame,
    classifier: TextClassifier | None,
    body_column: str = "description",
) -> DataFrame:
    """Add each issue's ``predicted`` difficulty; ``is_fallback`` flags rows that received the default label."""
    if classifier is None:
        log.warning(
            "No difficulty classifier has been saved; every issue is classified as %s",
            FALLBACK_LABEL,
        )
        return issues_df.withColumns(
            {"predicted": lit(FALLBACK_LABEL), "is_fallback": lit(True)}
        )
    predictions_df = classifier.predict(
        terms.with_model_text(issues_df, body_column)
    ).withColumn("is_fallback", col("text") == "")
    predicted = when(col("is_fallback"), FALLBACK_LABEL).otherwise(col("predicted"))
    return predictions_df.select(
        *issues_df.columns, predicted.alias("predicted"), "is_fallback"
    )


def _train_model(
    documents_df: DataFrame,
    labels: Sequence[str],
    numeric_columns: Sequence[str],
    settings: BoostingSettings,
    balance: bool,
) -> TrainingResult:
    """Split the documents, then fit the vocabulary, oversample and train the trees on the 'train' split only."""
    is_train = col("split") == "train"
    split_df = stratified_split(
        materialize(documents_df), "label", "row_no", seed=settings.seed
    )
    documents_df = materialize(split_df.drop("label_test_rows"))
    real_counts = oversampling.label_sizes(documents_df.filter(is_train))
    stages = build_feature_stages(
        terms.fit_vocabulary(documents_df.filter(is_train), "row_no"), numeric_columns
    )
    features_df = materialize(
        PipelineModel(stages).transform(documents_df).drop("text")
    )
    if not real_counts:
        return TrainingResult(
            TextClassifier.of(stages, labels, []), features_df, {}, {}, {}
        )

    # Sample by key first, so that only the synthetic examples used for fitting need to be generated.
    real_df = features_df.filter(is_train).withColumn("is_synthetic", lit(False))
    synthetic_counts = oversampling.shortfalls(real_counts) if balance else {}
    minority_df = with_term_vectors(
        real_df.filter(col("label").isin(list(synthetic_counts)))
    )
    base_samples_df = oversampling.draw_bases(
        minority_df, synthetic_counts, settings.seed
    )
    base_samples_df = base_samples_df.withColumns(
        {"row_no": col("sample_no"), "is_synthetic": lit(True)}
    )
    balanced_df = real_df.select(_EXAMPLE_COLUMNS).union(
        base_samples_df.select(_EXAMPLE_COLUMNS)
    )
    balanced_counts = oversampling.label_sizes(balanced_df)
    sampled_keys_df = fitted_examples(
        balanced_df, sum(balanced_counts.values()), settings
    )

    examples_df = real_df.join(sampled_keys_df, _EXAMPLE_COLUMNS, "left_semi").select(
        *_EXAMPLE_COLUMNS, "features"
    )
    if balanced_counts != real_counts:
        synthetic_df = _generate_synthetic_samples(
            materialize(
                base_samples_df.join(sampled_keys_df, _EXAMPLE_COLUMNS, "left_semi")
            ),
            minority_df,
            settings.seed,
        )
        features = stages[-1].vector(col("term_indexes"), col("weights"))
        examples_df = examples_df.union(
            synthetic_df.select(*_EXAMPLE_COLUMNS, features)
        )
    fitted_counts = oversampling.label_sizes(sampled_keys_df)
    training_df = fitting_rows(
        examples_df, _EXAMPLE_COLUMNS, sum(fitted_counts.values()), stages[-1].width()
    )
    boosters = fit_boosters(training_df, labels, settings)
    return TrainingResult(
        TextClassifier.of(stages, labels, boosters),
        features_df,
        real_counts,
        balanced_counts,
        fitted_counts,
    )


def _generate_synthetic_samples(
    base_samples_df: DataFrame, vectors_df: DataFrame, seed: int
) -> DataFrame:
    """Interpolate synthetic examples. The number of base rows is bounded, so exact neighbour search is linear."""
    base_keys_df = base_samples_df.select(col("base_row_no").alias("row_no"))
    return oversampling.interpolate(
        base_samples_df,
        nearest_neighbours(vectors_df, of=base_keys_df),
        vectors_df,
        seed,
    )
