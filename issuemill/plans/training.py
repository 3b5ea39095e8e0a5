"""Training sets and the shared difficulty classifier for the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, struct, to_json, xxhash64

from issuemill.jobs.learning import publish_classifier
from issuemill.models import difficulty
from issuemill.models.boosting import BoostingSettings
from issuemill.operators import archive, cleaning, preparation
from issuemill.plans.context import table
from issuemill.sources.csv_files import simulate_csv_round_trip
from issuemill.sources.scratch import scratch_folder

DEFAULTS = BoostingSettings()


@dataclass(frozen=True)
class SavedClassifier:
    """A training result, the published model's directory, and predictions for all non-synthetic rows."""

    training: difficulty.TrainingResult
    folder: str
    predictions: DataFrame


def archive_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive training set without writing the intermediate CSV export."""
    export = simulate_csv_round_trip(
        archive.label_archive(table(spark, data_dir, "archive_events"))
    )
    return preparation.build_training_set(preparation.screen_export(export))


def saved_classifier(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> SavedClassifier:
    """Return the difficulty classifier trained on the corpus in ``data_dir``.

    The model is trained and saved on first use in a session, then cached until the corpus or
    settings change, so evaluation and inference queries all use the same model.
    """
    checksum = (
        table(spark, data_dir, "labeled_issues")
        .agg(bit_xor(xxhash64(to_json(struct("*")))))
        .first()[0]
    )
    return _train_and_save(spark, data_dir, checksum, settings)


@lru_cache(maxsize=1)
def _train_and_save(
    spark: SparkSession, data_dir: str, _checksum: int, settings: BoostingSettings
) -> SavedClassifier:
    training = difficulty.train_on_corpus(
        cleaning.clean_corpus(table(spark, data_dir, "labeled_issues")), settings
    )
    model_dir = scratch_folder(spark, "classifier")
    return SavedClassifier(
        training, model_dir, publish_classifier(training, model_dir).rows
    )
