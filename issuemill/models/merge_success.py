"""Predict the probability that a user's contribution to an issue gets merged."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    lit,
    pmod,
    zeroifnull,
)

from issuemill.domain import DEFAULT_SEED
from issuemill.functions.hashing import draw
from issuemill.operators.keyed import repartition_deterministically, lookup_join
from issuemill.operators.points import completions
from issuemill.operators.running import count_prior_events
from issuemill.sources import folders
from issuemill.sources.scratch import materialize, materialize_with_count

log = logging.getLogger(__name__)

FEATURES = ("skill_level", "prior_merged", "difficulty", "language", "language_match")

# Fallback prediction when no model has been trained.
DEFAULT_PROBABILITY = 0.75

MAX_CATEGORIES = 100_000

_FOLDS = 32


def build_training_table(
    enrollments: DataFrame, users: DataFrame, issues: DataFrame
) -> DataFrame:
    """Return one row per finished enrollment, with its ``merged`` label and features as of enrollment time."""
    finished = enrollments.filter(
        col("status").isin("completed", "dropped", "stale")
    ).dropna(subset=["enrolled_at"])
    attempts = finished.withColumnRenamed("id", "enrollment_id").withColumn(
        "merged", col("status") == "completed"
    )
    successes = completions(enrollments).select(
        "user_id", col("completed_at").alias("enrolled_at")
    )
    with_counts = count_prior_events(
        attempts, successes, "user_id", "enrolled_at", "earlier"
    )
    # A completion dated before its own enrollment must not count as prior experience.
    is_self_counted = col("merged") & (col("completed_at") < col("enrolled_at"))
    with_history = with_counts.withColumn(
        "prior_merged", col("earlier") - zeroifnull(is_self_counted.cast("int"))
    )
    return _with_user_issue_features(with_history, users, issues).select(
        "enrollment_id", "user_id", "issue_id", *FEATURES, "merged"
    )


def with_current_features(
    pairs: DataFrame, enrollments: DataFrame, users: DataFrame, issues: DataFrame
) -> DataFrame:
    """Add ``FEATURES`` to (``user_id``, ``issue_id``) pairs, counting all of the user's completions to date."""
    counts = (
        completions(enrollments)
        .groupBy("user_id")
        .agg(count("*").alias("prior_merged"))
    )
    return _with_user_issue_features(
        lookup_join(pairs, counts, "user_id").fillna({"prior_merged": 0}), users, issues
    )


def fit_forest(
    train: DataFrame, trees: int = 100, depth: int = 6, seed: int = DEFAULT_SEED
) -> PipelineModel | None:
    """Fit a random forest on the output of ``build_training_table``, or return None if it is empty.

    The features have low cardinality, so duplicate rows are collapsed into one row weighted by its count.
    Rows are first hashed into ``_FOLDS`` buckets so that bootstrap samples still vary between trees.
    Every observed category is one-hot encoded; more than ``MAX_CATEGORIES`` raises a ValueError.
    """
    fold = pmod(draw(seed, "fold", "enrollment_id"), lit(_FOLDS)).alias("fold")
    label = col("merged").cast("double").alias("label")
    weighted_df, row_count = materialize_with_count(
        train.groupBy(*FEATURES, label, fold).count()
    )
    if row_count == 0:
        return None
    features_df = materialize(
        _with_categorical_features(
            repartition_deterministically(
                weighted_df, [*FEATURES, "label", "fold"], row_count
            )
        )
    )
    categories_df = (
        features_df.select(explode("categories")).distinct().limit(MAX_CATEGORIES + 1)
    )
    if (
        len(categories := sorted(categories_df.toArrow()["col"].to_pylist()))
        > MAX_CATEGORIES
    ):
        raise ValueError(
            f"The features have over {MAX_CATEGORIES} distinct values; clean the issues' languages first"
        )
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=10,
        seed=seed,
        weightCol="count",
        probabilityCol="chances",
    )
    stages = [
        CountVectorizerModel.from_vocabulary(categories, "categories", "indicators"),
        VectorAssembler(inputCols=["prior_merged", "indicators"], outputCol="features"),
        forest,
    ]
    # Copying drops the training summary, which references the session and would be serialized with every task.
    return Pipeline(stages=stages).fit(features_df).copy()


def load_forest(spark: SparkSession, model_dir: str) -> PipelineModel | None:
    """Load the latest model published in ``model_dir``, or return None if there is none."""
    path = folders.current_version(spark, model_dir)
    return None if path is None else PipelineModel.load(f"{path}/forest")


def with_probability(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the predicted merge ``probability`` to a DataFrame with the ``FEATURES`` columns."""
    if model is None:
        log.warning(
            "No merge success model has been saved; every probability is %s",
            DEFAULT_PROBABILITY,
        )
        return df.withColumn("probability", lit(DEFAULT_PROBABILITY))
    # A forest trained without positive examples has only one class.
    probability = zeroifnull(get(vector_to_array("chances"), 1))
    return model.transform(_with_categorical_features(df)).select(
        *df.columns, probability.alias("probability")
    )


def _with_user_issue_features(
    pairs: DataFrame, users: DataFrame, issues: DataFrame
) -> DataFrame:
    user_features = users.select(
        col("id").alias("user_id"), "skill_level", "primary_language"
    )
    issue_features = issues.select(
        col("id").alias("issue_id"), "difficulty", "language"
    ).fillna({"difficulty": "unknown"})
    is_match = coalesce(
        (col("language") != "") & (col("language") == col("primary_language")),
        lit(False),
    )
    joined = lookup_join(
        lookup_join(pairs, user_features, "user_id", "inner"),
        issue_features,
        "issue_id",
        "inner",
    )
    return joined.withColumn("language_match", is_match).drop("primary_language")


def _with_categorical_features(df: DataFrame) -> DataFrame:
    """Encode each categorical feature as a 'name=value' token, or just 'name' if it is null."""
    tokens = (
        concat_ws("=", lit(name), col(name).cast("string"))
        for name in FEATURES
        if name != "prior_merged"
    )
    return df.withColumn("categories", array(*tokens))
