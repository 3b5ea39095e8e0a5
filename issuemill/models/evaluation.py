"""Evaluation metrics for rows with a true ``label``, a ``predicted`` label and per-label probabilities."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from issuemill.operators.reports import build_summary_table
from issuemill.operators.terms import LABELS

TARGET_ACCURACY = 0.8

# Probabilities are clipped to this minimum when computing log loss.
MIN_PROBABILITY = 1e-15

_COUNT_COLUMNS = ("support", "predicted_rows", "correct_rows")
_METRIC_COLUMNS = ("precision", "recall", "f1")


def probability_column(label: str) -> str:
    return f"p_{label.lower()}"


def held_out(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.filter(col("split") == "test")


def compute_overall_metrics(
    predictions_df: DataFrame,
    labels: Sequence[str] = LABELS,
    target_accuracy: float = TARGET_ACCURACY,
) -> DataFrame:
    """Return a single row with the row count, log loss, accuracy and whether the accuracy target is met."""
    true_label_probability = coalesce(
        *(
            when(col("label") == label, col(probability_column(label)))
            for label in labels
        )
    )
    accuracy = avg((col("predicted") == col("label")).cast("int"))
    return predictions_df.agg(
        count("*").alias("test_rows"),
        avg(-log(greatest(true_label_probability, lit(MIN_PROBABILITY)))).alias(
            "log_loss"
        ),
        accuracy.alias("accuracy"),
        coalesce(accuracy >= target_accuracy, lit(False)).alias("target_met"),
    )


def confusion_matrix(
    predictions_df: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Count rows per (true, predicted) label pair, including zero counts, along with each true label's support."""
    cells = (
        {
            "true_label": true_label,
            "predicted_label": predicted_label,
            "issue_rows": count_if(
                (col("label") == true_label) & (col("predicted") == predicted_label)
            ),
            "support": count_if(col("label") == true_label),
        }
        for true_label, predicted_label in product(labels, labels)
    )
    return build_summary_table(predictions_df, cells)


def class_report(
    predictions_df: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Compute precision, recall and F1 per label, then their 'macro avg' and 'weighted avg'. Undefined metrics are 0."""
    class_metrics = [_build_class_metrics(label) for label in labels]
    totals = {
        name: sum(metrics[name] for metrics in class_metrics) for name in _COUNT_COLUMNS
    }
    macro_avg = {
        name: sum(metrics[name] for metrics in class_metrics) / len(class_metrics)
        for name in _METRIC_COLUMNS
    }
    weighted_avg = {
        name: _safe_divide(
            sum(metrics[name] * metrics["support"] for metrics in class_metrics),
            totals["support"],
        )
        for name in _METRIC_COLUMNS
    }
    averages = [
        {"label": "macro avg", **totals, **macro_avg},
        {"label": "weighted avg", **totals, **weighted_avg},
    ]
    return build_summary_table(predictions_df, class_metrics + averages)


def _build_class_metrics(label: str) -> dict[str, Column | str]:
    is_actual = col("label") == label
    is_predicted = col("predicted") == label
    support = count_if(is_actual)
    predicted_positives = count_if(is_predicted)
    true_positives = count_if(is_actual & is_predicted)
    return {
        "label": label,
        "support": support,
        "predicted_rows": predicted_positives,
        "correct_rows": true_positives,
        "precision": _safe_divide(true_positives, predicted_positives),
        "recall": _safe_divide(true_positives, support),
        "f1": _safe_divide(2 * true_positives, support + predicted_positives),
    }


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return zeroifnull(try_divide(numerator, denominator))
