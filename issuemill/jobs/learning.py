"""Jobs that train, evaluate and save models. A model folder always holds either one complete model or none."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from issuemill.domain import DEFAULT_SEED
from issuemill.jobs import corpus as corpus_jobs
from issuemill.jobs.outcome import JobResult, log, report_result
from issuemill.models import difficulty, evaluation, merge_success
from issuemill.models.boosting import BoostingSettings, TextClassifier
from issuemill.operators import terms
from issuemill.operators.reports import build_summary_table
from issuemill.operators.sampling import stratified_split
from issuemill.sources import folders
from issuemill.sources.csv_files import write_csv
from issuemill.sources.scratch import materialize, materialize_with_metrics


def report_unknown_labels(corpus: DataFrame, output_path: str) -> JobResult:
    """Write the unknown labels that training skips to CSV with their row counts, and warn if there are any."""
    unknown_labels, totals = materialize_with_metrics(
        terms.count_unknown_labels(corpus),
        labels=count("*"),
        skipped_rows=zeroifnull(F.sum("label_rows")),
    )
    report = {"path": write_csv(unknown_labels, output_path), **totals}
    if report["labels"]:
        log.warning(
            "%(skipped_rows)d rows have one of the %(labels)d unknown labels listed in %(path)s",
            report,
        )
    return JobResult(unknown_labels, report)


def save_vocabulary(
    documents: DataFrame,
    folder: str,
    rules: terms.VocabularyRules = terms.VocabularyRules(),
) -> JobResult:
    """Fit a vocabulary on the training documents and save it as Parquet for use on unseen text."""
    return JobResult(
        folders.publish_parquet(
            terms.fit_vocabulary(materialize(documents), "row_no", rules), folder
        )
    )


def train_difficulty_classifier(
    clean_corpus: DataFrame,
    model_folder: str,
    settings: BoostingSettings = BoostingSettings(),
) -> JobResult:
    """Train and publish the text classifier on a clean corpus. The result has a prediction per non-synthetic row."""
    return publish_classifier(
        difficulty.train_on_corpus(clean_corpus, settings), model_folder
    )


def train_archive_classifier(
    training_set: DataFrame,
    model_folder: str,
    settings: BoostingSettings = BoostingSettings(),
) -> JobResult:
    """Train and publish a classifier on the prepared archive labels. The result has a prediction per row."""
    result = publish_classifier(
        difficulty.train_on_archive(training_set, settings), model_folder
    )
    return JobResult(
        result.rows.withColumnsRenamed({"row_no": "event_id", "label": "difficulty"}),
        result.report,
    )


def classify_issues(issues: DataFrame, model_folder: str) -> JobResult:
    """Predict each issue's difficulty with the saved classifier, falling back to the default if none is saved."""
    classified = difficulty.classify_issues(
        issues, TextClassifier.load(issues.sparkSession, model_folder)
    )
    renamed = classified.withColumnsRenamed(
        {"id": "issue_id", "difficulty": "stored_difficulty"}
    )
    return JobResult(
        renamed.select("issue_id", "stored_difficulty", "predicted", "is_fallback")
    )


def retrain_classifier(
    corpus: DataFrame,
    pages: DataFrame,
    corpus_folder: str,
    model_folder: str,
    settings: BoostingSettings = BoostingSettings(),
) -> JobResult:
    """Extend the corpus from saved pages, clean and write it, then retrain and replace the saved classifier.

    The result contains row counts per label, including how many test rows the reloaded model predicts correctly.
    """
    new_rows = materialize(corpus_jobs.build_incremental_rows(pages, corpus))
    cleaned = corpus_jobs.clean_corpus(corpus.unionByName(new_rows), corpus_folder).rows
    splits = train_difficulty_classifier(cleaned, model_folder, settings).rows.select(
        "row_no", "label", "split"
    )
    test_df = cleaned.join(evaluation.held_out(splits), "row_no", "left_semi")
    predictions = difficulty.classify_issues(
        test_df, TextClassifier.load(corpus.sparkSession, model_folder), "body"
    )
    joined = splits.join(predictions.select("row_no", "predicted"), "row_no", "left")
    joined = joined.join(
        new_rows.select("row_no", lit(True).alias("is_added")), "row_no", "left"
    )

    def build_label_metrics(label: str) -> dict[str, Column | str]:
        has_label = col("label") == label
        return {
            "label": label,
            "corpus_rows": count_if(has_label),
            "added_rows": count_if(has_label & col("is_added")),
            "test_rows": count_if(has_label & (col("split") == "test")),
            "correct_rows": count_if(has_label & (col("predicted") == label)),
        }

    return JobResult(
        build_summary_table(joined, map(build_label_metrics, terms.LABELS))
    )


def train_merge_success(
    dataset: DataFrame, model_folder: str, seed: int = DEFAULT_SEED
) -> JobResult:
    """Train, evaluate and publish the random forest on an 80/20 split of ``merge_success.build_training_table``."""
    split_df = materialize(
        stratified_split(materialize(dataset), "merged", "enrollment_id", seed=seed)
    )
    model = merge_success.fit_forest(
        split_df.filter(col("split") == "train"), seed=seed
    )
    scored = merge_success.with_probability(split_df, model).select(
        "enrollment_id", "merged", "split", "probability"
    )
    if model is None:
        return _skipped_training_result(scored)
    with folders.new_version(dataset.sparkSession, model_folder) as path:
        model.save(f"{path}/forest")
    test_df = evaluation.held_out(scored).withColumn(
        "label", col("merged").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        test_df
    )
    return report_result(
        "train_merge_success", scored, {"path": path, "area_under_roc": auc}
    )


def publish_classifier(
    training_result: difficulty.TrainingResult, model_folder: str
) -> JobResult:
    """Evaluate a classifier on its test split and publish it with its classification report and confusion matrix."""
    predictions = materialize(training_result.predictions())
    classifier = training_result.classifier
    if not classifier.boosters:
        return _skipped_training_result(predictions)
    test_df = evaluation.held_out(predictions)
    scores = (
        evaluation.compute_overall_metrics(test_df, classifier.labels).first().asDict()
    )
    with folders.new_version(predictions.sparkSession, model_folder) as path:
        classifier.write(path)
        evaluation.class_report(test_df, classifier.labels).write.json(
            f"{path}/class_report"
        )
        evaluation.confusion_matrix(test_df, classifier.labels).write.json(
            f"{path}/confusion_matrix"
        )
    if not scores["target_met"]:
        log.warning(
            "The held-out accuracy is %s, not the %s aimed for",
            scores["accuracy"],
            evaluation.TARGET_ACCURACY,
        )
    counts = {
        "train_rows": training_result.real_counts,
        "balanced_rows": training_result.balanced_counts,
        "fitted_rows": training_result.fitted_counts,
    }
    return report_result(
        "publish_classifier", predictions, {"path": path, **counts, **scores}
    )


def _skipped_training_result(empty_df: DataFrame) -> JobResult:
    log.warning(
        "There are no labelled rows to train on; any model that was saved before stays in use"
    )
    return JobResult(empty_df)
