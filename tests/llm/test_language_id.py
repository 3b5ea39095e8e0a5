"""Tests that the character n-gram models are normalized and correctly classify or reject held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from issuemill.llm import kneser_ney, language_id, queries
from tests.builders import make_df, collect_tuples
from tests.comparison import executed_plan
from tests.llm.corpora import (
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"
# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ta ri no ke su mal pen dor", "bb": "ta ri gu él ço wy shi bra"}


def extract_ngrams(*texts):
    return np.concatenate(
        [ngrams for ngrams, _ in kneser_ney.iter_ngram_blocks(pa.array(texts))]
    )


def fit_model(spark, *texts):
    ngrams, counts = np.unique(
        extract_ngrams(*texts).view(np.int64), return_counts=True
    )
    counts_df = spark.createDataFrame(
        pa.table({"lang": ["aa"] * len(ngrams), "gram": ngrams, "uses": counts})
    )
    return kneser_ney.PartitionedModels(
        kneser_ney.fit_kneser_ney(counts_df, ["lang"]), ["aa"], 1
    ).part(0)[0]


def build_reference_entropy(training_texts):
    """Fit a pure-Python interpolated Kneser-Ney model and return a function that scores text in bits per character."""

    def to_ngrams(text):
        return [f"   {text}"[start : start + 4] for start in range(len(text))]

    counts, levels = (
        Counter(ngram for text in training_texts for ngram in to_ngrams(text)),
        [],
    )
    for _ in range(4):
        count_of_counts, totals = Counter(counts.values()), Counter(
            ngram[:-1] for ngram in counts.elements()
        )
        discount = min(
            max(
                count_of_counts[1]
                / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
                0.1,
            ),
            0.9,
        )
        levels.insert(
            0, (counts, discount, totals, Counter(ngram[:-1] for ngram in counts))
        )
        counts = Counter(ngram[1:] for ngram in counts)

    def probability(ngram):
        if not ngram:
            return 2**-16
        (ngram_counts, discount, totals, successor_counts), context, backoff_prob = (
            levels[len(ngram) - 1],
            ngram[:-1],
            probability(ngram[1:]),
        )
        if context not in totals:
            return backoff_prob
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * successor_counts[context] * backoff_prob
        ) / totals[context]

    return lambda text: -sum(
        math.log2(probability(ngram)) for ngram in to_ngrams(text)
    ) / len(text)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, rng.randint(5, 150), SYLLABLES[lang]))
        for lang in ["aa", "aa", "bb"] * 100
    ]
    rows += [rows[0], (None, "unlabelled"), ("cc", None), ("cc", "1")]
    return with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows))


@pytest.fixture(scope="module")
def identifier(labelled):
    return language_id.train_identifier(labelled)


def test_model_matches_hand_computed_probabilities(spark):
    # Every n-gram in "ab" occurs once, so each order has a discount of 0.9; the unigram level has two characters.
    model = fit_model(spark, "ab")
    probability = 0.05 + 0.9 / 65536
    for _ in range(3):
        probability = 0.1 + 0.9 * probability
    assert 2 ** -model.bits(extract_ngrams("AB")) == pytest.approx([probability] * 2)


def test_next_character_probabilities_sum_to_one(spark):
    model = fit_model(spark, generate_text(random.Random(2), 300))
    for context in ("   ", "mal", "xta", "qqq"):
        ngrams = (
            extract_ngrams(context + "\0")[-1] | np.arange(65536, dtype=np.uint64) << 48
        )
        assert (2 ** -model.bits(ngrams)).sum() == pytest.approx(1, abs=1e-5)


def test_entropies_and_predictions_match_reference_implementation(
    spark, labelled, identifier
):
    rows = collect_tuples(labelled, "lang", "text")
    rng = random.Random(5)
    models = {
        lang: build_reference_entropy([text for label, text in rows if label == lang])
        for lang in SYLLABLES
    }
    texts = [
        generate_text(rng, size, syllables)
        for size in (1, 7, 90)
        for syllables in (*SYLLABLES.values(), "vix ta язык")
    ]
    best_matches = [
        min((entropy(text), lang) for lang, entropy in models.items()) for text in texts
    ]
    actual_df = language_id.identify_languages(
        documents(spark, list(enumerate(texts))), identifier
    )
    expected = [
        (doc_id, pytest.approx(entropy, rel=1e-5), lang)
        for doc_id, (entropy, lang) in enumerate(best_matches)
    ]
    assert collect_tuples(actual_df, "doc_id", "entropy", "lang_pred") == expected


def test_held_out_labels_do_not_leak_into_predictions(spark, labelled, tmp_path):
    def predict(subdir, held_out_label):
        rows = [
            (
                doc_id,
                held_out_label if zlib.crc32(str(doc_id).encode()) % 5 == 0 else lang,
                text,
            )
            for doc_id, (lang, text) in enumerate(
                collect_tuples(labelled, "lang", "text")
            )
        ]
        make_df(spark, f"doc_id bigint, {LABELLED_SCHEMA}", rows).write.parquet(
            str(tmp_path / subdir / "documents.parquet")
        )
        return collect_tuples(
            queries.predict_document_languages(spark, str(tmp_path / subdir)), "*"
        )

    assert predict("first", "aa") == predict("second", "zz")


def test_unseen_context_favours_continuation_count_over_frequency(spark):
    model = fit_model(spark, "qu" * 50, "ae be ce de")
    assert model.bits(extract_ngrams("xe"))[-1] < model.bits(extract_ngrams("xu"))[-1]


def test_ngrams_are_independent_of_block_boundaries(monkeypatch):
    texts = ["", "abcdefghijk", None, "é🐞", "z"]
    expected = extract_ngrams(*texts)
    monkeypatch.setattr(kneser_ney, "_BLOCK_CHARACTERS", 4)
    assert extract_ngrams(*texts).tolist() == expected.tolist()
    assert sum(
        np.diff(offsets) for _, offsets in kneser_ney.iter_ngram_blocks(pa.array(texts))
    ).tolist() == [0, 11, 0, 3, 1]


def test_held_out_sample_has_high_accuracy_and_low_rejection_rate(spark, sample_dir):
    ids, languages = zip(*sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = (
        queries.predict_document_languages(spark, sample_dir)
        .toPandas()
        .sort_values("doc_id")
        .assign(lang=languages)
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in ids
    ]
    held_out = predictions[predictions.held_out]
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.97 and held_out.rejected.mean() < 0.03
    assert predictions.score.between(0, 1).all()


def test_accepts_known_languages_and_rejects_unknown_languages(spark, identifier):
    rng = random.Random(3)
    cases = [
        (generate_text(rng, 8, SYLLABLES["aa"]), "aa", False),
        (generate_text(rng, 40, SYLLABLES["bb"]).upper(), "bb", False),
        (
            generate_text(rng, 200, SYLLABLES["aa"])
            + " "
            + generate_text(rng, 30_000, SYLLABLES["bb"]),
            "bb",
            False,
        ),
        *((text, "und", True) for text in (None, "", "12 + 34 = 46 🐞")),
    ]
    unknown_texts = [generate_text(rng, 60, "vix juf qoz hac"), "совсем другой язык"]
    docs = documents(
        spark, list(enumerate([*(text for text, _, _ in cases), *unknown_texts]))
    )
    predictions_df = language_id.identify_languages(
        with_conflicting_columns(docs.union(docs)), identifier
    )
    actual = collect_tuples(
        predictions_df, "doc_id", "lang_pred", "rejected", "score", "held_back"
    )
    assert actual[::2] == actual[1::2] and {row[4] for row in actual} == {
        "own held_back"
    }
    assert [row[1:3] for row in actual[:-4:2]] == [case[1:] for case in cases]
    assert all(
        lang in SYLLABLES and rejected for _, lang, rejected, _, _ in actual[-4:]
    )
    assert all((score < 0.5) == rejected for _, _, rejected, score, _ in actual)


def test_margins_approximate_target_false_rejection_rate(spark, labelled):
    rng = random.Random(4)
    unseen_docs = documents(
        spark,
        [
            (doc_id, generate_text(rng, rng.randint(5, 150), SYLLABLES["aa"]))
            for doc_id in range(300)
        ],
    )
    strict_identifier = language_id.train_identifier(
        labelled, false_rejections=0.25, least_margin=1e-3
    )
    assert (
        0.08
        < language_id.identify_languages(unseen_docs, strict_identifier)
        .where("rejected")
        .count()
        / 300
        < 0.45
    )


def test_partitioned_model_gives_same_results_without_shuffling_text(
    spark, labelled, configure
):
    # Add characters that occur only once, some of which set the sign bit of their n-grams.
    training_df = labelled.select("lang", "text").union(
        make_df(spark, LABELLED_SCHEMA, [("aa", "tari 語 🐞 ß")])
    )
    baseline = language_id.train_identifier(training_df)
    assert set(baseline.models.languages) == set(baseline.margins) == set(SYLLABLES)
    assert (
        min(len(model.orders[-1][0].hashes) for model in baseline.models.part(0)) > 300
    )

    partitioned = language_id.train_identifier(training_df, part_entries=600)
    assert (
        partitioned.models.parts > 2
        and max(len(model.orders[-1][0].hashes) for model in partitioned.models.part(0))
        < 300
    )
    assert (partitioned.typical_bits, partitioned.margins) == (
        baseline.typical_bits,
        baseline.margins,
    )

    texts = [
        *(text for (text,) in training_df.select("text").collect()),
        "",
        "ß語🐞",
        "совсем другой язык",
    ]
    docs = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    expected_df, actual_df = (
        language_id.identify_languages(docs.union(docs), trained)
        for trained in (baseline, partitioned)
    )
    assert actual_df.dtypes == expected_df.dtypes and collect_tuples(
        actual_df, "*"
    ) == collect_tuples(expected_df, "*")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n(.*)",
        executed_plan(actual_df.select("doc_id", "lang_pred")),
    )
    assert shuffle_inputs and not any(
        re.search(r"(\[|, )text#\d+[,\]]", plan_node) for plan_node in shuffle_inputs
    )


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs = make_df(spark, LABELLED_SCHEMA, [("y", "same text"), ("x", "same text")])
    predictions_df = language_id.identify_languages(
        docs, language_id.train_identifier(docs)
    )
    assert (
        collect_tuples(predictions_df, "lang_pred", "score", "rejected")
        == [("x", 0.5, False)] * 2
    )


def test_handles_empty_training_set_and_empty_input(spark, identifier):
    untrained = language_id.train_identifier(make_df(spark, LABELLED_SCHEMA, []))
    predictions_df = language_id.identify_languages(
        documents(spark, [(1, "words")]), untrained
    )
    assert collect_tuples(predictions_df, "lang_pred", "score", "rejected") == [
        ("und", 0, True)
    ]
    assert (
        collect_tuples(
            language_id.identify_languages(documents(spark, []), identifier), "*"
        )
        == []
    )
