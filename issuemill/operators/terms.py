"""Text preprocessing, label encoding, and unigram and bigram TF-IDF features for the classifier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    get,
    length,
    lit,
    log,
    lower,
    nullifzero,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sort_array,
    sqrt,
    struct,
    substring,
    trim,
)

from issuemill.functions.text import to_plain_words, strip
from issuemill.functions.vectors import l2_normalize
from issuemill.session import shuffle_partitions

# The classifier's labels. A label's code is its index.
LABELS = ("Advanced", "Beginner", "Intermediate")

TITLE_REPEATS = 3

WORD_PATTERN = r"\w\w+"

# Truncate the cleaned body to this length so that a long body cannot outweigh the title.
MAX_BODY_CHARS = 500

TEXT_LENGTH_THRESHOLD = 10


@dataclass(frozen=True)
class VocabularyRules:
    """Document frequency bounds and maximum vocabulary size. The most frequent eligible terms are kept."""

    size: int = 15_000
    min_documents: int = 3
    max_document_percent: int = 95


def with_model_text(
    issues: DataFrame, body_col: str = "body", body_chars: int | None = MAX_BODY_CHARS
) -> DataFrame:
    """Add ``clean_title`` and the title-weighted ``text``, computed identically for training and inference."""
    clean_body = (
        to_plain_words(body_col)
        if body_chars is None
        else substring(to_plain_words(body_col), 1, body_chars)
    )
    text = trim(concat_ws(" ", *["clean_title"] * TITLE_REPEATS, clean_body))
    # The single-element explode blocks predicate pushdown, so a later filter on the text does not repeat the cleaning.
    return issues.withColumn("clean_title", to_plain_words("title")).withColumn(
        "text", explode(array(text))
    )


def encode_label(raw_label: Column | str) -> Column:
    """Encode a difficulty label, ignoring case and surrounding whitespace. Unknown labels become null."""
    position = array_position(
        lit([label.lower() for label in LABELS]), lower(strip(raw_label))
    )
    return (nullifzero(position) - 1).cast("int")


def decode_label(code: Column | str) -> Column:
    """Return the title-case label for a code. The inverse of ``encode_label``."""
    return get(lit(list(LABELS)), code)


def build_training_rows(corpus: DataFrame) -> DataFrame:
    """Return ``row_no``, ``label``, ``label_code`` and ``text`` for corpus rows with a known label and enough text."""
    labelled = corpus.withColumn("label_code", encode_label("difficulty_label")).dropna(
        subset=["label_code"]
    )
    valid_rows = with_model_text(labelled).filter(
        length("text") > TEXT_LENGTH_THRESHOLD
    )
    return valid_rows.select(
        "row_no", decode_label("label_code").alias("label"), "label_code", "text"
    )


def count_unknown_labels(corpus: DataFrame) -> DataFrame:
    """Count the rows for each label that cannot be encoded, including null."""
    unknown = corpus.filter(encode_label("difficulty_label").isNull())
    return unknown.groupBy("difficulty_label").agg(count("*").alias("label_rows"))


def fit_vocabulary(
    documents: DataFrame, key: str, rules: VocabularyRules = VocabularyRules()
) -> DataFrame:
    """Select at most ``rules.size`` terms, with their index, counts and smoothed inverse document frequency."""
    num_documents = documents.count()
    max_documents = num_documents * rules.max_document_percent // 100
    term_frequencies = _explode_ngrams(documents, key).groupBy(key, "term").count()
    term_stats = term_frequencies.groupBy("term").agg(
        F.sum("count").alias("term_count"), count("*").alias("doc_count")
    )
    eligible = term_stats.filter(
        col("doc_count").between(rules.min_documents, max_documents)
    )
    top_terms = eligible.orderBy(desc("term_count"), "term").limit(rules.size)
    return top_terms.select(
        "term",
        (row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
        "term_count",
        "doc_count",
        (log((1 + num_documents) / (1 + col("doc_count"))) + 1).alias("idf"),
    )


def compute_tfidf_weights(
    documents: DataFrame, key: str, vocabulary: DataFrame
) -> DataFrame:
    """Return the count ``tf`` and L2-normalized TF-IDF ``weight`` of each vocabulary ``term`` in each document."""
    l2_norm = sqrt(F.sum(col("weight") * col("weight")).over(Window.partitionBy(key)))
    weights = _compute_raw_weights(documents, key, vocabulary).withColumn(
        "weight", col("weight") / l2_norm
    )
    return weights.join(broadcast(vocabulary), "term_index").select(
        key, "term", "tf", "weight"
    )


def build_tfidf_vectors(
    documents: DataFrame, key: str, vocabulary: DataFrame
) -> DataFrame:
    """Return the ``compute_tfidf_weights`` values as sparse vectors: ascending ``term_indexes`` and their ``weights``.

    Documents with no vocabulary terms are omitted.
    """
    entries = sort_array(collect_list(struct("term_index", "weight")))
    aggregated = (
        _compute_raw_weights(documents, key, vocabulary)
        .groupBy(key)
        .agg(entries.alias("entries"))
    )
    return aggregated.select(
        key,
        col("entries.term_index").alias("term_indexes"),
        l2_normalize("entries.weight").alias("weights"),
    )


def _explode_ngrams(documents: DataFrame, key: str) -> DataFrame:
    """Tokenize ``text`` into words of two or more characters and return one row per unigram and bigram.

    Documents are shuffled by key once, before the explode. Term counting, weight normalization and
    vector aggregation all reuse that partitioning. The partition count is explicit, because adaptive
    query execution would otherwise coalesce partitions without accounting for the exploded rows.
    """
    partitioned = documents.select(key, "text").repartition(
        shuffle_partitions(documents.sparkSession), key
    )
    tokenized = partitioned.select(
        key, regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
    )
    exploded = tokenized.select(
        key, "words", posexplode_outer("words").alias("index", "word")
    )
    bigram = concat("word", lit(" "), get("words", col("index") + 1))
    return exploded.select(key, explode(array("word", bigram)).alias("term")).filter(
        col("term").isNotNull()
    )


def _compute_raw_weights(
    documents: DataFrame, key: str, vocabulary: DataFrame
) -> DataFrame:
    # Safe to broadcast: the vocabulary has at most ``VocabularyRules.size`` rows, regardless of corpus size.
    matched_terms = _explode_ngrams(documents, key).join(broadcast(vocabulary), "term")
    weight = (1 + log(count("*"))) * F.max("idf")
    return matched_terms.groupBy(key, "term_index").agg(
        count("*").alias("tf"), weight.alias("weight")
    )
