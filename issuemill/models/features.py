"""The library's own stages of an MLlib pipeline, which are saved and loaded like the built-in ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    lit,
    log,
    regexp_extract_all,
    size,
    transform,
    unwrap_udt,
    zip_with,
)

from issuemill.functions.vectors import sparse_vector
from issuemill.models.evaluation import probability_column
from issuemill.operators.terms import WORD_PATTERN

_TERMS, _COUNTS = "_terms", "_counts"


class UnigramBigramTokenizer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Lists the words of each ``text``, and every two words in a row."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        following = F.slice(_TERMS, 2, size(_TERMS))
        pairs = zip_with(
            _TERMS, following, lambda word, after: concat(word, lit(" "), after)
        )
        worded = dataset.withColumn(
            _TERMS, regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0)
        )
        return worded.withColumn(_TERMS, concat(_TERMS, array_compact(pairs)))


class TfidfTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Turns term counts into ``features``: ``(1 + ln tf) * idf`` at unit length, and then some numeric columns.

    MLlib's own ``IDF`` takes no logarithm of the counts, and smooths in another way.
    """

    idf = Param(
        Params._dummy(),
        "idf",
        "each term's inverse document frequency",
        TypeConverters.toListFloat,
    )
    numeric = Param(
        Params._dummy(),
        "numeric",
        "the columns that follow the terms",
        TypeConverters.toListString,
    )

    def width(self) -> int:
        """The number of features: the terms and the numeric columns."""
        return len(self.getOrDefault(self.idf)) + len(self.getOrDefault(self.numeric))

    def vector(self, term_indexes: Column, values: Column) -> Column:
        """The vector with these values for these terms."""
        return sparse_vector(len(self.getOrDefault(self.idf)), term_indexes, values)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        counts = unwrap_udt(_COUNTS)
        numeric = self.getOrDefault(self.numeric)
        steps = [
            ElementwiseProduct(
                scalingVec=self.getOrDefault(self.idf),
                inputCol=_COUNTS,
                outputCol="_raw",
            ),
            Normalizer(inputCol="_raw", outputCol="_unit" if numeric else "features"),
        ]
        if numeric:
            # The hint spares the assembler a job to find the size.
            steps.append(
                VectorSizeHint(inputCol="_unit", size=len(self.getOrDefault(self.idf)))
            )
            steps.append(
                VectorAssembler(inputCols=["_unit", *numeric], outputCol="features")
            )
        damped = dataset.withColumn(
            _COUNTS,
            self.vector(counts["indices"], transform(counts["values"], _sublinear_tf)),
        )
        return (
            PipelineModel(steps)
            .transform(damped)
            .drop(_TERMS, _COUNTS, "_raw", "_unit")
        )


class OneVsRestLabelSelector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Scales each label's probability against the rest so that they add up to 1, and names the ``predicted`` one."""

    labels = Param(
        Params._dummy(),
        "labels",
        "the labels in the order of their codes",
        TypeConverters.toListString,
    )
    inputs = Param(
        Params._dummy(),
        "inputs",
        "the labels' probability vectors, if any",
        TypeConverters.toListString,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        labels = self.getOrDefault(self.labels)
        inputs = self.getOrDefault(self.inputs)
        against_rest = array(
            *([vector_to_array(name)[1] for name in inputs] or [lit(1.0)] * len(labels))
        )
        own = [col("_against_rest")[code] for code in range(len(labels))]
        likeliest = array_position("_against_rest", array_max("_against_rest")).cast(
            "int"
        )
        answers = {
            "predicted": element_at(lit(labels), likeliest),
            **{
                probability_column(label): share / sum(own)
                for label, share in zip(labels, own)
            },
        }
        # The one-element explode keeps a later filter on the answers from running all stages again.
        answered = dataset.withColumn(
            "_against_rest", explode(array(against_rest))
        ).withColumns(answers)
        return answered.drop("features", "_against_rest", *inputs)


def build_feature_stages(
    vocabulary: DataFrame, numeric: Sequence[str] = ()
) -> list[Transformer]:
    """The stages from ``text`` to ``features``, row by row, for a vocabulary of bounded size."""
    fitted = (
        vocabulary.select("term_index", "term", "idf").toArrow().sort_by("term_index")
    )
    # MLlib needs at least one term, and no text has the empty one.
    terms = fitted["term"].to_pylist() or [""]
    idf = fitted["idf"].to_pylist() or [1.0]
    counter = CountVectorizerModel.from_vocabulary(
        terms, inputCol=_TERMS, outputCol=_COUNTS
    )
    return [
        UnigramBigramTokenizer(),
        counter,
        set_stage_params(TfidfTransformer(), idf=idf, numeric=list(numeric)),
    ]


def with_term_vectors(featured: DataFrame) -> DataFrame:
    """The rows whose ``features`` have any entry, with those as ``term_indexes`` and ``weights`` instead."""
    parts = unwrap_udt("features")
    unpacked = featured.withColumns(
        {"term_indexes": parts["indices"], "weights": parts["values"]}
    )
    return unpacked.filter(size("term_indexes") > 0).drop("features")


def set_stage_params(stage: Transformer, **values: object) -> Transformer:
    """Set a stage's parameters by name."""
    for name, value in values.items():
        stage.set(stage.getParam(name), value)
    return stage


def _sublinear_tf(tf: Column) -> Column:
    return 1 + log(tf)
