"""Licence notice detection with a paragraph classifier. Inference uses only built-in functions and does not shuffle.

A logistic regression on word unigrams and bigrams classifies each paragraph as a known licence family, an unknown
licence, or ordinary text. The prediction is then verified against the family's templates.
"""

from __future__ import annotations

import json
import warnings
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    exists,
    exp,
    explode,
    flatten,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from spreadloom.llm.frames import with_struct_fields
from spreadloom.llm.licence_examples import (
    NONE,
    UNKNOWN,
    generate_labelled_paragraphs,
    build_templates,
)
from spreadloom.session import materialize

_MAX_ITERATIONS = 1000
# One in this many examples is held out from training for calibration.
_HELD_OUT = 4
# Minimum probability for reporting a prediction that has low template similarity.
_STANDALONE_PROBABILITY = 0.9
# The full stop in "v. 2.0" is not a sentence boundary. Quotes or comment delimiters may follow a real one.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b[vV]\.)[^\p{L}\p{N}.!?,;]*+$"


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier whose weights and intercepts are scaled to give calibrated softmax probabilities.

    ``buckets`` is a hash table from n-gram to per-class weights. ``wordings`` holds the n-grams of each
    family's templates. A family predicted with less than ``min_probability`` is reported as unknown.
    """

    classes: list[str]
    intercepts: list[float]
    buckets: list[dict[str, list[float]]]
    wordings: dict[str, list[list[str]]]
    min_probability: float


def fit_licence_model(
    spark: SparkSession,
    extra_examples: DataFrame | None = None,
    max_examples: int = 20_000,
    max_features: int = 4096,
    max_unknown_error: float = 0.05,
) -> LicenceModel:
    """Fit on the built-in paragraphs and up to ``max_examples`` extra (``family``, ``text``) rows, ignoring nulls.

    Label ordinary text ``none`` and other licences ``unknown``. A quarter of the examples is held out to calibrate the
    softmax temperature and the probability threshold. The threshold is chosen so that the false positive rate on
    paragraphs with no known family is at most ``max_unknown_error``.
    """
    examples = _create_paragraphs_df(spark, generate_labelled_paragraphs())
    if extra_examples is not None:
        extra_df = extra_examples.select("family", "text").dropna()
        examples = examples.union(
            extra_df.orderBy(xxhash64("family", "text")).limit(max_examples)
        )
    is_holdout = pmod(xxhash64("text"), lit(_HELD_OUT)) == 0
    is_template = col("text").isin([text for _, text in build_templates()])
    examples = examples.select(
        "family",
        _extract_ngrams(col("text")).alias("grams"),
        (is_holdout & ~is_template).alias("held"),
    )
    examples = materialize(examples.coalesce(1))

    classes = sorted(
        row.family for row in examples.select("family").distinct().collect()
    )
    ngram_counts = (
        examples.select(explode("grams").alias("gram"))
        .groupBy("gram")
        .count()
        .orderBy(desc("count"), "gram")
    )
    features = ngram_counts.select(
        "gram", _hash_bucket(col("gram"), max_features)
    ).take(max_features)
    vectorizer = CountVectorizerModel.from_vocabulary(
        [ngram for ngram, _ in features], "grams", "features"
    )
    encoded_df = vectorizer.transform(examples).withColumn(
        "label", array_position(lit(classes), col("family")) - 1
    )
    lr_model = LogisticRegression(
        family="multinomial",
        regParam=1e-3,
        standardization=False,
        tol=1e-4,
        maxIter=_MAX_ITERATIONS,
    ).fit(encoded_df.where("NOT held"))
    if lr_model.summary.totalIterations >= _MAX_ITERATIONS:
        warnings.warn(
            f"the licence classifier did not converge in {_MAX_ITERATIONS} iterations",
            stacklevel=2,
        )

    holdout = (
        lr_model.transform(encoded_df.where("held"))
        .select("label", "rawPrediction")
        .collect()
    )
    labels = np.array([row.label for row in holdout])
    logits = np.array([row.rawPrediction.toArray() for row in holdout])
    scale, min_probability = _calibrate(
        logits, labels, np.isin(classes, [NONE, UNKNOWN]), max_unknown_error
    )
    buckets: list[dict] = [{} for _ in range(max_features)]
    for (ngram, bucket), weights in zip(
        features, scale * lr_model.coefficientMatrix.toArray().T
    ):
        buckets[bucket][ngram] = weights.round(3).tolist()
    template_ngrams: dict[str, list] = {}
    for family, ngrams in (
        _create_paragraphs_df(spark, build_templates())
        .select("family", _extract_ngrams(col("text")))
        .collect()
    ):
        template_ngrams.setdefault(family, []).append(ngrams)
    intercepts = (scale * lr_model.interceptVector.toArray()).tolist()
    return LicenceModel(classes, intercepts, buckets, template_ngrams, min_probability)


def with_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_similarity: float = 0.75,
    separator: str = r"\n",
) -> DataFrame:
    """Add ``notices``, one per paragraph that states a licence, and ``licences``, their sorted distinct families.

    Each notice has a ``paragraph_no``, the ``predicted`` class and its ``probability``, the ``similarity`` to that
    family's closest template (the fraction of template n-grams found in the paragraph), and the final ``family``.
    ``family`` is the prediction if it meets the probability and similarity thresholds, and ``unknown`` otherwise. A
    low-confidence family prediction below half of ``min_similarity`` is dropped as prose with incidental word overlap.
    ``separator`` is the paragraph delimiter regex. Null or empty text yields two empty arrays.

    Hard-wrapped text splits into single lines, so the lines a sentence spans are also classified together. The
    combined notice takes the first line's number and replaces unconfirmed predictions for the individual lines.
    """
    weights = _nested_literal(model.buckets, "array<map<string, array<double>>>")
    template_ngrams = _nested_literal(
        model.wordings, "map<string, array<array<string>>>"
    )

    def lookup_weights(ngram: Column) -> Column:
        return weights[_hash_bucket(ngram, len(model.buckets))][ngram]

    def classify(ngrams: Column) -> Column:
        def add_weights(logits: Column, ngram: Column) -> Column:
            return zip_with(
                logits, lookup_weights(ngram), lambda logit, weight: logit + weight
            )

        def select_top_class(logits: Column) -> Column:
            max_logit = array_max(logits)
            exp_sum = aggregate(
                logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
            )
            predicted = element_at(
                lit(model.classes), array_position(logits, max_logit).cast("int")
            )
            return struct(
                predicted.alias("predicted"), (1 / exp_sum).alias("probability")
            )

        return aggregate(ngrams, lit(model.intercepts), add_weights, select_top_class)

    def verify_prediction(span: Column, ngrams: Column, prediction: Column) -> Column:
        def build_notice(similarity: Column) -> Column:
            is_confirmed = (prediction["probability"] >= model.min_probability) & (
                similarity >= min_similarity
            )
            is_reportable = (prediction["probability"] >= _STANDALONE_PROBABILITY) | (
                similarity >= min_similarity / 2
            )
            notice = struct(
                span["first"].alias("paragraph_no"),
                span["last"].alias("last"),
                when(is_confirmed, prediction["predicted"])
                .otherwise(UNKNOWN)
                .alias("family"),
                prediction["predicted"].alias("predicted"),
                prediction["probability"].alias("probability"),
                similarity.alias("similarity"),
            )
            return when(is_reportable | (prediction["predicted"] == UNKNOWN), notice)

        templates = template_ngrams[prediction["predicted"]]
        similarities = transform(
            templates,
            lambda template: size(array_intersect(template, ngrams)) / size(template),
        )
        return when(
            prediction["predicted"] != NONE,
            _let(zeroifnull(array_max(similarities)), build_notice),
        )

    def detect_notice(lines: Column, span: Column) -> Column:
        def classify_and_verify(ngrams: Column) -> Column:
            return _let(
                classify(ngrams),
                lambda prediction: verify_prediction(span, ngrams, prediction),
            )

        paragraph = array_join(
            transform(sequence(span["first"], span["last"]), lambda i: lines[i]), " "
        )
        return _let(
            _extract_ngrams(paragraph, lambda ngram: lookup_weights(ngram).isNotNull()),
            classify_and_verify,
        )

    def scan_lines(lines: Column) -> Column:
        def scan_spans(spans: Column) -> Column:
            candidates = array_compact(
                transform(spans, lambda span: detect_notice(lines, span))
            )
            return _let(
                candidates,
                lambda notices: _deduplicate_notices(notices, min_similarity),
            )

        return flatten(transform(_find_wrapped_line_spans(lines), scan_spans))

    def summarize_notices(notices: Column) -> Column:
        return struct(
            array_sort(array_distinct(notices["family"])).alias("licences"),
            notices.alias("notices"),
        )

    detected_notices = _let(split(coalesce("text", lit("")), separator), scan_lines)
    return with_struct_fields(
        docs, _let(detected_notices, summarize_notices), ["licences", "notices"]
    )


def _find_wrapped_line_spans(lines: Column) -> Column:
    """Group lines at sentence ends and lines without words, and return each group's full and single-line spans."""

    def is_blank(index: Column) -> Column:
        return ~coalesce(get(lines, index), lit("")).rlike(r"[\p{L}\p{N}]")

    def is_group_end(index: Column) -> Column:
        return (
            is_blank(index)
            | is_blank(index + 1)
            | lines[index].rlike(_SENTENCE_END_PATTERN)
        )

    def build_span(first: Column, last: Column) -> Column:
        return struct(first.alias("first"), last.alias("last"))

    def build_group_spans(first: Column, last: Column) -> Column:
        line_spans = transform(sequence(first, last), lambda i: build_span(i, i))
        return when(first == last, line_spans).otherwise(
            concat(array(build_span(first, last)), line_spans)
        )

    def build_groups(ends: Column) -> Column:
        return transform(
            ends,
            lambda last, i: build_group_spans(
                coalesce(get(ends, i - 1) + 1, lit(0)), last
            ),
        )

    return _let(F.filter(sequence(lit(0), size(lines) - 1), is_group_end), build_groups)


def _deduplicate_notices(notices: Column, min_similarity: float) -> Column:
    """Deduplicate the notices of one line group. The notice for the full group, if any, must come first."""
    first_notice = get(notices, 0)

    def is_single_line(notice: Column) -> Column:
        return notice["paragraph_no"] == notice["last"]

    def should_keep(notice: Column) -> Column:
        is_redundant = exists(
            notices,
            lambda other: is_single_line(other)
            & first_notice["family"].isin(other["family"], lit(UNKNOWN)),
        )
        is_confident = (notice["probability"] >= _STANDALONE_PROBABILITY) | (
            notice["similarity"] >= min_similarity
        )
        is_unconfirmed = (notice["family"] == UNKNOWN) & ~(
            (notice["predicted"] == UNKNOWN) & is_confident
        )
        return ~when(
            is_single_line(notice),
            is_unconfirmed
            & ~is_single_line(first_notice)
            & (first_notice["family"] != UNKNOWN),
        ).otherwise(is_redundant)

    return transform(
        F.filter(notices, should_keep), lambda notice: notice.dropFields("last")
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind a value within an expression so that Spark does not recompute it at every reference inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def _extract_ngrams(
    text: Column, predicate: Callable[[Column], Column] = isnotnull
) -> Column:
    """Return distinct lower-case unigrams and bigrams matching ``predicate``, normalizing "licence" to "license"."""

    def build_ngrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return array_distinct(
            concat(F.filter(words, predicate), F.filter(bigrams, predicate))
        )

    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return _let(regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0), build_ngrams)


def _hash_bucket(ngram: Column, n_buckets: int) -> Column:
    return pmod(F.hash(ngram), lit(n_buckets))


def _nested_literal(value: list | dict, ddl: str) -> Column:
    """Build a nested literal from JSON. Spark parses it once, during query planning."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), ddl)


def _create_paragraphs_df(
    spark: SparkSession, examples: list[tuple[str, str]]
) -> DataFrame:
    rows = [{"family": family, "text": text} for family, text in examples]
    literal = _nested_literal(rows, "array<struct<family string, text string>>")
    return spark.range(1, numPartitions=1).select(inline(literal))


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, no_family_mask: np.ndarray, max_error: float
) -> tuple[float, float]:
    """Return the logit scale that minimizes log loss, and the probability threshold for reporting a family."""

    def softmax(scale: float) -> np.ndarray:
        exp_logits = np.exp(scale * (logits - logits.max(axis=1, keepdims=True)))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    scale = max(
        np.geomspace(0.25, 4, 33),
        key=lambda s: np.log(softmax(s)[np.arange(len(labels)), labels]).sum(),
    )
    negative_scores = softmax(scale)[no_family_mask[labels]][:, ~no_family_mask].max(
        axis=1
    )
    return float(scale), max(
        0.5, float(np.quantile(negative_scores, 1 - max_error, method="higher"))
    )
