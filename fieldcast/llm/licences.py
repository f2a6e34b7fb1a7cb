"""Classify paragraphs by licence family with logistic regression, using only built-in Spark functions.

The features are unigrams and bigrams from licence notices. The fitted model is a single column expression,
so inference needs no joins, shuffles or Python UDFs.
"""

import json
import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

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
    array_max,
    array_position,
    array_sort,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    element_at,
    exists,
    exp,
    explode,
    from_json,
    least,
    lit,
    log,
    lower,
    percentile,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from fieldcast.llm import licence_catalogue as catalogue
from fieldcast.llm.frames import with_struct_fields
from fieldcast.llm.licence_catalogue import NO_LICENCE, UNKNOWN
from fieldcast.sources.storage import stage, staging_scope

BACKGROUND_PARAGRAPHS = 4000
CONFIRMATION_THRESHOLD = 0.7

# English words that do not indicate a licence on their own.
_STOP_WORDS = (
    "a above all and any are be been by c can except for has in into is it may must no not of or see shall the "
    "this to under unless v with without you"
).split()
# Unlabelled paragraphs that match this pattern may be notices, so they are excluded from the negative examples.
_CANDIDATE_NOTICE_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|public domain|permi(ssion|tted)|\bcc[- ]?(by|0)|gpl"
_TEMPERATURES = [2 ** (step / 4) for step in range(-4, 9)]
_UNKNOWN_RECALL = 0.99
_HOLDOUT_INTERVAL = 5
_WEIGHT_BUCKETS = 256


def _literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _ngrams(words: Column) -> Column:
    bigrams = zip_with(
        words,
        F.slice(words, 2, size(words)),
        lambda left, right: concat_ws(" ", left, right),
    )
    return array_union(words, bigrams)


def _create_notices_df(
    spark: SparkSession, notices: Iterable[tuple[str, str]]
) -> DataFrame:
    df = spark.range(1).select(
        posexplode(_literal(list(notices), "array<array<string>>"))
    )
    return df.select(
        xxhash64("pos").alias("draw"),
        col("col")[0].alias("family"),
        col("col")[1].alias("text"),
    )


def _is_content_word(word: str) -> bool:
    return word not in _STOP_WORDS and not word.isdigit()


@dataclass(frozen=True)
class LicenceModel:
    """Per-class n-gram weights, calibration parameters and the template n-grams for each licence family."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[list[str]]]
    temperature: float = 1.0
    least_confidence: float = 0.5

    def has_features(self, words: Column) -> Column:
        """Check for a vocabulary unigram. Every feature contains one, so paragraphs without any can skip scoring."""
        unigrams = sorted(ngram for ngram in self.weights if " " not in ngram)
        return exists(words, lambda word: word.isin(unigrams))

    def margins(self, ngrams: Column) -> Column:
        """Sum the intercept and n-gram weights per class. Spark map lookups are linear, so the map is hash-bucketed."""
        buckets = [{} for _ in range(_WEIGHT_BUCKETS)]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % _WEIGHT_BUCKETS][ngram] = weights
        lookup = _literal(buckets, "array<map<string, array<double>>>")
        ngram_weights = transform(
            ngrams,
            lambda ngram: try_element_at(lookup[crc32(ngram) % _WEIGHT_BUCKETS], ngram),
        )
        intercepts = _literal(self.intercepts, "array<double>")
        return aggregate(
            array_compact(ngram_weights),
            intercepts,
            lambda acc, x: zip_with(acc, x, lambda a, b: a + b),
        )

    def likeliest(self, margins: Column) -> Column:
        """Return the class with the highest margin as `family`, and its calibrated probability as `confidence`."""
        max_margin = array_max(margins)
        family = element_at(
            lit(self.classes), array_position(margins, max_margin).cast("int")
        )
        return struct(
            family.alias("family"),
            _probability(margins, max_margin, self.temperature).alias("confidence"),
        )

    def similarity(self, ngrams: Column, family: Column) -> Column:
        """Return the highest overlap coefficient between `ngrams` and any of the family's templates."""

        def overlap_coefficient(template: Column) -> Column:
            return size(array_intersect(template, ngrams)) / least(
                size(template), size(ngrams)
            )

        family_templates = try_element_at(
            _literal(self.templates, "map<string, array<array<string>>>"), family
        )
        return coalesce(
            array_max(transform(family_templates, overlap_coefficient)), lit(0.0)
        )


def _probability(margins: Column, margin: Column, temperature: float) -> Column:
    return 1 / aggregate(
        margins, lit(0.0), lambda acc, x: acc + exp((x - margin) / temperature)
    )


def _sample_background_paragraphs(
    docs: DataFrame, max_paragraphs: int, separator: str
) -> DataFrame:
    """Sample up to `max_paragraphs` negative examples, taking one paragraph per document selected by text hash."""
    text_hash = xxhash64("text")
    sampled_docs = docs.where(
        pmod(text_hash, lit(max(docs.count() // max(max_paragraphs, 1), 1))) == 0
    )
    paragraph = _let(
        split("text", separator),
        lambda paragraphs: paragraphs[pmod(F.hash("text"), size(paragraphs))],
    )
    negatives = sampled_docs.select(
        xxhash64(text_hash).alias("draw"),
        lit(NO_LICENCE).alias("family"),
        paragraph.alias("text"),
    )
    return (
        negatives.where(~col("text").rlike(_CANDIDATE_NOTICE_PATTERN))
        .distinct()
        .orderBy("draw")
        .limit(max_paragraphs)
    )


def _calibrate(model: LicenceModel, holdout_df: DataFrame) -> LicenceModel:
    """Choose the temperature that minimizes log loss, then a confidence threshold rejecting nearly all unknown licences."""
    scored = stage(
        holdout_df.select(
            "family", "label", model.margins(col("ngrams")).alias("margins")
        )
    )
    margins = col("margins")
    losses = [
        avg(-log(_probability(margins, margins[col("label")], temperature)))
        for temperature in _TEMPERATURES
    ]
    model = replace(
        model, temperature=min(zip(scored.agg(*losses).first(), _TEMPERATURES))[1]
    )
    predictions = (
        scored.where(col("family") == UNKNOWN)
        .select(model.likeliest(margins).alias("guess"))
        .select("guess.*")
    )
    false_positive_confidence = when(
        col("family").isin(UNKNOWN, NO_LICENCE), 0.0
    ).otherwise(col("confidence"))
    threshold = predictions.agg(
        percentile(false_positive_confidence, _UNKNOWN_RECALL)
    ).first()[0]
    return replace(model, least_confidence=max(model.least_confidence, threshold))


@staging_scope()
def fit_licence_model(
    docs: DataFrame,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
    separator: str = "\n",
) -> LicenceModel:
    """Train on the catalogue's notices and at most `background_paragraphs` negative examples sampled from `docs`.

    A fifth of the examples is held out to calibrate the probabilities and the threshold for the unknown class.
    """
    spark = docs.sparkSession
    ngrams = _let(_words(col("text")), _ngrams).alias("ngrams")
    classes = [
        NO_LICENCE,
        UNKNOWN,
        *sorted(catalogue.LICENCE_NAMES | catalogue.LICENCE_EXCERPTS),
    ]
    label = (array_position(lit(classes), col("family")) - 1).cast("int").alias("label")
    texts = _create_notices_df(spark, catalogue.generate_labelled_notices()).union(
        _sample_background_paragraphs(docs, background_paragraphs, separator)
    )
    examples = stage(texts.select("draw", "family", label, ngrams))
    licence_ngrams = (
        examples.where(~col("family").isin(NO_LICENCE, UNKNOWN))
        .select(explode("ngrams"))
        .distinct()
    )
    vocabulary = sorted(
        ngram
        for (ngram,) in licence_ngrams.collect()
        if any(map(_is_content_word, ngram.split()))
    )
    is_holdout = pmod("draw", lit(_HOLDOUT_INTERVAL)) == 0

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60, tol=1e-4
    )
    lr_model = estimator.fit(
        vectorizer.transform(
            examples.where(~is_holdout).coalesce(1).sortWithinPartitions("draw")
        )
    )
    weights = dict(zip(vocabulary, lr_model.coefficientMatrix.toArray().T.tolist()))
    templates = dict(
        _create_notices_df(spark, catalogue.templates())
        .groupBy("family")
        .agg(collect_list(ngrams))
        .collect()
    )
    model = LicenceModel(
        classes, lr_model.interceptVector.toArray().tolist(), weights, templates
    )
    return _calibrate(model, examples.where(is_holdout))


def _classify_paragraph(
    model: LicenceModel, paragraph_index: Column, ngrams: Column
) -> Column:
    def build_notice(prediction: Column, similarity: Column) -> Column:
        is_confirmed = (prediction["confidence"] >= model.least_confidence) & (
            similarity >= CONFIRMATION_THRESHOLD
        )
        notice = struct(
            paragraph_index.alias("paragraph"),
            when(is_confirmed, prediction["family"]).otherwise(UNKNOWN).alias("family"),
            prediction["family"].alias("predicted"),
            prediction["confidence"].alias("confidence"),
            similarity.alias("similarity"),
        )
        return when(prediction["family"] != NO_LICENCE, notice)

    def verify_prediction(prediction: Column) -> Column:
        return _let(
            model.similarity(ngrams, prediction["family"]),
            lambda similarity: build_notice(prediction, similarity),
        )

    return _let(_let(model.margins(ngrams), model.likeliest), verify_prediction)


def scan_licences(
    docs: DataFrame, model: LicenceModel, separator: str = "\n"
) -> DataFrame:
    """Split each text into paragraphs on the `separator` regex and classify every paragraph.

    Adds `notices`, with one entry per licence notice: the zero-based `paragraph` index, the `predicted` class
    and its `confidence`, the `similarity` to that class's nearest template, and `family`. The family is the
    predicted class if it meets both the confidence and similarity thresholds, and `unknown` otherwise.
    Also adds `families`, the sorted distinct families of the notices. Both are empty for null and empty texts.
    """

    def classify(paragraph: Column, index: Column) -> Column:
        def score(words: Column) -> Column:
            return when(
                model.has_features(words),
                _let(
                    _ngrams(words),
                    lambda ngrams: _classify_paragraph(model, index, ngrams),
                ),
            )

        return _let(_words(paragraph), score)

    def summarise(notices: Column) -> Column:
        return struct(
            array_sort(array_distinct(notices["family"])).alias("families"),
            notices.alias("notices"),
        )

    paragraphs = split(coalesce("text", lit("")), separator)
    return with_struct_fields(
        docs, _let(array_compact(transform(paragraphs, classify)), summarise)
    )
