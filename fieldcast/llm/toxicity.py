"""Toxicity scoring based on the density of weighted lexicon terms, and lexicon learning from labels."""

import heapq
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from fieldcast.llm.frames import (
    digest,
    materialize,
    unused_column_name,
    with_struct_fields,
)
from fieldcast.llm.lexicon import Lexicon, Matcher, compile_matcher
from fieldcast.llm.text import apply_text_udf, utf8
from fieldcast.sources.storage import staging_scope

TOXICITY_THRESHOLD = 0.7
EXAMPLES_PER_CLASS = 5000
MAX_CANDIDATES = 2000

# English seed lexicon: unambiguous insults, context-dependent insults, and benign phrases to ignore.
INSULTS = (
    *(
        "asshole*",
        "bastard*",
        "bitch*",
        "cretin*",
        "dumbass*",
        "fuck*",
        "go to hell",
        "idiot*",
        "imbecile*",
    ),
    *("kill yourself", "moron*", "piece of shit", "scumbag*"),
)
HARSH_WORDS = (
    *(
        "clown",
        "disgusting",
        "dumb",
        "freak",
        "garbage",
        "jerk",
        "loser*",
        "pathetic",
        "scum",
        "shut up",
    ),
    *("stupid", "trash", "ugly", "worthless"),
)
EXCEPTION_PHRASES = (
    *(
        "circus clown",
        "clown fish",
        "dumb waiter*",
        "freak accident*",
        "garbage collect*",
        "idiot proof",
    ),
    *(
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "take out the trash",
    ),
    *("trash bag*", "trash can", "ugly duckling"),
)
SEED_LEXICON = Lexicon(
    dict.fromkeys(INSULTS, 1.0) | dict.fromkeys(HARSH_WORDS, 0.7), EXCEPTION_PHRASES
)

# Added to each text's word count so that a single match does not dominate a short text's score.
_SMOOTHING_WORDS = 100
_SHORTEST_STEM = 4
_LONGEST_STEM = 10
_LONGEST_WORD = 40
# A learned term must explain more than one example, and more than this fraction of the toxic examples.
_LEAST_GAIN, _LEAST_GAIN_SHARE = 1.2, 0.002
_PRIOR_EXAMPLES = 2
_PRIOR_PRECISION = 0.2
_NEWTON_STEPS = 100


def _density(weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return the smoothed term weight per 200 words."""
    return 200 * weight / (n_words + _SMOOTHING_WORDS)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients that map log term density to a score."""

    lexicon: Lexicon = SEED_LEXICON
    intercept: float = -5.0
    slope: float = 8.0


def _rate_toxicity(texts: list[bytes], matcher: Matcher, model: ToxicityModel) -> dict:
    normalized = [matcher.fold(text) for text in texts]
    terms_per_text = [matcher.terms(text) for text in normalized]
    total_weights = np.array(
        [sum(map(model.lexicon.weights.get, terms)) for terms in terms_per_text]
    )
    density = _density(
        total_weights, np.array([text.count(" ") - 1 for text in normalized])
    )
    score = _logistic(model.intercept + model.slope * np.log1p(density))
    return {
        "score": score,
        "density": density,
        "terms": [sorted(set(terms)) for terms in terms_per_text],
    }


def _toxicity_column(model: ToxicityModel) -> Column:
    matcher = compile_matcher(model.lexicon.weights, model.lexicon.exceptions)
    schema_ddl = "score double, density double, terms array<string>"
    return apply_text_udf(
        _rate_toxicity, schema_ddl, utf8(), matcher=matcher, model=model
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, the weighted term `density`, and the distinct matched `terms`.

    Scoring depends only on the text and requires no shuffle. Null and empty texts get the lowest score.
    """
    return with_struct_fields(docs, _toxicity_column(model))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged. Null and empty texts are kept."""
    toxicity_col = unused_column_name(docs, "toxicity")
    return (
        docs.withColumn(toxicity_col, _toxicity_column(model))
        .where(col(toxicity_col)["score"] < threshold)
        .drop(toxicity_col)
    )


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return a deduplicated, stratified sample of labelled texts, with each text's sample weight in `share`."""
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled = valid_labels.limit(0).withColumn("share", lit(1.0))
    for is_toxic, class_count in valid_labels.groupBy("toxic").count().collect():
        hash_bucket = pmod(xxhash64("doc_id"), lit(class_count))
        class_sample = valid_labels.where(
            (col("toxic") == is_toxic) & (hash_bucket < max_per_class)
        ).orderBy(hash_bucket, "doc_id")
        sampled = sampled.unionByName(
            class_sample.limit(max_per_class).withColumn(
                "share", lit(max(class_count / max_per_class, 1.0))
            )
        )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .withColumn("key", digest(utf8()))
    )
    example_id = xxhash64("key", "toxic").alias("example")
    deduplicated = texts.dropDuplicates(["key", "toxic"]).select(
        example_id, "text", "toxic", "share"
    )
    return materialize(
        deduplicated.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "example"
        )
    )


def _possible_terms(texts: list[bytes], matcher: Matcher) -> dict:
    def extract_terms(text: bytes) -> list[str]:
        words = {
            word for word in matcher.fold(text).split() if len(word) <= _LONGEST_WORD
        }
        stem_lengths = range(_SHORTEST_STEM, _LONGEST_STEM + 1)
        return [
            *words,
            *{
                word[:length] + "*"
                for length in stem_lengths
                for word in words
                if len(word) >= length
            },
        ]

    return {"terms": [extract_terms(text) for text in texts]}


def _select_candidate_terms(
    examples: DataFrame, class_counts: Counter, max_candidates: int
) -> list[str]:
    """Return the top words and stems, ranked by the z-score of their toxic rate against the overall rate."""
    terms = apply_text_udf(
        _possible_terms, "terms array<string>", utf8(), matcher=compile_matcher([])
    )["terms"]
    exploded = examples.select("toxic", terms.alias("terms")).select(
        "toxic", explode("terms").alias("term")
    )
    term_counts = exploded.groupBy("term").agg(
        count_if("toxic").alias("toxic"), F.count("*").alias("all")
    )
    enrichment = (
        col("toxic") - col("all") * class_counts[True] / class_counts.total()
    ) / sqrt("all")
    return [
        row.term
        for row in term_counts.where("toxic > 1")
        .orderBy(enrichment.desc(), "term")
        .limit(max_candidates)
        .collect()
    ]


def _count_terms(texts: list[bytes], matcher: Matcher) -> dict:
    def compute_densities(text: str) -> list[tuple[str, float]]:
        counts = Counter(term for *_, term in matcher.occurrences(text))
        n_words = text.count(" ") - 1
        return [(term, _density(count, n_words)) for term, count in counts.items()]

    return {"found": [compute_densities(matcher.fold(text)) for text in texts]}


def _subsumes(stem: str, term: str) -> bool:
    """Return whether `stem` is a different, wildcard term that matches everything `term` matches."""
    return stem != term and stem.endswith("*") and term.startswith(stem[:-1])


def _learn_lexicon(
    examples: DataFrame, class_counts: Counter, start: Lexicon, most_candidates: int
) -> Lexicon:
    """Reweight the seed terms, then greedily add terms that explain the most toxic and fewest clean examples.

    Examples already explained by selected terms add little gain to their other words. This keeps ordinary words
    from a heavily duplicated toxic text out of the lexicon, and no occurrence counts towards two terms. A term's
    weight is the toxic fraction of the examples it explains.
    """
    matcher = compile_matcher(
        {
            *start.weights,
            *_select_candidate_terms(examples, class_counts, most_candidates),
        },
        start.exceptions,
    )
    matches = apply_text_udf(
        _count_terms,
        "found array<struct<term: string, density: double>>",
        utf8(),
        matcher=matcher,
    )
    exploded = examples.select("example", matches["found"].alias("found")).select(
        "example", inline("found")
    )
    postings = exploded.groupBy("term").agg(
        sort_array(collect_list(struct("example", "density"))).alias("held")
    )
    ids, is_toxic, sample_weights = map(
        np.array, zip(*sorted(examples.select("example", "toxic", "share").collect()))
    )
    inverted_index = {
        term.as_py(): (
            np.searchsorted(ids, example_ids.values),
            np.array(densities.values),
        )
        for term, example_ids, densities in zip(
            *postings.select("term", "held.example", "held.density").toArrow().columns
        )
    }
    sample_weights /= sample_weights[is_toxic][0]
    residuals = np.where(is_toxic, sample_weights, -sample_weights)
    term_weights = dict(start.weights)

    def compute_gain(term: str) -> float:
        indices, density = inverted_index[term]
        return round(residuals[indices] @ -np.expm1(-density), 9)

    def add_term(term: str) -> None:
        indices, density = inverted_index[term]
        evidence = sample_weights[indices] * -np.expm1(-density)
        prior = _PRIOR_EXAMPLES * start.weights.get(term, 0.5)
        term_weights[term] = float(
            (evidence @ is_toxic[indices] + prior) / (evidence.sum() + _PRIOR_EXAMPLES)
        )
        residuals[indices] *= np.exp(-term_weights[term] * density * is_toxic[indices])
        for other_term, (other_indices, other_density) in inverted_index.items():
            if _subsumes(term, other_term):
                other_density[:] = 0
            elif _subsumes(other_term, term):
                other_density[np.searchsorted(other_indices, indices)] -= density

    for term in sorted(start.weights.keys() & inverted_index.keys()):
        add_term(term)
    min_gain = max(_LEAST_GAIN, _LEAST_GAIN_SHARE * class_counts[True])
    heap = sorted(
        (-compute_gain(term), term.endswith("*"), -len(term), term)
        for term in inverted_index.keys() - start.weights.keys()
    )
    while heap and -heap[0][0] >= min_gain:
        cached_neg_gain, *specificity, term = heapq.heappop(heap)
        if compute_gain(term) < -cached_neg_gain:
            heapq.heappush(heap, (-compute_gain(term), *specificity, term))
        else:
            add_term(term)
    return Lexicon(term_weights, start.exceptions)


def _calibrate(examples: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the intercept and slope with damped Newton steps.

    L2 regularization keeps them close to the initial coefficients when there are few examples.
    """
    scored_rows = examples.select(
        _toxicity_column(model)["density"], "toxic", "share"
    ).collect()
    density, is_toxic, sample_weights = map(np.array, zip(*sorted(scored_rows)))
    features = np.column_stack([np.ones(len(scored_rows)), np.log1p(density)])
    sample_weights = sample_weights / sample_weights.mean()
    coefs = prior = np.array([model.intercept, model.slope])
    for _ in range(_NEWTON_STEPS):
        score = _logistic(features @ coefs)
        gradient = features.T @ (
            sample_weights * (score - is_toxic)
        ) + _PRIOR_PRECISION * (coefs - prior)
        hessian = (
            features.T * sample_weights * score * (1 - score)
        ) @ features + _PRIOR_PRECISION * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs - step / max(1.0, np.linalg.norm(step))
    return replace(model, intercept=float(coefs[0]), slope=max(float(coefs[1]), 0.0))


@staging_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    start: ToxicityModel = ToxicityModel(),
    examples_per_class: int = EXAMPLES_PER_CLASS,
    most_candidates: int = MAX_CANDIDATES,
) -> ToxicityModel:
    """Extend, reweight and calibrate the `start` model on the documents in `labels` (`doc_id`, `toxic`).

    Up to `examples_per_class` documents are sampled from each class (toxic and clean) by hashing their id. Their
    words and stems are counted in Spark, and only the postings of the top `most_candidates` terms are collected.
    Duplicate texts count once; null ids and labels are ignored. Returns `start` if either class is missing.
    """
    examples = _sample_labelled_examples(docs, labels, examples_per_class)
    class_counts = Counter(dict(examples.groupBy("toxic").count().collect()))
    if len(class_counts) < 2:
        return start
    return _calibrate(
        examples,
        replace(
            start,
            lexicon=_learn_lexicon(
                examples, class_counts, start.lexicon, most_candidates
            ),
        ),
    )
