"""The abusive sentences and their obfuscated variants are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from fieldcast.llm.lexicon import compile_matcher
from fieldcast.llm.queries import train_toxicity_model, toxicity_report
from fieldcast.llm.toxicity import (
    SEED_LEXICON,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from fieldcast.operators.small import create_local_df
from tests.llm import corpora


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You 1D10T$$$ and M0R0NS!", ["idiot*", "moron*"]),
        (
            "іdіоt ｓｔｕｐｉｄ 𝐬𝐜𝐮𝐦 tr\N{ZERO WIDTH SPACE}ash",
            ["idiot*", "stupid", "scum", "trash"],
        ),
        ("$tup!d 1oser, p@thetic @clown", ["stupid", "loser*", "pathetic", "clown"]),
        ("shut...\n UP", ["shut up"]),
        ("The trash can holds soap scum; it is idiot-proof.", []),
        ("trash in the trash bags", ["trash"]),
        ("an oxymoron, a dumbbell and a scumbag", ["scumbag*"]),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_phrases(text, terms):
    matcher = compile_matcher(SEED_LEXICON.weights, SEED_LEXICON.exceptions)
    assert matcher.terms(matcher.fold(text.encode())) == terms


def test_scores_reflect_term_density_over_full_text(spark):
    filler = corpora.generate_text(random.Random(5), 150_000)
    texts = [
        "you idiot, you moron",
        f"you idiot, you moron {filler}",
        filler + " idiot" * 4000,
        *corpora.EDGE_CASE_TEXTS,
    ]
    scored = score_toxicity(corpora.documents(spark, texts))
    short_score, diluted_score, toxic_suffix_score, *edge_case_scores = (
        row.score for row in corpora.collect_sorted_by_id(scored)
    )
    assert (
        min(short_score, toxic_suffix_score)
        > 0.7
        > diluted_score
        > max(edge_case_scores)
        == min(edge_case_scores)
        > 0
    )


def test_drop_toxic_preserves_clean_rows(spark):
    docs = corpora.documents(
        spark, ["stupid idiot", "fine", "fine", None], ids=[1, 2, 2, None]
    )
    docs = corpora.with_conflicting_columns(docs).withColumn("score", lit(1.0))
    assert (
        corpora.collect_sorted_by_id(drop_toxic(docs))
        == corpora.collect_sorted_by_id(docs)[1:]
    )
    assert drop_toxic(docs.limit(0)).collect() == []


@pytest.mark.parametrize("examples_per_class", [5000, 60])
def test_learns_new_stems_without_overfitting_to_near_duplicates(
    spark, examples_per_class
):
    rng = random.Random(6)

    def make_text(is_toxic):
        words = corpora.words(rng, rng.randrange(20, 400), 3000)
        toxic_words = [
            rng.choice(["zwöl", "quix"]) + suffix
            for suffix in corpora.words(rng, 2 + len(words) // 50)
        ]
        return " ".join(words + toxic_words * is_toxic)

    toxic_flags = [True] * 30 + [rng.random() < 0.15 for _ in range(900)]
    duplicated_text = make_text(True)
    docs = corpora.documents(
        spark,
        [f"{duplicated_text} {n}" for n in range(30)]
        + [make_text(flag) for flag in toxic_flags[30:]],
    )
    labels = [*enumerate(map(int, toxic_flags[:600])), (None, 1), (700, None), (5, 1)]
    labels = create_local_df(spark, labels, "doc_id bigint, toxic int")
    model = fit_toxicity(docs, labels, examples_per_class=examples_per_class)
    assert model.lexicon.weights.keys() - SEED_LEXICON.weights.keys() == {
        "zwöl*",
        "quix*",
    }
    assert [
        row.score >= 0.7
        for row in corpora.collect_sorted_by_id(score_toxicity(docs, model))
    ][600:] == toxic_flags[600:]


def test_fit_returns_default_model_without_both_classes(spark):
    labels = create_local_df(spark, [(0, 0)], "doc_id bigint, toxic int")
    for texts in ([], [None]):
        assert fit_toxicity(corpora.documents(spark, texts), labels) == ToxicityModel()


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    report = toxicity_report(spark, sample_dir)
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled_report = report.join(labels, "doc_id")
    assert (
        np.mean(
            [
                row.predicted == row.toxic
                for row in labelled_report.where("held_out").collect()
            ]
        )
        >= 0.85
    )
    flipped_label = when(col("held_out"), 1 - labels.toxic).otherwise(labels.toxic)
    labelled_report.select("doc_id", flipped_label.alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert train_toxicity_model(
        docs.repartition(3), str(tmp_path)
    ) == train_toxicity_model(docs, sample_dir)
