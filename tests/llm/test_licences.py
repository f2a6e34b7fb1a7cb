"""Licence detection tests. Notices and copyright holders are synthetic, and no notice mirrors a training example."""

import random

import pytest

from fieldcast.llm.licences import fit_licence_model, scan_licences
from fieldcast.llm.queries import licence_report
from tests.llm import corpora

UNSEEN_NOTICES = {
    "Copyright 2031 Example Ltd. Licensed under the Apache License, Version 2.0 (the 'License');": "apache",
    "The widgets are made available under the MIT licence": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of these files": "mit",
    "Covered by the GNU General Public License, version 2 or later": "gpl",
    "The library comes under the GNU Lesser General Public License v3": "lgpl",
    "Server code: GNU Affero General Public License, version 3": "agpl",
    "Photo by A. Nobody, licensed under CC BY-NC 2.0": "cc-by-nc",
    "Text is available under CC BY-SA 4.0; additional terms may apply": "cc-by-sa",
    "Figures are licensed under CC BY 2.0": "cc-by",
    "// SPDX-License-Identifier: BSD-4-Clause": "bsd",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Licensed under the Frobnicator Community License.": "unknown",
    "This program is distributed under the terms of the Quux Public License": "unknown",
}
NON_LICENCE_TEXTS = [
    "Er kommt mit dem Zug.",
    "He lost his driving licence.",
    "The table is reserved.",
    "A gnu ate the source.",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    texts = [
        f"{corpora.generate_text(rng, 9)} {word} {corpora.generate_text(rng, 9)}"
        for word in ["mit", "the", "of"] * 300
    ]
    return fit_licence_model(
        corpora.with_conflicting_columns(
            corpora.documents(spark, texts + corpora.EDGE_CASE_TEXTS)
        )
    )


def test_classifies_unseen_notices_and_ignores_non_licence_text(spark, model):
    negatives = [*NON_LICENCE_TEXTS, *corpora.EDGE_CASE_TEXTS]
    rows = corpora.collect_sorted_by_id(
        scan_licences(corpora.documents(spark, [*UNSEEN_NOTICES, *negatives]), model)
    )
    expected = {
        text: [family] for text, family in UNSEEN_NOTICES.items()
    } | dict.fromkeys(negatives, [])
    assert {row.text: row.families for row in rows} == expected


def test_scans_all_paragraphs_of_long_text_without_shuffle_or_python_udf(spark, model):
    text = (
        "Released under the MIT License.\n"
        + "some more words\n" * 50_000
        + "All rights reserved."
    )
    scanned_df = scan_licences(
        corpora.with_conflicting_columns(
            corpora.documents(spark, [text] * 2, [None] * 2)
        ),
        model,
    )
    rows = scanned_df.collect()
    actual = [
        [(notice.paragraph, notice.family) for notice in row.notices] for row in rows
    ]
    assert actual == [
        [(0, "mit"), (50_001, "proprietary")]
    ] * 2 and corpora.conflicting_columns_preserved(rows)
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_prediction_without_matching_template_is_unknown(spark, model):
    (notice,) = (
        scan_licences(
            corpora.documents(spark, ["Licensed under the Affero terms"]), model
        )
        .first()
        .notices
    )
    assert notice.family == "unknown" and notice.similarity < 0.7


def test_fits_model_on_empty_corpus(spark):
    docs_df = corpora.documents(spark, [])
    assert scan_licences(docs_df, fit_licence_model(docs_df)).collect() == []


def test_report_detects_licences_in_sample_data(spark, sample_dir):
    family_by_phrase = {
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General": "gpl",
        "MIT License": "mit",
    }
    family_by_phrase["All rights reserved"] = "proprietary"
    expected = [
        (
            doc_id,
            ",".join(
                family for phrase, family in family_by_phrase.items() if phrase in text
            ),
        )
        for doc_id, text in corpora.run_reference_sql(
            "SELECT doc_id, text FROM documents", sample_dir
        )
    ]
    assert [
        (row.doc_id, row.families)
        for row in corpora.collect_sorted_by_id(licence_report(spark, sample_dir))
    ] == expected
