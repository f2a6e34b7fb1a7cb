"""Corpus pipeline tests. The insults and the password are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from fieldcast.llm.frames import materialize
from fieldcast.operators.small import create_local_df
from tests.llm import corpora

QUESTION = corpora.generate_text(random.Random(19), 15)


@pytest.fixture
def folder(spark, tmp_path):
    create_local_df(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    create_local_df(spark, [(0, 1), (1, 0)], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def with_metadata_columns(docs_df):
    return docs_df.withColumns(
        {"source": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    rng = random.Random(20)
    shared_text = corpora.generate_text(rng, 200)
    long_text = corpora.generate_text(rng, 50_000)
    texts = [
        shared_text + " idiot moron" * 4,
        shared_text,
        f"{shared_text} again",
        f"{long_text} {QUESTION}",
    ]
    texts += ["my password=hunter22 ok", None, "", "twice", "twice", "no id"]
    docs_df = corpora.documents(spark, texts, [0, 1, 2, 3, 4, 5, 6, 7, 7, None])
    docs_df = corpora.with_conflicting_columns(with_metadata_columns(docs_df))
    input_dtypes, outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        outputs[name] = corpora.collect_sorted_by_id(docs_df)
        assert name == "packing" or (
            docs_df.dtypes == input_dtypes
            and corpora.conflicting_columns_preserved(outputs[name])
        )
    assert {name: [row.doc_id for row in rows] for name, rows in outputs.items()} == {
        "toxicity": [1, 2, 3, 4, 5, 6, 7, 7, None],
        "jaccard_join": [1, 3, 4, 5, 6, 7, None],
        "decontamination": [1, 4, 5, 6, 7, None],
        "secret_scan": [1, 4, 5, 6, 7, None],
        "packing": [1, 4, 5, 6, 7, None],
    }
    assert [row.text for row in outputs["secret_scan"]] == [
        shared_text,
        "my password=[SECRET] ok",
        None,
        "",
        "twice",
        "no id",
    ]


def test_empty_corpus_produces_empty_plan(spark, folder):
    with_metadata_columns(corpora.documents(spark, [])).write.parquet(
        f"{folder}/documents.parquet"
    )
    plan_df = corpus_pipeline.run(spark, folder)
    assert plan_df.collect() == [] and "bin_id" in plan_df.columns
