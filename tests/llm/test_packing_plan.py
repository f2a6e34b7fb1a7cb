"""Packing plan tests. All texts are synthetic."""

import random
from collections import Counter

from fieldcast.llm.queries import packing_plan
from fieldcast.operators.small import create_local_df
from tests.llm import corpora


def test_near_duplicates_from_different_sources_never_share_a_sequence(spark, tmp_path):
    rng = random.Random(9)
    text_with_id, text_without_id, unique_text = (
        corpora.generate_text(rng, 60) for _ in range(3)
    )
    docs = [(n, f"{text_with_id} word{n}") for n in (0, 1, 2, 2)] + [
        (None, f"{text_without_id} word{n}") for n in range(3)
    ]
    docs += [(3, " \n"), (4, " \n"), (5, unique_text), (6, None)]
    rows = [(*doc, f"source{n}") for n, doc in enumerate(docs)]
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string, source string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    plan = packing_plan(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in plan) == Counter(doc_id for doc_id, _ in docs)
    for cluster in ({0, 1, 2}, {None}, {3, 4}):
        bin_ids = [row.bin_id for row in plan if row.doc_id in cluster]
        assert len(set(bin_ids)) == len(bin_ids)
    assert len({row.bin_id for row in plan}) == 4
