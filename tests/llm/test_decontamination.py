import random
import re

import pytest

from fieldcast.llm.decontamination import drop_contaminated, find_contamination
from fieldcast.llm.queries import contamination_report
from fieldcast.llm.query_sql import CONTAMINATION_REPORT
from fieldcast.operators.small import create_local_df
from tests.llm import corpora


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def find_word_matches(text):
    return list(
        re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpora.ascii_lower(text))
    )


def brute_force_contamination(text, items):
    doc_words = [match[0] for match in find_word_matches(text)]
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in find_word_matches(item_text)]
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("automaton_words", [250_000, 500])
def test_hits_match_brute_force_with_original_text_offsets(spark, automaton_words):
    rng = random.Random(1)
    question = corpora.words(rng, 25)
    long_item = corpora.words(rng, 1200)
    items = [
        (2, " ".join(question)),
        (10, " ".join(question[5:])),
        (10, "Éa, İ_b"),
        (3, " ".join(long_item)),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, "nameless item"),
        (6, "la " * 12),
        (6, "la " * 12),
    ]
    texts = [
        "Préface 😀: " + ",\n ".join(question[:12]).upper() + " fin",
        " ".join(question[:9]),
        " ".join(question[9:]),
        "éa İ b, Éa İ B! xÉa İ b",
        "a NAMELESS item",
        "la " * 30,
        " ".join(long_item[495:505]),
        " ".join(corpora.words(rng, 150_000) + long_item[-10:]),
        *corpora.EDGE_CASE_TEXTS,
    ]
    docs_df = corpora.documents(spark, texts)
    result_df = find_contamination(
        docs_df, benchmark(spark, items), automaton_words=automaton_words
    )
    for row, text in zip(corpora.collect_sorted_by_id(result_df), texts, strict=True):
        n_words, hit_positions, item_ids = brute_force_contamination(text, items)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert {
            pos for span in row.hits for pos in range(span.first_word, span.end_word)
        } == hit_positions
        matches = find_word_matches(text)
        for span in row.hits:
            assert (span.start, span.end) == (
                matches[span.first_word].start(),
                matches[span.end_word - 1].end(),
            )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = corpora.documents(
        spark, ["a leak here", "fine", "fine", None], ids=[1, 2, 2, None]
    )
    docs_df = corpora.with_conflicting_columns(docs_df).withColumn(
        "n_hit", docs_df.doc_id
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, "LEAK")]))
    assert (
        corpora.collect_sorted_by_id(clean_df)
        == corpora.collect_sorted_by_id(docs_df)[1:]
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            corpora.documents(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    row = find_contamination(
        corpora.documents(spark, ["a b"]), benchmark(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.hits) == (2, 0, [], [])


def test_report_matches_reference_sql_without_shuffle(spark, sample_dir):
    report_df = contamination_report(spark, sample_dir)
    expected = corpora.run_reference_sql(CONTAMINATION_REPORT, sample_dir)
    assert corpora.collect_sorted_by_id(report_df) == expected
    assert any(row[-1] for row in expected)
    assert "Exchange" not in report_df._jdf.queryExecution().executedPlan().toString()
