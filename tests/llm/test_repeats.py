import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldcast.llm.queries import repeat_report
from fieldcast.llm.repeats import remove_repeats
from fieldcast.llm.suffix_sort import deep_shallow_sort
from tests.llm import corpora


def brute_force_remove_repeats(texts, window):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                repeat_mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)], kept_bytes


def assert_equals_brute_force(spark, texts, window=200, **options):
    rows = corpora.collect_sorted_by_id(
        remove_repeats(corpora.documents(spark, texts), window, **options)
    )
    assert [(row.removed, row.kept) for row in rows] == list(
        brute_force_remove_repeats(texts, window)
    )


@settings(max_examples=300, database=None, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([b"\0", b"a", b"b", b"a" * 30])).map(b"".join)),
    st.sampled_from([0, 16, 64]),
)
def test_deep_shallow_sort_is_lexicographic(suffixes, depth):
    assert [suffixes[index] for index in deep_shallow_sort(suffixes, depth)] == sorted(
        suffixes
    )


@pytest.mark.parametrize(
    "bucket_anchors", [8192, 25], ids=["whole anchors", "split anchors"]
)
def test_removed_bytes_match_brute_force(spark, bucket_anchors):
    rng = random.Random(14)
    passage, repeated, at_threshold, below_threshold = (
        corpora.generate_text(rng, 60) for _ in range(4)
    )

    def make_filler(num_words=30):
        return corpora.generate_text(rng, num_words)

    texts = [
        make_filler()
        + passage[rng.randrange(250) : rng.randrange(250, 640)]
        + make_filler()
        for _ in range(80)
    ]
    texts += [
        f"<{at_threshold[:200]}>",
        f"[{at_threshold[:200]}]",
        f"<{below_threshold[:199]}>",
        f"[{below_threshold[:199]}]",
        below_threshold[:199],
    ]
    texts += [
        repeated + make_filler() + repeated,
        "a" * 200,
        "b" * 201,
        "é" * 1500,
        "\0" * 260,
        "abcdefg" * 60,
    ]
    texts += [
        make_filler(110_000) + passage,
        at_threshold[:100],
        at_threshold[100:200],
        *[make_filler()] * 3,
        *corpora.EDGE_CASE_TEXTS * 2,
    ]
    assert_equals_brute_force(spark, texts, bucket_anchors=bucket_anchors)


def test_binary_alphabet_texts_match_brute_force(spark):
    rng = random.Random(15)
    assert_equals_brute_force(
        spark,
        ["".join(rng.choices("a\0", k=rng.randrange(300))) for _ in range(150)],
        19,
    )


def test_ignores_ids_and_preserves_other_columns(spark):
    texts = [corpora.generate_text(random.Random(seed), 40) for seed in (1, 1, 2, 3)]
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(spark, texts, [4, 4, 4, None])
    )
    rows = remove_repeats(docs_df).collect()
    assert sorted(row.kept.decode() for row in rows) == sorted(["", "", *texts[2:]])
    assert corpora.conflicting_columns_preserved(rows)
    assert remove_repeats(docs_df.limit(0)).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    ids, texts = zip(
        *corpora.run_reference_sql("SELECT doc_id, text FROM documents", sample_dir)
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, brute_force_remove_repeats(texts, 200)
        )
    ]
    assert corpora.collect_sorted_by_id(repeat_report(spark, sample_dir)) == expected
