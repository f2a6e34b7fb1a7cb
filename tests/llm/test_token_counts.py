import json
import os
import random
import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fieldcast.llm.queries import token_report
from fieldcast.llm.token_counts import (
    DEFAULT_TOKENIZER,
    compile_tokenizer,
    count_tokens,
)
from fieldcast.llm.transducers import MergeTransducer
from tests.llm import corpora

EDGE_CASE_FRAGMENTS = (
    "' 's 't 're 've 'm 'll 'd 'S l e a 1 ² ! - é 日 😀 <|endoftext|> <| |>".split()
)
EDGE_CASE_FRAGMENTS += [" ", "\n", "\t", "\xa0", "\N{EM SPACE}", "\x1c", "\x85", "\0"]


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def count_with_compiled_tokenizer(texts):
    return compile_tokenizer().count([text.encode() for text in texts]).tolist()


@settings(max_examples=400, database=None, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=60
        ).map("".join),
        min_size=1,
    )
)
def test_counts_match_library_on_edge_case_strings(library_counts, texts):
    assert count_with_compiled_tokenizer(texts) == library_counts(texts)


def test_counts_match_library_on_source_code_repeated_patterns_and_unicode(
    library_counts,
):
    rng = random.Random(16)
    texts = [path.read_text() for path in Path(json.__file__).parent.glob("*.py")]
    texts += [
        pattern * repeats
        for pattern in ("a", "ab", "=", " ", "0", "'s", "\n ")
        for repeats in range(1, 140)
    ]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=200)) for _ in range(300)]
    code_points = [
        code for code in range(0, 0x110000, 7) if not 0xD800 <= code < 0xE000
    ]
    texts += [
        "".join(f"{chr(code)}'s " for code in code_points[start : start + 500])
        for start in range(0, len(code_points), 500)
    ]
    assert count_with_compiled_tokenizer(texts) == library_counts(texts)


def test_resetting_full_transition_table_mid_word_preserves_count():
    merges = [(b"a", b"b"), (b"b", b"b"), (b"ab", b"a"), (b"a", b"a")]
    word = bytes(random.Random(17).choices(b"ab", k=2000))
    assert MergeTransducer(merges, most_transitions=3).count(word) == MergeTransducer(
        merges
    ).count(word)


def test_count_tokens_handles_edge_case_and_very_long_texts(spark, library_counts):
    texts = [
        *corpora.EDGE_CASE_TEXTS * 2,
        corpora.generate_text(random.Random(18), 100_000),
        "z" * 100_000,
    ]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, texts)).withColumn(
        "n_tokens", lit("old")
    )
    rows = corpora.collect_sorted_by_id(count_tokens(docs))
    assert [row.n_tokens for row in rows] == library_counts(
        texts
    ) and corpora.conflicting_columns_preserved(rows)
    assert count_tokens(docs.limit(0)).collect() == []


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        compile_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_token_report_matches_library_on_sample_data(spark, sample_dir, library_counts):
    ids, texts = zip(
        *corpora.run_reference_sql("SELECT doc_id, text FROM documents", sample_dir)
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for doc_id, text, n in zip(ids, texts, library_counts(texts))
    ]
    assert corpora.collect_sorted_by_id(token_report(spark, sample_dir)) == expected


def test_transducer_memory_is_bounded_on_large_vocabulary(library_counts):
    rng = random.Random(19)
    merger = compile_tokenizer().merger
    # The words are synthetic test data.
    texts = [
        " ".join(
            "".join(rng.choices("abcdefghiklmnoprstuw", k=10)) for _ in range(25_000)
        )
    ]
    assert count_with_compiled_tokenizer(texts) == library_counts(texts)
    cached_objects = [
        merger._transitions,
        merger._rows,
        *merger._transitions,
        *merger._transitions.values(),
        *merger._states,
    ]
    assert sum(map(sys.getsizeof, cached_objects)) < 12 << 20


def test_unseen_words_are_counted_in_batches(library_counts, monkeypatch):
    rng = random.Random(20)
    original_count = MergeTransducer.count
    scalar_calls = []
    monkeypatch.setattr(
        MergeTransducer,
        "count",
        lambda merger, word: scalar_calls.append(word) or original_count(merger, word),
    )
    # The words are synthetic test data.
    alphabets = ["etaoinshr", "ab", "=-", "0123456789", "éß日本語"] * 600
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 60))) for alphabet in alphabets
    ]
    assert (
        count_with_compiled_tokenizer(texts) == library_counts(texts)
        and len(scalar_calls) < 100
    )
