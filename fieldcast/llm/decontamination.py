"""Detect benchmark questions and answers in documents using an Aho-Corasick automaton.

Texts are tokenized into words: A-Z is lowercased, and ASCII punctuation, spaces and control characters are dropped.
Each word is then encoded as its three-digit ID in the benchmark vocabulary, which keeps the automaton small
and maps match offsets directly to word indices. Documents are scanned within their partitions, without a shuffle.
"""

from collections import defaultdict
from dataclasses import dataclass
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    xxhash64,
)

from fieldcast.llm.frames import materialize, unused_column_name, with_struct_fields
from fieldcast.llm.text import Words, build_byte_mask, merge_spans, apply_text_udf, utf8

WINDOW_WORDS = 10
AUTOMATON_WORDS = 100_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD_BYTES = build_byte_mask(lambda byte: byte > 0x7F or chr(byte).isalnum())
_PASSAGE_WINDOWS = 500
# The automaton searches each state's transitions linearly, so the alphabet must be small.
_DIGITS, _BASE = 3, 80
_MAX_AUTOMATON_WORDS = 250_000


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode IDs with a separate alphabet per digit so matches cannot start mid-word. -1 means out of vocabulary."""
    digits = [
        word_ids // _BASE**place % _BASE + place * _BASE for place in range(_DIGITS)
    ]
    return np.column_stack(digits).astype(np.uint8).tobytes().decode("latin-1")


@dataclass(frozen=True)
class _Windows:
    """An automaton that matches benchmark windows (word n-grams), reporting their length and source item IDs."""

    vocabulary: pa.Array
    automaton: ahocorasick.Automaton

    @classmethod
    def of(cls, passages: list[Row], width: int) -> "_Windows":
        words = Words.of([bytes(passage.data) for passage in passages], _WORD_BYTES)
        encoded = words.values.dictionary_encode()
        symbols = _encode_word_ids(encoded.indices.to_numpy())
        item_ids_by_window = defaultdict(set)
        for passage, first, last in zip(passages, words.first, words.first[1:]):
            for start in range(first, max(last - width, first) + 1):
                item_ids_by_window[
                    symbols[_DIGITS * start : _DIGITS * min(start + width, last)]
                ].add(passage.item_id)
        automaton = ahocorasick.Automaton()
        for window, item_ids in item_ids_by_window.items():
            automaton.add_word(
                window, (len(window) // _DIGITS, tuple(item_ids - {None}))
            )
        automaton.make_automaton()
        return cls(encoded.dictionary, automaton)

    def find(self, words: Words) -> list[tuple[list, set]]:
        """Return the matched word spans and benchmark item IDs for each text."""
        matches = [([], set()) for _ in words.first[1:]]
        if len(self.vocabulary):
            symbols = _encode_word_ids(
                pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
            )
            for (spans, item_ids), first, last in zip(
                matches, words.first, words.first[1:]
            ):
                for end, (length, matched_ids) in self.automaton.iter(
                    symbols[_DIGITS * first : _DIGITS * last]
                ):
                    spans.append((end // _DIGITS + 1 - length, end // _DIGITS + 1))
                    item_ids.update(matched_ids)
        return matches


def _locate_hit_spans(
    text: bytes, byte_spans: np.ndarray, hits: list[tuple[int, int]]
) -> list[tuple]:
    """Return each matched word span with its code point offsets in the original text."""
    char_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return [
        (
            *hit,
            *np.searchsorted(
                char_starts, [byte_spans[hit[0], 0], byte_spans[hit[1] - 1, 1]]
            ),
        )
        for hit in hits
    ]


def _scan_for_windows(
    texts: list[bytes], earlier: pa.Array | None = None, *, windows: _Windows
) -> dict:
    words = Words.of(texts, _WORD_BYTES)
    matches = windows.find(words)
    for (spans, item_ids), previous in zip(
        matches, [] if earlier is None else earlier.to_pylist()
    ):
        spans += [(hit["first_word"], hit["end_word"]) for hit in previous["hits"]]
        item_ids.update(previous["item_ids"])
    merged_spans = [merge_spans(spans) for spans, _ in matches]
    return {
        "n_words": np.diff(words.first),
        "n_hit": [sum(end - start for start, end in hits) for hits in merged_spans],
        "item_ids": [sorted(item_ids) for _, item_ids in matches],
        "hits": [
            hits and _locate_hit_spans(texts[i], words.byte_spans(i), hits)
            for i, hits in enumerate(merged_spans)
        ],
    }


def _split_into_passages(benchmark: DataFrame, width: int) -> DataFrame:
    """Split benchmark items into overlapping passages of bounded length that cover each window exactly once."""
    items = benchmark.select(
        col("item_id").cast("string"),
        regexp_extract_all("text", lit(_WORD_PATTERN), 0).alias("words"),
    ).where(size("words") > 0)
    starts = sequence(
        lit(1), greatest(size("words") - width + 1, lit(1)), lit(_PASSAGE_WINDOWS)
    )
    slices = transform(
        starts, lambda start: F.slice("words", start, _PASSAGE_WINDOWS + width - 1)
    )
    passages = items.select("item_id", explode(slices).alias("words"))
    data = array_join("words", " ").cast("binary")
    return passages.select(
        "item_id", size("words").alias("size"), data.alias("data")
    ).distinct()


def _with_contamination_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str,
    width: int,
    automaton_words: int,
) -> DataFrame:
    if width < 1 or not 0 < automaton_words <= _MAX_AUTOMATON_WORDS:
        raise ValueError(
            f"need a window of 1 word or more and 1 to {_MAX_AUTOMATON_WORDS} words per automaton"
        )
    schema = (
        "n_words bigint, n_hit bigint, item_ids array<string>, "
        "hits array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
    )
    passages = _split_into_passages(benchmark, width)
    n_shards = ceil((passages.agg(F.sum("size")).first()[0] or 1) / automaton_words)
    for shard_id in range(n_shards):
        shard = passages.where(
            pmod(xxhash64("item_id", "data"), lit(n_shards)) == shard_id
        )
        earlier = [col(output_col)] if shard_id else []
        matches = apply_text_udf(
            _scan_for_windows,
            schema,
            utf8(),
            *earlier,
            windows=_Windows.of(shard.collect(), width),
        )
        docs = (materialize(docs) if shard_id else docs).withColumn(output_col, matches)
    return docs


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Annotate `docs` with the spans that match a window of `width` consecutive words from a benchmark item.

    `benchmark` has `item_id` and `text` columns; an item's question and answers may be separate rows with the
    same ID. An item shorter than `width` forms a single window, and an item with no words is ignored. Windows
    with a null `item_id` still match but add nothing to `item_ids`.

    Adds `n_words`, `n_hit`, `item_ids` (sorted strings) and `hits`, the maximal matched spans as end-exclusive
    word and code point offsets in the original text. Null and empty texts have zero words.

    The benchmark size is computed eagerly. Up to `automaton_words` words (about 3 KB of memory each) need one
    automaton and one scan. A larger benchmark is sharded and takes one scan per shard, with the same result.
    """
    temp_col = unused_column_name(docs, "findings")
    return with_struct_fields(
        _with_contamination_matches(docs, benchmark, temp_col, width, automaton_words),
        col(temp_col),
    ).drop(temp_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Return the rows of `docs` with no `find_contamination` matches, unchanged. Null and empty texts are kept."""
    temp_col = unused_column_name(docs, "findings")
    return (
        _with_contamination_matches(docs, benchmark, temp_col, width, automaton_words)
        .where(col(temp_col)["n_hit"] == 0)
        .drop(temp_col)
    )
