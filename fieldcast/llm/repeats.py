"""Removal of long duplicate substrings from a corpus using a partitioned suffix array.

Identical windows share an anchor, so the suffix array is partitioned by anchor into independent buckets. Only anchors
that occur more than once can start a repeat, so only the text pieces around them are shuffled. Within a bucket, the
suffixes at the anchors are ordered by deep-shallow sort, and the preceding suffixes by induced sorting.

Hot anchors, which are too frequent for one bucket, are split recursively: their pieces form a new corpus, where
identical pieces are deduplicated and the rest are split again around longer anchors, up to the window length.

Repeats are confirmed by byte comparison, with two exceptions: whole-text duplicates are matched by a 128-bit digest,
and a window frequent enough to overflow a bucket on its own is matched by its 64-bit hash.
"""

from itertools import islice, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    first,
    greatest,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from fieldcast.llm.anchors import Anchors
from fieldcast.llm.frames import (
    digest,
    fetch_texts,
    materialize,
    materialize_result,
    unused_column_name,
    with_struct_fields,
)
from fieldcast.llm.suffix_sort import (
    common_prefix_length,
    deep_shallow_sort,
    induce_predecessors,
)
from fieldcast.llm.text import (
    split_around_spans,
    merge_spans,
    apply_text_udf,
    run_starts,
    utf8,
)
from fieldcast.sources.storage import staging_scope

WINDOW_BYTES = 200
BUCKET_ANCHORS = 8192

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
# Periodic text repeats the same anchor many times in a row, so cap the number of windows per piece.
_PIECE_WINDOWS = 1024


def _outline_pieces(texts: list[bytes], window: int, size: int) -> dict:
    """Locate each text's pieces, where a piece covers consecutive windows with the same anchor hash."""
    anchors = Anchors.of(texts, window, size)
    text_index = anchors.text
    text_start = anchors.text_starts[text_index]
    boundaries = np.append(
        run_starts(
            text_index, anchors.hash, (anchors.first - text_start) // _PIECE_WINDOWS
        ),
        len(text_index),
    )
    first_indices = boundaries[:-1]
    last_indices = boundaries[1:] - 1
    fields = {
        "anchor": anchors.hash[first_indices],
        "anchors": np.diff(boundaries),
        "start": (anchors.first - text_start)[first_indices],
        "end": (anchors.last - text_start)[last_indices] + window,
    }
    offsets = np.searchsorted(text_index[first_indices], np.arange(len(texts) + 1))
    return {
        "pieces": pa.ListArray.from_arrays(
            offsets, pa.RecordBatch.from_pydict(fields).to_struct_array()
        )
    }


def _cut_pieces(texts: list[bytes], wanted: pa.Array) -> dict:
    pieces = wanted.flatten()
    counts = wanted.value_lengths().to_numpy()
    starts, ends = (pieces.field(name).to_numpy() for name in ("start", "end"))
    locations = zip(np.repeat(np.arange(len(texts)), counts), starts, ends)
    data = pa.array(
        [texts[text_index][start:end] for text_index, start, end in locations],
        pa.binary(),
    )
    return {"data": pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), data)}


def _find_repeats_in_bucket(bucket: pa.Table, window: int, size: int) -> pa.Table:
    """Return the span of each anchor's repeated windows. They all contain the anchor, so the span is contiguous."""
    anchors = Anchors.of(bucket["data"].to_pylist(), window, size)
    position = anchors.position
    data = np.frombuffer(anchors.data, np.uint8)
    suffixes = [
        anchors.data[start : last + window]
        for start, last in zip(position.tolist(), anchors.last.tolist())
    ]
    order = np.array(deep_shallow_sort(suffixes))
    lcp = np.array(
        [
            0,
            *(
                common_prefix_length(suffixes[prev_index], suffixes[index])
                for prev_index, index in pairwise(order)
            ),
        ]
    )
    lcp[lcp < size] = 0
    start, end = position.copy(), position.copy()
    for lookback in range(window - size + 1):
        matches_prev = lcp >= window - lookback
        repeated = order[matches_prev | np.roll(matches_prev, -1)]
        start[repeated] = position[repeated] - lookback
        end[repeated] = np.maximum(end[repeated], start[repeated] + window)
        prev_position = position[order] - lookback - 1
        induced, lcp = induce_predecessors(
            lcp, data[prev_position], prev_position >= anchors.first[order]
        )
        if not len(order := order[induced]):
            break
    matched = np.flatnonzero(end > start)
    piece_index = anchors.text[matched]
    offset = bucket["start"].to_numpy()[piece_index] - anchors.text_starts[piece_index]
    return pa.table(
        {
            "key": bucket["key"].take(piece_index),
            "start": start[matched] + offset,
            "end": end[matched] + offset,
        }
    )


def _find_shared_pieces(text_pieces: DataFrame, bucket_anchors: int) -> DataFrame:
    """Return each text's `pieces` whose anchor occurs more than once, flagged `hot` if it would overflow a bucket."""
    pieces = text_pieces.select("key", inline("pieces"))
    anchor_counts = (
        pieces.groupBy("anchor").agg(F.sum("anchors").alias("total")).where("total > 1")
    )
    shared_anchors = materialize(
        anchor_counts.select("anchor", (col("total") > bucket_anchors).alias("hot"))
    )
    sorted_pieces = sort_array(
        collect_list(struct("start", "end", "anchor", "anchors", "hot"))
    )
    return materialize(
        pieces.join(shared_anchors, "anchor")
        .groupBy("key")
        .agg(sorted_pieces.alias("pieces"))
    )


def _fetch_piece_bytes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return one row per piece in `wanted`, with its bytes in `data`."""
    data = apply_text_udf(
        _cut_pieces, "data array<binary>", col("data"), col("pieces")
    )["data"]
    extracted = fetch_texts(texts, wanted, "key").select(
        "key", "pieces", data.alias("data")
    )
    return materialize(
        extracted.select("key", inline(arrays_zip("pieces", "data"))).select(
            "key", "pieces.*", "data"
        )
    )


def _group_spans_by_key(spans: DataFrame) -> DataFrame:
    return spans.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _merge_next_span(runs: Column, span: Column) -> Column:
    """Merge `span` into the last of `runs` if they overlap or touch, otherwise append it. Spans must arrive sorted."""
    last = try_element_at(runs, lit(-1))
    extended = array_append(
        F.slice(runs, 1, F.size(runs) - 1),
        last.withField("end", greatest(last.end, span.end)),
    )
    return when(span.start <= last.end, extended).otherwise(array_append(runs, span))


def _find_repeated_spans(
    corpus: DataFrame, window: int, anchor_sizes: list[int], bucket_anchors: int
) -> DataFrame:
    """Find spans (`start`, `end`) covering the repeated windows in binary column `data`, keyed by its digest `key`."""
    size, *remaining_sizes = anchor_sizes
    texts = corpus.where(length("data") >= window).select(
        digest(col("data")).alias("key"), "data"
    )
    pieces_schema = "pieces array<struct<anchor: bigint, anchors: bigint, start: bigint, end: bigint>>"
    pieces_col = apply_text_udf(
        _outline_pieces, pieces_schema, col("data"), window=window, size=size
    )["pieces"]
    indexed = texts.select(
        "key", length("data").cast("long").alias("end"), pieces_col.alias("pieces")
    )
    text_pieces = materialize(
        indexed.groupBy("key", "end").agg(
            F.count("*").alias("copies"), first("pieces").alias("pieces")
        )
    )
    spans = text_pieces.where("copies > 1").select(
        "key", lit(0).cast("long").alias("start"), "end"
    )

    candidates = _find_shared_pieces(text_pieces, bucket_anchors)
    if size == window:
        spans = spans.union(
            candidates.select("key", inline("pieces"))
            .where("hot")
            .select(spans.columns)
        )
        candidates = candidates.withColumn(
            "pieces", F.filter("pieces", lambda piece: ~piece["hot"])
        )
    pieces = _fetch_piece_bytes(texts, candidates)
    anchor_counts = dict(pieces.groupBy("hot").sum("anchors").collect())
    if False in anchor_counts:
        bucket_id = pmod(
            xxhash64("anchor"), lit(ceil(anchor_counts[False] / bucket_anchors))
        )
        buckets = (
            pieces.where("not hot")
            .select("key", "start", "data", bucket_id.alias("bucket"))
            .groupBy("bucket")
        )
        spans = spans.union(
            buckets.applyInArrow(
                lambda bucket: _find_repeats_in_bucket(bucket, window, size),
                spans.schema,
            )
        )
    if True in anchor_counts:
        hot_pieces = pieces.where("hot").select(
            col("key").alias("text"), col("start").alias("offset"), "data"
        )
        piece_spans = _group_spans_by_key(
            _find_repeated_spans(
                hot_pieces.select("data"), window, remaining_sizes, bucket_anchors
            )
        )
        merged_spans = materialize(
            piece_spans.select(
                "key",
                inline(
                    aggregate("spans", array().cast(_SPANS_SCHEMA), _merge_next_span)
                ),
            )
        )
        hot_spans = hot_pieces.select(
            "text", "offset", digest(col("data")).alias("key")
        ).join(merged_spans, "key")
        spans = spans.union(
            materialize(
                hot_spans.selectExpr(
                    "text", "offset + start AS start", "offset + end AS end"
                )
            )
        )
    return spans


def _cut_out_spans(texts: list[bytes], spans: pa.Array) -> dict:
    pairs = zip(*(bounds.to_numpy().tolist() for bounds in spans.flatten().flatten()))
    merged = [
        merge_spans(list(islice(pairs, count or 0)))
        for count in spans.value_lengths().to_pylist()
    ]
    return {
        "removed": merged,
        "kept": [
            b"".join(split_around_spans(text, text_spans))
            for text, text_spans in zip(texts, merged)
        ],
    }


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_anchors: int = BUCKET_ANCHORS
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping and same-document ones; matches never span documents.
    Adds `removed`, the merged spans as end-exclusive UTF-8 byte offsets, and `kept`, the remaining
    bytes. `kept` is binary because a span may end inside a multi-byte character.

    Null and empty texts get empty `kept` and `removed` values. IDs are ignored, so duplicate rows count as repeats.
    `bucket_anchors`, the number of suffixes sorted at a time, only affects speed and memory use.
    """
    if not 1 <= window <= 1 << 20:
        raise ValueError("the window must be from 1 byte to 1 MiB")
    anchor_sizes = [ceil(window / 6), ceil(window * 3 / 5), window]
    key_col = unused_column_name(docs, "text_key")
    spans_col = unused_column_name(docs, "found")
    with staging_scope():
        spans = _find_repeated_spans(
            docs.select(utf8().alias("data")), window, anchor_sizes, bucket_anchors
        )
        spans_by_text = materialize_result(
            _group_spans_by_key(spans).toDF(key_col, spans_col)
        )
    docs_with_spans = docs.withColumn(key_col, digest(utf8())).join(
        spans_by_text, key_col, "left"
    )
    result = apply_text_udf(
        _cut_out_spans, f"removed {_SPANS_SCHEMA}, kept binary", utf8(), col(spans_col)
    )
    return with_struct_fields(docs_with_spans, result).drop(key_col, spans_col)
