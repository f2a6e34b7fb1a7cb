"""Running NumPy code over a column of texts, a bounded slice at a time."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
# A batch of texts is held several times outside the heap, by the JVM and by Python, and neither hands the room back.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(3 * SLICE_BYTES)}


def utf8(text: str = "text") -> Column:
    """The bytes of a text column; null has none."""
    return coalesce(col(text).cast("binary"), lit(b""))


def apply_text_udf(
    describe: Callable[..., dict], fields: str, data: Column, *more: Column, **options
) -> Column:
    """A struct of `fields`, computed in tasks by `describe(texts, *more, **options)`.

    `describe` gets a list of the byte strings in `data`, and the same rows of `more` as Arrow arrays. It
    returns one array per field. It is given about `SLICE_BYTES` at a time, or one text if that is longer,
    so its memory does not depend on the size of Spark's batches.
    """
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *others = batch if isinstance(batch, tuple) else (batch,)
            sizes = (
                pc.binary_length(column).to_numpy()
                for column in (texts, *others)
                if column.type == texts.type
            )
            for start, end in iter_slices(sum(sizes)):
                found = describe(
                    texts[start:end].to_pylist(),
                    *(other[start:end] for other in others),
                    **options
                )
                yield pa.RecordBatch.from_pydict(found, schema).to_struct_array()

    run.__name__ = describe.__name__.strip("_")
    # The mark keeps the optimiser from evaluating the function once for a filter and again for the result.
    return arrow_udf(run, struct).asNondeterministic()(data, *more)


def iter_slices(sizes: Sequence[int] | np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut items of `sizes` bytes into ranges (start, end) that hold under `SLICE_BYTES` after their first item."""
    filled = np.cumsum(np.asarray(sizes, np.int64) + 1)
    return pairwise([*run_starts(filled // SLICE_BYTES), len(sizes)])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of consecutive items starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The first position, and each at which one of the equally long `keys` changes."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range `start, ..., start + length - 1`, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_spans(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The maximal runs covered by half-open `spans`, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def split_around_spans(text: str | bytes, spans: Sequence[tuple[int, int]]) -> list:
    """The parts of `text` before, between and after ordered, disjoint `spans`."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return [text[start:end] for start, end in zip(edges[::2], edges[1::2])]


def build_byte_mask(members: Callable[[int], bool]) -> bytes:
    """A table for `bytes.translate` that turns the bytes of a set into 1 and all others into 0."""
    return bytes(map(members, range(256)))


@dataclass(frozen=True)
class Words:
    """The words of several texts, with A-Z in lower case."""

    values: pa.Array
    first: np.ndarray
    edges: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], word_bytes: bytes) -> "Words":
        """Split `texts` into maximal runs of `word_bytes`, a `byte_set` without the line feed.

        The words of text `i` are `values[first[i]:first[i + 1]]`.
        """
        joined = b"\n".join([*texts, b""]).lower()
        inside = np.frombuffer(joined.translate(word_bytes), bool)
        edges = np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2)
        buffers = (
            lengths_to_offsets(edges[:, 1] - edges[:, 0]),
            np.frombuffer(joined, np.uint8)[inside],
        )
        values = pa.Array.from_buffers(
            pa.large_binary(), len(edges), [None, *map(pa.py_buffer, buffers)]
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(
            values, np.searchsorted(edges[:, 0], text_starts), edges, text_starts
        )

    def byte_spans(self, text: int) -> np.ndarray:
        """Start and end of each word of one text, in that text's bytes."""
        return (
            self.edges[self.first[text] : self.first[text + 1]] - self.text_starts[text]
        )
