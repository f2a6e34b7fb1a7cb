"""Word shingle sets, represented as 64-bit hashes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from fieldcast.llm.text import (
    Words,
    build_byte_mask,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

_WORD_BYTES = build_byte_mask(lambda byte: byte not in b" \t\n\v\f\r")
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the shingle size in `words` and the minimum Jaccard similarity in `percent`."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "need shingles of 1 word or more and a similarity from 1 to 100 percent"
            )


@dataclass(frozen=True)
class Shingles:
    """One sorted set of shingle hashes per text. The set for text `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], shingle_size: int) -> "Shingles":
        """Split on ASCII whitespace and hash the shingles. A text under `shingle_size` words forms one shingle."""
        words = Words.of(texts, _WORD_BYTES)
        encoded = words.values.dictionary_encode()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        word_counts = np.diff(words.first)
        starts = lengths_to_offsets(word_counts + shingle_size)
        padded = np.zeros(starts[-1] + shingle_size, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[
            encoded.indices.to_numpy()
        ]
        rolling_hashes = padded[: starts[-1]].copy()
        for shift in range(1, shingle_size):
            rolling_hashes *= _HASH_BASE
            rolling_hashes += padded[shift : shift + starts[-1]]
        shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        values = rolling_hashes[concat_ranges(starts[:-1], shingle_counts)]
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        return cls(values, offsets).take(
            run_starts(values, np.repeat(np.arange(len(texts)), shingle_counts))
        )

    def take(self, indices: np.ndarray) -> "Shingles":
        """Return the sets restricted to the values at `indices`, which must be in ascending order."""
        return Shingles(self.values[indices], np.searchsorted(indices, self.offsets))

    def digests(self) -> list[bytes]:
        """Return a 16-byte digest for each set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.values[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]

    def to_arrow(self) -> pa.Array:
        """Convert the sets to an Arrow list array of signed longs for Spark."""
        return pa.ListArray.from_arrays(self.offsets, self.values.view(np.int64))
