"""MinHash fingerprints and near-duplicate detection using LSH banding with exact verification."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, size, substring, when

from fieldcast.llm.frames import materialize
from fieldcast.llm.linking import TILE_SHINGLES, Corpus, connect
from fieldcast.llm.shingles import Shingles, SimilarityConfig
from fieldcast.llm.text import apply_text_udf, iter_slices, utf8
from fieldcast.sources.storage import staging_scope

_HEX_DIGITS = 8


@dataclass(frozen=True)
class MinHasher:
    """MinHash with `bands * rows` universal hash permutations over the shingles configured by `similarity`.

    Sets with Jaccard similarity s share no band with probability (1 - s ** rows) ** bands. With the defaults,
    this false negative rate is 1 in 30,000 at s = 0.8, and 1 in ten billion at s = 0.9.
    """

    similarity: SimilarityConfig = SimilarityConfig()
    bands: int = 26
    rows: int = 5
    seed: int = 42

    def _coefficients(self) -> np.ndarray:
        """Generate three odd coefficients per permutation: a multiplier, an offset and a weight within its band."""
        return np.random.PCG64(self.seed).random_raw(
            (3, self.bands * self.rows)
        ) | np.uint64(1)

    def signatures(self, sets: Shingles) -> np.ndarray:
        """Return one row per set: the high 32 bits of the minimum of (a * x + b) mod 2 ** 64, for each (a, b)."""
        multipliers, offsets, _ = self._coefficients()
        non_empty_indices = np.flatnonzero(np.diff(sets.offsets))
        min_hashes = np.full(
            (len(multipliers), len(sets.offsets) - 1),
            np.iinfo(np.uint64).max,
            np.uint64,
        )
        permuted = np.empty_like(sets.values)
        starts = sets.offsets[non_empty_indices]
        for row, multiplier, offset in zip(min_hashes, multipliers, offsets):
            np.multiply(sets.values, multiplier, out=permuted)
            permuted += offset
            row[non_empty_indices] = np.minimum.reduceat(permuted, starts)
        return min_hashes.T >> np.uint64(32)

    def band_keys(self, sets: Shingles) -> pa.Array:
        """Return one LSH bucket key per band of each set's signature."""
        weighted = self.signatures(sets) * self._coefficients()[2]
        keys = weighted.reshape(-1, self.rows).sum(axis=1).view(np.int64)
        return pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, self.bands), keys)


def _fingerprints(
    texts: list[bytes], *more: pa.Array, names: list[str], hasher: MinHasher
) -> dict:
    """Fingerprint each distinct text once across all rows and columns, with at most one long text per batch."""
    columns = [texts, *(column.to_pylist() for column in more)]
    distinct_texts, fingerprint_by_text = (
        list(dict.fromkeys(chain.from_iterable(columns))),
        {},
    )
    for start, end in iter_slices([len(text) for text in distinct_texts]):
        batch = distinct_texts[start:end]
        signatures = hasher.signatures(
            Shingles.of(batch, hasher.similarity.words)
        ).astype(">u4", order="C")
        fingerprint_by_text |= {
            text: signature.tobytes().hex()
            for text, signature in zip(batch, signatures)
        }
    return {
        name: [fingerprint_by_text[text] for text in column]
        for name, column in zip(names, columns)
    }


def fingerprints(texts: dict[str, str], hasher: MinHasher = MinHasher()) -> Column:
    """Compute a struct of fingerprints in one Python worker. `texts` maps output field names to text columns."""
    schema = ", ".join(f"`{name}` string" for name in texts)
    return apply_text_udf(
        _fingerprints,
        schema,
        *map(utf8, texts.values()),
        names=list(texts),
        hasher=hasher,
    )


def fingerprint(text_col: str = "text", hasher: MinHasher = MinHasher()) -> Column:
    """Return the MinHash signature of a text column, encoded as eight hex digits per permutation.

    Identical texts have identical fingerprints. Null, empty and blank texts produce a fingerprint of all `f`s.
    """
    return fingerprints({"fingerprint": text_col}, hasher)["fingerprint"]


def estimate_jaccard(left_col: str, right_col: str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching hashes in two fingerprint columns.

    Returns null if either fingerprint is null or their lengths differ.
    """

    def hashes_match(start: Column) -> Column:
        left_hash, right_hash = (
            substring(col(name).cast("binary"), start, _HEX_DIGITS)
            for name in (left_col, right_col)
        )
        return left_hash == right_hash

    length = F.length(left_col)
    num_matches = size(
        F.filter(sequence(lit(1), length, lit(_HEX_DIGITS)), hashes_match)
    )
    return when(
        (length > 0) & (length == F.length(right_col)),
        num_matches * _HEX_DIGITS / length,
    )


@staging_scope()
def near_duplicates(
    docs: DataFrame, hasher: MinHasher = MinHasher(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Group documents that share an LSH band and whose exact Jaccard similarity meets the hasher's threshold.

    Returns one row per row of `docs`: `doc_id`, `n_shingles`, `component_id` (the minimum id reachable through
    verified links), `is_leader` and `row_key` (the join key for `deduplicate_by_component`).
    Bucket sizes are not capped.

    Null, empty and blank texts match nothing. Duplicate rows are linked like any other exact duplicates. Rows
    with a null id are linked normally, but can be the leader only if the component has no non-null id.
    """
    corpus = Corpus.of(docs, hasher.similarity, hasher.band_keys)
    bands = corpus.sets.select("node", explode("sketch").alias("signature"))
    buckets = materialize(bands.groupBy("signature").count().where("count > 1"))
    postings = materialize(bands.join(buckets, "signature", "left_semi"))
    sets = corpus.with_shingles(corpus.sets.join(postings, "node", "left_semi"))
    return corpus.label(connect(sets, postings, hasher.similarity, tile_shingles))
