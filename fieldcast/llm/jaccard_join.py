"""An exact, size-aware Jaccard self-join on word shingles (after Deng, Tao and Li, 2018).

With shingles sorted by ascending frequency, two matching sets share one shingle in their prefixes, and c shingles
in prefixes that are c - 1 longer. Small sets are joined on the c-subsets of that longer prefix, which stay
selective even when every individual shingle is frequent. Large sets would generate too many subsets, so they are
joined through an inverted index of single shingles. The size boundary is chosen to minimize the estimated cost.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from fieldcast.llm.frames import materialize
from fieldcast.llm.linking import (
    TILE_SHINGLES,
    Corpus,
    connect,
    count_links,
    deduplicate_by_component,
)
from fieldcast.llm.shingles import Shingles, SimilarityConfig
from fieldcast.sources.storage import staging_scope

SUBSET_SIZE = 2

_MAX_SIZE_BOUNDARY = 512
# Shuffling one signature costs about as much as scanning this many posting list entries within a task.
_SIGNATURE_COST = 300
# Fraction of the hash range the prefilter counts, as a multiple of the fraction a matching set may be missing.
_SCREENED_SHARE = 1.5


def _max_missing_shingles(similarity: SimilarityConfig) -> Column:
    """Return the maximum number of a set's shingles that a matching set may be missing."""
    return expr(f"size * {100 - similarity.percent} div 100")


def _lowest_hashes(sets: Shingles, share: float) -> pa.Array:
    return sets.take(
        np.flatnonzero(sets.values >> np.uint64(48) < share * (1 << 16))
    ).to_arrow()


def _prefilter_sets(corpus: Corpus) -> DataFrame:
    """Filter out sets that provably have too many unshared shingles to match any other set.

    Counting only a fixed hash range is enough to rule out most sets, at a fraction of the shuffle cost.
    """
    postings = corpus.sets.select("node", explode("sketch").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("node")
    )
    unshared_counts = shingle_counts.where("holders = 1").groupBy("node").count()
    return corpus.sets.join(unshared_counts, "node", "left").where(
        coalesce("count", lit(0)) <= _max_missing_shingles(corpus.similarity)
    )


def _sort_shingles_by_frequency(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sort each set's shared shingles rarest first, and add `slack`: how many of them a match may be missing."""
    postings = sets.select("node", explode("shingles").alias("shingle"))
    shared_counts = materialize(postings.groupBy("shingle").count().where("count > 1"))
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    sorted_sets = (
        postings.join(shared_counts, "shingle")
        .groupBy("node")
        .agg(sorted_shingles.alias("shingles"))
    )
    slack = (_max_missing_shingles(similarity) - col("size") + F.size("shingles")).cast(
        "int"
    )
    return materialize(
        sets.drop("shingles")
        .join(sorted_sets, "node")
        .withColumn("slack", slack)
        .where("slack >= 0")
    )


def _prefix(subset_size: int) -> Column:
    return F.slice("shingles", 1, col("slack") + subset_size)


def _generate_subset_signatures(sets: DataFrame, subset_size: int) -> DataFrame:
    """Generate a `signature` for every subset of `subset_size` shingles in each set's prefix."""
    subsets = sets.select(
        "node", _prefix(subset_size).alias("rest"), lit(subset_size).alias("signature")
    )
    for _ in range(subset_size):
        remaining = F.slice("rest", col("pos") + 2, F.size("rest")).alias("rest")
        exploded = subsets.select("*", posexplode("rest"))
        subsets = exploded.select(
            "node", remaining, xxhash64("signature", "col").alias("signature")
        )
    return subsets.drop("rest")


def _estimate_costs_by_size(sets: DataFrame, subset_size: int) -> np.ndarray:
    """Estimate the cost of joining on subsets of `subset_size`, for each set size below `_MAX_SIZE_BOUNDARY`.

    Posting list lengths are estimated using each set's most frequent signature as a proxy for all of them.
    """
    prefix_length = F.size(_prefix(subset_size))
    num_signatures = lit(1.0)
    for i in range(subset_size):
        num_signatures = num_signatures * (prefix_length - i) / (i + 1)
    top_signature = xxhash64(F.slice(_prefix(subset_size), -subset_size, subset_size))
    grouped = sets.where(col("size") < _MAX_SIZE_BOUNDARY).groupBy(
        "size", top_signature
    )
    posting_stats = grouped.agg(
        F.sum(num_signatures).alias("entries"), count("*").alias("sets")
    )
    cost = F.sum(
        col("entries") * (_SIGNATURE_COST + col("entries") * (1 - 1 / col("sets")))
    )
    costs = np.zeros(_MAX_SIZE_BOUNDARY)
    for size, total in posting_stats.groupBy("size").agg(cost).collect():
        costs[size] = total
    return costs


def choose_size_boundary(
    sets: DataFrame, similarity: SimilarityConfig, subset_size: int = SUBSET_SIZE
) -> int:
    """Return the lowest-cost size threshold for large sets. Small sets that may match a large one incur both costs."""
    subset_costs = _estimate_costs_by_size(sets, subset_size)
    index_costs = _estimate_costs_by_size(sets, 1)
    return min(
        range(1, _MAX_SIZE_BOUNDARY + 1),
        key=lambda size: subset_costs[:size].sum()
        + index_costs[ceil(size * similarity.percent / 100) :].sum(),
    )


@staging_scope()
def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    with_links: bool = True,
    subset_size: int = SUBSET_SIZE,
    boundary: int | None = None,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Link all documents whose shingle sets meet the similarity threshold, and return one row per row of `docs`.

    The columns are `doc_id`, `n_shingles`, `component_id` (the minimum id in the connected component), `n_links`
    (the number of other rows it matches), `is_leader` (whether it supplies the component id) and `row_key` (the
    join key for `deduplicate_by_component`).
    If `with_links` is false, `n_links` is omitted and pairs that are already connected are not compared.

    Null, empty and blank texts have no shingles and match nothing. Duplicate rows are linked like any other exact
    duplicates. Rows with a null id are linked normally, but can be the leader only if the component has no non-null id.

    `subset_size`, `boundary` (chosen by estimated cost by default) and `tile_shingles` affect only speed and memory.
    """
    sample_fraction = _SCREENED_SHARE * (100 - similarity.percent) / 100
    corpus = Corpus.of(docs, similarity, partial(_lowest_hashes, share=sample_fraction))
    sets = _sort_shingles_by_frequency(
        corpus.with_shingles(_prefilter_sets(corpus)), similarity
    )
    min_overlap = ceil(similarity.percent / max(100 - similarity.percent, 1))
    subset_size = min(subset_size, min_overlap)
    if boundary is None:
        boundary = choose_size_boundary(sets, similarity, subset_size)
    small_sets = sets.where(col("size") < boundary)
    large_join_sets = sets.where(100 * col("size") >= similarity.percent * boundary)
    postings = _generate_subset_signatures(small_sets, subset_size).unionByName(
        _generate_subset_signatures(large_join_sets, 1)
    )
    verify = count_links if with_links else connect
    return corpus.label(verify(sets.drop("slack"), postings, similarity, tile_shingles))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` component, preserving all columns.

    Documents without words are kept. Rows with the same id and text are deduplicated.
    """
    return deduplicate_by_component(
        docs, jaccard_join(docs, similarity, with_links=False)
    )
