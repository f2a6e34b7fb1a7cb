"""Best-fit packing of documents into training sequences, with source and duplicate-cluster constraints."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from fieldcast.llm.frames import materialize_result

CAPACITY = 2048
POOL_PIECES = 2048

_MAX_BINS_PER_POOL = 1 << 24
_SEQUENCE_CHUNK_SIZE = 1024
# A source or cluster is high-conflict if it needs at least this share of the bins its pool would fill without conflicts.
_HIGH_CONFLICT_SHARE = 0.25
_ITEM_COLUMNS = ["doc_id", "source", "cluster"]


def conflict_free_best_fit(
    pieces: list[tuple[int, int | None, int | None]], capacity: int, per_source: int
) -> list[tuple[int, int]]:
    """Assign a (bin, offset) to each (size, source index, cluster index) piece, in input order.

    Open bins are sorted by remaining capacity. Each bin has one bitmap of the sources that have reached
    their quota and one of the duplicate clusters it contains. For each piece, the search starts at the
    tightest bin that fits and scans forward to the first one without a conflict.
    """
    bins: list[tuple[int, int, int, int]] = []
    source_counts = Counter()
    placements = []
    n_bins = 0
    for size, source, cluster in pieces:
        source_bit, cluster_bit = (
            0 if code is None else 1 << code for code in (source, cluster)
        )
        for index in range(bisect_left(bins, (size,)), len(bins)):
            remaining, bin_index, source_mask, cluster_mask = bins[index]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del bins[index]
                break
        else:
            remaining = capacity
            bin_index = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        placements.append((bin_index, capacity - remaining))
        source_counts[bin_index, source] += 1
        if source_counts[bin_index, source] >= per_source:
            source_mask |= source_bit
        insort(
            bins, (remaining - size, bin_index, source_mask, cluster_mask | cluster_bit)
        )
    return placements


def _order_most_constrained_first(
    pieces: list[tuple[int, int | None, int | None]], capacity: int, per_source: int
) -> list[int]:
    """Return piece indices with high-conflict sources and clusters first, then by descending size.

    If placed late, their small pieces would find every compatible bin full and each open a new one.
    """
    partial_pieces = [piece for piece in pieces if piece[0] < capacity]
    threshold = (
        _HIGH_CONFLICT_SHARE * sum(size for size, _, _ in partial_pieces) / capacity
    )
    source_counts, cluster_counts = (
        Counter(piece[field] for piece in partial_pieces if piece[field] is not None)
        for field in (1, 2)
    )
    sort_keys = [
        (
            max(source_counts[source] / per_source, cluster_counts[cluster])
            < threshold,
            -size,
        )
        for size, source, cluster in pieces
    ]
    return sorted(range(len(pieces)), key=sort_keys.__getitem__)


def _fill_bins(
    pool: pa.Table, bin_ids: Sequence[int], capacity: int, per_source: int
) -> pa.Table | None:
    """Add each piece's `bin_id`, `bin_offset` and its bin's free space (`room`), or return None if `bin_ids` run out."""
    pool = pool.sort_by("draw")
    codes = (
        pool[name].combine_chunks().dictionary_encode().indices.to_pylist()
        for name in ("source", "cluster")
    )
    pieces = list(zip(pool["n_tokens"].to_pylist(), *codes))
    order = _order_most_constrained_first(pieces, capacity, per_source)
    pool, placements = pool.take(order), conflict_free_best_fit(
        [pieces[index] for index in order], capacity, per_source
    )
    free_space = {
        bin_index: capacity - offset - pieces[index][0]
        for index, (bin_index, offset) in zip(order, placements)
    }
    if len(free_space) > len(bin_ids):
        return None
    packed = pool.append_column(
        "bin_id", pa.array([bin_ids[bin_index] for bin_index, _ in placements])
    )
    packed = packed.append_column(
        "bin_offset", pa.array([offset for _, offset in placements])
    )
    return packed.append_column(
        "room", pa.array([free_space[bin_index] for bin_index, _ in placements])
    )


def _pack_pool(pool: pa.Table, capacity: int, per_source: int) -> pa.Table:
    first_bin = pool["pool"][0].as_py() * _MAX_BINS_PER_POOL
    packed = _fill_bins(
        pool, range(first_bin, first_bin + _MAX_BINS_PER_POOL), capacity, per_source
    )
    return packed.drop_columns(["pool", "draw"])


def _repack_pool(pool: pa.Table, capacity: int, per_source: int) -> pa.Table:
    """Repack a pool of whole bins into fewer of those bins, keeping the current placement if that fails."""
    reduced_bin_ids = sorted(pool["bin_id"].unique().to_pylist())[:-1]
    packed = _fill_bins(
        pool.drop_columns(["bin_id", "bin_offset", "room"]),
        reduced_bin_ids,
        capacity,
        per_source,
    )
    return (pool if packed is None else packed).drop_columns(["pool", "draw"])


def _repack_across_pools(
    packed: DataFrame, capacity: int, per_source: int, pool_pieces: int
) -> DataFrame:
    """Repeatedly regroup and repack bins with above-average free space, until at most one pool is left.

    All pieces of a bin are assigned to the same pool, so no pass increases the bin count.
    """
    finalized_dfs = []
    while True:
        packed = materialize_result(packed)
        room_counts = packed.groupBy("room").count().collect()
        n_pieces = sum(count for _, count in room_counts)
        mean_room = sum(room * count for room, count in room_counts) // n_pieces
        n_pools = ceil(
            sum(count for room, count in room_counts if room > mean_room) / pool_pieces
        )
        if n_pools:
            finalized_dfs.append(packed.where(col("room") <= mean_room))
            pool_id = pmod(xxhash64("bin_id", lit(len(finalized_dfs))), lit(n_pools))
            underfilled = packed.where(col("room") > mean_room).withColumns(
                {"draw": xxhash64(*packed.columns), "pool": pool_id}
            )
            packed = underfilled.groupBy("pool").applyInArrow(
                lambda pool: _repack_pool(pool, capacity, per_source), packed.schema
            )
        if n_pools <= 1:
            return reduce(DataFrame.unionByName, finalized_dfs, packed)


def _replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times with a zero-based `index_col`, exploding in chunks to avoid large arrays."""
    chunks = df.withColumn(
        index_col,
        explode(sequence(lit(0), col(count_col) - 1, lit(_SEQUENCE_CHUNK_SIZE))),
    )
    indices = sequence(
        index_col, least(col(index_col) + _SEQUENCE_CHUNK_SIZE, col(count_col)) - 1
    )
    return chunks.withColumn(index_col, explode(indices)).drop(count_col)


def pack_sequences(
    items: DataFrame,
    capacity: int = CAPACITY,
    per_source: int = 1,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Pack all tokens of `items` (`doc_id`, `n_tokens`, `source`, `cluster`) into bins of `capacity` tokens.

    Only documents longer than `capacity` are split, into full bins and a remainder. A bin holds at most one
    piece per duplicate `cluster` and `per_source` pieces per `source`; nulls in either column never conflict.

    Returns one row per piece: `doc_id`, `source`, `cluster`, `copy` (which distinguishes duplicate rows), `piece`,
    `first_token`, `n_tokens`, `bin_id` and `bin_offset`. A document with a zero, null or negative token
    count yields one empty piece. Other columns are dropped.

    Pieces are hash-partitioned into pools of about `pool_pieces`, so a skewed source or cluster is spread
    evenly, and each pool is packed in one task. Later passes merge underfilled bins across pools.
    The result does not depend on how `items` is partitioned.
    """
    if (
        capacity < 1
        or per_source < 1
        or not 1 <= pool_pieces <= _MAX_BINS_PER_POOL // 2
    ):
        raise ValueError(
            f"need a positive capacity and quota, and pools of 1 to {_MAX_BINS_PER_POOL // 2} pieces"
        )
    length = greatest(col("n_tokens").cast("long"), lit(0)).alias("length")
    item_counts = items.groupBy(*_ITEM_COLUMNS, length).agg(
        F.count("*").alias("copies")
    )
    piece_counts = materialize_result(
        item_counts.withColumn(
            "pieces", greatest(F.ceil(col("length") / capacity), lit(1))
        )
    )
    n_pools = ceil(
        (piece_counts.agg(F.sum(col("copies") * col("pieces"))).first()[0] or 1)
        / pool_pieces
    )
    first_token = col("piece") * capacity
    piece_hash = xxhash64(*_ITEM_COLUMNS, "length", "copy", "piece")
    pieces = _replicate_rows(
        _replicate_rows(piece_counts, "copies", "copy"), "pieces", "piece"
    ).select(
        *_ITEM_COLUMNS,
        "copy",
        "piece",
        first_token.alias("first_token"),
        least(col("length") - first_token, lit(capacity)).alias("n_tokens"),
        piece_hash.alias("draw"),
        pmod(piece_hash, lit(n_pools)).alias("pool"),
    )
    schema = (
        pieces.drop("pool", "draw")
        .schema.add("bin_id", "long")
        .add("bin_offset", "long")
        .add("room", "long")
    )
    packed = pieces.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, capacity, per_source), schema
    )
    return (
        _repack_across_pools(packed, capacity, per_source, pool_pieces)
        if n_pools > 1
        else packed
    ).drop("room")


def summarize_bins(packed: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Return one row per bin with its ordered `doc_ids`, total `n_tokens` and the `padding` needed to reach `capacity`."""
    doc_ids = sort_array(collect_list(struct("bin_offset", "doc_id")))["doc_id"]
    bins = packed.groupBy("bin_id").agg(
        doc_ids.alias("doc_ids"), F.sum("n_tokens").alias("n_tokens")
    )
    return bins.withColumn("padding", capacity - col("n_tokens"))
