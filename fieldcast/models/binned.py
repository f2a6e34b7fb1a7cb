"""Binned training data for tree models, stored at one byte per feature in blocks that Spark caches and scans."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sequence, shiftleft, size, xxhash64

MAX_BINS = 256
# As in MLlib, thresholds are computed from a sample of this many rows, or the bin count squared if that is larger.
THRESHOLD_SAMPLE_ROWS = 10_000

_BLOCK_ROWS, _MERGED_ROWS = 30_000, 1_000_000
_STORED_TYPES = {
    "keys": "u8",
    "labels": "f8",
    "fits": "?",
    "usual": "u1",
    "bins": "u1",
    "inputs": "i4",
}
_SPARSE_COLUMNS = ["slots", "slot_values"]


def splitmix64(seed: int, *arrays: np.ndarray) -> np.ndarray:
    """Hash a seed and broadcast-compatible arrays with SplitMix64."""
    state = np.uint64(seed % (1 << 64))
    for array in arrays:
        state = state + array.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            state = (state ^ state >> np.uint64(shift)) * np.uint64(factor)
    return state


def random_bits(keys: np.ndarray, seed: int, draw_index: int) -> np.ndarray:
    """Return 16 pseudorandom bits per hashed key, using a different multiply-shift hash for each `draw_index`."""
    return (
        keys * (splitmix64(seed, np.array([draw_index + 1])) | np.uint64(1))
        >> np.uint64(48)
    ).view(np.int64)


def take_flat(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index into the flattened `values` using NumPy's fastest mode. The `indices` must be in bounds."""
    return values.take(indices, mode="wrap")


class Block(NamedTuple):
    """A batch of training rows, with `bins` in feature-major order and `labels` in row-major order.

    Mostly constant features, such as indicators, use a sparse layout: `inputs` then holds the feature index of
    each entry, and any feature that a row omits defaults to its most frequent bin, stored in `usual`.
    """

    keys: np.ndarray
    labels: np.ndarray
    fits: np.ndarray
    usual: np.ndarray
    bins: np.ndarray
    inputs: np.ndarray

    def bins_at(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the bin for each pair of indices in `features` and `rows`."""
        if not self.inputs.size:
            return take_flat(self.bins, features * len(self.keys) + rows)
        row_bins = take_flat(self.usual, features)
        for entry_features, bins in zip(self.inputs, self.bins, strict=True):
            row_bins += (take_flat(entry_features, rows) == features) * (
                take_flat(bins, rows) - row_bins
            )
        return row_bins

    def add_to(
        self,
        histograms: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        stats: np.ndarray,
    ) -> None:
        """Accumulate the `stats` of `rows`, assigned to `nodes`, into `histograms` by node, feature and bin."""
        n_nodes, n_features, n_bins = histograms.shape
        flat_histograms = histograms.reshape(-1)
        node_offsets = nodes * (n_features * n_bins)
        if not self.inputs.size:
            for feature, bins in enumerate(self.bins):
                np.add.at(
                    flat_histograms[feature * n_bins :],
                    node_offsets + take_flat(bins, rows),
                    stats,
                )
            return
        totals = histograms[:, 0].sum(axis=1)
        np.add.at(totals, nodes, stats)
        for entry_features, bins in zip(self.inputs, self.bins, strict=True):
            np.add.at(
                flat_histograms,
                node_offsets + take_flat(entry_features * n_bins + bins, rows),
                stats,
            )
        histograms[:, np.arange(n_features), self.usual] += totals.reshape(
            n_nodes, 1
        ) - histograms.sum(axis=2)


def _flatten_to_numpy(list_array: pa.Array) -> np.ndarray:
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    if np.isnan(values).any():
        raise ValueError("the inputs of a tree model must not be null or NaN")
    return values


def _to_input_matrix(rows: pa.Table) -> np.ndarray:
    return _flatten_to_numpy(rows["inputs"].combine_chunks()).reshape(len(rows), -1).T


def _compute_input_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    cum_counts, indices = np.cumsum(counts), []
    for remaining_bins in range(max_bins, 1, -1):
        n_binned = cum_counts[indices[-1]] if indices else 0
        indices.append(
            min(
                np.searchsorted(
                    cum_counts, n_binned + (len(values) - n_binned) / remaining_bins
                ),
                len(midpoints) - 1,
            )
        )
    return midpoints[np.unique(indices)]


def find_thresholds(rows: DataFrame, max_bins: int, seed: int) -> list[np.ndarray]:
    """Return ascending thresholds that split each feature in `inputs` into at most `max_bins` similarly sized bins."""
    if not 2 <= max_bins <= MAX_BINS:
        raise ValueError(f"need 2 to {MAX_BINS} bins")
    key_hash = xxhash64("key", lit(seed))
    sample_size = max(THRESHOLD_SAMPLE_ROWS, max_bins * max_bins)
    (max_hash,) = (
        rows.select(key_hash.alias("draw"))
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()
    )
    sample_df = (
        rows.where(key_hash <= max_hash)
        .orderBy(key_hash, "inputs")
        .limit(sample_size)
        .select("inputs")
    )
    return [
        _compute_input_thresholds(values, max_bins)
        for values in _to_input_matrix(sample_df.toArrow())
    ]


def assign_bins(rows: pa.Table, thresholds: list[np.ndarray]) -> np.ndarray:
    """Bin the `inputs` column into an array of shape (n_features, n_rows)."""
    return np.stack(
        [
            np.searchsorted(*pair).astype(np.uint8)
            for pair in zip(thresholds, _to_input_matrix(rows), strict=True)
        ]
    )


def _pack_block(rows: pa.Table, bins: np.ndarray) -> pa.RecordBatch:
    default_bins = np.array(
        [np.bincount(feature_bins).argmax() for feature_bins in bins], np.uint8
    )
    is_default = bins == default_bins[:, None]
    features = np.empty(0)
    max_entries = max(len(bins) - is_default.sum(axis=0).min(), 1)
    if 4 * max_entries < len(bins):
        features = np.argsort(is_default, axis=0, stable=True)[:max_entries]
        bins = np.take_along_axis(bins, features, axis=0)
    labels = rows["labels"].combine_chunks().flatten()
    arrays = (
        *(column.to_numpy() for column in (rows["key"], labels, rows["fits"])),
        default_bins,
        bins,
        features,
    )
    serialized = [
        [array.astype(dtype).tobytes()]
        for array, dtype in zip(arrays, _STORED_TYPES.values(), strict=True)
    ]
    return pa.record_batch(serialized, names=list(_STORED_TYPES))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_partition(
    batches: Iterator[pa.RecordBatch], thresholds: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for rows in _coalesce_batches(batches, _BLOCK_ROWS):
        yield _pack_block(rows, assign_bins(rows, thresholds))


def _unpack_block(stored: tuple) -> tuple:
    keys, *other_fields, bins, features = map(
        np.frombuffer, stored, _STORED_TYPES.values()
    )
    return (
        keys,
        *other_fields,
        bins.reshape(-1, len(keys)),
        features.reshape(-1, len(keys)),
    )


def to_blocks(
    rows: DataFrame, thresholds: list[np.ndarray], n_partitions: int | None = None
) -> RDD:
    """Convert `rows` (`key`, `inputs`, `labels`, `fits`) to an RDD of `Block` fields, optionally repartitioned."""
    schema = ", ".join(f"{name} binary" for name in _STORED_TYPES)
    blocks_df = rows.mapInArrow(partial(_pack_partition, thresholds=thresholds), schema)
    return (blocks_df.repartition(n_partitions) if n_partitions else blocks_df).rdd.map(
        _unpack_block
    )


def _find_zero_bins(thresholds: list[np.ndarray]) -> np.ndarray:
    return np.array([[np.searchsorted(edges, 0)] for edges in thresholds], np.uint8)


def _with_sparse_inputs(rows: DataFrame) -> DataFrame:
    """Replace `inputs` with `slots` and `slot_values`. If these already exist, they are reused and may omit zeros."""
    if "slots" not in rows.columns:
        rows = rows.withColumns(
            {
                "slots": sequence(lit(0), size("inputs") - 1),
                "slot_values": col("inputs"),
            }
        )
    return rows.drop("inputs")


def _encode_slot_value_keys(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Encode (slot, value) pairs as complex sort keys, so a single binary search covers all features."""
    return (
        np.column_stack([slots, values]).astype(float, copy=False).view(complex).ravel()
    )


def _with_bin_patterns(
    batches: Iterator[pa.RecordBatch], thresholds: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Replace the sparse columns with a `pattern` of encoded (feature, bin) pairs, omitting bins that contain 0."""
    zero_bins = _find_zero_bins(thresholds).ravel()
    counts = np.array([len(edges) for edges in thresholds])
    threshold_keys = _encode_slot_value_keys(
        np.arange(len(counts)).repeat(counts), np.concatenate(thresholds)
    )
    slot_offsets = counts.cumsum() - counts
    for batch in filter(len, batches):
        slots = batch["slots"].flatten().to_numpy()
        row_offsets = batch["slots"].offsets.to_numpy()
        bins = (
            np.searchsorted(
                threshold_keys,
                _encode_slot_value_keys(slots, _flatten_to_numpy(batch["slot_values"])),
            )
            - slot_offsets[slots]
        )
        nonzero_indices = np.flatnonzero(bins != zero_bins[slots])
        pattern_offsets = np.searchsorted(nonzero_indices, row_offsets - row_offsets[0])
        patterns = pa.ListArray.from_arrays(
            pattern_offsets, (slots * MAX_BINS + bins)[nonzero_indices].astype(np.int32)
        )
        yield batch.drop_columns(_SPARSE_COLUMNS).append_column("pattern", patterns)


def _merge_duplicate_rows(
    rows: pa.Table, thresholds: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with one row per run of consecutive duplicates, along with each run's original keys."""
    patterns = rows["pattern"].combine_chunks()
    keys = rows["key"].to_numpy()
    offsets = patterns.offsets.to_numpy()
    entries = patterns.flatten().to_numpy()
    buffers = [
        None,
        pa.py_buffer((offsets - offsets[0]) * np.int64(entries.itemsize)),
        pa.py_buffer(entries),
    ]
    pattern_ids = (
        pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )
    labels = rows["labels"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    dedup_keys = np.column_stack([pattern_ids, labels, rows["fits"].to_numpy()])
    run_bounds = np.flatnonzero(
        np.r_[True, (dedup_keys[1:] != dedup_keys[:-1]).any(axis=1), True]
    )
    for start in range(0, len(run_bounds) - 1, _BLOCK_ROWS):
        bounds = run_bounds[start : start + _BLOCK_ROWS + 1]
        run_patterns = patterns.take(bounds[:-1])
        bins = _find_zero_bins(thresholds).repeat(len(bounds) - 1, axis=1)
        entry_features, entry_bins = np.divmod(
            run_patterns.flatten().to_numpy(), MAX_BINS
        )
        bins[entry_features, run_patterns.value_parent_indices().to_numpy()] = (
            entry_bins
        )
        block = _pack_block(rows.take(bounds[:-1]), bins).append_column(
            "members", [keys[bounds[0] : bounds[-1]].tobytes()]
        )
        yield block.append_column("starts", [(bounds[:-1] - bounds[0]).tobytes()])


def _merge_partition(
    batches: Iterator[pa.RecordBatch], thresholds: Sequence[list]
) -> Iterator[pa.RecordBatch]:
    for rows in _coalesce_batches(batches, _MERGED_ROWS):
        table_ids = rows["table"].to_numpy()
        for table_id in np.unique(table_ids):
            for block in _merge_duplicate_rows(
                rows.filter(table_ids == table_id), thresholds[table_id]
            ):
                yield block.append_column("table", pa.array([table_id], pa.int32()))


def _unpack_merged_block(stored: tuple) -> tuple:
    *fields, member_keys, run_offsets, table_id = stored
    return (
        table_id,
        _unpack_block(fields),
        (np.frombuffer(member_keys, "u8"), np.frombuffer(run_offsets, int)),
    )


def to_merged_blocks(
    tables: Sequence[DataFrame],
    thresholds: Sequence[list],
    n_partitions: int,
    n_salts: int,
) -> RDD:
    """Build blocks like `to_blocks`, merging rows with identical bins and labels, which no tree can distinguish.

    Each element holds the table index, the `Block` fields, and the original keys with each merged row's offset
    into them. Duplicates are salted into up to `n_salts` groups, so a frequent pattern does not skew one task.
    """
    pattern_dfs = []
    for table_id, (df, table_thresholds) in enumerate(
        zip(map(_with_sparse_inputs, tables), thresholds, strict=True)
    ):
        schema = f"{df.drop(*_SPARSE_COLUMNS).schema.toDDL()}, pattern array<int>"
        pattern_df = df.mapInArrow(
            partial(_with_bin_patterns, thresholds=table_thresholds), schema
        )
        pattern_dfs.append(pattern_df.withColumn("table", lit(table_id)))
    dedup_cols = "table", "pattern", "labels", "fits"
    partitioned_df = reduce(DataFrame.unionByName, pattern_dfs).repartition(
        n_partitions, *dedup_cols, pmod("key", lit(n_salts))
    )
    schema = (
        ", ".join(f"{name} binary" for name in (*_STORED_TYPES, "members", "starts"))
        + ", `table` int"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        shiftleft(col("table").cast("bigint"), 32) + F.hash(*dedup_cols)
    )
    return sorted_df.mapInArrow(
        partial(_merge_partition, thresholds=thresholds), schema
    ).rdd.map(_unpack_merged_block)
