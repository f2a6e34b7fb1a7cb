"""Shared near-duplicate detection steps: exact deduplication, candidate verification and component labelling.

An operator generates signatures for each shingle set, and sets that share one are candidates. Candidate pairs
are never materialized as rows. Instead, sets are partitioned into tiles of bounded size, each set probes the
tiles that contain its candidates, and each task computes exact overlaps and returns one row per linked set.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    first,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fieldcast.llm.components import connected_components
from fieldcast.llm.frames import (
    digest,
    fetch_texts,
    materialize,
    materialize_result,
    unused_column_name,
)
from fieldcast.llm.shingles import Shingles, SimilarityConfig
from fieldcast.llm.text import lengths_to_offsets, apply_text_udf, concat_ranges, utf8

TILE_SHINGLES = 250_000

# Split a long posting list across several tiles even if it fits in one, to parallelize its comparisons.
_MIN_TILE_SETS = 64
_LONG_LIST_TILES = 16


def _row_key() -> Column:
    """Hash the id and text into a key that distinguishes rows even when ids are null or duplicated."""
    return digest(concat(concat_ws("", "doc_id", lit("\0")).cast("binary"), utf8()))


def _outline_sets(
    texts: list[bytes], width: int, sketch: Callable[[Shingles], pa.Array]
) -> dict:
    sets = Shingles.of(texts, width)
    return {
        "set_key": sets.digests(),
        "size": np.diff(sets.offsets),
        "sketch": sketch(sets),
    }


def _whole_sets(texts: list[bytes], width: int) -> dict:
    return {"shingles": Shingles.of(texts, width).to_arrow()}


@dataclass(frozen=True)
class Corpus:
    """Documents and their distinct, non-empty shingle sets.

    Each row of `sets` has a numeric `node` id, the set's `size`, its number of `copies` and the operator's `sketch`.
    """

    docs: DataFrame
    rows: DataFrame
    sets: DataFrame
    similarity: SimilarityConfig

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: SimilarityConfig,
        sketch: Callable[[Shingles], pa.Array],
    ) -> "Corpus":
        """Build a corpus in one pass, storing each set's `sketch` (an array of longs) instead of all its shingles."""
        schema = "set_key binary, size bigint, sketch array<bigint>"
        summary = apply_text_udf(
            _outline_sets, schema, utf8(), width=similarity.words, sketch=sketch
        )
        summary_df = docs.select(
            "doc_id", _row_key().alias("row_key"), summary.alias("outline")
        )
        rows = materialize(
            summary_df.select(
                "doc_id",
                "row_key",
                "outline.*",
                monotonically_increasing_id().alias("node"),
            )
        )
        sets = (
            rows.where("size > 0")
            .groupBy("set_key", "size")
            .agg(
                F.min("node").alias("node"),
                F.min(
                    struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
                ).alias("first"),
                count("*").alias("copies"),
                first("sketch").alias("sketch"),
            )
        )
        return cls(docs, rows, materialize(sets), similarity)

    def with_shingles(self, selected_sets: DataFrame) -> DataFrame:
        """Return `node`, `size`, `copies` and the full `shingles` for `selected_sets`, shingling one text per set."""
        set_metadata = materialize(
            selected_sets.select("first.row_key", "node", "size", "copies")
        )
        texts = fetch_texts(
            self.docs.select(_row_key().alias("row_key"), "text"),
            set_metadata,
            "row_key",
        )
        shingle_struct = apply_text_udf(
            _whole_sets, "shingles array<bigint>", utf8(), width=self.similarity.words
        )
        return materialize(
            texts.select(
                "node", "size", "copies", shingle_struct["shingles"].alias("shingles")
            )
        )

    def label(self, linked_nodes: DataFrame) -> DataFrame:
        """Label each document with its component, using the `root` and optional `links` count of each linked `node`."""
        sets = (
            self.sets.drop("sketch")
            .join(linked_nodes, "node", "left")
            .withColumn("root", coalesce("root", "node"))
        )
        leaders = materialize(sets.groupBy("root").agg(F.min("first").alias("leader")))
        labels = materialize(
            sets.join(leaders, "root").drop("root", "node", "size", "first")
        )
        link_count = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
        columns = [
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("leader.doc_id", "doc_id").alias("component_id"),
            *([link_count.alias("n_links")] if "links" in linked_nodes.columns else []),
            (coalesce("leader.row_key", "row_key") == col("row_key")).alias(
                "is_leader"
            ),
            "row_key",
        ]
        return materialize_result(
            self.rows.join(labels, "set_key", "left").select(*columns)
        )


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the row of `docs` with the minimum id in each component, dropping any duplicates of that row."""
    join_key = unused_column_name(docs, "row_key")
    leaders = (
        components.where("is_leader").select(col("row_key").alias(join_key)).distinct()
    )
    return (
        docs.withColumn(join_key, _row_key())
        .dropDuplicates([join_key])
        .join(leaders, join_key)
        .drop(join_key)
    )


def with_components(
    docs: DataFrame, components: DataFrame, *columns: str | Column
) -> DataFrame:
    """Select `columns` from `docs` and add `n_shingles` and `component_id`. Unselected columns are not shuffled."""
    labels = components.select("row_key", "n_shingles", "component_id").distinct()
    return (
        docs.select(*columns, _row_key().alias("row_key"))
        .join(labels.hint("merge"), "row_key")
        .drop("row_key")
    )


def _link_tile(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Match each probe set against the preceding build-side (`resident`) sets, using an inverted shingle index."""
    tile = tile.sort_by([("resident", "descending")])
    nodes, sizes, copies = (
        tile[name].to_numpy() for name in ("node", "size", "copies")
    )
    shingles = tile["shingles"].combine_chunks()
    values = shingles.flatten().to_numpy()
    lengths = shingles.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    num_build_sets = np.count_nonzero(tile["resident"])
    sort_order = np.argsort(values[: offsets[num_build_sets]])
    postings = np.repeat(np.arange(num_build_sets), lengths[:num_build_sets])[
        sort_order
    ]
    list_starts, list_ends = (
        np.searchsorted(values[sort_order], values, side) for side in ("left", "right")
    )
    component_ids = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for probe in np.flatnonzero(tile["probes"]):
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        num_candidates = min(probe, num_build_sets)
        hits = postings[
            concat_ranges(
                list_starts[probe_slice],
                list_ends[probe_slice] - list_starts[probe_slice],
            )
        ]
        overlap = np.bincount(hits, minlength=num_build_sets)[:num_candidates]
        matches = np.flatnonzero(
            100 * overlap
            >= threshold_percent * (sizes[probe] + sizes[:num_candidates] - overlap)
        )
        if len(matches):
            link_counts[probe] += copies[matches].sum()
            link_counts[matches] += copies[probe]
            matched_components = component_ids[matches]
            component_ids[probe] = matched_components[0]
            if (matched_components != matched_components[0]).any():
                component_ids[np.isin(component_ids, matched_components)] = (
                    matched_components[0]
                )
    roots = nodes.copy()
    np.minimum.at(roots, component_ids, nodes)
    return pa.table(
        {"node": nodes, "root": roots[component_ids], "links": link_counts}
    ).filter(link_counts > 0)


def _lower_tiles() -> Column:
    return F.filter("tiles", lambda tile: tile < col("tile"))


def _assign_nodes_to_tiles(postings: DataFrame, target_tiles: Column) -> DataFrame:
    """Collect the distinct target `tiles` for each `node` across its postings."""
    assignments = postings.select("node", target_tiles.alias("tiles")).where(
        "size(tiles) > 0"
    )
    return assignments.groupBy("node").agg(
        array_distinct(flatten(collect_set("tiles"))).alias("tiles")
    )


@dataclass(frozen=True)
class _Tiles:
    """Sets partitioned into tiles. `homes` has the assigned `tile` and shared `signatures` of each candidate set."""

    sets: DataFrame
    homes: DataFrame
    percent: int
    tile_shingles: int

    @classmethod
    def of(
        cls,
        sets: DataFrame,
        postings: DataFrame,
        threshold_percent: int,
        tile_shingles: int,
    ) -> "_Tiles":
        """Partition sets by their longest posting list, so most near-duplicate groups are co-located in one tile."""
        list_lengths = materialize(
            postings.groupBy("signature")
            .agg(count("*").alias("length"))
            .where("length > 1")
        )
        node_signatures = (
            postings.join(list_lengths, "signature")
            .groupBy("node")
            .agg(
                F.max(struct("length", "signature")).alias("longest"),
                collect_list("signature").alias("signatures"),
            )
        )
        total_shingles = sets.agg(F.sum("size")).first()[0] or 0
        num_tiles = max(
            ceil(2 * total_shingles / tile_shingles),
            int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        max_list_length = col("longest.length")
        num_salt_buckets = greatest(
            least(F.ceil(max_list_length / _MIN_TILE_SETS), lit(_LONG_LIST_TILES)),
            F.ceil(max_list_length * col("size") / tile_shingles),
        )
        tile = pmod(
            xxhash64("longest.signature", pmod(xxhash64("node"), num_salt_buckets)),
            lit(num_tiles),
        )
        assignments = sets.join(node_signatures, "node").select(
            "node", "size", tile.alias("tile"), "signatures"
        )
        return cls(sets, materialize(assignments), threshold_percent, tile_shingles)

    @property
    def postings(self) -> DataFrame:
        return self.homes.select(
            "node", "tile", explode("signatures").alias("signature")
        )

    def all_visits(self) -> DataFrame:
        """Route each set to the lower-numbered tiles containing a candidate, so each pair is compared exactly once."""
        signature_tiles = (
            self.postings.groupBy("signature")
            .agg(collect_set("tile").alias("tiles"))
            .where("size(tiles) > 1")
        )
        return _assign_nodes_to_tiles(
            self.postings.join(materialize(signature_tiles), "signature"),
            _lower_tiles(),
        )

    def scouting_visits(self) -> DataFrame:
        """Route one set per signature and tile to the signature's lowest tile, which connects most near duplicates."""
        representatives = self.postings.groupBy("signature", "tile").agg(
            F.min("node").alias("node")
        )
        min_tiles = representatives.groupBy("signature").agg(
            array(F.min("tile")).alias("tiles")
        )
        return _assign_nodes_to_tiles(
            representatives.join(min_tiles, "signature"), _lower_tiles()
        )

    def remaining_visits(self, roots: DataFrame) -> DataFrame:
        """Route sets to their remaining candidates, skipping pairs already in a posting list's largest component."""
        nodes_with_roots = self.homes.select("node", "tile", "signatures").join(
            roots, "node", "left"
        )
        root = coalesce("root", "node").alias("root")
        signature = explode("signatures").alias("signature")
        postings = nodes_with_roots.select("node", "tile", root, signature)
        component_stats = postings.groupBy("signature", "root").agg(
            count("*").alias("n"), collect_set("tile").alias("tiles")
        )
        signature_stats = component_stats.groupBy("signature").agg(
            F.max(struct("n", "root", "tiles")).alias("largest"),
            array_distinct(flatten(collect_set("tiles"))).alias("tiles"),
            count("*").alias("components"),
        )
        unresolved_signatures = materialize(
            signature_stats.where("components > 1 and size(tiles) > 1")
        )
        unresolved_postings = postings.join(unresolved_signatures, "signature").where(
            "root != largest.root"
        )
        return _assign_nodes_to_tiles(
            unresolved_postings,
            array_union(_lower_tiles(), array_remove("largest.tiles", col("tile"))),
        )

    def link(self, probe_assignments: DataFrame) -> DataFrame:
        """Verify the candidates. Heavily probed tiles are replicated, with probes distributed across the replicas.

        Partitioning is planned from set sizes alone, and the shingles are joined in last.
        """
        probe_nodes = self.homes.join(probe_assignments, "node")
        probe_rows = probe_nodes.select(
            "node", "size", explode("tiles").alias("tile"), lit(False).alias("resident")
        )
        tile_rows = materialize(probe_rows).union(
            self.homes.select("node", "size", "tile", lit(True))
        )
        build_size = F.sum(when(col("resident"), col("size")))
        num_replicas = F.ceil(
            F.sum("size")
            / (build_size + greatest(build_size, lit(self.tile_shingles // 32)))
        )
        salted = tile_rows.join(
            materialize(tile_rows.groupBy("tile").agg(num_replicas.alias("repeats"))),
            "tile",
        )
        all_replicas = sequence(lit(0), col("repeats") - 1)
        hashed_replica = array(pmod(F.hash("node"), col("repeats")))
        salted = salted.withColumn(
            "repeat",
            explode(when(col("resident"), all_replicas).otherwise(hashed_replica)),
        )
        salted = salted.withColumn("probes", ~col("resident") | (col("repeat") == 0))
        threshold_percent = self.percent
        linked_nodes = (
            salted.drop("size")
            .join(self.sets, "node")
            .groupBy("tile", "repeat")
            .applyInArrow(
                lambda tile: _link_tile(tile, threshold_percent),
                "node bigint, root bigint, links bigint",
            )
        )
        return materialize(linked_nodes)


def count_links(
    sets: DataFrame,
    postings: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each linked `node` with its component `root` (null for the root itself) and its number of `links`.

    `sets` has `node`, `size`, `copies` and `shingles`, which may omit shingles that occur in no other set.
    `postings` has `node` and `signature`. A link to a set counts once per copy of that set.
    Every candidate is verified, so the work grows with the number of links, though it is spread over many tasks.
    """
    tiles = _Tiles.of(sets, postings, similarity.percent, tile_shingles)
    linked_nodes = tiles.link(tiles.all_visits())
    link_counts = linked_nodes.groupBy("node").agg(F.sum("links").alias("links"))
    return materialize(
        link_counts.join(connected_components(linked_nodes), "node", "left")
    )


def connect(
    sets: DataFrame,
    postings: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the same connected components as `count_links`, without the link counts.

    Candidates that are already connected need no verification, so a huge near-duplicate group takes linear work.
    """
    tiles = _Tiles.of(sets, postings, similarity.percent, tile_shingles)
    roots = materialize(connected_components(tiles.link(tiles.scouting_visits())))
    remaining_probes = materialize(tiles.remaining_visits(roots))
    if remaining_probes.isEmpty():
        return roots
    return materialize(
        connected_components(
            roots.unionByName(tiles.link(remaining_probes).drop("links"))
        )
    )
