"""Regression trees chosen from histograms that Spark adds up, and handed to MLlib for scoring and saving.

A sum is a complex number, the rows' weight plus their weighted target times i, so one pass adds both. Targets
are rounded just enough for the sums to be exact: how the rows are partitioned changes no tree.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import SparkSession

from fieldcast.models.binned import MAX_BINS, Block, splitmix64, take_flat
from fieldcast.operators.small import create_local_df
from fieldcast.sources.storage import create_scratch_dir

_NODE_DATA_SQL = """struct(
    id, prediction, double('NaN') AS impurity, array(weight, total, double('NaN')) AS impurityStats,
    bigint(weight) AS rawCount, gain, child AS leftChild, if(child < 0, -1, child + 1) AS rightChild,
    struct(feature AS featureIndex, array(threshold) AS leftCategoriesOrThreshold, -1 AS numCategories) AS split
) AS nodeData"""


def quantization_step(largest_sum: float) -> float:
    """The smallest power of two whose multiples add up exactly as far as `largest_sum`."""
    if not math.isfinite(largest_sum):
        raise ValueError("the labels of a tree model must be finite")
    return 2.0 ** (math.frexp(largest_sum)[1] - 52)


def encode_target_stats(targets: np.ndarray, step: float) -> np.ndarray:
    """What rows of weight 1 add to a sum."""
    return 1 + 1j * (np.rint(targets / step) * step)


def _find_best_splits(
    left: np.ndarray, whole: np.ndarray, leaf_rows: int
) -> tuple[np.ndarray, ...]:
    right = whole[:, None] - left
    apart = left.imag / np.maximum(left.real, 1) - right.imag / np.maximum(
        right.real, 1
    )
    gains = np.where(
        np.minimum(left.real, right.real) >= leaf_rows,
        left.real * right.real * apart**2,
        0,
    )
    nodes = np.arange(len(left))
    best = gains.argmax(axis=1)
    return (
        best,
        gains[nodes, best] / np.maximum(whole.real, 1) ** 2,
        whole,
        left[nodes, best],
    )


def choose_splits(
    histograms: np.ndarray, tried: np.ndarray, leaf_rows: int = 1
) -> tuple[np.ndarray, ...]:
    """Each node's best input, last bin, gain, whole sum and left sum, from sums by node, `tried` input and bin."""
    left = histograms.cumsum(axis=2)
    best, *figures = _find_best_splits(
        left.reshape(len(left), -1), left[:, 0, -1], leaf_rows
    )
    column, last_bin = np.divmod(best, histograms.shape[2])
    return tried[np.arange(len(left)), column], last_bin, *figures


def choose_splits_from_used_bins(
    cells: np.ndarray, used: np.ndarray, tried: np.ndarray, leaf_rows: int
) -> tuple[np.ndarray, ...]:
    """`choose_splits` from each node's sums for all inputs, listed only for the bins that are `used`."""
    inputs, bins = np.nonzero(used)
    whole = cells[:, inputs == 0].sum(axis=1)
    is_tried = np.zeros((len(cells), len(used)), bool)
    np.put_along_axis(is_tried, tried, True, axis=1)
    # Taking the whole off at each further input starts the running sum afresh.
    left = (cells - whole[:, None] * ((bins == 0) & (inputs > 0))).cumsum(axis=1)
    best, *figures = _find_best_splits(left * is_tried[:, inputs], whole, leaf_rows)
    return inputs[best], bins[best], *figures


@dataclass(frozen=True)
class Tree:
    """Nodes level by level, of which the last `n_open` may still be split.

    A node sends the bins up to `last_bin` of its input to its `left` child, and the others to the node after
    that. A leaf sends all rows to itself.
    """

    inputs: np.ndarray
    last_bin: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    sums: np.ndarray
    n_open: int = 1
    depth: int = 0

    @classmethod
    def root(cls) -> "Tree":
        """One open leaf."""
        return cls(
            np.zeros(1, int),
            np.uint8([MAX_BINS - 1]),
            np.zeros(1, int),
            np.zeros(1),
            np.zeros(1, complex),
        )

    @property
    def first_open(self) -> int:
        """The number of the first open node."""
        return len(self.left) - self.n_open

    @property
    def means(self) -> np.ndarray:
        """The mean target of each node."""
        return self.sums.imag / np.maximum(self.sums.real, 1)

    def tried(self, seed: int, number: int, n_inputs: int, count: int) -> np.ndarray:
        """The `count` random inputs that each open node of tree `number` may split on."""
        nodes = np.arange(self.first_open, len(self.left))[:, None]
        return np.sort(
            splitmix64(
                seed + 1, np.array([number]), nodes, np.arange(n_inputs)
            ).argsort(axis=1)[:, :count]
        )

    def leaves(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """The node in which each of `rows` ends."""
        node = np.zeros(len(rows), int)
        for _ in range(self.depth):
            node = take_flat(self.left, node) + (
                block.bins_at(take_flat(self.inputs, node), rows)
                > take_flat(self.last_bin, node)
            )
        return node

    def deeper(self, splits: tuple[np.ndarray, ...], most_depth: int) -> "Tree":
        """Split the open nodes that gain from it. Their children are open unless they lie at `most_depth`."""
        inputs, last_bin, gain, whole, left = splits
        chosen = np.flatnonzero((gain > 0) & (self.depth < most_depth))
        parents = self.first_open + chosen
        children = len(self.left) + np.arange(2 * len(chosen))
        grown = type(self)(
            np.pad(self.inputs, (0, len(children))),
            np.pad(self.last_bin, (0, len(children)), constant_values=MAX_BINS - 1),
            np.append(self.left, children),
            np.pad(self.gain, (0, len(children))),
            np.concatenate(
                [
                    self.sums[: self.first_open],
                    whole,
                    np.c_[left, whole - left][chosen].ravel(),
                ]
            ),
            len(children) if self.depth + 1 < most_depth else 0,
            self.depth + 1,
        )
        grown.inputs[parents], grown.last_bin[parents] = (
            inputs[chosen],
            last_bin[chosen],
        )
        grown.left[parents], grown.gain[parents] = children[::2], gain[chosen]
        return grown


def _build_node_arrays(
    tree: Tree, thresholds: list[np.ndarray], bounds: tuple[float, float]
) -> dict[str, np.ndarray]:
    splits = tree.gain > 0
    cuts = np.zeros(len(tree.left))
    cuts[splits] = [
        thresholds[number][last]
        for number, last in zip(tree.inputs[splits], tree.last_bin[splits])
    ]
    return {
        "id": np.arange(len(cuts), dtype=np.int32),
        "prediction": tree.means.clip(*bounds),
        "weight": tree.sums.real.copy(),
        "total": tree.sums.imag.copy(),
        "gain": np.where(splits, tree.gain, -1),
        "child": np.where(splits, tree.left, -1).astype(np.int32),
        "feature": np.where(splits, tree.inputs, -1).astype(np.int32),
        "threshold": cuts,
    }


def as_mllib_model[M: Model](
    spark: SparkSession,
    kind: type[M],
    estimator: Estimator,
    trees: Sequence[Tree],
    weights: Sequence[float],
    thresholds: list[np.ndarray],
    bounds: tuple[float, float] = (-math.inf, math.inf),
) -> M:
    """Store the trees as MLlib does and load them, with the parameters of `estimator` and leaves within `bounds`.

    Choosing splits needs no squared targets, so the nodes' impurities are left unknown; their gains are known.
    """
    folder = create_scratch_dir(spark, "trees")

    def metadata(name: str, parameters: dict, **more: int) -> str:
        about = {
            "class": name.replace("pyspark", "org.apache.spark"),
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            about
            | {"uid": estimator.uid, "paramMap": parameters, "defaultParamMap": {}}
            | more
        )

    chosen = {param.name: value for param, value in estimator.extractParamMap().items()}
    whole = metadata(
        f"{kind.__module__}.{kind.__name__}",
        chosen,
        numFeatures=len(thresholds),
        numTrees=len(trees),
    )
    create_local_df(spark, [(whole,)], "value string").coalesce(1).write.text(
        f"{folder}/metadata"
    )
    member = metadata(
        "pyspark.ml.regression.DecisionTreeRegressionModel",
        {"maxDepth": chosen["maxDepth"]},
    )
    members = [(number, member, weight) for number, weight in enumerate(weights)]
    listed = create_local_df(
        spark, members, "treeID int, metadata string, weights double"
    )
    listed.coalesce(1).write.parquet(f"{folder}/treesMetadata")
    lists = pa.Table.from_pylist(
        [_build_node_arrays(tree, thresholds, bounds) for tree in trees]
    )
    numbered = spark.createDataFrame(
        lists.append_column("treeID", pa.array(range(len(trees)), pa.int32()))
    )
    nodes = numbered.selectExpr(
        "treeID", f"inline(arrays_zip({', '.join(lists.column_names)}))"
    )
    nodes.selectExpr("treeID", _NODE_DATA_SQL).write.parquet(f"{folder}/data")
    return kind.load(folder)
