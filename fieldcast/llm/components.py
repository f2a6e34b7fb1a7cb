"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from fieldcast.llm.frames import materialize


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace nodes in `column` with their parents. `parents` is materialized so Spark can split skewed join keys."""
    parent_lookup = parents.select(
        col("node").alias(column), col("root").alias("parent")
    )
    return (
        df.join(parent_lookup, column, "left")
        .withColumn(column, coalesce("parent", column))
        .drop("parent")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return edges.where(col("node") != col("root")).select(*endpoints)


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges (`node`, `root`), return each `node` with its component's minimum node as `root`.

    Roots have no output row of their own. Each iteration hooks nodes to their minimum neighbour, shortcuts to
    grandparents and relabels edge endpoints with their parents (Liu and Tarjan, 2019). The edge count never
    increases, and the number of iterations is logarithmic in the path length.
    """
    edges = _orient_edges(edges)
    parents = edges.limit(0)
    while True:
        min_parents = materialize(
            parents.unionByName(edges).groupBy("node").agg(F.min("root").alias("root"))
        )
        parents = materialize(_replace_with_parents(min_parents, "root", min_parents))
        edges = materialize(
            _orient_edges(
                _replace_with_parents(
                    _replace_with_parents(edges, "node", parents), "root", parents
                )
            ).distinct()
        )
        if edges.isEmpty():
            return _replace_with_parents(parents, "root", parents)
