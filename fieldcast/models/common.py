"""Shared helpers for MLlib estimators."""

import math
from collections.abc import Iterable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, xxhash64

from fieldcast.sources import storage

_MAX_PARTITION_ROWS = 1_000_000
_SMALL_FIT_PARTITIONS = 8


def repartition_for_training(
    df: DataFrame,
    n_rows: int,
    key_cols: Sequence[str],
    min_partition_rows: int = 10_000,
) -> DataFrame:
    """Repartition and sort by a unique key, so seeded training does not depend on the storage layout.

    Iterative learners incur per-partition overhead on every pass, so each partition gets roughly
    `min_partition_rows` or more. MLlib seeds its sampling per partition, so the partition count depends on the
    row count and not on the cluster size.
    """
    n_partitions = max(
        min(_SMALL_FIT_PARTITIONS, n_rows // min_partition_rows),
        math.ceil(n_rows / _MAX_PARTITION_ROWS),
        1,
    )
    return df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)


def prepare_tree_rows(
    readings_df: DataFrame,
    label_cols: Sequence[str],
    feature_cols: Sequence[str],
    is_train: Column,
) -> DataFrame:
    """Select the columns tree learners expect: a sampling `key`, `inputs`, `labels` and the `fits` training flag."""
    return readings_df.select(
        xxhash64("row_id").alias("key"),
        array(*feature_cols).cast("array<double>").alias("inputs"),
        array(
            *(
                coalesce(col(label).cast("double"), lit(math.nan))
                for label in label_cols
            )
        ).alias("labels"),
        is_train.alias("fits"),
    )


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved model with its preprocessing stages, raising a clear error if it does not exist."""
    return PipelineModel.load(storage.require_path(spark, path, "saved model"))


def rank_importances(
    features: Iterable[str], importances: Iterable[float]
) -> list[tuple[int, str, float]]:
    """Return (rank, feature, importance) tuples by descending importance, breaking ties by name."""
    pairs = sorted(
        zip(features, map(float, importances), strict=True),
        key=lambda pair: (-pair[1], pair[0]),
    )
    return [
        (rank, feature, importance)
        for rank, (feature, importance) in enumerate(pairs, start=1)
    ]
