"""Top-k selection and global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from fieldcast.operators.small import create_local_df
from fieldcast.sources.storage import get_checkpoint_dir


def get_top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the top `k` rows of each group, adding a 1-based rank column if `rank` names one.

    For k up to 1000 Spark applies the limit before the shuffle as well, so even a huge group
    shuffles only k rows per input partition.
    """
    rank_col = rank or "_place"
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    top_k_df = ranked_df.where(col(rank_col) <= k)
    return top_k_df if rank else top_k_df.drop(rank_col)


def get_top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank: str = "rank"
) -> DataFrame:
    """Return the top `k` rows, with their 1-based rank as the first column."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias(rank), "*")
    )


def sort_with_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Sort globally and add a 0-based row index, using a single shuffle.

    Checkpointing freezes the sampled range boundaries, so the partition sizes counted in the
    first pass match the rows indexed in the second.
    """
    get_checkpoint_dir(df.sparkSession)
    id_cols = {
        "_partition": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = df.orderBy(*order_by).withColumns(id_cols).checkpoint()
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_serial"), count("*")).collect()
    )
    start_indices = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = [
        (partition, start - min_id)
        for (partition, min_id, _), start in zip(partition_stats, start_indices)
    ]
    offsets_df = create_local_df(
        df.sparkSession, offsets, "_partition int, _shift bigint"
    )
    joined_df = sorted_df.join(broadcast(offsets_df), "_partition")
    return joined_df.select(
        (col("_serial") + col("_shift")).alias(index_col), *df.columns
    )
