"""Reshape DataFrames from long to wide format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, when

from fieldcast.functions.numeric import all_present


def pivot_first(
    df: DataFrame,
    index_cols: Sequence[str],
    pivot_col: str,
    aliases: Mapping[str, str],
    value_col: str,
    order_col: str,
) -> DataFrame:
    """Pivot to one row per non-null index, taking the first `value_col` by `order_col` for each pivot value.

    `aliases` maps `pivot_col` values to output column names. Missing values are ignored, and an index with no
    value in any output column is dropped.
    """
    valid_df = df.where(
        col(pivot_col).isin(*aliases) & all_present([*index_cols, value_col])
    )
    agg_exprs = [
        min_by(value_col, when(col(pivot_col) == pivot_value, col(order_col))).alias(
            alias
        )
        for pivot_value, alias in aliases.items()
    ]
    return valid_df.groupBy(*index_cols).agg(*agg_exprs)
