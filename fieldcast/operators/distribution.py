"""Exact quantiles, summaries, box plots and histograms of numeric columns.

Spark's `percentile` collects a group's distinct values in one task. This module instead aggregates
rows to a count per distinct value, then derives quantiles from a cumulative sum that `Series`
distributes across the cluster.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    nullif,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from fieldcast.functions.numeric import value_range, total
from fieldcast.operators.series import Series
from fieldcast.operators.small import create_empty_df
from fieldcast.sources.storage import stage

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# At this accuracy, the sketch's rank error is at most 0.01% of the row count.
SKETCH_ACCURACY = 10_000
_MAX_PROBABILITY_DENOMINATOR = 10_000


def stack_measures(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `measures` into `measure` and `value` columns, with one row per input row and measure."""
    return df.unpivot(list(keep), list(measures), "measure", "value")


def _count_values(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Count rows per group and value as `n`. Nulls get a count of 0, which preserves all-null groups."""
    return stage(
        df.groupBy(*by, col(column).cast("double").alias("value")).agg(
            count(column).alias("n")
        )
    )


def _with_cumulative_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    series = Series.of(counts_df, by, ["value"]).with_running_sum("n_up_to", col("n"))
    mean = col("value_sum") / nullif(col("n_values"), lit(0))
    totals = series.with_totals(
        n_values=F.sum("n"), value_sum=F.sum(col("value") * col("n"))
    )
    return totals.rows.withColumn("mean", mean)


def _quantile(probability: float) -> Column:
    """Return a quantile aggregate over `_with_cumulative_counts` rows. Integer positions avoid rounding errors."""
    numerator, denominator = (
        Fraction(probability)
        .limit_denominator(_MAX_PROBABILITY_DENOMINATOR)
        .as_integer_ratio()
    )
    scaled_position = numerator * (col("n_values") - 1)
    lower = F.min(when(col("n_up_to") * denominator > scaled_position, col("value")))
    upper = F.min(
        when((col("n_up_to") - 1) * denominator >= scaled_position, col("value"))
    )
    return lower + (upper - lower) * (
        F.max(scaled_position % denominator) / denominator
    )


def _quantile_columns(probabilities: Mapping[str, float]) -> list[Column]:
    return [
        _quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]


def exact_quantiles(
    df: DataFrame, by: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, with one column per named probability.

    Group keys must not be null. If `by` is empty, the result has exactly one row.
    """
    group_cols = list(by) or ["_all"]
    counts_df = _count_values(df.withColumn("_all", lit(True)), group_cols, column)
    return (
        _with_cumulative_counts(counts_df, group_cols)
        .groupBy(*by)
        .agg(*_quantile_columns(probabilities))
    )


def approximate_quantiles(
    column: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return named quantile aggregates that share one mergeable sketch, using a single pass and bounded memory."""
    estimates = percentile_approx(column, list(probabilities.values()), SKETCH_ACCURACY)
    return [estimates[i].alias(name) for i, name in enumerate(probabilities)]


def describe(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per group in one scan."""
    sum_squares = F.sum(col("n") * (col("value") - col("mean")) ** 2)
    stddev = when(value_range("value") == 0, 0.0).otherwise(
        sqrt(try_divide(sum_squares, F.sum("n") - 1))
    )
    return (
        _with_cumulative_counts(_count_values(df, by, column), by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n_values"),
            F.max("mean").alias("mean_value"),
            when(F.sum("n") > 1, stddev).alias("std_value"),
            F.min("value").alias("min_value"),
            *_quantile_columns(QUARTILES),
            F.max("value").alias("max_value"),
        )
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so summaries that ignore nulls still produce output for an empty table."""
    return df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )


def describe_columns(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run `describe` on several columns, returning one row per column with its name in `measure`."""
    return describe(
        stack_measures(append_null_row(df.select(*measures)), measures),
        ["measure"],
        "value",
    )


def box_statistics(
    df: DataFrame, by: Sequence[str], column: str, iqr_factor: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count per group.

    A whisker extends to the farthest value within `iqr_factor` times the IQR of the box, and never ends inside it.
    """
    counts_df = _count_values(df.dropna(subset=[*by, column]), by, column)
    quartiles_df = (
        _with_cumulative_counts(counts_df, by)
        .groupBy(*by)
        .agg(*_quantile_columns(QUARTILES))
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_inlier = value.between(q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1))
    stats_df = (
        counts_df.join(quartiles_df, list(by))
        .groupBy(*by, *QUARTILES)
        .agg(
            F.sum("n").alias("n_values"),
            least(F.min(when(is_inlier, value)), q1).alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), q3).alias("whisker_high"),
            total(when(~is_inlier, col("n"))).alias("n_outliers"),
        )
    )
    return stats_df.select(
        *by, "n_values", *QUARTILES, "whisker_low", "whisker_high", "n_outliers"
    )


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum. The last bin includes its upper edge."""
    spark = df.sparkSession
    non_null_df = df.where(col(column).isNotNull())
    low, high = non_null_df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return create_empty_df(
            spark, "bin_no int, lower_edge double, upper_edge double, n_values bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5

    def get_edge(index: Column) -> Column:
        return when(index == bins, float(high)).otherwise(
            low + index * float(high - low) / bins
        )

    # Floating-point division can put a boundary value one bin off, so correct the estimate against the edges.
    value = col(column)
    approx_bin = floor(try_divide(value - low, lit(high - low)) * bins)
    exact_bin = approx_bin + when(value < get_edge(approx_bin), -1).when(
        value >= get_edge(approx_bin + 1), 1
    ).otherwise(0)
    binned_df = non_null_df.select(
        least(exact_bin, lit(bins - 1)).alias("id"), lit(1).alias("n")
    )
    all_bins_df = spark.range(0, bins, 1, 1).withColumn("n", lit(0))
    counts_df = (
        binned_df.union(all_bins_df)
        .groupBy(col("id").cast("int").alias("bin_no"))
        .agg(F.sum("n").alias("n_values"))
    )
    bin_no = col("bin_no")
    return counts_df.select(
        bin_no,
        get_edge(bin_no).alias("lower_edge"),
        get_edge(bin_no + 1).alias("upper_edge"),
        "n_values",
    )
