"""Exact chronological and stratified splits that avoid ranking a whole table or class in a single task."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    row_number,
    to_date,
    unix_date,
    when,
)

from fieldcast.functions.numeric import uniform_draw
from fieldcast.operators.series import MAX_SEGMENTS, Series, compute_segment_count
from fieldcast.operators.small import collect_bounded
from fieldcast.session import get_max_task_rows

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_FRACTION = Fraction(4, 5)
NUM_FOLDS = 5
SEED = 42
MAX_CLASSES = 1000


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows whose `split` column has the given value."""
    return df.where(col("split") == split)


def compute_split_size(row_count: Column, share: Fraction = TRAIN_FRACTION) -> Column:
    """Return `floor(row_count * share)` using exact integer arithmetic."""
    return call_function("div", row_count * share.numerator, lit(share.denominator))


def is_in_earliest_fraction(
    df: DataFrame, time_col: str, tiebreak_col: str, share: Fraction = TRAIN_FRACTION
) -> Column:
    """Return a predicate for the first `share` of rows, rounded down, ordered by `time_col` and then `tiebreak_col`.

    Only the day containing the cutoff is sorted. That day is found from daily row counts, so the amount
    of data collected depends on the date range rather than on the number of rows.
    """
    dated_df = df.select(
        unix_date(to_date(time_col)).alias("_day"), time_col, tiebreak_col
    )
    daily_counts = sorted(dated_df.groupBy("_day").count().collect())
    remaining = math.floor(share * sum(count for _, count in daily_counts))
    for day, count in daily_counts:
        if remaining < count:
            break
        remaining -= count
    else:
        return lit(True)
    day_series = Series.of(
        dated_df.where(col("_day") == day), ["_day"], [time_col, tiebreak_col]
    ).with_position("_place")
    first_excluded_df = day_series.rows.where(col("_place") == remaining + 1)
    cutoff_time, cutoff_tiebreak = first_excluded_df.select(
        col(time_col).cast("string"), tiebreak_col
    ).first()
    cutoff = lit(cutoff_time).cast(df.schema[time_col].dataType)
    return (col(time_col) < cutoff) | (
        (col(time_col) == cutoff) & (col(tiebreak_col) < cutoff_tiebreak)
    )


def split_series_by_time(
    series: Series,
    share: Fraction = TRAIN_FRACTION,
    validation: bool = False,
    gap: int = 0,
) -> Series:
    """Add `ordinal` and `split`, assigning the first `share` of each series to training and the rest to test.

    With `validation`, the training rows are split again in the same proportion. The last `gap` rows before
    the test period get a null split, so that forward-looking targets do not leak test data.
    """
    ordinal = col("ordinal")
    n_train = compute_split_size(col("_length"), share)
    n_fit = compute_split_size(n_train, share) if validation else n_train
    train_or_validation = when(ordinal <= n_fit, TRAIN).otherwise(VALIDATION)
    split = when(ordinal > n_train, TEST).when(
        ordinal <= n_train - gap, train_or_validation
    )
    numbered_series = series.with_position("ordinal").with_totals(_length=F.count("*"))
    return numbered_series.with_columns({"split": split}).drop("_length")


def count_rows_by_class(df: DataFrame, label_col: str) -> dict[str, int]:
    """Return the row count per class, sorted alphabetically by label."""
    return dict(
        sorted(
            collect_bounded(
                df.groupBy(label_col).count(), MAX_CLASSES, f"classes in {label_col}"
            )
        )
    )


def map_class_values(
    label_col: str, values_by_class: Mapping[str, float], data_type: str
) -> Column:
    """Map each row's class label to its value in `values_by_class`."""
    cases = [
        when(col(label_col) == label, value) for label, value in values_by_class.items()
    ]
    return coalesce(*cases, lit(None)).cast(data_type)


def allocate_test_counts(
    class_counts: Mapping[str, int], share: Fraction = 1 - TRAIN_FRACTION
) -> dict[str, int]:
    """Allocate test rows to classes using the largest remainder method, breaking ties alphabetically."""
    n_rows = sum(class_counts.values())
    n_test = math.ceil(share * n_rows)
    test_counts = {
        label: n_test * count // n_rows for label, count in class_counts.items()
    }
    by_remainder = sorted(
        class_counts,
        key=lambda label: (-(n_test * class_counts[label] % n_rows), label),
    )
    for label in by_remainder[: n_test - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def compute_class_weights(class_counts: Mapping[str, int]) -> dict[str, float]:
    """Return balanced class weights, so that every class has the same total weight and the mean row weight is 1."""
    return {
        label: sum(class_counts.values()) / (len(class_counts) * count)
        for label, count in class_counts.items()
    }


def shuffle_within_classes(
    df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    class_counts: Mapping[str, int],
    random_value: Column,
) -> DataFrame:
    """Add `place`, a 1-based row number within each class in ascending order of the uniform `random_value`.

    Equal-width buckets of a uniform value are evenly sized, so each bucket is ranked in its own task
    and offset by the row count of the preceding buckets. There are at most `MAX_SEGMENTS` offsets.
    """
    target_buckets = compute_segment_count(
        sum(class_counts.values()), get_max_task_rows(df.sparkSession)
    )
    n_buckets = min(target_buckets, MAX_SEGMENTS // max(len(class_counts), 1))
    bucketed_df = df.withColumn("_slice", (random_value * n_buckets).cast("int"))
    running_count = F.sum("count").over(Window.partitionBy(label_col).orderBy("_slice"))
    offsets_df = (
        bucketed_df.groupBy(label_col, "_slice")
        .count()
        .select(label_col, "_slice", (running_count - col("count")).alias("_shift"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(label_col, "_slice").orderBy(random_value, *keys)
    )
    joined_df = bucketed_df.join(
        broadcast(offsets_df), [label_col, "_slice"]
    ).repartitionById(n_buckets, "_slice")
    return joined_df.select(
        *df.columns, (col("_shift") + rank_in_bucket).alias("place")
    )


def stratified_split(
    df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    test_share: Fraction = 1 - TRAIN_FRACTION,
    n_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Split randomly with exact class proportions, and assign each class's training rows to folds round-robin.

    Adds `class_test_rows`, `class_train_rows`, `split` and `fold`. The result is deterministic given
    the seed and `keys`, which must uniquely identify each row.
    """
    class_counts = count_rows_by_class(df, label_col)
    test_count = map_class_values(
        label_col, allocate_test_counts(class_counts, test_share), "bigint"
    )
    is_train = col("place") > test_count
    shuffled_df = shuffle_within_classes(
        df, label_col, keys, class_counts, uniform_draw(seed, "split", *keys)
    )
    return shuffled_df.select(
        *df.columns,
        test_count.alias("class_test_rows"),
        (map_class_values(label_col, class_counts, "bigint") - test_count).alias(
            "class_train_rows"
        ),
        when(is_train, TRAIN).otherwise(TEST).alias("split"),
        when(is_train, (col("place") - test_count - 1) % n_folds)
        .cast("int")
        .alias("fold"),
    )
