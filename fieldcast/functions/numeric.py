"""Null handling, rounding, and aggregates that are safe on constant or very small inputs."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    covar_pop,
    isnotnull,
    least,
    lit,
    nanvl,
    rint,
    shiftrightunsigned,
    skewness,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(column, lit(None).cast("double"))


def all_present(columns: Iterable[str]) -> Column:
    """Return whether all of the given columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def round_even(value: Column, digits: int) -> Column:
    """Round half to even on the scaled double to match NumPy; `bround` uses the decimal representation instead."""
    return rint(value * 10**digits) / 10**digits


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(100.0 * numerator, denominator)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def total(column: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def value_range(column: Column | str) -> Column:
    """Return the range (max - min) of a group. Unlike variance, it is exactly 0 for constant values."""
    return F.max(column) - F.min(column)


def correlation(
    x: Column, y: Column, min_pairs: int = 2, min_spread: float = 0.0
) -> Column:
    """Return the Pearson correlation of a group's complete pairs; null if too few or either column is constant."""
    x, y = when(y.isNotNull(), x.cast("double")), when(x.isNotNull(), y.cast("double"))
    smaller_range = least(value_range(x), value_range(y))
    is_defined = (
        (count(x) >= min_pairs) & (smaller_range > 0) & (smaller_range >= min_spread)
    )
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def sample_skewness(column: Column | str) -> Column:
    """Return the bias-corrected skewness of a group; null for fewer than three values, 0 for constant values."""
    n = count(column).cast("double")
    corrected = try_divide(skewness(column) * sqrt(n * (n - 1)), n - 2)
    return when(n >= 3, when(value_range(column) == 0, 0.0).otherwise(corrected))


def uniform_draw(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Hash the key columns to a pseudo-random number in [0, 1) that is deterministic across retries and reruns."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *key_cols), 11) / float(
        2**53
    )
