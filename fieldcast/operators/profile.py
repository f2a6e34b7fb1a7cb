"""Data profiling: row counts, missing values, frequencies and cross-tabulations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
    when,
)

from fieldcast.functions.calendar import span_days
from fieldcast.functions.numeric import nan_to_null, percent
from fieldcast.operators.ranking import get_top_k


def summarize_table(
    df: DataFrame, key_col: str, time_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, distinct key count and time range, overall or per group."""
    summary_df = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        count_distinct(key_col).alias(f"n_{key_col}s"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
    )
    return summary_df.withColumn(
        "span_days", span_days(col("first_time"), col("last_time"))
    )


def _missing_count(name: str, data_type: str) -> Column:
    return F.count("*") - F.count(
        nan_to_null(name) if data_type in ("float", "double") else name
    )


def missing_cells(df: DataFrame) -> Column:
    """Return an aggregate expression that counts nulls and NaNs across all columns of `df`."""
    return sum(
        (_missing_count(name, data_type) for name, data_type in df.dtypes), lit(0)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Report the name, position, type and missing values of every column in one scan."""
    column_profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            _missing_count(name, data_type).alias("n_missing"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    profile_df = df.agg(array(*column_profiles).alias("columns")).select(
        inline("columns")
    )
    return profile_df.withColumn(
        "missing_pct", percent(col("n_missing"), col("n_rows"))
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], count_col: str = "n_records"
) -> DataFrame:
    """Count the occurrences of each combination of non-null values."""
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias(count_col))
    )


def get_most_frequent_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Rank the `k` most frequent non-null values, breaking ties by ascending value."""
    return get_top_k(value_counts(df, [column]), [desc("n_records"), column], k)


def get_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value per column, casting values to strings and including nulls."""
    strings_df = df.select(*[col(name).cast("string") for name in columns])
    long_df = strings_df.unpivot([], list(columns), "column_name", "value_text")
    return long_df.groupBy("column_name", "value_text").agg(
        F.count("*").alias("n_records")
    )


def crosstab(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    aliases: Mapping[str, str],
    empty: int | None = 0,
) -> DataFrame:
    """Count rows by `index_col`, with a column per `pivot_col` value in `aliases`. Missing cells get `empty`."""
    counts = {
        alias: F.sum(when(col(pivot_col) == value, 1))
        for value, alias in aliases.items()
    }
    agg_exprs = [
        coalesce(count, lit(empty)).alias(alias) for alias, count in counts.items()
    ]
    return df.dropna(subset=[index_col, pivot_col]).groupBy(index_col).agg(*agg_exprs)
