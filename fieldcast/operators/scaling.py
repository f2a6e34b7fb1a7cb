"""Standardisation using the population standard deviation, which MLlib's scaler does not support."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    posexplode_outer,
    stddev_pop,
    when,
)

from fieldcast.functions.numeric import value_range
from fieldcast.operators.small import create_local_df
from fieldcast.sources import storage

SCALER_SCHEMA = "column_name string, n_rows bigint, mean_value double, scale double"


def compute_column_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count, mean, scale, min and max, one row per column and group. Constant columns have scale 1.

    Unpivoting first leaves five aggregates that suit code generation, instead of hundreds that compile poorly.
    """
    array_df = df.select(*by, array(*columns).cast("array<double>").alias("values"))
    unpivoted_df = array_df.select(
        *by, posexplode_outer("values").alias("place", "value")
    )
    is_constant = value_range("value") == 0
    stats_df = unpivoted_df.groupBy(*by, "place").agg(
        get(lit(list(columns)), col("place")).alias("column_name"),
        count("*").alias("n_rows"),
        when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean_value"),
        when(is_constant, 1.0).otherwise(stddev_pop("value")).alias("scale"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return stats_df.drop("place")


@dataclass(frozen=True)
class Scaler:
    """Per-column means and scales fitted on `n_rows` training rows."""

    n_rows: int
    means: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit the scaler in a single scan. Empty input produces a scaler with no fitted columns."""
        return cls._from_table(compute_column_statistics(train_df, columns))

    def scaling_sql(self, name: str) -> str:
        """Return the SQL expression for the standardised column, or SQL NULL if the column was not fitted."""
        if name not in self.means:
            return "double(NULL)"
        return f"(`{name}` - ({self.means[name]!r}D)) / {self.scales[name]!r}D"

    def scaled(self, name: str) -> Column:
        """Return the standardised column `name`."""
        return expr(self.scaling_sql(name))

    def restored(self, name: str, scaled_value: Column) -> Column:
        """Inverse-transform a standardised value of column `name` to its original units."""
        return scaled_value * lit(self.scales.get(name)) + lit(self.means.get(name))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics as a DataFrame with one row per column."""
        rows = [
            (name, self.n_rows, mean, self.scales[name])
            for name, mean in self.means.items()
        ]
        return create_local_df(spark, rows, SCALER_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the fitted statistics to `path` and return the saved table."""
        return storage.write_and_read(self.to_table(spark).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scaler written by `save`."""
        return cls._from_table(
            spark.read.schema(SCALER_SCHEMA).parquet(
                storage.require_path(spark, path, "saved scaler")
            )
        )

    @classmethod
    def _from_table(cls, stats_df: DataFrame) -> Self:
        rows = stats_df.collect()
        return cls(
            max((row.n_rows for row in rows), default=0),
            {row.column_name: row.mean_value for row in rows},
            {row.column_name: row.scale for row in rows},
        )
