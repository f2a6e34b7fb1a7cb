"""Data quality checks on each station's time series before modelling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    to_date,
    when,
)

from fieldcast.functions.numeric import all_present, total
from fieldcast.operators.series import Series
from fieldcast.sources.tables import MEASURES


def audit_stations(readings: DataFrame) -> DataFrame:
    """Report coverage, gaps and counts of duplicate, late and incomplete rows per station.

    Rows are aggregated by timestamp, then by day, then by station. Only the last step needs a whole
    station in one task, and by then it has at most one row per calendar day.
    """
    rows = readings.where(col("location").isNotNull()).select(
        "location", "row_id", "obs_time", all_present(MEASURES).alias("complete")
    )
    file_order_series = Series.of(rows, ["location"], ["row_id"]).with_running_max(
        "latest_so_far", col("obs_time")
    )
    return file_order_series.per_series(_aggregate_by_station)


def _aggregate_by_station(rows: DataFrame) -> DataFrame:
    timestamp_counts = rows.groupBy("location", "obs_time").agg(
        count("*").alias("n_rows"),
        count_if(~col("complete")).alias("n_incomplete"),
        count_if(col("obs_time") < col("latest_so_far")).alias("n_late"),
    )
    daily_counts = timestamp_counts.groupBy(
        "location", to_date("obs_time").alias("day")
    ).agg(
        *[F.sum(name).alias(name) for name in ("n_rows", "n_incomplete", "n_late")],
        count("*").alias("n_times")
    )
    day = col("day")
    gap_days = (
        datediff(day, lag(day).over(Window.partitionBy("location").orderBy(day))) - 1
    )
    return (
        daily_counts.withColumn("gap", gap_days)
        .groupBy("location")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            total(when(day.isNull(), col("n_rows"))).alias("n_no_time"),
            F.sum("n_incomplete").alias("n_incomplete"),
            total(when(day.isNotNull(), col("n_rows") - col("n_times"))).alias(
                "n_repeated"
            ),
            F.sum("n_late").alias("n_late"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            count(day).alias("n_days"),
            total("gap").alias("n_missing_days"),
            coalesce(F.max("gap"), lit(0)).cast("bigint").alias("longest_gap_days"),
        )
    )
