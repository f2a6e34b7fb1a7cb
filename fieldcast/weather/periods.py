"""Daily and monthly weather aggregates per station.

Readings are aggregated first, so a window holds one row per day or month regardless of reporting frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    isnotnull,
    last,
    lead,
    month,
    sequence,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    year,
)

from fieldcast.functions.numeric import indicator
from fieldcast.operators.ranking import get_top_k_per_group
from fieldcast.operators.series import split_by_group_size
from fieldcast.sources.tables import MEASURES
from fieldcast.weather.features import filter_series_readings

MAX_FILL_GAP_DAYS = 3

_INTERPOLATED_MEASURES = [name for name in MEASURES if name != "prcp"]


def _interpolate_linear(measure: str, longest_gap: int) -> Column:
    """Linearly interpolate `measure` between its nearest non-null values, for gaps of up to `longest_gap` days."""
    window = Window.partitionBy("location").orderBy("obs_date")
    epoch_day = unix_date("obs_date")
    observation = when(
        isnotnull(measure), struct(epoch_day.alias("day"), col(measure).alias("value"))
    )
    prev_obs = last(observation, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    next_obs = first(observation, ignorenulls=True).over(
        window.rowsBetween(0, longest_gap)
    )
    span_days = next_obs["day"] - prev_obs["day"]
    weight = try_divide(epoch_day - prev_obs["day"], span_days)
    return when(
        span_days <= longest_gap + 1,
        prev_obs["value"] + weight * (next_obs["value"] - prev_obs["value"]),
    )


def daily_weather(
    readings: DataFrame, longest_gap: int = MAX_FILL_GAP_DAYS
) -> DataFrame:
    """Resample to daily means, with one row per station and day from its first reading to its last.

    Readings are deduplicated by station and timestamp, keeping the highest `row_id`. If `tmin` exceeds `tmax`,
    both are set to null. Gaps of up to `longest_gap` days are interpolated for all measures except rainfall;
    `n_filled` counts the interpolated measures in each row.
    """
    small_groups, large_groups, _ = split_by_group_size(
        filter_series_readings(readings), ["location"]
    )
    daily = _resample_daily(small_groups, longest_gap)
    return (
        daily
        if large_groups is None
        else daily.unionByName(_resample_daily(large_groups, longest_gap))
    )


def _resample_daily(readings: DataFrame, longest_gap: int) -> DataFrame:
    deduplicated = get_top_k_per_group(
        readings, ["location", "obs_time"], [desc("row_id")], 1
    )
    is_inverted = col("tmin") > col("tmax")
    cleaned = deduplicated.withColumns(
        {
            name: when(is_inverted, None).otherwise(col(name))
            for name in ("tmin", "tmax")
        }
    )
    daily_means = cleaned.groupBy("location", to_date("obs_time").alias("day")).agg(
        count("*").alias("n_readings"), *(avg(name).alias(name) for name in MEASURES)
    )
    end_date = coalesce(
        lead("day").over(Window.partitionBy("location").orderBy("day")) - 1, "day"
    )
    exploded = daily_means.withColumn("until", end_date).withColumn(
        "obs_date", explode(sequence("day", "until"))
    )
    observed_cols = [
        when(col("obs_date") == col("day"), col(name)).alias(name)
        for name in ("n_readings", *MEASURES)
    ]
    daily = exploded.select("location", "obs_date", *observed_cols).fillna(
        0, "n_readings"
    )
    interpolated = daily.withColumns(
        {
            f"{name}_guess": _interpolate_linear(name, longest_gap)
            for name in _INTERPOLATED_MEASURES
        }
    )
    filled_cols = {
        name: coalesce(name, f"{name}_guess") for name in _INTERPOLATED_MEASURES
    }
    n_filled = sum(
        indicator(isnotnull(f"{name}_guess")) for name in _INTERPOLATED_MEASURES
    )
    return interpolated.withColumns(filled_cols).select(
        *daily.columns, n_filled.alias("n_filled")
    )


def decompose_monthly_rain(readings: DataFrame) -> DataFrame:
    """Compute the classical additive decomposition of each station's monthly mean rainfall.

    `trend` is the centred 12-month moving average and requires all 13 months in its window. `seasonal` sums to 0
    over a year and requires a trend value for each calendar month. `residual` is the remainder.
    """
    calendar_cols = year("obs_time").alias("year"), month("obs_time").alias("month")
    rain_readings = filter_series_readings(readings).dropna(subset="prcp")
    monthly_means = rain_readings.groupBy("location", *calendar_cols).agg(
        avg("prcp").alias("mean_prcp")
    )
    station_window = Window.partitionBy("location")
    outer, inner = (
        station_window.orderBy(12 * col("year") + col("month")).rangeBetween(
            -radius, radius
        )
        for radius in (6, 5)
    )
    trend = when(
        count("*").over(outer) == 13,
        sum(F.sum("mean_prcp").over(frame) for frame in (outer, inner)) / 24,
    )
    detrended = col("mean_prcp") - col("trend")
    month_window = Window.partitionBy("location", "month")
    effects = monthly_means.withColumn("trend", trend).withColumns(
        {
            "effect": avg(detrended).over(month_window),
            "is_first": col("year") == F.min("year").over(month_window),
        }
    )
    first_effect = when(col("is_first"), col("effect"))
    seasonal = when(
        count(first_effect).over(station_window) == 12,
        col("effect") - avg(first_effect).over(station_window),
    )
    components = effects.withColumn("seasonal", seasonal).withColumn(
        "residual", detrended - col("seasonal")
    )
    return components.drop("effect", "is_first")
