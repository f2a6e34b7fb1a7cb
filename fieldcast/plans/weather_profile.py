"""Weather data profiling: row counts, gaps, distributions, and zone and season summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from fieldcast.functions.calendar import calendar_parts
from fieldcast.operators.distribution import describe_columns
from fieldcast.operators.profile import (
    profile_columns,
    get_most_frequent_values,
    summarize_table,
)
from fieldcast.operators.ranking import sort_with_index
from fieldcast.sources.outputs import new_run
from fieldcast.sources.tables import MEASURES, read_table, read_weather
from fieldcast.weather import zones
from fieldcast.weather.audit import audit_stations
from fieldcast.weather.features import ID_COLUMNS


def weather_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count, station count and time range of the weather data."""
    return summarize_table(
        read_table(spark, data_dir, "weather_obs"), "location", "obs_time"
    )


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of every column in the weather and crop inputs."""
    weather_profile_df, crop_profile_df = (
        profile_columns(read_table(spark, data_dir, name).drop("row_id")).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("weather_obs", "crop_records")
    )
    return weather_profile_df.unionByName(crop_profile_df)


def weather_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each weather measure."""
    return describe_columns(read_table(spark, data_dir, "weather_obs"), MEASURES)


def weather_sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all readings sorted by station and time, with a zero-based index."""
    sort_keys = [asc_nulls_last("location"), asc_nulls_last("obs_time"), "row_id"]
    readings_df = read_table(spark, data_dir, "weather_obs").select(
        *ID_COLUMNS, "station_id", *MEASURES
    )
    with new_run(spark, output_dir) as run:
        return run.table(
            "sorted_readings", sort_with_index(readings_df, sort_keys, "sort_index")
        )


def top_stations_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the most readings."""
    return get_most_frequent_values(
        read_table(spark, data_dir, "weather_obs"), "location"
    )


def station_series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each station for coverage, gaps and duplicate, late or incomplete readings."""
    return audit_stations(read_table(spark, data_dir, "weather_obs"))


def station_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listed station to its zone, with the zone's size and any conflicting assignments."""
    return zones.compute_zone_membership(read_table(spark, data_dir, "zone_lists"))


def weather_zone_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone, calendar parts and farming season of each reading."""
    readings_df, zone_lists_df = read_weather(spark, data_dir)
    return zones.with_zone(readings_df.select(*ID_COLUMNS), zone_lists_df).withColumns(
        calendar_parts("obs_time")
    )


def zone_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature, rainfall and station count by agro-ecological zone."""
    return zones.summarize_zones(*read_weather(spark, data_dir))


def season_rain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reading count and rainfall statistics for each farming season."""
    return zones.summarize_seasons(read_table(spark, data_dir, "weather_obs"))


def approx_weather_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each measure per zone in a single pass."""
    return zones.estimate_quartiles(*read_weather(spark, data_dir))


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting stations per zone by month, by year and overall."""
    return zones.estimate_reporting_stations(*read_weather(spark, data_dir))
