"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same `output_dir` resumes from its checkpoint and reads only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldcast.models.common import load_pipeline
from fieldcast.models.forest import fit_pooled_forest
from fieldcast.operators.small import create_empty_df
from fieldcast.sources.csv_files import parse_station_lines
from fieldcast.sources.outputs import (
    VersionedFolder,
    get_latest_run,
    new_run,
    resolve_output_dir,
)
from fieldcast.sources.storage import staging_scope
from fieldcast.sources.tables import read_table, read_weather, stream_table
from fieldcast.streaming.loads import CsvLoader
from fieldcast.streaming.stations import (
    StationMonitor,
    growing_conditions,
    rain_outlook,
)
from fieldcast.streaming.weather import (
    WeatherAlerts,
    ZoneDailyAggregator,
    start_history_updates,
)
from fieldcast.weather.history import READING_KEY, StationHistory


def stream_station_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest station CSV lines as they arrive, quarantine malformed ones, and return a per-file load summary."""
    loader = CsvLoader(spark, resolve_output_dir(spark, output_dir), time="obs_time")
    lines_df = stream_table(spark, data_dir, "weather_csv_lines").withColumn(
        "is_header", col("line_no") == 1
    )
    loader.start(parse_station_lines(lines_df)).awaitTermination()
    return loader.account()


def stream_weather_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each reading from a feed with duplicate and out-of-order messages."""
    history = StationHistory(spark, resolve_output_dir(spark, output_dir))
    updates_df = stream_table(spark, data_dir, "weather_updates")
    start_history_updates(history, updates_df).awaitTermination()
    return history.readings.read().select(
        *READING_KEY, *updates_df.drop(*READING_KEY).columns
    )


def stream_zone_daily_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each zone's daily temperature and rainfall aggregates."""
    aggregator = ZoneDailyAggregator(spark, resolve_output_dir(spark, output_dir))
    readings_df = stream_table(spark, data_dir, "weather_obs")
    aggregator.start(
        readings_df, read_table(spark, data_dir, "zone_lists")
    ).awaitTermination()
    return aggregator.table.read()


def stream_extreme_weather_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per station, day and type of extreme weather."""
    alerts = WeatherAlerts(spark, resolve_output_dir(spark, output_dir))
    readings_df = stream_table(spark, data_dir, "weather_obs")
    alerts.start(
        readings_df, read_table(spark, data_dir, "zone_lists")
    ).awaitTermination()
    return alerts.table.read()


def stream_station_conditions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each station's dry spell, recent rainfall, degree days and moisture index."""
    monitor = StationMonitor(spark, resolve_output_dir(spark, output_dir))
    monitor.start(
        stream_table(spark, data_dir, "weather_obs"), growing_conditions
    ).awaitTermination()
    return monitor.table.read()


@staging_scope()
def stream_rain_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Incrementally update each station's rainfall forecast using a saved random forest model.

    If `model_path` is omitted, the first run fits and saves a model before the stream starts.
    """
    output_root = resolve_output_dir(spark, output_dir)
    if model_path is None:
        if not VersionedFolder(spark, f"{output_root}/model").versions():
            model = fit_pooled_forest(*read_weather(spark, data_dir))
            if model is None:
                schema = "row_id bigint, location string, obs_time timestamp_ntz, is_ready boolean, predicted double"
                return create_empty_df(spark, schema)
            with new_run(spark, f"{output_root}/model") as run:
                model.save(run.model_path("forest"))
        model_path = get_latest_run(spark, f"{output_root}/model").model_path("forest")
    monitor = StationMonitor(spark, output_root)
    forecast_rain = partial(rain_outlook, load_pipeline(spark, model_path))
    monitor.start(
        stream_table(spark, data_dir, "weather_obs"), forecast_rain
    ).awaitTermination()
    return monitor.table.read()
