"""Jobs that ingest CSV files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldcast.operators.small import create_empty_df
from fieldcast.sources import csv_files
from fieldcast.sources.csv_exports import read_crop_export, read_weather_export
from fieldcast.sources.storage import write_and_read
from fieldcast.sources.tables import CROP_FIELDS, READING_FIELDS
from fieldcast.streaming.loads import CsvLoader
from fieldcast.weather.zones import EAST_AFRICAN_ZONES, create_zone_lists


def _run_load_once(
    loader: CsvLoader, parsed_df: DataFrame, fields_ddl: str
) -> DataFrame:
    loader.start(parsed_df).awaitTermination()
    return (
        loader.accepted.read()
        if loader.accepted.exists()
        else create_empty_df(loader.spark, f"file_name string, {fields_ddl}")
    )


def load_station_files(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Incrementally load new station CSV files from `folder` and return the full table.

    Malformed lines are written to `output_dir/quarantine` with their file name and rejection reason.
    """
    parsed_df = csv_files.parse_station_lines(
        csv_files.stream_station_files(spark, folder)
    )
    return _run_load_once(
        CsvLoader(spark, output_dir, "obs_time"), parsed_df, READING_FIELDS
    )


def load_crop_files(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Incrementally load new crop statistics CSV files from `folder` and return the full table.

    Malformed records are written to `output_dir/quarantine` with their file name and rejection reason.
    """
    parsed_df = csv_files.parse_crop_records(csv_files.stream_crop_files(spark, folder))
    return _run_load_once(CsvLoader(spark, output_dir), parsed_df, CROP_FIELDS)


def import_weather(spark: SparkSession, csv_path: str, data_dir: str) -> DataFrame:
    """Create the weather_obs input table from a CSV export."""
    return write_and_read(
        read_weather_export(spark, csv_path), f"{data_dir}/weather_obs.parquet"
    )


def install_east_african_zones(spark: SparkSession, zones_path: str) -> DataFrame:
    """Create a table of zone lists for the East African station network."""
    return write_and_read(
        create_zone_lists(spark, EAST_AFRICAN_ZONES).coalesce(1), zones_path
    )


def import_crops(spark: SparkSession, csv_path: str, data_dir: str) -> DataFrame:
    """Create the crop_records input table from a CSV export."""
    return write_and_read(
        read_crop_export(spark, csv_path), f"{data_dir}/crop_records.parquet"
    )
