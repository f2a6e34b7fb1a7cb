"""Schemas and readers for the Parquet input tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fieldcast.functions.numeric import nan_to_null
from fieldcast.sources import storage

MEASURES = ("tavg", "tmin", "tmax", "prcp", "wspd", "pres")

READING_FIELDS = (
    "obs_time timestamp_ntz, location string, station_id string, "
    + ", ".join(f"{measure} double" for measure in MEASURES)
)
CROP_FIELDS = (
    "domain_code string, area_code bigint, element_code string, element string, item string, "
    "year_code int, year int, unit string, value double, flag string, flag_description string, "
    "note string"
)
SCHEMAS = {
    "weather_obs": f"row_id bigint, {READING_FIELDS}",
    "weather_updates": f"update_id bigint, issued_at timestamp_ntz, {READING_FIELDS}",
    "weather_csv_lines": "line_id bigint, file_name string, line_no int, line string",
    "zone_lists": "list_id bigint, zone string, locations array<string>",
    "crop_records": f"row_id bigint, {CROP_FIELDS}",
    "crop_revisions": f"revision_id bigint, released_on date, {CROP_FIELDS}",
    "crop_csv_files": "file_id bigint, file_name string, content string",
    "area_stations": "area_code bigint, location string",
    "soil_moisture": "reading_id bigint, obs_date date, location string, topsoil double, root_zone double",
}

BATCH_BYTES_SETTING = "spark.fieldcast.batchBytes"
DEFAULT_BATCH_BYTES = 8 << 30

# By default, the file source ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age and processes a backlog in size-limited micro-batches."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns.

    Spark orders NaN above every number, so this must run before any comparison.
    """
    return df.withColumns(
        {
            col_name: nan_to_null(col_name)
            for col_name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<table_name>.parquet`, converting NaN to null."""
    return read_table_at(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_table_at(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data from `path` using the schema of `table_name`, converting NaN to null."""
    return _replace_nan_with_null(
        spark.read.schema(SCHEMAS[table_name]).parquet(
            storage.require_path(spark, path, f"input table {table_name}")
        )
    )


def read_weather(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the weather readings and zone lists, which most weather jobs use together."""
    return read_table(spark, data_dir, "weather_obs"), read_table(
        spark, data_dir, "zone_lists"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Like `read_table`, but return a stream that picks up files added to the table's directory."""
    path = storage.require_path(
        spark, f"{data_dir}/{table_name}.parquet", f"input table {table_name}"
    )
    if not storage.is_folder(spark, path):
        # The file source only accepts directories and glob patterns, so match a single file with a glob.
        path = (
            re.sub(r"([*?\[\]{}\\])", r"\\\1", str(data_dir))
            + f"/{{{table_name}.parquet}}"
        )
    return _replace_nan_with_null(
        create_file_stream_reader(spark).schema(SCHEMAS[table_name]).parquet(path)
    )
