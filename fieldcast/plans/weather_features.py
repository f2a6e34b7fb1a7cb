"""Time-series features and agronomic indices for each weather station."""

from pyspark.sql import DataFrame, SparkSession

from fieldcast.operators.series import Series
from fieldcast.sources.outputs import new_run
from fieldcast.sources.storage import staging_scope
from fieldcast.sources.tables import read_table, read_weather
from fieldcast.weather.features import (
    CHANGE_FEATURES,
    ID_COLUMNS,
    LAG_FEATURES,
    LAG_STEPS,
    LOOKBACK,
    ROLLING_FEATURES,
    build_feature_table,
    build_station_series,
    with_dry_spell,
    with_lags_and_changes,
    with_rolling_features,
)
from fieldcast.weather.indices import find_dry_spells, compute_season_indices
from fieldcast.weather.periods import (
    MAX_FILL_GAP_DAYS,
    daily_weather,
    decompose_monthly_rain,
)
from fieldcast.weather.soil import soil_agreement


def _read_station_series(spark: SparkSession, data_dir: str, *measures: str) -> Series:
    return build_station_series(
        read_table(spark, data_dir, "weather_obs").select(*ID_COLUMNS, *measures)
    )


def _build_rolling_series(spark: SparkSession, data_dir: str) -> Series:
    return _read_station_series(
        spark, data_dir, "prcp", "tavg", "tmin", "tmax"
    ).with_frames(with_rolling_features, before=LOOKBACK)


def weather_lags_and_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rainfall and temperature lags of 1 to 30 readings, and deltas from the previous reading."""
    lagged_series = _read_station_series(
        spark, data_dir, "prcp", "tavg", "pres"
    ).with_frames(with_lags_and_changes, before=max(LAG_STEPS))
    return lagged_series.rows.select(*ID_COLUMNS, *LAG_FEATURES, *CHANGE_FEATURES)


def weather_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling rainfall and temperature statistics per station over 7, 14, 30 and 90 readings."""
    return _build_rolling_series(spark, data_dir).rows.select(
        *ID_COLUMNS, *ROLLING_FEATURES
    )


def growing_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growing degree days for each reading, and their rolling sum over 30 readings."""
    return _build_rolling_series(spark, data_dir).rows.select(
        *ID_COLUMNS, "gdd", "gdd_cumsum_30d"
    )


def dry_spell_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's dry spell length and moisture index (rainfall relative to recent rainfall)."""
    return with_dry_spell(_build_rolling_series(spark, data_dir)).rows.select(
        *ID_COLUMNS, "dry_spell_days", "moisture_index"
    )


def dry_spell_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and length of every dry spell at each station."""
    return find_dry_spells(read_table(spark, data_dir, "weather_obs"))


def station_season_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rainfall, degree days, extreme events and the longest dry spell by station, year and season."""
    return compute_season_indices(read_table(spark, data_dir, "weather_obs"))


@staging_scope()
def climate_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every reading with its zone, calendar parts, season and all 46 features."""
    features_df = build_feature_table(*read_weather(spark, data_dir))
    with new_run(spark, output_dir) as run:
        return run.table("climate_features", features_df)


def daily_weather_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    longest_gap: int = MAX_FILL_GAP_DAYS,
) -> DataFrame:
    """Write one cleaned row per station and calendar day, with short gaps filled.

    Readings with a null location or timestamp are quarantined in a separate table.
    """
    readings_df = read_table(spark, data_dir, "weather_obs")
    with new_run(spark, output_dir) as run:
        run.table(
            "unplaced_readings",
            readings_df.where("location IS NULL OR obs_time IS NULL"),
        )
        return run.table("daily_weather", daily_weather(readings_df, longest_gap))


def rain_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each station's monthly rainfall into trend, seasonal and residual components."""
    return decompose_monthly_rain(read_table(spark, data_dir, "weather_obs"))


def soil_moisture_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the moisture index, dry spell length and rolling rainfall sums against measured soil moisture."""
    return soil_agreement(
        read_table(spark, data_dir, "weather_obs"),
        read_table(spark, data_dir, "soil_moisture"),
    )
