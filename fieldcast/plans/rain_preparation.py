"""Rainfall training data preparation: cleaning, targets, splits, scaling and naive baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, month

from fieldcast.functions.calendar import calendar_parts, season
from fieldcast.models.baselines import (
    build_baseline_leaderboard,
    compute_persistence_errors,
)
from fieldcast.operators.scaling import Scaler
from fieldcast.operators.small import create_local_df
from fieldcast.operators.splits import TRAIN, filter_by_split, split_series_by_time
from fieldcast.sources.outputs import new_run
from fieldcast.sources.storage import staging_scope
from fieldcast.sources.tables import MEASURES, read_weather
from fieldcast.weather.features import FEATURES, ID_COLUMNS, MODEL_INPUTS
from fieldcast.weather.training import (
    TARGET,
    TARGETS,
    compute_attrition,
    build_labelled_series,
    build_lookback_windows,
    summarize_splits,
    build_training_set,
)
from fieldcast.weather.zones import with_zone


def cleaning_attrition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the readings dropped per station by each preparation step, and report how many columns are added."""
    readings_df, zone_lists_df = read_weather(spark, data_dir)
    n_columns_before = len(
        with_zone(readings_df.drop("row_id"), zone_lists_df)
        .withColumns(calendar_parts("obs_time"))
        .columns
    )
    column_counts = [
        (n_columns_before, n_columns_before + len(FEATURES), len(FEATURES))
    ]
    with new_run(spark, output_dir) as run:
        run.report(
            "column_counts",
            create_local_df(
                spark, column_counts, "n_before int, n_after int, n_added int"
            ),
        )
    return compute_attrition(readings_df, zone_lists_df)


def rain_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete readings with the 52 model inputs, rainfall targets 1, 3 and 7 readings ahead, and the split."""
    dataset_df = build_training_set(
        *read_weather(spark, data_dir), ["zone", *MODEL_INPUTS]
    )
    farming_season = season(month("obs_time")).alias("season")
    return dataset_df.select(
        *ID_COLUMNS, "zone", farming_season, *MODEL_INPUTS, *TARGETS.values(), "split"
    )


def station_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each station's labelled rows chronologically into training, validation and test sets."""
    series = build_labelled_series(*read_weather(spark, data_dir), columns=[])
    return split_series_by_time(series, validation=True).rows.select(
        *ID_COLUMNS, "ordinal", "split"
    )


def rain_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, time span and range of standardised inputs for the training and test sets."""
    return summarize_splits(build_training_set(*read_weather(spark, data_dir)))


@staging_scope()
def rain_scaler_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scaler on the training split and save the mean and scale of every model input and the target."""
    train_df = filter_by_split(
        build_training_set(*read_weather(spark, data_dir)), TRAIN
    )
    with new_run(spark, output_dir) as run:
        return Scaler.fit(train_df, [*MODEL_INPUTS, TARGET]).save(
            spark, run.model_path("scalers")
        )


def rain_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs and target standardised with training statistics, and the target converted back to mm."""
    dataset_df = build_training_set(*read_weather(spark, data_dir))
    scaler = Scaler.fit(filter_by_split(dataset_df, TRAIN), [*MODEL_INPUTS, TARGET])
    return dataset_df.where(lit(scaler.n_rows > 0)).select(
        *ID_COLUMNS,
        "split",
        *[scaler.scaled(name).alias(name) for name in MODEL_INPUTS],
        scaler.scaled(TARGET).alias("target_scaled"),
        scaler.restored(TARGET, scaler.scaled(TARGET)).alias("target_restored"),
    )


def rain_lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each target with the six measures of the preceding 30 readings, for sequence models."""
    windows_df = build_lookback_windows(
        build_training_set(*read_weather(spark, data_dir), MEASURES), MEASURES
    )
    return windows_df.select(*ID_COLUMNS, "split", "lookback", TARGET)


@staging_scope()
def rain_baseline_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank three naive baseline forecasts of the next reading's rainfall, and write the leaderboard as CSV."""
    dataset_df = build_training_set(
        *read_weather(spark, data_dir), ["prcp_rolling_mean_7d"]
    )
    with new_run(spark, output_dir) as run:
        leaderboard_df = run.table(
            "leaderboard", build_baseline_leaderboard(dataset_df)
        )
        run.report("leaderboard", leaderboard_df, order=["split", "rmse"])
    return leaderboard_df


def rain_baseline_errors_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors of the persistence (no-change) rainfall baseline by zone, season and horizon."""
    labelled_df = build_labelled_series(*read_weather(spark, data_dir), ["zone"]).rows
    return compute_persistence_errors(
        labelled_df.withColumn("season", season(month("obs_time"))), ["zone", "season"]
    )
