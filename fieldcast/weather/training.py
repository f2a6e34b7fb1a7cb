"""Training data preparation for rainfall models: cleaning, targets, splits and lookback windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from fieldcast.functions.numeric import all_present
from fieldcast.operators.profile import get_most_frequent_values, summarize_table
from fieldcast.operators.scaling import compute_column_statistics
from fieldcast.operators.series import Series
from fieldcast.operators.splits import (
    TEST,
    TRAIN,
    is_in_earliest_fraction,
    filter_by_split,
)
from fieldcast.session import SHUFFLE_CLEANUP_SETTINGS, preferring
from fieldcast.sources.storage import stage
from fieldcast.sources.tables import MEASURES
from fieldcast.weather.features import (
    CHANGE_FEATURES,
    FEATURES,
    LAG_FEATURES,
    LAG_STEPS,
    MODEL_INPUTS,
    READING_ORDER,
    build_derived_features,
    get_extra_measures,
    build_rain_mean_codec,
    build_station_series,
    with_features,
)
from fieldcast.weather.zones import resolve_station_zones

HORIZONS = (1, 3, 7)
TARGETS = {horizon: f"target_prcp_{horizon}d" for horizon in HORIZONS}
TARGET = TARGETS[1]
SEQUENCE_LENGTH = 30
# Columns added during preparation and scoring. These names are reserved and cannot be used for extra measures.
DERIVED_COLUMNS = (
    *FEATURES,
    *TARGETS.values(),
    "zone",
    "split",
    "features",
    "predicted",
    "actual",
)

# If these columns and the moisture index are present, so is every other feature. Checking only these lets Spark
# prune the rolling statistics from queries that do not return them.
_COMPLETENESS_COLUMNS = ("station_id", *MEASURES, *LAG_FEATURES, *CHANGE_FEATURES)


def _is_complete(readings: DataFrame) -> Column:
    """Build the completeness predicate.

    The moisture index is only checked if there is negative rainfall, as its divisor cannot otherwise be 0.
    """
    (n_negative,) = readings.agg(count_if(col("prcp") < 0)).first()
    nullable_features = ["moisture_index"] if n_negative else []
    return all_present(
        [*_COMPLETENESS_COLUMNS, *nullable_features, *get_extra_measures(readings)]
    )


def _build_features_with_zone(readings: DataFrame, zone_lists: DataFrame) -> Series:
    return with_features(
        build_station_series(readings).with_lookup(
            resolve_station_zones(zone_lists), "inner"
        )
    )


def build_complete_series(readings: DataFrame, zone_lists: DataFrame) -> Series:
    """Return the readings that have a zone, a station ID, all measures (including extra ones) and all features."""
    return _build_features_with_zone(readings, zone_lists).where(_is_complete(readings))


def get_latest_complete_readings(
    readings: DataFrame, zone_lists: DataFrame
) -> DataFrame:
    """Return each station's latest complete reading, the input for a current forecast."""
    return build_complete_series(readings, zone_lists).last_rows()


def with_targets(series: Series) -> Series:
    """Add rainfall targets 1, 3 and 7 rows ahead, and drop trailing rows with a missing target."""
    lead_steps = {name: horizon for horizon, name in TARGETS.items()}
    return series.with_leads("prcp", lead_steps).where(all_present(TARGETS.values()))


def build_labelled_series(
    readings: DataFrame, zone_lists: DataFrame, columns: Sequence[str] = MODEL_INPUTS
) -> Series:
    """Return complete readings with `columns` and targets. Each target is the rainfall of a later complete reading."""
    if "station_id" not in columns:
        # The station ID is only checked for nulls, so replace it with a boolean to reduce shuffle size.
        readings = readings.withColumn(
            "station_id", when(col("station_id").isNotNull(), False)
        )
    return with_targets(
        build_complete_series(readings, zone_lists).keep("prcp", *columns)
    )


def build_training_set(
    readings: DataFrame, zone_lists: DataFrame, columns: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return the labelled readings with a `split` column. Only the features in `columns` are computed.

    The earliest 80% of rows across all stations form the training split, preventing temporal leakage between stations.
    """
    derived = build_derived_features() if set(MODEL_INPUTS) <= set(columns) else {}
    encoders, decoders = build_rain_mean_codec() if derived else ({}, {})
    with preferring(readings.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        labelled = build_labelled_series(readings, zone_lists, columns).rows
        staged = stage(labelled.drop(*derived).withColumns(encoders)).withColumns(
            decoders
        )
    df = staged.select(
        *(
            derived[name].alias(name) if name in derived else name
            for name in labelled.columns
        )
    )
    return df.withColumn(
        "split",
        when(is_in_earliest_fraction(df, *READING_ORDER), TRAIN).otherwise(TEST),
    )


def find_station_with_most_rows(df: DataFrame) -> str | None:
    """Return the station with the most rows, breaking ties by name, or None if there are no rows."""
    top_station = get_most_frequent_values(df, "location", 1).first()
    return top_station.location if top_station else None


def build_series_per_split(training_set: DataFrame) -> Series:
    """Build a series per station and split, so that no window crosses the split boundary."""
    return Series.of(training_set, ["location", "split"], READING_ORDER)


def build_lookback_windows(
    training_set: DataFrame,
    columns: Sequence[str] = MEASURES,
    length: int = SEQUENCE_LENGTH,
    include_current: bool = False,
) -> DataFrame:
    """Add a `lookback` array of `length` time steps, oldest first, dropping rows with too few preceding rows.

    The window ends at the previous row, or at the current row if `include_current` is set.
    """

    def with_lookback(df: DataFrame, window: WindowSpec) -> DataFrame:
        steps = [lag("step", offset).over(window) for offset in range(length, -1, -1)]
        window_steps = steps[1:] if include_current else steps[:-1]
        new_cols = {"lookback": array(window_steps), "place": row_number().over(window)}
        return df.withColumn("step", array(*columns)).withColumns(new_cols)

    windows = (
        build_series_per_split(training_set)
        .with_frames(with_lookback, before=length)
        .rows
    )
    return windows.where(col("place") > length).drop("step", "place")


def summarize_splits(training_set: DataFrame) -> DataFrame:
    """Return the size, time range and range of standardised inputs for each split.

    Standardisation is monotonic, so only each input's minimum and maximum are scaled, rather than every row.
    """
    statistics = stage(
        compute_column_statistics(training_set, MODEL_INPUTS, by=["split"])
    )
    scaling_params = filter_by_split(statistics, TRAIN).select(
        "column_name", "mean_value", "scale", col("n_rows").alias("n_train")
    )
    n_test = filter_by_split(statistics, TEST).agg(F.max("n_rows")).scalar()
    ranges = (
        statistics.drop("mean_value", "scale")
        .join(scaling_params, "column_name", "left")
        .groupBy("split")
        .agg(
            F.min((col("min_value") - col("mean_value")) / col("scale")).alias(
                "scaled_min"
            ),
            F.max((col("max_value") - col("mean_value")) / col("scale")).alias(
                "scaled_max"
            ),
            try_divide(coalesce(F.max("n_train"), lit(0)), n_test).alias(
                "train_test_ratio"
            ),
        )
    )
    return (
        summarize_table(training_set, "location", "obs_time", by=["split"])
        .drop("span_days")
        .join(ranges, "split")
    )


def compute_attrition(readings: DataFrame, zone_lists: DataFrame) -> DataFrame:
    """Count the rows dropped at each step of training set preparation, per station.

    Rows in a series' warm-up period are missing a lag and are never complete, so two aggregations
    are enough to derive every column.
    """
    raw_counts = (
        readings.where(col("location").isNotNull())
        .groupBy("location")
        .agg(count("*").alias("n_raw"), count("obs_time").alias("n_timed"))
    )
    series = _build_features_with_zone(readings, zone_lists)
    complete_counts = series.rows.groupBy("location").agg(
        count("*").alias("n_zoned"),
        count_if(_is_complete(readings)).alias("n_complete"),
    )
    n_timed = col("n_timed")
    n_zoned = col("n_zoned")
    n_complete = col("n_complete")
    n_warm_up = least(n_zoned, lit(max(LAG_STEPS)))
    n_no_target = least(n_complete, lit(max(HORIZONS)))
    return (
        raw_counts.join(complete_counts, "location", "left")
        .fillna(0)
        .select(
            "location",
            "n_raw",
            (col("n_raw") - n_timed).alias("n_no_time"),
            (n_timed - n_zoned).alias("n_no_zone"),
            n_warm_up.alias("n_warm_up"),
            (n_zoned - n_warm_up - n_complete).alias("n_incomplete"),
            n_no_target.alias("n_no_target"),
            (n_complete - n_no_target).alias("n_kept"),
        )
    )


def find_station_with_most_training_rows(
    readings: DataFrame, zone_lists: DataFrame
) -> str | None:
    """Return the station with the most training set rows, breaking ties by name, or None if there are no stations.

    A station's count of fully measured readings is an upper bound on its training set rows. The station with the
    highest bound is evaluated first, followed by only those whose bound could match or exceed its result.
    """

    def get_top_station(df: DataFrame) -> Row:
        return (
            compute_attrition(df, zone_lists)
            .orderBy(desc("n_kept"), "location")
            .first()
        )

    n_measured = count_if(all_present(["obs_time", "station_id", *MEASURES])).alias(
        "n_measured"
    )
    station_counts = stage(
        readings.where(isnotnull("location")).groupBy("location").agg(n_measured)
    )
    first_candidate = station_counts.orderBy(desc("n_measured"), "location").first()
    if first_candidate is None:
        return None
    top_station = get_top_station(
        readings.where(col("location") == first_candidate.location)
    )
    candidates = station_counts.where(col("n_measured") >= top_station.n_kept)
    if candidates.count() > 1:
        top_station = get_top_station(
            readings.join(candidates, "location", "left_semi")
        )
    return top_station.location
