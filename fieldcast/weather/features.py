"""Feature engineering: the 46 features computed for each reading.

"Days" in feature names means readings: window frames are row-based, and date gaps are not filled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofyear,
    lag,
    month,
    rint,
    try_divide,
    when,
)

from fieldcast.functions.agronomy import (
    degree_days,
    is_dry,
    moisture_index,
    rain_events,
    stress_events,
)
from fieldcast.functions.calendar import calendar_parts, encode_cyclical
from fieldcast.functions.numeric import indicator
from fieldcast.operators.rolling import RollingSpec, with_rolling_stats
from fieldcast.operators.series import Series
from fieldcast.sources.tables import MEASURES
from fieldcast.weather.zones import resolve_station_zones

ID_COLUMNS = ("row_id", "location", "obs_time")
READING_ORDER = ("obs_time", "row_id")

LAG_STEPS = (1, 3, 7, 14, 30)
ROLLING_WINDOW_SIZES = (7, 14, 30, 90)
LOOKBACK = max(*LAG_STEPS, max(ROLLING_WINDOW_SIZES) - 1)

_LAG_SPECS = {
    f"{measure}_lag_{steps}": (measure, steps)
    for steps in LAG_STEPS
    for measure in ("prcp", "tavg")
}
_ROLLING_SPECS = {
    f"{measure}_rolling_{statistic}_{size}d": RollingSpec(measure, statistic, size)
    for size in ROLLING_WINDOW_SIZES
    for measure, statistic in (
        ("prcp", "mean"),
        ("prcp", "sum"),
        ("prcp", "std"),
        ("tavg", "mean"),
    )
}
_CHANGE_SPECS = {
    "prcp_change": "prcp",
    "temp_change": "tavg",
    "pressure_change": "pres",
}

LAG_FEATURES = tuple(_LAG_SPECS)
ROLLING_FEATURES = tuple(_ROLLING_SPECS)
CHANGE_FEATURES = tuple(_CHANGE_SPECS)
FEATURES = (
    *LAG_FEATURES,
    *ROLLING_FEATURES,
    *("gdd", "gdd_cumsum_30d", "dry_spell_days", "moisture_index", "temp_range"),
    *("month_sin", "month_cos", "day_of_year_sin", "day_of_year_cos"),
    *(
        "heavy_rain",
        "moderate_rain",
        "light_rain",
        "no_rain",
        "heat_stress",
        "cold_stress",
    ),
    *("temp_prcp_interaction", "wind_pressure_interaction"),
    *CHANGE_FEATURES,
)
MODEL_INPUTS = (*MEASURES, *FEATURES)


def get_extra_measures(readings: DataFrame) -> list[str]:
    """Return the names of the double columns other than the six standard measures."""
    return [
        name
        for name, dtype in readings.dtypes
        if dtype == "double" and name not in MEASURES
    ]


def filter_series_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null location and observation time."""
    return readings.where(col("location").isNotNull() & col("obs_time").isNotNull())


def build_station_series(
    readings: DataFrame, order_by: Sequence[str] = READING_ORDER
) -> Series:
    """Build a series of readings per station, ordered by time by default."""
    return Series.of(filter_series_readings(readings), ["location"], order_by)


def build_event_conditions() -> dict[str, Column]:
    """Return the conditions for rainfall classes and temperature stress, keyed by event name."""
    return rain_events(col("prcp")) | stress_events(col("tmin"), col("tmax"))


def build_row_features() -> dict[str, Column]:
    """Return the row-level features: temperature range, cyclical date encodings, event flags and interactions."""
    return {
        "temp_range": col("tmax") - col("tmin"),
        **encode_cyclical("month", month("obs_time"), 12),
        **encode_cyclical("day_of_year", dayofyear("obs_time"), 365),
        **{
            name: indicator(condition)
            for name, condition in build_event_conditions().items()
        },
        "temp_prcp_interaction": col("tavg") * col("prcp"),
        "wind_pressure_interaction": col("wspd") * col("pres"),
    }


def build_derived_features() -> dict[str, Column]:
    """Return the features that can be recomputed from a row's timestamp and other model inputs instead of stored."""
    return build_row_features() | {
        "gdd": degree_days(col("tmin"), col("tmax")),
        "moisture_index": moisture_index(col("prcp"), col("prcp_rolling_mean_30d")),
        "prcp_change": col("prcp") - col("prcp_lag_1"),
        "temp_change": col("tavg") - col("tavg_lag_1"),
    }


def build_rain_mean_codec() -> tuple[dict[str, Column], dict[str, Column]]:
    """Return expressions that encode each rolling rainfall mean as a count (sum / mean) and decode it losslessly.

    The count almost always equals the window size, so it compresses very well.
    """
    encoders, decoders = {}, {}
    for size in ROLLING_WINDOW_SIZES:
        mean_col, sum_col = (
            f"prcp_rolling_{statistic}_{size}d" for statistic in ("mean", "sum")
        )
        encoders[mean_col] = when(col(sum_col) == col(mean_col), float(size)).otherwise(
            rint(try_divide(sum_col, mean_col))
        )
        decoders[mean_col] = coalesce(col(sum_col) / col(mean_col), col(sum_col) * 0)
    return encoders, decoders


def with_lags_and_changes(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add lagged rainfall and temperature, and the differences from the previous reading."""
    lags = {
        name: lag(measure, steps).over(window)
        for name, (measure, steps) in _LAG_SPECS.items()
    }
    changes = {
        name: col(measure) - lag(measure).over(window)
        for name, measure in _CHANGE_SPECS.items()
    }
    return rows.withColumns(lags | changes)


def with_rolling_features(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add rolling statistics, degree days and the moisture index, using frames that end at the current row."""
    gdd_df = rows.withColumn("gdd", degree_days(col("tmin"), col("tmax")))
    rolling_df = with_rolling_stats(
        gdd_df,
        window,
        _ROLLING_SPECS | {"gdd_cumsum_30d": RollingSpec("gdd", "sum", 30)},
    )
    return rolling_df.withColumn(
        "moisture_index", moisture_index(col("prcp"), col("prcp_rolling_mean_30d"))
    )


def with_bounded_features(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the features that need at most `LOOKBACK` preceding readings: all except `dry_spell_days`."""
    return with_lags_and_changes(
        with_rolling_features(rows, window), window
    ).withColumns(build_row_features())


def with_dry_spell(series: Series) -> Series:
    """Add `dry_spell_days`, the only feature with an unbounded lookback."""
    return series.with_run_length("dry_spell_days", is_dry(col("prcp")))


def with_features(series: Series) -> Series:
    """Add all `FEATURES` with one shuffle and one sort. Features that a query does not select are pruned."""
    return series.with_both(
        lambda s: s.with_frames(with_bounded_features, before=LOOKBACK), with_dry_spell
    )


def build_feature_table(readings: DataFrame, zone_lists: DataFrame) -> DataFrame:
    """Return each reading that has a location and timestamp, with its zone, calendar parts, season and features."""
    calendar_cols = calendar_parts("obs_time")
    series = build_station_series(readings).with_lookup(
        resolve_station_zones(zone_lists), "left"
    )
    features_df = with_features(series).rows.withColumns(calendar_cols)
    return features_df.select(
        *ID_COLUMNS, "station_id", *MEASURES, "zone", *calendar_cols, *FEATURES
    )
