"""Dry spells and seasonal agronomic indices per station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    min_by,
    month,
    struct,
    year,
)

from fieldcast.functions.agronomy import degree_days, is_dry
from fieldcast.functions.calendar import season
from fieldcast.functions.numeric import indicator, total
from fieldcast.sources.storage import stage
from fieldcast.weather.features import (
    build_event_conditions,
    build_station_series,
    with_dry_spell,
)

_COUNTED_EVENTS = (
    "no_rain",
    "light_rain",
    "moderate_rain",
    "heavy_rain",
    "heat_stress",
    "cold_stress",
)


def find_dry_spells(readings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive dry readings, flagging ongoing spells and each station's longest."""
    dry = is_dry(col("prcp"))
    position = col("position")
    series = build_station_series(
        readings.select("row_id", "location", "obs_time", "prcp")
    )
    annotated = (
        series.with_position("position")
        .with_running_sum("breaks", indicator(~dry))
        .with_totals(series_length=count("*"))
    )
    # Gaps and islands: readings in the same spell share the same running count of non-dry readings.
    spells = stage(
        annotated.rows.where(dry)
        .groupBy("location", "breaks")
        .agg(
            min_by("row_id", position).alias("first_row_id"),
            F.min("obs_time").alias("start_time"),
            F.max("obs_time").alias("end_time"),
            count("*").alias("n_rows"),
            bool_or(position == col("series_length")).alias("is_open"),
        )
    )
    longest_first = struct(-col("n_rows"), "breaks")
    longest_spells = spells.groupBy("location").agg(
        min_by("breaks", longest_first).alias("breaks")
    )
    # Join on the spell key rather than the station alone, so a skewed station's spells spread across all tasks.
    flagged = spells.join(
        longest_spells.withColumn("is_longest", lit(True)),
        ["location", "breaks"],
        "left",
    )
    return flagged.fillna(False, "is_longest").drop("breaks")


def compute_season_indices(readings: DataFrame) -> DataFrame:
    """Compute rainfall, degree days, event counts and the longest dry spell per station, year and season."""
    series = build_station_series(
        readings.select("row_id", "location", "obs_time", "prcp", "tmin", "tmax")
    )
    conditions = build_event_conditions()
    return (
        with_dry_spell(series)
        .rows.groupBy(
            "location",
            year("obs_time").alias("year"),
            season(month("obs_time")).alias("season"),
        )
        .agg(
            count("*").alias("n_rows"),
            total("prcp").alias("total_prcp"),
            F.sum(degree_days(col("tmin"), col("tmax"))).alias("total_gdd"),
            *[
                count_if(conditions[name]).alias(f"n_{name}")
                for name in _COUNTED_EVENTS
            ],
            F.max("dry_spell_days").alias("max_dry_spell"),
        )
    )
