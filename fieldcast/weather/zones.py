"""Agro-ecological zones, and summaries of the readings by zone and season."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count,
    date_format,
    explode,
    inline,
    lit,
    max_by,
    month,
    stddev_samp,
    struct,
    to_date,
    trunc,
    try_divide,
)

from fieldcast.functions.calendar import season
from fieldcast.functions.numeric import round_even, total
from fieldcast.operators.distribution import QUARTILES, approximate_quantiles
from fieldcast.operators.small import create_local_df
from fieldcast.sources.storage import stage
from fieldcast.sources.tables import MEASURES, SCHEMAS

# East African weather stations by agro-ecological zone (ASAL: arid and semi-arid lands).
EAST_AFRICAN_ZONES = {
    "Coastal": ("Lamu", "Malindi", "Mombasa", "Voi"),
    "Highlands": (
        "Eldoret",
        "Eldoret_Airstrip",
        "Embu",
        "Kakamega",
        "Kericho",
        "Kisii",
        "Kisumu",
        "Kitale",
        "Meru",
        "Nanyuki",
        "Nyeri",
    ),
    "Nairobi": (
        "Nairobi_ACC",
        "Nairobi_Dagoretti",
        "Nairobi_Doonholm",
        "Nairobi_Wilson",
    ),
    "ASAL": ("Garissa", "Lodwar", "Mandera", "Marsabit", "Moyale", "Wajir"),
    "Other": ("Makindu", "Masai_Mara", "Nakuru", "Narok"),
}

# Relative standard error of the approximate distinct station count, so a 5% error is five standard errors away.
STATION_COUNT_RELATIVE_ERROR = 0.01


def create_zone_lists(
    spark: SparkSession, stations_by_zone: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Create a `zone_lists` table from a manually maintained mapping. Later entries take precedence."""
    rows = [
        (list_id, zone, list(stations))
        for list_id, (zone, stations) in enumerate(stations_by_zone.items())
    ]
    return create_local_df(spark, rows, SCHEMAS["zone_lists"])


def _get_zone_listings(zone_lists: DataFrame) -> DataFrame:
    listings = zone_lists.select(
        "list_id", "zone", explode("locations").alias("location")
    )
    return listings.where(col("location").isNotNull())


def resolve_station_zones(zone_lists: DataFrame) -> DataFrame:
    """Return each listed station's zone, taken from the latest list that contains the station."""
    return (
        _get_zone_listings(zone_lists)
        .groupBy("location")
        .agg(max_by("zone", "list_id").alias("zone"))
    )


def compute_zone_membership(zone_lists: DataFrame) -> DataFrame:
    """Return each station's resolved zone, the number of zones that list it and its zone's station count."""
    listings = (
        _get_zone_listings(zone_lists)
        .groupBy("location", "zone")
        .agg(F.max("list_id").alias("list_id"))
    )
    stations = listings.groupBy("location").agg(
        max_by("zone", "list_id").alias("zone"), count("*").alias("n_zones_listed")
    )
    zone_sizes = stations.groupBy("zone").agg(count("*").alias("zone_stations"))
    return stations.join(zone_sizes, "zone").select(
        "location", "zone", "n_zones_listed", "zone_stations"
    )


def with_zone(df: DataFrame, zone_lists: DataFrame, how: str = "left") -> DataFrame:
    """Add a `zone` column. Unlisted stations get null with a left join and are dropped with an inner join.

    The lookup grows with the number of stations, so it is staged instead of given a broadcast hint. Spark then
    broadcasts it if it is small and splits skewed partitions if it is large. That skew join optimisation does
    not apply when joining directly to an aggregate.
    """
    return df.join(stage(resolve_station_zones(zone_lists)), "location", how).select(
        *df.columns, "zone"
    )


def summarize_zones(readings: DataFrame, zone_lists: DataFrame) -> DataFrame:
    """Return temperature, rainfall and station count per zone, pre-aggregating by station before the lookup join."""
    station_totals = readings.groupBy("location").agg(
        *[F.sum(name).alias(f"{name}_sum") for name in ("tavg", "prcp")],
        *[count(name).alias(f"{name}_count") for name in ("tavg", "prcp")],
    )
    means = [
        round_even(try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")), 2).alias(
            f"mean_{name}"
        )
        for name in ("tavg", "prcp")
    ]
    return (
        station_totals.join(resolve_station_zones(zone_lists), "location")
        .groupBy("zone")
        .agg(
            *means,
            round_even(total("prcp_sum"), 2).alias("total_prcp"),
            count("*").alias("n_stations"),
        )
    )


def summarize_seasons(readings: DataFrame) -> DataFrame:
    """Return the record count and rainfall statistics per farming season."""
    agg_funcs = {"mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}
    return readings.groupBy(season(month("obs_time")).alias("season")).agg(
        count("*").alias("n_records"),
        *[
            round_even(agg_func("prcp"), 2).alias(f"{name}_prcp")
            for name, agg_func in agg_funcs.items()
        ],
    )


def estimate_quartiles(readings: DataFrame, zone_lists: DataFrame) -> DataFrame:
    """Return approximate quartiles and the exact count, minimum and maximum per zone and measure."""
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("n_values"),
            F.min(measure).alias("min_value"),
            *approximate_quantiles(measure, QUARTILES),
            F.max(measure).alias("max_value"),
        )
        for measure in MEASURES
    ]
    zone_stats = (
        with_zone(readings, zone_lists, "inner")
        .groupBy("zone")
        .agg(array(*summaries).alias("summaries"))
    )
    return zone_stats.select("zone", inline("summaries")).where(col("n_values") > 0)


def estimate_reporting_stations(
    readings: DataFrame, zone_lists: DataFrame
) -> DataFrame:
    """Return reading counts and approximate distinct station counts per zone: monthly, yearly and overall."""
    station_months = (
        readings.where(col("obs_time").isNotNull())
        .groupBy("location", trunc(to_date("obs_time"), "month").alias("month"))
        .count()
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        station_months.join(resolve_station_zones(zone_lists), "location")
        .withColumn("period", explode(periods))
        .groupBy("zone", "period")
        .agg(
            F.sum("count").alias("n_rows"),
            approx_count_distinct("location", STATION_COUNT_RELATIVE_ERROR).alias(
                "approx_stations"
            ),
        )
    )
