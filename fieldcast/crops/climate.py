"""Join and correlate crop yields with weather data from each reporting area's stations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, log1p, month, when, year

from fieldcast.functions.calendar import SEASON_MONTHS
from fieldcast.functions.numeric import correlation

CLIMATE_COLUMNS = ("long_rains_prcp", "short_rains_prcp", "mean_tavg")


def aggregate_area_climate(readings: DataFrame, area_stations: DataFrame) -> DataFrame:
    """Compute mean seasonal rainfall and mean temperature per area and year, weighting stations equally.

    Readings are pre-aggregated to one row per station and year to limit join fan-out when a
    high-volume station maps to many areas.
    """
    seasonal_rain_aggs = [
        avg(when(month("obs_time").isin(*SEASON_MONTHS[name]), col("prcp"))).alias(
            f"{name.lower()}_prcp"
        )
        for name in ("Long_Rains", "Short_Rains")
    ]
    station_years = readings.groupBy("location", year("obs_time").alias("year")).agg(
        *seasonal_rain_aggs, avg("tavg").alias("mean_tavg")
    )
    return (
        area_stations.distinct()
        .join(station_years, "location")
        .groupBy("area_code", "year")
        .agg(
            count("*").alias("n_stations"),
            *[avg(name).alias(name) for name in CLIMATE_COLUMNS],
        )
    )


def with_climate(crops: DataFrame, climate: DataFrame) -> DataFrame:
    """Left join `aggregate_area_climate` output on area and year; unmatched rows get nulls and `n_stations` = 0."""
    joined = crops.join(climate, ["area_code", "year"], "left").fillna(0, "n_stations")
    return joined.select(*crops.columns, "n_stations", *CLIMATE_COLUMNS)


def correlate_yield_with_rain(yields_with_climate: DataFrame) -> DataFrame:
    """Compute the per-crop correlation between log yield and rainfall in the main planting season."""
    pairs = yields_with_climate.select(
        "item", "long_rains_prcp", log1p("yield_kg_ha").alias("log_yield")
    ).dropna()
    corr_expr = correlation(
        col("long_rains_prcp"), col("log_yield"), min_pairs=3, min_spread=1e-9
    )
    return pairs.groupBy("item").agg(
        count("*").alias("n_pairs"), corr_expr.alias("correlation")
    )
