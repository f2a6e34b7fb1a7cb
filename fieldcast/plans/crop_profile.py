"""Profiling queries for the crop statistics: values, quality flags, distributions and top crops."""

from pyspark.sql import DataFrame, SparkSession

from fieldcast.crops import exploration
from fieldcast.operators.distribution import box_statistics, histogram
from fieldcast.operators.profile import get_value_counts, get_most_frequent_values
from fieldcast.operators.ranking import get_top_k
from fieldcast.sources.tables import read_table


def _read_crop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crop_records")


def crop_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records in file order."""
    return get_top_k(_read_crop_records(spark, data_dir), ["row_id"], 5, rank="ordinal")


def crop_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct year codes, years, elements and units with their frequencies."""
    return get_value_counts(
        _read_crop_records(spark, data_dir), ["year_code", "year", "element", "unit"]
    )


def crop_flag_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of quality flag and description."""
    return (
        _read_crop_records(spark, data_dir)
        .select("flag", "flag_description")
        .distinct()
    )


def crop_flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of official, estimated and imputed records, overall and for yields."""
    return exploration.compute_flag_shares(_read_crop_records(spark, data_dir))


def crop_value_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of `value`, overall and per element."""
    return exploration.describe_values(_read_crop_records(spark, data_dir))


def crop_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of `value` with 50 equal-width bins."""
    return histogram(_read_crop_records(spark, data_dir), "value")


def crop_value_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box-plot statistics and outlier counts of `value` per element."""
    return box_statistics(_read_crop_records(spark, data_dir), ["element"], "value")


def top_crops_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten crops by record count."""
    return get_most_frequent_values(_read_crop_records(spark, data_dir), "item")


def top_crops_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five crops by total area and the top five by total yield."""
    return exploration.get_top_crops(_read_crop_records(spark, data_dir))


def top_crop_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly time series for the top five crops by area and by yield."""
    return exploration.get_top_crop_trends(_read_crop_records(spark, data_dir))


def top_crops_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reporting area's top 15 crops by harvested area in the latest year."""
    return exploration.get_largest_crops_by_area(_read_crop_records(spark, data_dir))


def crop_insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of dataset size, completeness, share of official records, value ranges and top crops."""
    return exploration.summarize_records(_read_crop_records(spark, data_dir))
