"""Yield class assignment, per-class statistics, and correlations of yield with area and rainfall."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, isnull

from fieldcast.crops import yields
from fieldcast.crops.climate import (
    aggregate_area_climate,
    correlate_yield_with_rain,
    with_climate,
)
from fieldcast.crops.yields import CLASS_QUANTILES, CLASS_COUNT_COLUMNS, CROP_KEY
from fieldcast.functions.agronomy import YIELD_CLASSES, crop_category
from fieldcast.functions.numeric import correlation, percent, round_even
from fieldcast.operators.distribution import box_statistics, stack_measures
from fieldcast.operators.metrics import (
    compute_classification_report,
    confusion_counts,
    confusion_matrix,
)
from fieldcast.operators.profile import profile_columns, crosstab, value_counts
from fieldcast.sources.outputs import new_run
from fieldcast.sources.storage import stage, staging_scope
from fieldcast.sources.tables import read_table


def _read_pivoted_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    return yields.wide_crops(read_table(spark, data_dir, "crop_records"))


def _build_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return yields.modelling_table(stage(_read_pivoted_crops(spark, data_dir)))


def _read_yields_with_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    climate_df = aggregate_area_climate(
        read_table(spark, data_dir, "weather_obs"),
        read_table(spark, data_dir, "area_stations"),
    )
    return with_climate(
        yields.filter_known_yields(_read_pivoted_crops(spark, data_dir)), climate_df
    )


def crop_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write harvested area and yield pivoted to one row per area, crop and year, and report missing values."""
    with new_run(spark, output_dir) as run:
        pivoted_df = run.table("wide_crops", _read_pivoted_crops(spark, data_dir))
        run.report("missing_values", profile_columns(pivoted_df), order=["ordinal"])
    return pivoted_df


def area_yield_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the correlation of log area with log yield, and write the pairs as scatter plot data."""
    with new_run(spark, output_dir) as run:
        pairs_df = run.table(
            "scatter",
            yields.select_log_area_and_yield(_read_pivoted_crops(spark, data_dir)),
        )
    corr_expr = correlation(col("log_area"), col("log_yield"))
    return pairs_df.agg(count("*").alias("n_pairs"), corr_expr.alias("correlation"))


@staging_scope()
def yield_modelling_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the modelling table for the classifiers, and report dropped keys and remaining missing values."""
    pivoted_df = stage(_read_pivoted_crops(spark, data_dir))
    key_counts_df = pivoted_df.agg(
        count("*").alias("n_keys"),
        count_if(isnull("yield_kg_ha")).alias("n_without_yield"),
    )
    with new_run(spark, output_dir) as run:
        modelling_df = run.table("modelling_table", yields.modelling_table(pivoted_df))
        run.report("dropped_keys", key_counts_df)
        run.report("missing_values", profile_columns(modelling_df), order=["ordinal"])
    return modelling_df


def yield_class_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yield thresholds between Low, Medium and High, and the size of each class."""
    class_counts_df = value_counts(
        yields.classify_yields(_read_pivoted_crops(spark, data_dir)),
        ["yield_class", *CLASS_QUANTILES],
        "n_rows",
    )
    class_pct = percent(
        col("n_rows"), F.sum("n_rows").over(Window.partitionBy(*CLASS_QUANTILES))
    )
    return class_counts_df.select(
        "yield_class", "n_rows", round_even(class_pct, 2).alias("pct"), *CLASS_QUANTILES
    )


def approx_yield_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each yield using approximate quantile thresholds computed in a single pass."""
    classified_df = yields.classify_yields(
        _read_pivoted_crops(spark, data_dir), exact=False
    )
    return classified_df.select(
        *CROP_KEY, "yield_kg_ha", *CLASS_QUANTILES, "yield_class"
    )


def crop_category_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each crop using the keyword rules, and count yield records per crop and per category."""
    crop_counts_df = value_counts(
        yields.filter_known_yields(_read_pivoted_crops(spark, data_dir)),
        ["item"],
        "n_rows",
    )
    crop_counts_df = crop_counts_df.withColumn(
        "crop_category", crop_category(col("item"))
    )
    category_counts_df = crop_counts_df.groupBy("crop_category").agg(
        F.sum("n_rows").alias("category_rows")
    )
    # Small enough to broadcast: one row per keyword rule, plus one for the fallback category.
    joined_df = crop_counts_df.join(broadcast(category_counts_df), "crop_category")
    return joined_df.select("item", "crop_category", "n_rows", "category_rows")


def yield_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean area, year, yield and production of each class."""
    return yields.compute_class_means(_build_modelling_table(spark, data_dir))


def category_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate row counts by crop category and yield class."""
    return crosstab(
        _build_modelling_table(spark, data_dir),
        "crop_category",
        "yield_class",
        CLASS_COUNT_COLUMNS,
    )


def year_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate row counts by year and yield class, with null for combinations that have no rows."""
    return crosstab(
        yields.classify_yields(_read_pivoted_crops(spark, data_dir)),
        "year",
        "yield_class",
        CLASS_COUNT_COLUMNS,
        empty=None,
    )


def yield_class_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of yield, area and production for each class."""
    modelling_df = _build_modelling_table(spark, data_dir)
    unpivoted_df = stack_measures(
        modelling_df,
        ["yield_kg_ha", "area_harvested", "production"],
        keep=["yield_class"],
    )
    return box_statistics(unpivoted_df, ["yield_class", "measure"], "value")


def yield_feature_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure collinearity of the two year columns, and skewness of area before and after a log transform."""
    return yields.compute_feature_diagnostics(_build_modelling_table(spark, data_dir))


def yield_baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the previous-year baseline, which shows class transitions between years."""
    predictions_df = yields.predict_previous_year_class(
        yields.classify_yields(_read_pivoted_crops(spark, data_dir))
    )
    return confusion_matrix(
        confusion_counts(predictions_df, "yield_class", "predicted_class"),
        YIELD_CLASSES,
    )


def yield_baseline_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy of the previous-year baseline, to benchmark trained classifiers."""
    predictions_df = yields.predict_previous_year_class(
        yields.classify_yields(_read_pivoted_crops(spark, data_dir))
    )
    return compute_classification_report(
        confusion_counts(predictions_df, "yield_class", "predicted_class")
    )


def climate_yield_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each yield joined with that year's seasonal rainfall and temperature from its area's stations."""
    with new_run(spark, output_dir) as run:
        return run.table("climate_yields", _read_yields_with_climate(spark, data_dir))


def rain_yield_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each crop's yield with rainfall in the main planting season."""
    return correlate_yield_with_rain(_read_yields_with_climate(spark, data_dir))


def crop_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual area, production and yield per crop category, with year-over-year growth and yield trend."""
    return yields.compute_category_growth(_read_pivoted_crops(spark, data_dir))
