"""The crop modelling table: one row per area, crop and year, labelled with a yield class."""

from dataclasses import astuple, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lag,
    lit,
    log1p,
    regr_slope,
    struct,
    when,
)

from fieldcast.functions.agronomy import (
    YIELD_CLASSES,
    crop_category,
    production_tonnes,
    yield_class,
)
from fieldcast.functions.numeric import (
    correlation,
    percent,
    round_even,
    sample_skewness,
)
from fieldcast.operators.distribution import approximate_quantiles, exact_quantiles
from fieldcast.operators.reshape import pivot_first
from fieldcast.operators.small import create_local_df
from fieldcast.sources.storage import require_path, stage

AREA, YIELD = "Area harvested", "Yield"
CROP_KEY = ("area_code", "item", "year")
CLASS_QUANTILES = {"low_cut": 0.33, "high_cut": 0.67}
CLASS_COUNT_COLUMNS = {name: f"n_{name.lower()}" for name in YIELD_CLASSES}
MODELLING_COLUMNS = (
    *CROP_KEY,
    *(
        "area_harvested",
        "yield_kg_ha",
        "production",
        "log_area",
        "years_since_start",
        "crop_category",
        "yield_class",
    ),
)


def wide_crops(records: DataFrame) -> DataFrame:
    """Pivot harvested area and yield into columns, resolving duplicates to the first value in file order."""
    return pivot_first(
        records,
        CROP_KEY,
        "element",
        {AREA: "area_harvested", YIELD: "yield_kg_ha"},
        "value",
        "row_id",
    )


def filter_known_yields(wide: DataFrame) -> DataFrame:
    """Return rows with a non-null yield."""
    return wide.where(col("yield_kg_ha").isNotNull())


def compute_class_thresholds(
    yields: DataFrame, exact: bool = True
) -> tuple[float | None, float | None]:
    """Compute the Low/Medium and Medium/High yield thresholds across all crops and years."""
    if exact:
        return tuple(
            exact_quantiles(yields, [], "yield_kg_ha", CLASS_QUANTILES).first()
        )
    return tuple(
        yields.agg(*approximate_quantiles("yield_kg_ha", CLASS_QUANTILES)).first()
    )


def with_yield_class(
    yields: DataFrame, thresholds: tuple[float | None, float | None]
) -> DataFrame:
    """Add `low_cut`, `high_cut` and `yield_class`; the thresholds may have been fitted on another dataset."""
    low, high = (lit(threshold).cast("double") for threshold in thresholds)
    return yields.withColumns(
        {
            "low_cut": low,
            "high_cut": high,
            "yield_class": yield_class(col("yield_kg_ha"), low, high),
        }
    )


def classify_yields(wide: DataFrame, exact: bool = True) -> DataFrame:
    """Classify rows with a non-null yield using quantile thresholds computed from those rows."""
    yields = stage(filter_known_yields(wide))
    return with_yield_class(yields, compute_class_thresholds(yields, exact))


@dataclass(frozen=True)
class ModellingRules:
    """Fitted preprocessing parameters for the modelling table. Later releases must reuse the same values."""

    first_year: int | None
    low_cut: float | None
    high_cut: float | None

    @classmethod
    def fit(cls, yields: DataFrame) -> Self:
        """Fit the rules on `yields`, which must have no null yields. Scans the input multiple times."""
        return cls(
            yields.agg(F.min("year")).first()[0], *compute_class_thresholds(yields)
        )

    def apply(self, wide: DataFrame) -> DataFrame:
        """Add production, log area, years since `first_year`, crop category and yield class (null if no yield)."""
        derived_cols = {
            "production": production_tonnes(col("area_harvested"), col("yield_kg_ha")),
            "log_area": log1p("area_harvested"),
            "years_since_start": col("year") - lit(self.first_year).cast("int"),
            "crop_category": crop_category(col("item")),
            "yield_class": when(isnotnull("yield_kg_ha"), col("yield_class")),
        }
        return (
            with_yield_class(wide, (self.low_cut, self.high_cut))
            .withColumns(derived_cols)
            .select(*MODELLING_COLUMNS)
        )

    def save(self, spark: SparkSession, model_path: str) -> None:
        """Write the rules as Parquet under the saved model's directory."""
        rules = create_local_df(
            spark, [astuple(self)], "first_year int, low_cut double, high_cut double"
        )
        rules.write.parquet(f"{model_path}/rules")

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> Self:
        """Load the rules written by `save`."""
        return cls(
            *spark.read.parquet(
                require_path(spark, f"{model_path}/rules", "saved model")
            ).first()
        )


def modelling_table(wide: DataFrame) -> DataFrame:
    """Fit and apply `ModellingRules` to the rows of the materialized table `wide` that have a non-null yield."""
    yields = filter_known_yields(wide)
    return ModellingRules.fit(yields).apply(yields)


def compute_category_growth(wide: DataFrame) -> DataFrame:
    """Aggregate area, production and area-weighted yield by category and year, with YoY growth and yield trend."""
    area = col("area_harvested")
    production = col("total_production")
    harvests = filter_known_yields(wide).where(area > 0)
    yearly_totals = harvests.groupBy(
        crop_category(col("item")).alias("crop_category"), "year"
    ).agg(
        count("*").alias("n_rows"),
        F.sum(area).alias("total_area"),
        F.sum(production_tonnes(area, col("yield_kg_ha"))).alias("total_production"),
    )
    category_window = Window.partitionBy("crop_category")
    prior_year_production = F.max(production).over(
        category_window.orderBy("year").rangeBetween(-1, -1)
    )
    trend_cols = {
        "production_change_pct": percent(
            production - prior_year_production, prior_year_production
        ),
        "yield_slope": regr_slope("weighted_yield", "year").over(category_window),
    }
    return yearly_totals.withColumn(
        "weighted_yield", 1000 * production / col("total_area")
    ).withColumns(trend_cols)


def select_log_area_and_yield(wide: DataFrame) -> DataFrame:
    """Select ln(1 + area) and ln(1 + yield) with the crop key, dropping rows with nulls."""
    log_values = wide.select(
        *CROP_KEY,
        log1p("area_harvested").alias("log_area"),
        log1p("yield_kg_ha").alias("log_yield"),
    )
    return log_values.dropna()


def compute_class_means(df: DataFrame) -> DataFrame:
    """Compute the row count and mean area, years since start, yield and production per yield class."""
    mean_cols = {
        "mean_area": "area_harvested",
        "mean_years_since_start": "years_since_start",
        "mean_yield": "yield_kg_ha",
        "mean_production": "production",
    }
    return df.groupBy("yield_class").agg(
        count("*").alias("n_rows"),
        *[round_even(avg(column), 2).alias(name) for name, column in mean_cols.items()],
    )


def compute_feature_diagnostics(df: DataFrame) -> DataFrame:
    """Compute the correlation and skewness that justify keeping one year column and log-transforming area."""
    return df.agg(
        count("*").alias("n_rows"),
        count("area_harvested").alias("n_with_area"),
        correlation(col("year"), col("years_since_start")).alias("year_correlation"),
        sample_skewness("area_harvested").alias("area_skewness"),
        sample_skewness("log_area").alias("log_area_skewness"),
    )


def predict_previous_year_class(classified: DataFrame) -> DataFrame:
    """Predict the previous year's class for the same area and crop, dropping rows with no previous year.

    Each window partition has one row per year, so its size is bounded regardless of data volume.
    """
    previous = lag(struct("year", "yield_class")).over(
        Window.partitionBy("area_code", "item").orderBy("year")
    )
    consecutive = classified.withColumn("previous", previous).where(
        col("previous.year") + 1 == col("year")
    )
    return consecutive.select(
        *CROP_KEY, "yield_class", col("previous.yield_class").alias("predicted_class")
    )
