"""Yield forecasts per crop and area, based on historical yields."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, last, lead, lit, log1p, when

from fieldcast.functions.agronomy import crop_category
from fieldcast.models.encoding import Encoder

_HISTORY_INPUTS = ("last_departure", "history_age", "last_log_area")
# Regularization strength: a crop with about this many rows has its estimated drift shrunk by half.
_PENALTY_ROWS = 50
# Cap the exponent to avoid overflow.
_TO_KG_HA_SQL = "SELECT *, expm1(least(greatest(mean_log_yield + prediction, 0D), 700D)) AS predicted FROM __THIS__"


def build_forecast_origins(wide_df: DataFrame) -> DataFrame:
    """Build a forecast row for the `year` after each known yield, with features and the `actual` yield if available.

    Each window partition holds one row per year, so its size stays bounded as the data grows.
    """
    window = Window.partitionBy("area_code", "item").orderBy("year")
    crop_yield = col("yield_kg_ha")
    log_yield = log1p("yield_kg_ha")
    derived_cols = {
        "previous_yield": crop_yield,
        "actual": when(
            lead("year").over(window) - 1 == col("year"), lead(crop_yield).over(window)
        ),
        "crop_category": crop_category(col("item")),
        "mean_log_yield": avg(log_yield).over(window),
        "last_departure": log_yield - avg(log_yield).over(window),
        "history_age": col("year") - avg("year").over(window),
        "last_log_area": coalesce(
            last(log1p("area_harvested"), ignorenulls=True).over(window), lit(0.0)
        ),
    }
    origins_df = wide_df.where(crop_yield >= 0).withColumns(derived_cols)
    return origins_df.select(
        "area_code", "item", (col("year") + 1).alias("year"), *derived_cols
    )


def fit_yield_forecaster(origins_df: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression on the log yield's deviation from its running mean, or return None for empty input.

    The model's `transform` adds `predicted`, in kg/ha.
    """
    encoder = Encoder.fit(origins_df, _HISTORY_INPUTS)
    if encoder is None:
        return None
    encoded_df = encoder.pipeline.transform(origins_df).withColumn(
        "label", log1p("actual") - col("mean_log_yield")
    )
    ridge_model = LinearRegression(
        regParam=_PENALTY_ROWS / encoder.slots[0].n_train, standardization=False
    ).fit(encoded_df)
    return PipelineModel(
        [*encoder.pipeline.stages, ridge_model, SQLTransformer(statement=_TO_KG_HA_SQL)]
    )
