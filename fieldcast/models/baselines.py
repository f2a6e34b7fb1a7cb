"""Baseline rainfall forecasts that need no training and serve as benchmarks for fitted models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, inline, lit, struct

from fieldcast.operators.metrics import mark_best_forecasts, regression_metrics
from fieldcast.operators.splits import TRAIN, filter_by_split
from fieldcast.weather.training import TARGET, TARGETS


def _unpivot(key_col: str, value_col: str, exprs: Mapping[str | int, Column]) -> Column:
    return inline(
        array(
            *[
                struct(lit(key).alias(key_col), value.alias(value_col))
                for key, value in exprs.items()
            ]
        )
    )


def build_baseline_leaderboard(training_df: DataFrame) -> DataFrame:
    """Return error metrics per split for the persistence, 7-day rolling mean and training mean baselines."""
    train_mean = lit(
        filter_by_split(training_df, TRAIN).agg(avg(TARGET)).first()[0]
    ).cast("double")
    baselines = {
        "persistence": col("prcp"),
        "rolling_mean": col("prcp_rolling_mean_7d"),
        "train_mean": train_mean,
    }
    forecasts_df = training_df.where(train_mean.isNotNull()).select(
        "split", col(TARGET).alias("actual"), _unpivot("model", "predicted", baselines)
    )
    return mark_best_forecasts(
        regression_metrics(forecasts_df, ["model", "split"]), by=["split"]
    )


def compute_persistence_errors(labelled_df: DataFrame, by: list[str]) -> DataFrame:
    """Return error metrics per group and horizon for the persistence forecast, which predicts unchanged rainfall."""
    targets = {horizon: col(name) for horizon, name in TARGETS.items()}
    forecasts_df = labelled_df.select(
        *by, col("prcp").alias("predicted"), _unpivot("horizon", "actual", targets)
    )
    return regression_metrics(forecasts_df, [*by, "horizon"])
