"""Regression and classification metrics, overall or per group."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from fieldcast.functions.numeric import value_range
from fieldcast.operators.small import create_local_df

MACRO, WEIGHTED = "macro_avg", "weighted_avg"
_CLASS_METRICS = ("precision", "recall", "f1")
_CONFUSION_KEY = ("actual_class", "predicted_class")


def rmse(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = predicted - actual
    return sqrt(avg(error * error))


def regression_metrics(
    predictions_df: DataFrame,
    by: Sequence[str] = (),
    count_col: str = "n_rows",
    baseline: Column | None = None,
) -> DataFrame:
    """Compute RMSE, MAE and R-squared of `predicted` against `actual` for each non-empty group.

    R-squared is null when all actual values are equal. If `baseline` is given, its RMSE is added for comparison.
    """
    actual = col("actual")
    predicted = col("predicted")
    error = predicted - actual
    metrics_df = predictions_df.groupBy(*by).agg(
        count("*").alias(count_col),
        *([] if baseline is None else [rmse(actual, baseline).alias("baseline_rmse")]),
        rmse(actual, predicted).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        when(
            value_range(actual) > 0, 1 - try_divide(avg(error * error), var_pop(actual))
        ).alias("r2"),
    )
    return metrics_df.where(col(count_col) > 0)


def is_best(score: Column, by: Sequence[str] = ()) -> Column:
    """Flag the highest non-null score per group, given one row per `model`. Ties are broken by model name."""
    rank = row_number().over(
        Window.partitionBy(*by).orderBy(score.desc_nulls_last(), "model")
    )
    return (rank == 1) & score.isNotNull()


def mark_best_forecasts(metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `best_rmse` and `best_r2` flags to per-model `regression_metrics` output."""
    return metrics_df.withColumns(
        {"best_rmse": is_best(-col("rmse"), by), "best_r2": is_best(col("r2"), by)}
    )


def confusion_counts(
    predictions_df: DataFrame,
    actual_col: str,
    predicted_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows as `n` per group, `actual_class` and `predicted_class`. All classification metrics build on this."""
    class_cols = col(actual_col).alias("actual_class"), col(predicted_col).alias(
        "predicted_class"
    )
    return predictions_df.groupBy(*by, *class_cols).agg(count("*").alias("n"))


def confusion_matrix(confusion_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Expand `confusion_counts` output to one row per pair of `labels`, with label indices and zero-filled counts."""
    all_pairs_df = create_local_df(
        confusion_df.sparkSession,
        [(*pair, 0) for pair in product(labels, labels)],
        "actual_class string, predicted_class string, n bigint",
    )
    observed_df = confusion_df.where(
        col("actual_class").isin(*labels) & col("predicted_class").isin(*labels)
    )
    counts_df = (
        all_pairs_df.union(observed_df.select(all_pairs_df.columns))
        .groupBy(*_CONFUSION_KEY)
        .agg(F.sum("n").alias("n_rows"))
    )
    order_cols = [
        (array_position(lit(list(labels)), col(f"{prefix}_class")) - 1)
        .cast("int")
        .alias(f"{prefix}_order")
        for prefix in ("actual", "predicted")
    ]
    return counts_df.select(*_CONFUSION_KEY, *order_cols, "n_rows")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _aggregate_per_class(confusion_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class metrics. Each confusion matrix cell counts towards both its actual and predicted class."""
    exploded_df = confusion_df.withColumn(
        "label", explode(array_distinct(array(*_CONFUSION_KEY)))
    )
    is_actual, is_predicted = (
        col(class_col) == col("label") for class_col in _CONFUSION_KEY
    )
    conditions = {
        "support": is_actual,
        "claimed": is_predicted,
        "right": is_actual & is_predicted,
    }
    counts_df = exploded_df.groupBy(*by, "label").agg(
        *[
            F.sum(when(condition, col("n")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ]
    )
    support, predicted_positives, true_positives = (col(name) for name in conditions)
    return counts_df.withColumns(
        {
            "precision": _safe_divide(true_positives, predicted_positives),
            "recall": _safe_divide(true_positives, support),
            "f1": _safe_divide(2 * true_positives, predicted_positives + support),
        }
    )


def _support_weighted_mean(score: str) -> Column:
    return try_divide(F.sum(col(score) * col("support")), F.sum("support"))


def _accuracy() -> Column:
    return try_divide(F.sum("right"), F.sum("support")).alias("accuracy")


def compute_classification_report(confusion_df: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support from `confusion_counts` output.

    The report also includes macro and weighted averages and the overall accuracy.
    """
    averages = [
        struct(
            lit(label).alias("label"),
            *[average(metric).alias(metric) for metric in _CLASS_METRICS],
            F.sum("support").alias("support"),
        )
        for label, average in ((MACRO, avg), (WEIGHTED, _support_weighted_mean))
    ]
    report_rows = concat(
        collect_list(struct("label", *_CLASS_METRICS, "support")), array(*averages)
    )
    report_df = _aggregate_per_class(confusion_df, ()).agg(
        report_rows.alias("lines"), _accuracy()
    )
    return report_df.where(col("accuracy").isNotNull()).select(
        inline("lines"), "accuracy"
    )


def compute_classification_metrics(
    confusion_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, macro F1 and support-weighted F1 per non-empty group from `confusion_counts` output."""
    metrics_df = (
        _aggregate_per_class(confusion_df, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("n_rows"),
            _accuracy(),
            avg("f1").alias("f1_macro"),
            _support_weighted_mean("f1").alias("f1_weighted"),
        )
    )
    return metrics_df.where(col("n_rows") > 0)
