"""Training data preparation for the yield classifiers: splits, folds, class weights, encoding and oversampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldcast.crops.samples import (
    with_latest_year_holdout,
    with_random_split,
    build_yield_samples,
)
from fieldcast.crops.yields import CROP_KEY
from fieldcast.models.encoding import Encoder
from fieldcast.models.oversampling import SYNTHETIC_SCHEMA, oversample
from fieldcast.operators.small import create_empty_df, create_local_df
from fieldcast.operators.splits import (
    compute_class_weights,
    count_rows_by_class,
    allocate_test_counts,
)
from fieldcast.sources.outputs import new_run
from fieldcast.sources.tables import read_table

_DESIGN_SCHEMA = (
    "area_code bigint, item string, year int, yield_class string, is_train boolean, "
    "z_log_area double, z_years_since_start double, category_slot int, item_slot int, n_slots int"
)


def _read_yield_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_yield_samples(read_table(spark, data_dir, "crop_records"))


def yield_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the samples into 80% training and 20% test, with exact stratification by class."""
    return with_random_split(_read_yield_samples(spark, data_dir)).select(
        *CROP_KEY, "yield_class", "class_test_rows", "split"
    )


def yield_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training samples to five shuffled, stratified folds."""
    split_df = with_random_split(_read_yield_samples(spark, data_dir))
    return split_df.select(
        *CROP_KEY, "yield_class", "class_train_rows", "split", "fold"
    )


def yield_labels_and_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's integer label and the class weight that balances the training set."""
    class_counts = count_rows_by_class(
        _read_yield_samples(spark, data_dir), "yield_class"
    )
    test_counts = allocate_test_counts(class_counts)
    train_counts = {
        label: count - test_counts[label]
        for label, count in class_counts.items()
        if count > test_counts[label]
    }
    weights = compute_class_weights(train_counts)
    rows = [
        (label, code, train_counts[label], test_counts[label], weights[label])
        for code, label in enumerate(train_counts)
    ]
    schema = "yield_class string, label_code int, n_train bigint, n_test bigint, weight double"
    return create_local_df(spark, rows, schema)


def yield_feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and kind of each feature vector slot, fitting the encoder on all but the latest year."""
    encoder = Encoder.fit(
        with_latest_year_holdout(_read_yield_samples(spark, data_dir)).where("is_train")
    )
    rows = [
        (index, *slot) for index, slot in enumerate(encoder.slots if encoder else [])
    ]
    return create_local_df(
        spark, rows, "slot int, feature string, kind string, n_train bigint"
    )


def yield_design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the preprocessing pipeline on all but the latest year, save it, and scale and encode all samples."""
    samples_df = with_latest_year_holdout(_read_yield_samples(spark, data_dir))
    encoder = Encoder.fit(samples_df.where("is_train"))
    empty_df = create_empty_df(spark, _DESIGN_SCHEMA)
    if encoder is None:
        return empty_df
    with new_run(spark, output_dir) as run:
        encoder.pipeline.save(run.model_path("preprocessing"))
    return (
        encoder.design(samples_df)
        .withColumn("n_slots", lit(len(encoder.slots)))
        .select(empty_df.columns)
    )


def yield_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic samples that balance the training classes, holding out the latest year.

    Samples are interpolated between nearest neighbours.
    """
    train_df = with_latest_year_holdout(_read_yield_samples(spark, data_dir)).where(
        "is_train"
    )
    encoder = Encoder.fit(train_df)
    if encoder is None:
        return create_empty_df(spark, SYNTHETIC_SCHEMA)
    return oversample(
        encoder.design(train_df), count_rows_by_class(train_df, "yield_class")
    )
