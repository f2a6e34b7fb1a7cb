"""Tests for yield classes, train/test splits, feature encoding and oversampling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from fieldcast.crops.yields import CROP_KEY, classify_yields, wide_crops
from fieldcast.functions.agronomy import crop_category
from fieldcast.models.common import load_pipeline
from fieldcast.operators.small import create_local_df
from fieldcast.operators.splits import (
    compute_class_weights,
    allocate_test_counts,
    stratified_split,
)
from fieldcast.plans import yield_analysis, yield_preparation
from fieldcast.sources.outputs import get_latest_run
from tests.helpers import run_reference_query, build_dense_design_matrix, make_spark_df

KEY = list(CROP_KEY)
DESIGN_SCHEMA = (
    "area_code bigint, item string, year int, yield_class string, "
    "z_log_area double, z_years_since_start double, category_slot int, item_slot int"
)


def test_uses_first_non_null_value_and_classifies_equal_yields_as_high(spark):
    yearly_yields = [(2020, None), (2020, 7.0), (2020, 5.0), (2021, 7.0)]
    records = [
        {
            "row_id": row_id,
            "area_code": 1,
            "item": "Tea",
            "element": "Yield",
            "year": year,
            "value": value,
        }
        for row_id, (year, value) in enumerate(yearly_yields)
    ]
    classified = classify_yields(
        wide_crops(make_spark_df(spark, "crop_records", reversed(records)))
    )
    assert (
        classified.select("yield_kg_ha", "yield_class").collect() == [(7, "High")] * 2
    )


def test_crop_category_uses_first_matching_substring_rule(spark):
    expected = {
        "Buckwheat": "Cereals",
        "Beans with maize": "Cereals",
        "SWEET POTATOES": "RootTubers",
        "Péas": "Other",
    }
    items = create_local_df(spark, [(name,) for name in expected], "item string")
    assert dict(items.select("item", crop_category(col("item"))).collect()) == expected


def test_approx_yield_classes_match_quantile_thresholds(spark, awkward_dir):
    pdf = yield_analysis.approx_yield_classes(spark, awkward_dir).toPandas()
    assert (
        len(pdf) == run_reference_query(awkward_dir, "yield_modelling_table").num_rows
    )
    (low,), (high,) = pdf.low_cut.unique(), pdf.high_cut.unique()
    for quantile, threshold in ((0.33, low), (0.67, high)):
        assert (pdf.yield_kg_ha < threshold).sum() <= (quantile + 0.001) * len(pdf) + 1
        assert (pdf.yield_kg_ha <= threshold).sum() >= (quantile - 0.001) * len(pdf) - 1
    expected = np.select(
        [pdf.yield_kg_ha < low, pdf.yield_kg_ha < high], ["Low", "Medium"], "High"
    )
    assert (pdf.yield_class == expected).all()


def test_computes_per_class_test_counts_and_weights():
    assert allocate_test_counts({"High": 279, "Low": 279, "Medium": 286}) == {
        "High": 56,
        "Low": 56,
        "Medium": 57,
    }
    assert allocate_test_counts({"Low": 1, "High": 1}) == {"High": 1, "Low": 0}
    assert allocate_test_counts({}) == {}
    assert compute_class_weights({"a": 12, "b": 6, "c": 6}) == pytest.approx(
        {"a": 2 / 3, "b": 4 / 3, "c": 4 / 3}
    )


def test_split_and_folds_are_exactly_stratified(spark, awkward_dir):
    expected_counts = (
        run_reference_query(awkward_dir, "yield_labels_and_weights")
        .to_pandas()
        .set_index("yield_class")
    )
    split = yield_preparation.yield_stratified_split(spark, awkward_dir).toPandas()
    merged = split.merge(
        yield_preparation.yield_stratified_folds(spark, awkward_dir).toPandas(),
        validate="1:1",
    )
    assert (
        len(merged)
        == len(split)
        == (expected_counts.n_train + expected_counts.n_test).sum()
    )
    assert (merged.fold.isna() == (merged.split == "test")).all()
    for label, group in merged.groupby("yield_class"):
        assert (
            {(group.split == "test").sum()}
            == set(group.class_test_rows)
            == {expected_counts.n_test[label]}
        )
        assert set(group.class_train_rows) == {expected_counts.n_train[label]}
        fold_sizes = group.fold.value_counts()
        assert (
            set(fold_sizes.index) == {0, 1, 2, 3, 4}
            and fold_sizes.max() - fold_sizes.min() <= 1
        )


def test_split_depends_on_seed_but_not_on_partitioning_or_row_order(spark, task_limit):
    df = spark.range(2000).withColumn("label", (col("id") % 7 < 2).cast("string"))

    def collect_split(input_df, seed=42):
        return sorted(
            stratified_split(input_df, "label", ["id"], seed=seed)
            .select("id", "split", "fold")
            .collect()
        )

    baseline = collect_split(df)
    assert np.mean(
        [row.id for row in baseline if row.split == "test"]
    ) == pytest.approx(1000, abs=100)
    assert collect_split(df, seed=43) != baseline
    task_limit(300)
    assert collect_split(df.orderBy(desc("id")).repartition(3)) == baseline


def test_slots_design_matrix_and_saved_preprocessing_match_dense_encoding(
    spark, awkward_dir, tmp_path
):
    samples, vectors = build_dense_design_matrix(awkward_dir)
    slots = (
        yield_preparation.yield_feature_slots(spark, awkward_dir)
        .toPandas()
        .set_index("slot")
        .sort_index()
    )
    assert list(slots.feature) == list(vectors.columns)
    assert list(slots.n_train) == [samples.is_train.sum()] * 2 + list(
        vectors[samples.is_train].sum()[2:]
    )
    assert list(slots.kind) == [
        {"c": "category", "i": "crop"}.get(name[0], "numeric")
        for name in vectors.columns
    ]

    design_rows = yield_preparation.yield_design_matrix(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert len(design_rows) == len(samples) and any(
        row.item_slot is None for row in design_rows
    )
    for row in design_rows:
        dense_vector = np.zeros(row.n_slots)
        dense_vector[:2] = row.z_log_area, row.z_years_since_start
        dense_vector[
            [slot for slot in (row.category_slot, row.item_slot) if slot is not None]
        ] = 1
        np.testing.assert_allclose(dense_vector, vectors.loc[row[:3]], atol=1e-9)
        assert row.is_train == samples.is_train[row[:3]]

    preprocessing = load_pipeline(
        spark, get_latest_run(spark, tmp_path).model_path("preprocessing")
    )
    for row in (
        preprocessing.transform(spark.createDataFrame(samples.reset_index()))
        .select(*KEY, "features")
        .collect()
    ):
        np.testing.assert_allclose(
            row.features.toArray(), vectors.loc[row[:3]], atol=1e-9
        )


def test_oversampling_balances_classes_by_interpolating_nearest_neighbours(
    spark, awkward_dir
):
    samples, vectors = build_dense_design_matrix(awkward_dir)
    train_labels = samples.yield_class[samples.is_train]
    synthetic = sorted(
        yield_preparation.yield_oversampling(spark, awkward_dir).collect()
    )
    class_sizes = train_labels.value_counts().sort_index()
    assert synthetic
    expected_keys = [
        (label, n + 1)
        for label, size in class_sizes.items()
        for n in range(class_sizes.max() - size)
    ]
    assert [row[:2] for row in synthetic] == expected_keys
    for row in synthetic:
        base, neighbour = row[2:5], row[5:8]
        class_vectors = vectors.loc[train_labels.index[train_labels == row.yield_class]]
        distances = ((class_vectors.drop(base) - class_vectors.loc[base]) ** 2).sum(
            axis=1
        )
        assert distances[neighbour] <= distances.nsmallest(5).max() + 1e-12
        assert 0 <= row.fraction < 1
        expected = (
            vectors.loc[base]
            + row.fraction * (vectors.loc[neighbour] - vectors.loc[base])
        ).to_numpy()
        assert row.slots == list(np.flatnonzero(expected))
        np.testing.assert_allclose(row.slot_values, expected[row.slots], atol=1e-9)
