"""Building the training set avoids shuffling wide feature rows and storing redundant data."""

from pyspark.sql.functions import expr

from fieldcast.sources.tables import MEASURES
from fieldcast.weather.training import (
    build_complete_series,
    build_labelled_series,
    build_training_set,
)
from fieldcast.weather.zones import create_zone_lists
from tests.helpers import get_physical_plan
from tests.work import work_of

N_READINGS = 8000


def make_synthetic_readings(spark):
    return spark.range(0, N_READINGS, 1, 2).selectExpr(
        "id AS row_id",
        "timestamp_ntz'2021-01-01' + make_dt_interval(0, int(id)) AS obs_time",
        "'Long' AS location",
        "'1' AS station_id",
        *(f"pmod(hash(id, '{name}'), 400) / 10D AS {name}" for name in MEASURES),
    )


def test_computing_targets_for_large_station_does_not_shuffle_features(
    spark, task_limit
):
    task_limit(N_READINGS // 2)
    with work_of(spark) as metrics:
        training_df = build_training_set(
            make_synthetic_readings(spark),
            create_zone_lists(spark, {"Hills": ["Long"]}),
        )
    assert (
        training_df.count() == N_READINGS - 30 - 7
        and metrics.shuffled_bytes < 250 * N_READINGS
    )


def test_derived_features_are_recomputed_exactly_instead_of_stored(spark):
    tables = make_synthetic_readings(spark), create_zone_lists(
        spark, {"Hills": ["Long"]}
    )
    training_df = build_training_set(*tables).drop("split")
    assert {"gdd", "moisture_index", "temp_range"}.isdisjoint(
        spark.read.parquet(*training_df.inputFiles()).columns
    )
    assert (
        training_df.orderBy("row_id")
        .toPandas()
        .equals(build_labelled_series(*tables).rows.orderBy("row_id").toPandas())
    )


def test_rolling_precipitation_means_are_stored_as_counts_and_round_trip_exactly(spark):
    edge_case_prcp_sql = """CASE WHEN row_id % 41 = 0 THEN NULL WHEN row_id = 300 THEN 4.9E-324D WHEN row_id < 500 THEN 0
        WHEN row_id = 700 THEN double('inf') ELSE prcp END"""
    tables = make_synthetic_readings(spark).withColumn(
        "prcp", expr(edge_case_prcp_sql)
    ), create_zone_lists(spark, {"Hills": ["Long"]})
    training_df = build_training_set(*tables).drop("split")
    assert (
        spark.read.parquet(*training_df.inputFiles())
        .select("prcp_rolling_mean_30d")
        .distinct()
        .count()
        <= 3
    )
    assert (
        training_df.orderBy("row_id")
        .toPandas()
        .equals(build_labelled_series(*tables).rows.orderBy("row_id").toPandas())
    )


def test_completeness_check_does_not_compute_rolling_precipitation(spark):
    labelled = build_labelled_series(
        make_synthetic_readings(spark),
        create_zone_lists(spark, {"Hills": ["Long"]}),
        MEASURES,
    )
    assert get_physical_plan(labelled.rows).count("Window [") == 2


def test_complete_series_excludes_readings_with_null_moisture_index(spark):
    prcp_expr = expr("if(row_id = 100, -3D, 0D)")
    readings = make_synthetic_readings(spark).withColumn("prcp", prcp_expr)
    zones = create_zone_lists(spark, {"Hills": ["Long"]})
    complete_row_ids = {
        row.row_id
        for row in build_complete_series(readings, zones)
        .rows.select("row_id")
        .collect()
    }
    assert complete_row_ids == {*range(30, 100), *range(130, N_READINGS)}
