"""Tests for exact selection of the station with the most training rows, pruning non-candidates before cleaning."""

import pytest
from pyspark.sql.functions import desc, expr

from fieldcast.weather.training import (
    compute_attrition,
    find_station_with_most_training_rows,
)
from fieldcast.weather.zones import create_zone_lists
from tests.test_training_storage import make_synthetic_readings
from tests.work import work_of


def make_readings_with_location(spark, location_expr):
    return make_synthetic_readings(spark).withColumn("location", expr(location_expr))


def test_non_candidate_stations_are_pruned_before_shuffle(spark):
    readings = make_readings_with_location(
        spark, "if(row_id < 400, 'Long', string(row_id % 50))"
    )
    zones = create_zone_lists(spark, {"Hills": ["Long", *map(str, range(50))]})
    with work_of(spark) as baseline_metrics:
        assert (
            compute_attrition(readings, zones).orderBy(desc("n_kept")).first().location
            == "Long"
        )
    with work_of(spark) as pruned_metrics:
        assert find_station_with_most_training_rows(readings, zones) == "Long"
    assert pruned_metrics.shuffled_bytes < baseline_metrics.shuffled_bytes / 3


@pytest.mark.parametrize(
    ("zoned", "expected"), [(["C", "D"], "D"), (["C", "B"], "B"), (["Elsewhere"], "A")]
)
def test_selects_station_by_training_row_count_not_raw_reading_count(
    spark, zoned, expected
):
    readings = make_readings_with_location(
        spark, "if(row_id < 10, 'A', if(row_id < 110, 'C', if(row_id < 210, 'B', 'D')))"
    )
    assert (
        find_station_with_most_training_rows(
            readings, create_zone_lists(spark, {"Hills": zoned})
        )
        == expected
    )
