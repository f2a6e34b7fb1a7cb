"""Tests that unskewed data from many stations is shuffled once, with a partition count that scales with row count."""

import pytest

from fieldcast.session import PARTITION_ROWS_SETTING
from fieldcast.sources.tables import MEASURES
from fieldcast.weather import audit, periods
from tests.helpers import assert_same_rows, get_physical_plan


def make_synthetic_readings(spark):
    return spark.range(0, 6000, 1, 2).selectExpr(
        "id AS row_id",
        "string(id % 200) AS location",
        "timestamp_ntz'2021-01-01' + make_dt_interval(pmod(hash(id), 50)) AS obs_time",
        *(f"nullif(id % 7D, 0D) AS {name}" for name in MEASURES),
    )


@pytest.mark.parametrize("step", [audit.audit_stations, periods.daily_weather])
def test_partition_count_scales_with_row_count_in_single_shuffle(spark, step):
    session = spark.newSession()
    n_partitions = spark.sparkContext.defaultParallelism + 2
    session.conf.set(PARTITION_ROWS_SETTING, str(6000 // n_partitions))
    df = step(make_synthetic_readings(session))
    assert (
        get_physical_plan(df).count("Exchange") == 1
        and df.rdd.getNumPartitions() >= n_partitions
    )
    assert_same_rows(df.toArrow(), step(make_synthetic_readings(spark)).toArrow())
