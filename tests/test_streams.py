"""Streams reach the same final state regardless of arrival order, batch boundaries and restarts."""

import random

import pytest
from fieldcast.sources.tables import BATCH_BYTES_SETTING, stream_table
from fieldcast.streaming.stations import StationMonitor, growing_conditions
from tests.helpers import add_file, day, write_tables


def test_late_rain_reading_shortens_dry_spell_and_evicts_old_state(spark, tmp_path):
    dry_readings = [
        {"row_id": n, "location": "A", "obs_time": day(n), "prcp": 0.0}
        for n in range(365)
    ]
    data_dir = write_tables(tmp_path / "in", weather_obs=dry_readings[:200])
    add_file(data_dir, "weather_obs", dry_readings[200:])
    spark = spark.newSession()
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    monitor = StationMonitor(spark, str(tmp_path / "out"))
    readings = stream_table(spark, data_dir, "weather_obs")

    def ingest_rain_reading(day_offset: int) -> tuple[int, int, int]:
        add_file(
            data_dir,
            "weather_obs",
            [
                {
                    "row_id": -day_offset,
                    "location": "A",
                    "obs_time": day(day_offset),
                    "prcp": 1.0,
                }
            ],
        )
        monitor.start(readings, growing_conditions).awaitTermination()
        (row,) = monitor.table.read().collect()
        return row.n_rows, row.dry_spell_days, monitor.tails.read().count()

    assert ingest_rain_reading(65) == (366, 300, 300)
    assert [version.label for version in monitor.table.versions()] == [
        "batch-0",
        "batch-1",
        "batch-2",
    ]
    assert ingest_rain_reading(360) == (367, 5, 90)
