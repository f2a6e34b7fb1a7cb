"""Tests for stored tables and upserts: idempotent batches, ordering and crash recovery."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from fieldcast.operators.small import create_local_df
from fieldcast.plans import weather_profile
from fieldcast.session import run_concurrently
from fieldcast.sources import storage
from fieldcast.sources.outputs import (
    COMPACTION_INTERVAL,
    StoredTable,
    get_latest_run,
    new_run,
)
from fieldcast.sources.tables import read_table
from tests.helpers import SimulatedCrash, crash_before_commit


def make_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "key string, value int")


def test_upsert_replaces_all_rows_with_matching_keys_across_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.add(make_key_value_df(spark, ("a", 0), ("a", 0), ("b", 0)))
    for batch_id in range(1, COMPACTION_INTERVAL + 3):
        table.add(
            make_key_value_df(spark, ("a", batch_id), (f"c{batch_id % 2}", batch_id)),
            f"batch-{batch_id}",
        )
    table.add(make_key_value_df(spark, ("a", -1)), "batch-1")
    assert sorted(table.read().collect()) == [
        ("a", 10),
        ("b", 0),
        ("c0", 10),
        ("c1", 9),
    ]
    assert len(table.live_versions()) == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(storage.MissingInputError):
        table.read()
    table.add(make_key_value_df(spark, ("a", 1)))
    with crash_before_commit(tmp_path), pytest.raises(SimulatedCrash):
        table.add(make_key_value_df(spark, ("a", 2)), "second")
    assert table.read().collect() == [("a", 1)]
    table.add(make_key_value_df(spark, ("a", 2)), "second")
    assert sorted(table.read().collect()) == [("a", 1), ("a", 2)]


def test_only_completed_run_becomes_latest(spark, tmp_path):
    with new_run(spark, tmp_path) as first_run:
        first_run.table("rows", make_key_value_df(spark, ("a", 1)))
    with pytest.raises(SimulatedCrash), new_run(spark, tmp_path) as failed_run:
        failed_run.table("rows", make_key_value_df(spark, ("a", 2)))
        raise SimulatedCrash
    assert get_latest_run(spark, tmp_path) == first_run
    with new_run(spark, tmp_path) as second_run:
        assert second_run.table(
            "rows", make_key_value_df(spark, ("a", 3))
        ).collect() == [("a", 3)]
    assert get_latest_run(spark, tmp_path) == second_run


def test_staging_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def create_staged_file() -> str:
        return storage.stage(make_key_value_df(spark, ("a", 1))).inputFiles()[0]

    unscoped_file = create_staged_file()
    with storage.staging_scope():
        scoped_files = [
            create_staged_file(),
            *run_concurrently(spark, [create_staged_file]),
        ]
        assert all(storage.exists(spark, file) for file in scoped_files)
    assert Path(storage.get_checkpoint_dir(spark)).name in Path(unscoped_file).parts
    assert storage.exists(spark, unscoped_file) and not any(
        storage.exists(spark, file) for file in scoped_files
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        storage.get_checkpoint_dir(cluster_session)


def test_sorted_export_is_globally_ordered_across_files(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    n_rows = weather_profile.weather_sorted_export(
        session, awkward_dir, str(tmp_path)
    ).count()
    files = sorted(Path(get_latest_run(spark, tmp_path).folder).rglob("*.parquet"))
    assert len(files) > 1
    sort_indices = [
        index
        for file in files
        for index in pq.ParquetFile(file).read()["sort_index"].to_pylist()
    ]
    assert sort_indices == list(range(n_rows))
