"""Tests that segmenting a series preserves results and distributes its rows across partitions."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, lag, lead, spark_partition_id

from fieldcast.operators.rolling import RollingSpec, with_rolling_stats
from fieldcast.operators.series import Series
from fieldcast.operators.small import create_local_df
from fieldcast.operators.splits import is_in_earliest_fraction, split_series_by_time
from tests.helpers import day, get_physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 700 + ["warm"] * 130 + ["cool"] * 20 + ["single"]
    # Use only three distinct times, so ordering mostly depends on the id tiebreaker.
    records = [
        (key, rng.randrange(3), n, rng.choice([None, 0.0, 0.0, rng.random()]))
        for n, key in enumerate(keys)
    ]
    rng.shuffle(records)
    return create_local_df(spark, records, "key string, time int, id int, x double")


def to_sorted_pandas(rows) -> pd.DataFrame:
    return rows.toPandas().sort_values(["key", "time", "id"], ignore_index=True)


def neighbours(rows, window):
    return rows.withColumns(
        {"behind": lag("id", 9).over(window), "ahead": lead("id", 4).over(window)}
    )


@pytest.mark.parametrize("limit", [6, 100, 10_000])
def test_window_results_match_unsegmented_series(rows, task_limit, limit):
    task_limit(limit)
    # The filter empties many segments and leaves others shorter than the window frames.
    predicate = ~col("id").between(100, 400) | (col("id") % 50 == 0)
    series = (
        Series.of(rows, ["key"], ["time", "id"])
        .where(predicate)
        .with_frames(neighbours, before=9, after=4)
        .with_position("position")
        .with_running_max("peak", col("x"))
        .with_run_length("run", col("id") % 97 != 0)
        .with_totals(length=count("*"))
    )
    actual = to_sorted_pandas(series.rows)
    input_pdf = to_sorted_pandas(rows.where(predicate))
    groups = input_pdf.groupby("key")
    in_run = input_pdf.id % 97 != 0
    expected = input_pdf.assign(
        behind=groups.id.shift(9),
        ahead=groups.id.shift(-4),
        position=groups.cumcount() + 1,
        peak=groups.x.cummax().groupby(input_pdf.key).ffill(),
        run=in_run.groupby([input_pdf.key, (~in_run).cumsum()]).cumsum(),
        length=groups.id.transform("size"),
    )
    pd.testing.assert_frame_equal(actual[expected.columns], expected, check_dtype=False)


def test_window_tasks_respect_per_series_row_limit(rows, task_limit):
    task_limit(100)
    series = Series.of(rows, ["key"], ["time", "id"])
    assert "Window" not in get_physical_plan(series.with_position("position").long)
    for windowed in (
        series.with_running_max("peak", col("x")),
        series.with_frames(neighbours, before=9, after=4),
    ):
        pdf = windowed.rows.withColumn("task", spark_partition_id()).toPandas()
        assert pdf.groupby(["task", "key"]).size().max() <= 100


def test_marked_rows_directly_follow_predecessors_in_same_partition(rows, task_limit):
    task_limit(8)
    sequenced = Series.of(rows, ["key"], ["time", "id"]).in_sequence(5, "marked")
    actual = sequenced.withColumn("task", spark_partition_id()).toPandas()
    windows = [
        tuple(actual.id[end - 5 : end + 1]) for end in np.flatnonzero(actual.marked)
    ]
    ids_by_key = to_sorted_pandas(rows).groupby("key").id
    expected = [
        tuple(ids.iloc[end - 5 : end + 1])
        for _, ids in ids_by_key
        for end in range(5, len(ids))
    ]
    assert sorted(windows) == sorted(expected)
    assert (actual.task == actual.task.shift(5))[actual.marked].all()


def test_rolling_stats_are_numerically_stable_after_large_outlier(spark):
    rng = random.Random(2)
    values = (
        [rng.choice([None, rng.uniform(-5, 5)]) for _ in range(60)]
        + [1e15]
        + [None] * 12
        + [1e6 + 0.1] * 40
    )
    df = create_local_df(
        spark,
        [("a", *pair) for pair in enumerate(values)],
        "key string, id int, x double",
    )
    specs = {
        f"{name}_{size}": RollingSpec("x", name, size)
        for name in ("sum", "mean", "std")
        for size in (1, 3, 10, 31)
    }
    actual = with_rolling_stats(df, Window.partitionBy("key").orderBy("id"), specs)
    assert actual.columns == [*df.columns, *specs]
    reference_funcs = {
        "sum": np.sum,
        "mean": np.mean,
        "std": lambda frame: np.std(frame, ddof=1),
    }
    for row in actual.collect():
        for name, (_, statistic, size) in specs.items():
            frame = [
                value
                for value in values[max(row.id - size + 1, 0) : row.id + 1]
                if value is not None
            ]
            if len(frame) < (2 if statistic == "std" else 1):
                assert row[name] is None
            else:
                assert row[name] == pytest.approx(
                    reference_funcs[statistic](frame), rel=1e-12, abs=1e-9
                )


def test_chronological_split_is_exact_with_tied_timestamps_at_cutoff(spark, task_limit):
    task_limit(20)
    times = [day(0)] * 10 + [day(1.5)] * 90 + [day(2)] * 3
    df = create_local_df(
        spark,
        [(time, -n) for n, time in enumerate(times)],
        "time timestamp_ntz, id int",
    )
    earliest_rows = df.where(is_in_earliest_fraction(df, "time", "id")).collect()
    assert sorted(earliest_rows) == sorted(df.collect())[:82]


def test_gap_excludes_last_training_rows_from_both_splits(rows):
    split = to_sorted_pandas(
        split_series_by_time(Series.of(rows, ["key"], ["time", "id"]), gap=3).rows
    )
    assert (
        list(split.split[split.key == "cool"])
        == ["train"] * 13 + [None] * 3 + ["test"] * 4
    )
    assert list(split.split[split.key == "single"]) == ["test"]


@pytest.mark.parametrize("limit", [30, 10_000])
def test_leads_cross_segment_boundaries_after_filtering(rows, task_limit, limit):
    task_limit(limit)
    predicate = ~col("id").between(100, 400) | (col("id") % 50 == 0)
    series = (
        Series.of(rows, ["key"], ["time", "id"])
        .where(predicate)
        .with_leads("x", {"next": 1, "seventh": 7})
    )
    input_pdf = to_sorted_pandas(rows.where(predicate))
    expected = input_pdf.assign(
        next=input_pdf.groupby("key").x.shift(-1),
        seventh=input_pdf.groupby("key").x.shift(-7),
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(series.rows)[expected.columns], expected
    )
