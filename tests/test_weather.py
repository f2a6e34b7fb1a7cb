"""Tests for weather features against hand-computed values, approximation error bounds and physical plans."""

from datetime import datetime

import pytest
from pyspark.sql.functions import flatten, lit

from fieldcast.plans import weather_features, weather_profile
from fieldcast.sources.tables import MEASURES, read_weather
from fieldcast.weather.features import (
    FEATURES,
    MODEL_INPUTS,
    build_event_conditions,
    build_feature_table,
)
from fieldcast.weather.training import build_labelled_series, build_lookback_windows
from fieldcast.weather.zones import resolve_station_zones, create_zone_lists
from tests.helpers import run_reference_query, day, get_physical_plan, make_spark_df

# date, prcp, tmin, tmax, then the expected ISO week, degree days, dry spell, 7-reading sum, change and flags
YEAR_END_CASES = [
    ("2020-12-29", 0, 12, 26, 53, 9, 1, 0, None, {"no_rain"}),
    ("2020-12-30", 0.5, 9.5, 35, 53, 12.25, 2, 0.5, 0.5, {"no_rain", "cold_stress"}),
    ("2020-12-31", 1, 10, 35.5, 53, 12.75, 0, 1.5, 0.5, {"no_rain", "heat_stress"}),
    ("2021-01-01", 0, 4, 12, 53, 0, 1, 1.5, -1, {"no_rain", "cold_stress"}),
    ("2021-01-02", None, 12, None, 53, 0, 0, 1.5, None, set()),
    ("2021-01-05", 0, 12, 26, 1, 9, 1, 1.5, None, {"no_rain"}),
    ("2021-01-06", 10, 12, 26, 1, 9, 0, 11.5, 10, {"light_rain"}),
    ("2021-01-07", 50, 12, 26, 1, 9, 0, 61.5, 40, {"moderate_rain"}),
    ("2021-01-08", 50.5, 12, 26, 1, 9, 0, 111.5, 0.5, {"heavy_rain"}),
]


def test_features_on_thresholds_gaps_and_missing_values(spark):
    readings = [
        dict(
            row_id=-index,
            location="A",
            obs_time=datetime.fromisoformat(date),
            prcp=prcp,
            tmin=tmin,
            tmax=tmax,
        )
        for index, (date, prcp, tmin, tmax, *_) in enumerate(YEAR_END_CASES)
    ]
    features_df = build_feature_table(
        make_spark_df(spark, "weather_obs", readings), create_zone_lists(spark, {})
    )
    event_columns = list(build_event_conditions())
    actual = [
        (
            row.week_of_year,
            row.gdd,
            row.dry_spell_days,
            row.prcp_rolling_sum_7d,
            row.prcp_change,
            {name for name in event_columns if row[name]},
        )
        for row in features_df.orderBy("obs_time").collect()
    ]
    assert actual == [case[4:] for case in YEAR_END_CASES]
    assert (len(set(FEATURES)), len(set(MODEL_INPUTS))) == (46, 52)


def test_station_in_multiple_zones_resolves_to_last_listed_zone(spark):
    zones = resolve_station_zones(
        create_zone_lists(spark, {"Hills": ["A", "B"], "Coast": ["B"]})
    )
    assert dict(zones.collect()) == {"A": "Hills", "B": "Coast"}


@pytest.mark.parametrize(
    ("include_current", "expected"),
    [(False, [[1, 2, 3], [2, 3, 4]]), (True, [[2, 3, 4], [3, 4, 5]])],
)
def test_lookback_windows_respect_include_current(spark, include_current, expected):
    readings = [
        {"row_id": n, "location": "A", "obs_time": day(n), "prcp": n}
        for n in range(1, 6)
    ]
    training_df = make_spark_df(spark, "weather_obs", readings).withColumn(
        "split", lit("train")
    )
    windows = build_lookback_windows(training_df, ["prcp"], 3, include_current).orderBy(
        "row_id"
    )
    assert [
        steps for (steps,) in windows.select(flatten("lookback")).collect()
    ] == expected


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    unpivoted_pdf = (
        run_reference_query(data_dir, "zoned_readings")
        .to_pandas()
        .melt("zone", MEASURES)
        .dropna()
    )
    grouped_values = unpivoted_pdf.groupby(["zone", "variable"]).value
    estimates = weather_profile.approx_weather_quartiles(spark, data_dir).collect()
    assert sorted((row.zone, row.measure) for row in estimates) == sorted(
        grouped_values.groups
    )
    for row in estimates:
        group = grouped_values.get_group((row.zone, row.measure))
        assert (row.n_values, row.min_value, row.max_value) == (
            len(group),
            group.min(),
            group.max(),
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (group < estimate).sum() <= (quantile + 0.001) * len(group) + 1
            assert (group <= estimate).sum() >= (quantile - 0.001) * len(group) - 1


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_approx_distinct_station_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    readings = (
        run_reference_query(data_dir, "zoned_readings")
        .to_pandas()
        .dropna(subset=["zone", "obs_time"])
    )
    expected = {
        key: (len(group), group.location.nunique())
        for period_format in ("%Y-%m", "%Y", "all")
        for key, group in readings.groupby(
            ["zone", readings.obs_time.dt.strftime(period_format)]
        )
    }
    estimates = weather_profile.approx_reporting_stations(spark, data_dir).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        n_rows, n_stations = expected[row.zone, row.period]
        assert (row.n_rows, row.approx_stations) == (
            n_rows,
            pytest.approx(n_stations, rel=0.05),
        )


def test_features_cleaning_and_targets_share_single_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        build_labelled_series(*read_weather(spark, sample_dir)).rows
    )
    plan_above_broadcast = plan.partition("BroadcastExchange")[0]
    assert plan_above_broadcast.count("Exchange") == 1
    assert plan_above_broadcast.count("Sort [") == 1
    assert "Python" not in plan


def test_unused_columns_are_pruned(spark, sample_dir):
    assert "parquet [row_id#" in (
        plan := get_physical_plan(
            weather_features.growing_degree_days(spark, sample_dir)
        )
    )
    assert "prcp" not in plan and "wspd" not in plan
