"""Tests that feature generation for random forest scoring limits window operations over wide rows."""

import numpy as np
from fieldcast.weather.features import (
    LOOKBACK,
    build_station_series,
    with_bounded_features,
    with_dry_spell,
    with_features,
)
from tests.helpers import get_physical_plan
from tests.test_training_storage import make_synthetic_readings


def test_dry_spell_is_computed_before_bounded_features(spark):
    series = build_station_series(make_synthetic_readings(spark).where("row_id < 300"))
    features = with_features(series).rows
    plan = get_physical_plan(features)
    assert plan.rindex("row_number()") > plan.rindex("lag(")
    expected = with_dry_spell(
        series.with_frames(with_bounded_features, before=LOOKBACK)
    ).rows
    assert (
        features.schema == expected.schema and features.collect() == expected.collect()
    )
