"""Performance regression tests for crop sample preparation and boosting."""

import gc

import numpy as np
from pyspark.sql.functions import col

from fieldcast.functions.agronomy import crop_category
from tests.helpers import get_physical_plan


def test_crop_category_does_not_use_regex(spark):
    items = spark.range(3).selectExpr(
        "array('Chick PEAS, dry', 'Tea', NULL)[int(id)] AS item"
    )
    categories = items.select(crop_category(col("item")))
    assert [category for (category,) in categories.collect()] == [
        "Legumes",
        "Other",
        "Other",
    ]
    assert "RLIKE" not in get_physical_plan(categories)
