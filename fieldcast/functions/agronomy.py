"""Agronomic indices, extreme-weather thresholds and crop categories."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, lower, try_divide, when

# Thresholds for 24-hour rainfall (mm) and temperature (degrees Celsius).
TRACE_RAIN = 1.0
LIGHT_RAIN = 10.0
HEAVY_RAIN = 50.0
HEAT_STRESS, COLD_STRESS = 35.0, 10.0
GDD_BASE_TEMPERATURE = 10.0

# Crop categories in order of precedence, mapped to the keywords matched against crop names.
CROP_KEYWORDS = {
    "Fruits": (
        "apples",
        "apricots",
        "avocados",
        "bananas",
        "coconuts",
        "mangoes",
        "oranges",
    ),
    "Cereals": ("barley", "maize", "millet", "rice", "sorghum", "wheat"),
    "Legumes": ("beans", "lentils", "peas"),
    "RootTubers": ("cassava", "potatoes", "yams"),
    "Vegetables": ("cabbages", "carrots", "cucumbers", "onions", "peppers", "tomatoes"),
}
OTHER_CROPS = "Other"

YIELD_CLASSES = ("Low", "Medium", "High")


def degree_days(
    tmin: Column, tmax: Column, base: float = GDD_BASE_TEMPERATURE
) -> Column:
    """Compute growing degree days as the mean of `tmin` and `tmax` minus `base`; 0 if negative or null."""
    return greatest((tmax + tmin) / 2 - base, lit(0.0))


def is_dry(prcp: Column, threshold: float = TRACE_RAIN) -> Column:
    """Return whether rainfall is strictly below `threshold`. Null is not dry, so it ends a dry spell."""
    return coalesce(prcp < threshold, lit(False))


def moisture_index(prcp: Column, recent_mean: Column, epsilon: float = 0.1) -> Column:
    """Compute the ratio of rainfall to its recent mean; `epsilon` avoids division by zero after a rainless month."""
    return try_divide(prcp, recent_mean + epsilon)


def rain_events(
    prcp: Column, thresholds: Sequence[float] = (TRACE_RAIN, LIGHT_RAIN, HEAVY_RAIN)
) -> dict[str, Column]:
    """Return predicates for the four rainfall classes, keyed by name. Upper bounds are inclusive."""
    trace, light, heavy = thresholds
    return {
        "heavy_rain": prcp > heavy,
        "moderate_rain": (prcp > light) & (prcp <= heavy),
        "light_rain": (prcp > trace) & (prcp <= light),
        "no_rain": prcp <= trace,
    }


def stress_events(
    tmin: Column,
    tmax: Column,
    heat_threshold: float = HEAT_STRESS,
    cold_threshold: float = COLD_STRESS,
) -> dict[str, Column]:
    """Return predicates for crop heat stress and cold stress, keyed by name."""
    return {"heat_stress": tmax > heat_threshold, "cold_stress": tmin < cold_threshold}


def production_tonnes(area_ha: Column, yield_kg_ha: Column) -> Column:
    """Compute production in tonnes from harvested area and yield."""
    return area_ha * yield_kg_ha / 1000


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Return whether `text` contains any keyword, ignoring case. Substring searches are faster than one regex."""
    lower_text = lower(text)
    return reduce(
        operator.or_,
        (lower_text.contains(keyword.lower()) for keyword in keywords),
        lit(False),
    )


def crop_category(
    item: Column, rules: Mapping[str, Sequence[str]] = CROP_KEYWORDS
) -> Column:
    """Return the first category with a keyword that is a substring of the crop name, or `OTHER_CROPS`."""
    matches = [
        when(contains_any(item, keywords), category)
        for category, keywords in rules.items()
        if keywords
    ]
    return coalesce(*matches, lit(OTHER_CROPS))


def yield_class(yield_kg_ha: Column, low_cut: Column, high_cut: Column) -> Column:
    """Bucket a yield into Low, Medium or High; a value equal to a threshold goes to the higher class."""
    low, medium, high = YIELD_CLASSES
    return (
        when(yield_kg_ha < low_cut, low)
        .when(yield_kg_ha < high_cut, medium)
        .otherwise(high)
    )
