"""Date parts, agricultural seasons and cyclical encodings for timezone-naive timestamps."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    cos,
    date_part,
    dayofyear,
    lit,
    quarter,
    sin,
    weekofyear,
    when,
    year,
)

# East African agricultural seasons, mapped to their months.
SEASON_MONTHS = {
    "Long_Rains": (3, 4, 5),
    "Short_Rains": (10, 11, 12),
    "Dry_Season": (6, 7, 8, 9),
}
OFF_SEASON = "Inter_Season"


def season(
    month: Column,
    seasons: Mapping[str, Sequence[int]] = SEASON_MONTHS,
    default: str = OFF_SEASON,
) -> Column:
    """Map a month to its season, falling back to `default` for null or unmapped months."""
    return coalesce(
        *[when(month.isin(*months), name) for name, months in seasons.items()],
        lit(default),
    )


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return year, month, day of year, quarter, ISO week and season expressions, keyed by column name."""
    return {
        "year": year(timestamp),
        "month": F.month(timestamp),
        "day_of_year": dayofyear(timestamp),
        "quarter": quarter(timestamp),
        "week_of_year": weekofyear(timestamp),
        "season": season(F.month(timestamp)),
    }


def encode_cyclical(name: str, value: Column, period: int) -> dict[str, Column]:
    """Encode a periodic value as sine and cosine features, so the end of a period is adjacent to its start."""
    angle = 2 * math.pi * value / period
    return {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}


def span_days(start: Column, end: Column) -> Column:
    """Return the number of full 24-hour periods between two timestamps."""
    return date_part(lit("DAY"), end - start)
