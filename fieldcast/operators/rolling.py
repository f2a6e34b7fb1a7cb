"""Rolling sums, means and standard deviations whose cost grows slowly with the window size.

Spark recomputes a sliding window aggregate for every row, so frames of 7, 14, 30 and 90 rows take
141 steps per row. Building each frame from smaller subframes fetched with `lag`, such as
90 = 30 + 30 + 30, reduces that to 16. Subframes are merged by count, sum and sum of squared deviations,
which avoids catastrophic cancellation and makes each result depend only on the values in its frame.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import expr, lag


class RollingSpec(NamedTuple):
    """The "sum", "mean" or "std" (sample standard deviation) of a column over the last `size` rows, ignoring nulls."""

    column: str
    statistic: str
    size: int


class _Moments(NamedTuple):
    """SQL expressions for a frame's non-null count, sum and sum of squared deviations from the mean."""

    n: str
    total: str
    squares: str

    @property
    def mean(self) -> str:
        return f"{self.total} / greatest({self.n}, 1D)"


_STATISTIC_SQL_TEMPLATES = {
    "sum": "if({n} > 0, {total}, NULL)",
    "mean": "if({n} > 0, {total} / {n}, NULL)",
    "std": "if({n} > 1, sqrt({squares} / ({n} - 1)), NULL)",
}


def _parts(size: int, smaller_sizes: Sequence[int]) -> list[tuple[int, int]]:
    """Split a frame into subframes of `smaller_sizes`, largest first, as (length, lag offset) pairs."""
    subframes, offset = [], 0
    while offset < size:
        length = max(
            length for length in (1, *smaller_sizes) if length <= size - offset
        )
        subframes.append((length, offset))
        offset += length
    return subframes


def _get_moment_columns(column: str, size: int) -> _Moments:
    return _Moments(*(f"_{column}_{size}_{moment}" for moment in _Moments._fields))


def _get_single_value_moments(value: str) -> _Moments:
    return _Moments(f"nvl2({value}, 1D, 0D)", f"coalesce(double({value}), 0D)", "0D")


def _with_moments(
    df: DataFrame,
    window: WindowSpec,
    columns: Sequence[str],
    size: int,
    smaller_sizes: Sequence[int],
):
    """Add the moment columns for one frame size from those already computed for `smaller_sizes`."""
    lag_columns, sum_exprs, squares_exprs = {}, [], []

    def register_lag(name: str, offset: int) -> str:
        if not offset:
            return name
        lag_columns[f"_{name}_back_{offset}"] = lag(name, offset).over(window)
        return f"_{name}_back_{offset}"

    for column in columns:
        parts = [
            (
                _get_single_value_moments(register_lag(column, offset))
                if length == 1
                else _Moments(
                    *(
                        f"coalesce({register_lag(name, offset)}, 0D)"
                        for name in _get_moment_columns(column, length)
                    )
                )
            )
            for length, offset in _parts(size, smaller_sizes)
        ]
        moments = _get_moment_columns(column, size)
        sum_exprs.append(f"{' + '.join(part.n for part in parts)} AS {moments.n}")
        sum_exprs.append(
            f"{' + '.join(part.total for part in parts)} AS {moments.total}"
        )
        deltas = [f"({part.mean} - {moments.mean})" for part in parts]
        terms = [
            f"{part.squares} + {part.n} * {delta} * {delta}"
            for part, delta in zip(parts, deltas, strict=True)
        ]
        squares_exprs.append(f"{' + '.join(terms)} AS {moments.squares}")
    return (
        df.withColumns(lag_columns)
        .selectExpr("*", *sum_exprs)
        .selectExpr("*", *squares_exprs)
        .drop(*lag_columns)
    )


def with_rolling_stats(
    df: DataFrame, window: WindowSpec, specs: Mapping[str, RollingSpec]
) -> DataFrame:
    """Add one column per entry in `specs`, over frames of the ordered `window` that end at the current row."""
    sizes = sorted({spec.size for spec in specs.values()})
    moments_df = df
    for i, size in enumerate(sizes):
        columns = sorted({spec.column for spec in specs.values() if spec.size >= size})
        moments_df = _with_moments(moments_df, window, columns, size, sizes[:i])
    stat_columns = [
        expr(
            _STATISTIC_SQL_TEMPLATES[statistic].format(
                **_get_moment_columns(column, size)._asdict()
            )
        ).alias(name)
        for name, (column, statistic, size) in specs.items()
    ]
    return moments_df.select(*df.columns, *stat_columns)
