"""Skew-tolerant window functions over ordered series that may be too large for a single task.

A plain `Window.partitionBy(key)` sends each series to a single task. `Series` does that for short
series, which fit in one task. Long series are sorted across the cluster, indexed, and split into
equal segments that are processed in parallel:

* bounded frames (lags, rolling statistics) use rows replicated from neighbouring segments;
* running and whole-series aggregates combine one partial aggregate per segment.

Both produce exactly the same values as the unsegmented window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from fieldcast.operators.ranking import get_top_k_per_group
from fieldcast.operators.small import create_local_df
from fieldcast.session import get_target_partition_rows, get_max_task_rows
from fieldcast.sources.storage import stage

# Caps the number of segmented series and of segments, and therefore every table collected or broadcast here.
# Past the cap, segments grow larger, and an unsegmented series holds less than 1 / MAX_SEGMENTS of all rows.
MAX_SEGMENTS = 100_000

# Helper columns for long series: 0-based index across all of them, 1-based position within the series, and segment ID.
_INDEX = "_index"
_POSITION = "_position"
_SEGMENT = "_segment"

type Step = Callable[[DataFrame], DataFrame]
type WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]


def compute_segment_count(n_rows: int, max_rows: int) -> int:
    """Return the segment count for `n_rows`, targeting half of `max_rows` each to allow for uneven boundaries."""
    return min(max(math.ceil(2 * n_rows / max_rows), 1), MAX_SEGMENTS)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the rows of groups that fit in one task, the rows of larger groups (or None), and the latter's row count.

    A large set of short groups is repartitioned by row count, because adaptive query execution (AQE) uses compressed
    size and can leave a task millions of rows to sort. Later windows and groupings that include `keys` need no shuffle.
    """
    spark, keys = df.sparkSession, list(keys)
    sizes_df = (
        df.groupBy(keys)
        .agg(F.count("*").alias("_rows"))
        .where(col("_rows") > get_max_task_rows(spark))
    )
    largest_groups = sizes_df.orderBy(desc("_rows")).limit(MAX_SEGMENTS).toArrow()
    short_df = df
    long_df = None
    n_long_rows = sum(largest_groups["_rows"].to_pylist())
    if n_long_rows:
        long_keys_df = broadcast(
            spark.createDataFrame(largest_groups, sizes_df.schema).select(keys)
        )
        short_df, long_df = (
            df.join(long_keys_df, keys, how) for how in ("left_anti", "left_semi")
        )
    n_partitions = math.ceil(
        (df.count() - n_long_rows) / get_target_partition_rows(spark)
    )
    if n_partitions > spark.sparkContext.defaultParallelism:
        short_df = short_df.repartition(min(n_partitions, MAX_SEGMENTS), *keys)
    return short_df, long_df, n_long_rows


@dataclass(frozen=True)
class _Segments:
    """The staged rows of the long series, indexed consecutively and divided into equal segments."""

    stored: DataFrame
    keys: DataFrame
    count: int
    length: int

    @classmethod
    def of(
        cls, partitioned_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Index a DataFrame that is range-partitioned by `keys` and `order`.

        The rows are staged first because recomputing them could change the partition boundaries.
        """
        spark = partitioned_df.sparkSession
        chunk_key = ["_range", *keys]
        id_columns = {
            "_range": spark_partition_id(),
            "_serial": monotonically_increasing_id(),
        }
        staged_df = stage(
            partitioned_df.sortWithinPartitions(*keys, *order).withColumns(id_columns)
        )
        chunks_df = staged_df.groupBy(chunk_key).agg(
            F.min("_serial").alias("_first"), F.count("*").alias("_rows")
        )
        n_rows, series_starts, offsets = 0, {}, []
        for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk["_first"]):
            series_start = series_starts.setdefault(
                tuple(chunk[name] for name in keys), n_rows
            )
            offset = n_rows - chunk["_first"]
            offsets.append(
                [
                    *(chunk[name] for name in chunk_key),
                    offset,
                    offset - series_start + 1,
                ]
            )
            n_rows += chunk["_rows"]
        schema = f"{chunks_df.select(chunk_key).schema.toDDL()}, {_INDEX} bigint, {_POSITION} bigint"
        offsets_df = create_local_df(spark, offsets, schema)
        index_columns = {
            name: col("_serial") + col(name) for name in (_INDEX, _POSITION)
        }
        indexed_df = (
            staged_df.join(broadcast(offsets_df), chunk_key)
            .withColumns(index_columns)
            .drop(*id_columns)
        )
        n_segments = compute_segment_count(n_rows, get_max_task_rows(spark))
        return cls(
            indexed_df, offsets_df.select(*keys), n_segments, n_rows // n_segments + 1
        )

    def holding(self, offset: int = 0) -> Column:
        """Return the segment ID of the row at `offset` from the current row, clamped to the valid range."""
        segment_id = call_function(
            "div", greatest(col(_INDEX) + offset, lit(0)), lit(self.length)
        )
        return least(segment_id, lit(self.count - 1)).cast("int")

    def distribute(self, df: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Repartition to one partition per segment, padded with `before` preceding and `after` following rows.

        Partition IDs are assigned explicitly because AQE would otherwise coalesce segments that compress well.
        """
        first_segment = self.holding(-after)
        last_segment = self.holding(before)
        target_segments = (
            explode(sequence(first_segment, last_segment))
            if before or after
            else first_segment
        )
        return df.withColumn(_SEGMENT, target_segments).repartitionById(
            self.count, _SEGMENT
        )


@dataclass(frozen=True)
class Series:
    """Rows grouped by non-null `keys` and sorted by `order`, which must be unique within a group.

    `short` holds the series that fit in one task and `long` holds any others. Running and whole-series
    aggregates of long series are computed from the staged rows, so their arguments may only reference
    columns that existed when the `Series` was created.
    """

    keys: Sequence[str]
    order: Sequence[str]
    short: DataFrame
    long: DataFrame | None = None
    segments: _Segments | None = None
    has_gaps: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Create a `Series` from `df`, eagerly counting rows per key and sorting and staging the long series."""
        keys = list(keys)
        short_df, long_df, n_long_rows = split_by_group_size(df, keys)
        if long_df is None:
            return cls(keys, order, short_df)
        n_partitions = compute_segment_count(
            n_long_rows, get_max_task_rows(df.sparkSession)
        )
        segments = _Segments.of(
            long_df.repartitionByRange(n_partitions, *keys, *order), keys, order
        )
        return cls(keys, order, short_df, segments.stored, segments)

    @property
    def rows(self) -> DataFrame:
        """The short and long series as a single DataFrame."""
        return self.per_series(lambda df: df)

    def per_series(self, transform: Step) -> DataFrame:
        """Apply a `transform` that processes each series independently, without reshuffling the short series."""
        if self.long is None:
            return transform(self.short)
        return transform(self.short).unionByName(
            transform(self.long.drop(_INDEX, _POSITION, _SEGMENT))
        )

    def last_rows(self) -> DataFrame:
        """Return the last row of each series. Rows already sorted by a window are not sorted again."""

        def get_last_rows(df: DataFrame, *extra_keys: str) -> DataFrame:
            flagged_df = df.withColumn(
                "_goes_on", lead(lit(True)).over(self._window(*extra_keys))
            )
            return flagged_df.where(isnull("_goes_on")).drop("_goes_on")

        def get_segmented_last_rows(df: DataFrame) -> DataFrame:
            return get_top_k_per_group(
                get_last_rows(self._by_segment(df), _SEGMENT),
                self.keys,
                [desc(_SEGMENT)],
                1,
            )

        return self._each(get_last_rows, get_segmented_last_rows).rows

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        """Add columns that depend only on the current row."""
        return self._each(lambda df: df.withColumns(dict(columns)))

    def where(self, condition: Column) -> Self:
        """Filter rows by `condition`. Subsequent windows operate only on the remaining rows."""
        return replace(self._each(lambda df: df.where(condition)), has_gaps=True)

    def drop(self, *columns: str) -> Self:
        """Drop the given columns."""
        return self._each(lambda df: df.drop(*columns))

    def keep(self, *columns: str) -> Self:
        """Keep only the key columns, the ordering columns and `columns`."""
        return self.drop(
            *set(self.short.columns).difference(self.keys, self.order, columns)
        )

    def with_lookup(self, lookup_df: DataFrame, how: str) -> Self:
        """Join a lookup table with one row per key. For long series, the few matching rows are broadcast."""
        keys = list(self.keys)
        return self._each(
            lambda df: df.join(lookup_df, keys, how),
            lambda df: df.join(
                broadcast(stage(lookup_df.join(self.segments.keys, keys, "left_semi"))),
                keys,
                how,
            ),
        )

    def with_frames(
        self, transform: WindowStep, before: int = 0, after: int = 0
    ) -> Self:
        """Apply `transform` to add window columns that use at most `before` preceding and `after` following rows."""
        padded = self._padded(transform, before, after)
        return padded._each(
            lambda df: df,
            lambda df: df.where(col(_SEGMENT) == padded.segments.holding()),
        )

    def with_both(
        self, add_bounded: Callable[[Self], Self], add_running: Callable[[Self], Self]
    ) -> Self:
        """Return `add_running(add_bounded(self))` for independent bounded-frame and running-aggregate transforms.

        A window copies whole rows, so short series compute running aggregates first, while rows are still narrow.
        Long series compute them last, after the bounded frames have already partitioned the rows by segment.
        """
        result = add_running(add_bounded(self))
        return replace(
            result,
            short=add_bounded(add_running(replace(self, long=None))).short.select(
                result.short.columns
            ),
        )

    def with_leads(self, column: str, offsets: Mapping[str, int]) -> Self:
        """Add a lead of `column` for each output name and row offset in `offsets`.

        Long series are not re-segmented, even after a filter: only the first values after each segment are broadcast.
        """
        segment_key = [*self.keys, _SEGMENT]
        max_offset = max(offsets.values())

        def build_leads(window: WindowSpec) -> dict[str, Column]:
            return {
                name: lead(column, offset).over(window)
                for name, offset in offsets.items()
            }

        def add_segmented_leads(df: DataFrame) -> DataFrame:
            df = self._by_segment(df)
            window = self._window(_SEGMENT)
            row_number = F.row_number().over(window)
            head_groups = (
                df.withColumn("_place", row_number)
                .where(col("_place") <= max_offset)
                .groupBy(segment_key)
            )
            heads_df = head_groups.agg(
                sort_array(collect_list(struct("_place", column)))[column].alias(
                    "_head"
                )
            )
            following_window = (
                Window.partitionBy(*self.keys)
                .orderBy(_SEGMENT)
                .rowsBetween(1, max_offset)
            )
            next_values = F.slice(
                flatten(collect_list("_head").over(following_window)), 1, max_offset
            ).alias("_following")
            joined_df = df.join(
                broadcast(stage(heads_df.select(*segment_key, next_values))),
                segment_key,
            )
            full_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            leads_df = joined_df.withColumns(
                build_leads(window)
                | {"_left": (F.count("*").over(full_window) - row_number).cast("int")}
            )
            boundary_leads = {
                name: get("_following", offset - 1 - col("_left"))
                for name, offset in offsets.items()
            }
            return leads_df.select(
                *df.columns,
                *(coalesce(name, boundary_leads[name]).alias(name) for name in offsets),
            )

        return self._each(
            lambda df: df.withColumns(build_leads(self._window())), add_segmented_leads
        )

    def in_sequence(self, before: int, flag_col: str) -> DataFrame:
        """Partition and sort rows for `mapInArrow` so that each flagged row directly follows its `before` predecessors.

        Every row with that many predecessors has `flag_col` set exactly once; unflagged rows only provide context.
        """

        def add_flag(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumn(flag_col, F.row_number().over(window) > before)

        flagged = self._padded(add_flag, before, 0)
        return flagged._each(
            lambda df: df.sortWithinPartitions(*self.keys, *self.order),
            lambda df: df.sortWithinPartitions(*self.keys, _SEGMENT, *self.order),
        ).rows

    def with_position(self, name: str) -> Self:
        """Add a 1-based row number within each series."""
        return self._without_gaps()._each(
            lambda df: df.withColumn(
                name, F.row_number().over(self._window()).cast("bigint")
            ),
            lambda df: df.withColumn(name, col(_POSITION)),
        )

    def with_running_sum(self, name: str, value: Column) -> Self:
        """Add the running sum of the non-null `value` within each series."""
        return self._with_running(
            name,
            value,
            F.sum,
            lambda current, prefix: current + coalesce(prefix, lit(0)),
        )

    def with_running_max(self, name: str, value: Column) -> Self:
        """Add the running maximum of `value` within each series."""
        return self._with_running(name, value, F.max, greatest)

    def with_run_length(self, name: str, condition: Column) -> Self:
        """Add a running count of consecutive rows meeting the non-null `condition`, reset to 0 where it is false."""
        with_breaks = self.with_position(_POSITION).with_running_max(
            "_break", when(~condition, col(_POSITION))
        )
        with_lengths = with_breaks.with_columns(
            {name: col(_POSITION) - coalesce("_break", lit(0))}
        )
        return with_lengths._each(
            lambda df: df.drop("_break", _POSITION), lambda df: df.drop("_break")
        )

    def with_totals(self, **aggs: Column) -> Self:
        """Add aggregates over the whole series, such as `n=F.count("*")`, to each of its rows."""
        series = self._without_gaps()
        keys = list(self.keys)
        full_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def join_totals(df: DataFrame) -> DataFrame:
            totals_df = series.segments.stored.groupBy(keys).agg(
                *[agg.alias(name) for name, agg in aggs.items()]
            )
            return df.join(broadcast(totals_df), keys)

        return series._each(
            lambda df: df.withColumns(
                {name: agg.over(full_window) for name, agg in aggs.items()}
            ),
            join_totals,
        )

    def _each(self, transform_short: Step, transform_long: Step | None = None) -> Self:
        long_df = (
            None
            if self.long is None
            else (transform_long or transform_short)(self.long)
        )
        return replace(self, short=transform_short(self.short), long=long_df)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _by_segment(self, df: DataFrame) -> DataFrame:
        return df if _SEGMENT in df.columns else self.segments.distribute(df)

    def _without_gaps(self) -> Self:
        """Reindex and restage the long series if a filter may have left gaps in the index."""
        if self.long is None or not self.has_gaps:
            return self
        partitioned_df = self._by_segment(self.long).drop(_INDEX, _POSITION, _SEGMENT)
        segments = _Segments.of(partitioned_df, self.keys, self.order)
        return replace(self, long=segments.stored, segments=segments, has_gaps=False)

    def _padded(self, transform: WindowStep, before: int, after: int) -> Self:
        series = self._without_gaps()
        return series._each(
            lambda df: transform(df, self._window()),
            lambda df: transform(
                series.segments.distribute(df, before, after), self._window(_SEGMENT)
            ),
        )

    def _with_running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[..., Column],
        combine: Callable[..., Column],
    ) -> Self:
        series = self._without_gaps()
        segment_key = [*self.keys, _SEGMENT]

        def build_running_agg(*extra_keys: str) -> Column:
            return aggregate(value).over(
                self._window(*extra_keys).rowsBetween(Window.unboundedPreceding, 0)
            )

        def add_segmented_running_agg(df: DataFrame) -> DataFrame:
            by_segment = series.segments.stored.groupBy(
                *self.keys, series.segments.holding().alias(_SEGMENT)
            )
            partials_df = by_segment.agg(aggregate(value).alias("_own"))
            prefix_window = (
                Window.partitionBy(*self.keys)
                .orderBy(_SEGMENT)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            prefix_df = partials_df.select(
                *segment_key,
                aggregate(col("_own")).over(prefix_window).alias("_earlier"),
            )
            joined_df = series._by_segment(df).join(broadcast(prefix_df), segment_key)
            return joined_df.withColumn(
                name, combine(build_running_agg(_SEGMENT), col("_earlier"))
            ).drop("_earlier")

        return series._each(
            lambda df: df.withColumn(name, build_running_agg()),
            add_segmented_running_agg,
        )
