"""Streaming features for each station's latest reading, exact even with arbitrarily late data.

A station's state is its tail: the readings in the longest window frame, plus those in its current
dry spell, which a late wet reading may split at any point. No other reading can affect future results.
Dry spells are unbounded and a batch may be skewed towards one station, so tails are stored as table rows
and maintained with joins and aggregations, rather than as per-key state that must fit in one task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fieldcast.functions.agronomy import is_dry
from fieldcast.functions.numeric import all_present
from fieldcast.operators.ranking import get_top_k_per_group
from fieldcast.sources.outputs import StoredTable
from fieldcast.sources.storage import stage
from fieldcast.sources.tables import MEASURES
from fieldcast.streaming.runner import start_stream
from fieldcast.weather.features import (
    ID_COLUMNS,
    LOOKBACK,
    MODEL_INPUTS,
    READING_ORDER,
    filter_series_readings,
    with_bounded_features,
)

CONDITION_COLUMNS = (
    *ID_COLUMNS,
    "n_rows",
    *("prcp_rolling_sum_7d", "prcp_rolling_sum_30d", "prcp_rolling_sum_90d"),
    *("gdd_cumsum_30d", "dry_spell_days", "moisture_index"),
)


def _get_recent_readings(df: DataFrame) -> DataFrame:
    """Return the readings in the window frames of each station's latest reading; `age` is 1 for the latest."""
    return get_top_k_per_group(
        df, ["location"], [desc(name) for name in READING_ORDER], LOOKBACK + 1, "age"
    )


def update_station_tails(new_readings: DataFrame, tails: DataFrame | None) -> DataFrame:
    """Return the updated tails of the stations in `new_readings`.

    Each row includes its station's series length, `n_rows`, and an `in_dry_spell` flag.
    """
    df = new_readings.select(
        *ID_COLUMNS, *MEASURES, lit(None).cast("bigint").alias("n_rows")
    )
    if tails is not None:
        stations = stage(new_readings.select("location").distinct())
        df = df.unionByName(
            stage(tails.drop("in_dry_spell").join(stations, "location", "left_semi"))
        )
    sort_key = struct(*READING_ORDER)
    station_stats = df.groupBy("location").agg(
        (coalesce(F.max("n_rows"), lit(0)) + count_if(isnull("n_rows"))).alias(
            "n_rows"
        ),
        F.max(when(~is_dry(col("prcp")), sort_key)).alias("last_break"),
    )
    frame_starts = (
        _get_recent_readings(df.select(*ID_COLUMNS))
        .groupBy("location")
        .agg(F.min(sort_key).alias("frame_start"))
    )
    return (
        df.drop("n_rows")
        .join(stage(station_stats.join(frame_starts, "location")), "location")
        .withColumn(
            "in_dry_spell", isnull("last_break") | (sort_key > col("last_break"))
        )
        .where(col("in_dry_spell") | (sort_key >= col("frame_start")))
        .drop("last_break", "frame_start")
    )


def compute_latest_features(tails: DataFrame) -> DataFrame:
    """Return each station's latest reading, with the same features as the batch pipeline computes."""
    window = Window.partitionBy("location").orderBy(*READING_ORDER)
    latest = with_bounded_features(_get_recent_readings(tails), window).where(
        col("age") == 1
    )
    dry_spells = tails.groupBy("location").agg(
        count_if("in_dry_spell").alias("dry_spell_days")
    )
    return latest.join(dry_spells, "location").select(
        *ID_COLUMNS, "n_rows", *MODEL_INPUTS
    )


def growing_conditions(newest: DataFrame) -> DataFrame:
    """Select recent rainfall, degree days, dry spell length and moisture index."""
    return newest.select(*CONDITION_COLUMNS)


def rain_outlook(forest: PipelineModel, newest: DataFrame) -> DataFrame:
    """Predict rainfall per station with `forest`. The prediction is null where inputs are incomplete."""
    flagged = newest.withColumn("is_ready", all_present(MODEL_INPUTS))
    scored = forest.transform(flagged.fillna(0, list(MODEL_INPUTS)))
    return scored.select(
        *ID_COLUMNS,
        "is_ready",
        when(col("is_ready"), col("predicted")).alias("predicted"),
    )


@dataclass(frozen=True)
class StationMonitor:
    """Maintains two tables under `root`: the station tails, and one current row per station derived from them."""

    spark: SparkSession
    root: str

    @property
    def tails(self) -> StoredTable:
        """The state table. A batch replaces the entire tail of each station it contains."""
        return StoredTable(self.spark, f"{self.root}/tails", ["location"])

    @property
    def table(self) -> StoredTable:
        """The output table, with the current row for each station."""
        return StoredTable(self.spark, f"{self.root}/current", ["location"])

    def start(
        self,
        readings: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that applies `transform` to the output of `compute_latest_features` and upserts the result."""

        def write_batch(batch: DataFrame, batch_label: str) -> None:
            if not self.tails.holds(batch_label):
                tails = self.tails.read(near=batch) if self.tails.exists() else None
                self.tails.add(update_station_tails(batch, tails), batch_label)
            self.table.add(
                transform(compute_latest_features(self.tails.read_batch(batch_label))),
                batch_label,
            )

        return start_stream(
            filter_series_readings(readings).select(*ID_COLUMNS, *MEASURES),
            write_batch,
            self.root,
            trigger_interval,
        )
