"""Streaming queries for daily zone aggregates, extreme-weather alerts and reading upserts.

Readings can arrive more than a year late and must still be included, so none of these sets a watermark.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fieldcast.functions.numeric import total
from fieldcast.operators.lookup import LookupTable
from fieldcast.sources.outputs import StoredTable
from fieldcast.sources.storage import stage
from fieldcast.streaming.runner import start_stream
from fieldcast.weather.features import build_event_conditions, filter_series_readings
from fieldcast.weather.history import StationHistory
from fieldcast.weather.zones import resolve_station_zones, with_zone

ALERT_EVENTS = ("heavy_rain", "heat_stress", "cold_stress")
ALERT_KEY = ["location", "obs_date", "event"]


@dataclass(frozen=True)
class ZoneDailyAggregator:
    """Aggregates temperature and rainfall. State is one row per zone and day, regardless of input volume."""

    spark: SparkSession
    root: str

    @property
    def table(self) -> StoredTable:
        """The current aggregates per zone and day."""
        return StoredTable(self.spark, f"{self.root}/zone_days", ["zone", "obs_date"])

    def start(
        self,
        readings: DataFrame,
        zone_lists: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Aggregate a stream of readings and upsert the daily rows that each batch changes."""
        zone_lookup = LookupTable.of(resolve_station_zones(zone_lists), "location")
        daily_stats = (
            zone_lookup.attach(
                filter_series_readings(readings), spread_by="row_id", how="inner"
            )
            .groupBy("zone", to_date("obs_time").alias("obs_date"))
            .agg(
                count("*").alias("n_rows"),
                avg("tavg").alias("mean_tavg"),
                avg("prcp").alias("mean_prcp"),
                F.max("prcp").alias("max_prcp"),
                total("prcp").alias("total_prcp"),
                count_if(build_event_conditions()["heavy_rain"]).alias("n_heavy_rain"),
            )
        )
        # Rewrite replayed batches instead of skipping them: aggregation state only advances when a batch is consumed.
        return start_stream(
            daily_stats,
            lambda batch, _: self.table.add(batch),
            self.root,
            trigger_interval,
            output_mode="update",
        )


@dataclass(frozen=True)
class WeatherAlerts:
    """Emits one alert per station, day and extreme-weather event type.

    Alerts are deduplicated against the alert table itself, which avoids an unbounded state store.
    """

    spark: SparkSession
    root: str

    @property
    def table(self) -> StoredTable:
        """The append-only table of emitted alerts."""
        return StoredTable(self.spark, f"{self.root}/alerts")

    def start(
        self,
        readings: DataFrame,
        zone_lists: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Detect alerts in a stream of readings and append those not already stored."""
        conditions = build_event_conditions()
        events = array_compact(
            array(*[when(conditions[name], name) for name in ALERT_EVENTS])
        )
        alerts = filter_series_readings(readings).select(
            "location",
            to_date("obs_time").alias("obs_date"),
            explode(events).alias("event"),
        )

        def write_batch(batch: DataFrame, batch_label: str) -> None:
            self.table.add(
                with_zone(self._unseen(batch.distinct()), zone_lists), batch_label
            )

        return start_stream(alerts, write_batch, self.root, trigger_interval)

    def _unseen(self, alerts: DataFrame) -> DataFrame:
        if not self.table.exists():
            return alerts
        alerts = stage(alerts)
        # The date filter lets Spark use file statistics to skip files that end before the batch's earliest date.
        min_date = alerts.agg(F.min("obs_date")).first()[0]
        duplicates = (
            self.table.read()
            .where(col("obs_date") >= min_date)
            .join(alerts, ALERT_KEY, "left_semi")
        )
        return alerts.join(duplicates, ALERT_KEY, "left_anti")


def start_history_updates(
    history: StationHistory, updates: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Apply a stream of updates to `history`. Updates are idempotent, so replaying a batch is safe."""
    return start_stream(
        updates, lambda batch, _: history.apply(batch), history.root, trigger_interval
    )
