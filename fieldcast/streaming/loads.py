"""Streaming ingestion of CSV files into typed tables. Each file is loaded once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from fieldcast.sources.csv_files import (
    BAD_NUMBER,
    BAD_TIME,
    FIELD_COUNT,
    LOADED,
    SKIPPED,
)
from fieldcast.sources.outputs import StoredTable
from fieldcast.sources.storage import cached
from fieldcast.streaming.runner import start_stream

_LOAD_OUTCOMES = (SKIPPED, LOADED, FIELD_COUNT, BAD_TIME, BAD_NUMBER)


@dataclass(frozen=True)
class CsvLoader:
    """Writes accepted records, quarantined records and per-file load statistics to tables under `root`.

    Set `time` to the name of a timestamp column to include each file's time range in the statistics.
    """

    spark: SparkSession
    root: str
    time: str | None = None

    @property
    def accepted(self) -> StoredTable:
        """The typed records with their source file name."""
        return StoredTable(self.spark, f"{self.root}/accepted")

    @property
    def quarantine(self) -> StoredTable:
        """The rejected records with their source file name and rejection reason."""
        return StoredTable(self.spark, f"{self.root}/quarantine")

    @property
    def _tallies(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/tallies")

    def start(
        self, parsed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that writes parsed records to the tables."""
        return start_stream(parsed, self._store, self.root, trigger_interval)

    def account(self) -> DataFrame:
        """Return line counts per file and outcome, summed across batches because a file may span several."""
        counts = [
            F.sum(f"n_{name}").alias(f"n_{name}") for name in ("lines", *_LOAD_OUTCOMES)
        ]
        period = (
            [
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            ]
            if self.time
            else []
        )
        return self._tallies.read().groupBy("file_name").agg(*counts, *period)

    def _store(self, batch: DataFrame, batch_label: str) -> None:
        outcome = col("outcome")
        agg_exprs = [count("*").alias("n_lines")]
        agg_exprs += [
            count_if(outcome == name).alias(f"n_{name}") for name in _LOAD_OUTCOMES
        ]
        if self.time:
            loaded_time = when(outcome == LOADED, col(self.time))
            agg_exprs += [
                F.min(loaded_time).alias("first_time"),
                F.max(loaded_time).alias("last_time"),
            ]
        rejected = batch.where(~outcome.isin(LOADED, SKIPPED))
        with cached(batch):
            self.accepted.add(
                batch.where(outcome == LOADED).drop("raw", "outcome"), batch_label
            )
            self.quarantine.add(
                rejected.select("file_name", outcome.alias("reason"), "raw"),
                batch_label,
            )
            self._tallies.add(batch.groupBy("file_name").agg(*agg_exprs), batch_label)
