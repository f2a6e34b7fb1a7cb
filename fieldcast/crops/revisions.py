"""Persist crop statistics and upsert revisions from later releases."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from fieldcast.functions.numeric import all_present
from fieldcast.operators.merge import KEPT, set_aside_keyless, upsert_newest
from fieldcast.operators.ranking import get_top_k_per_group
from fieldcast.sources.outputs import StoredTable

OBSERVATION_KEY = ("area_code", "item", "element", "year")
OBSERVATION_COLUMNS = ("unit", "value", "flag")
REVISION_PRECEDENCE = ("released_on", "revision_id")


@dataclass(frozen=True)
class CropStatistics:
    """Tables under `root`: observations keyed by area, crop, element and year, plus rejected revisions."""

    spark: SparkSession
    root: str

    @property
    def figures(self) -> StoredTable:
        """Table of current observations; revised rows keep the first published value in `previous_value`."""
        return StoredTable(self.spark, f"{self.root}/figures", OBSERVATION_KEY)

    @property
    def rejects(self) -> StoredTable:
        """Table of revisions rejected for having a null key column."""
        return StoredTable(
            self.spark, f"{self.root}/rejected_revisions", ["revision_id"]
        )

    def initialise(self, records: DataFrame) -> None:
        """Load the first record per key, preferring non-null values. No-op if the table already exists."""
        if self.figures.exists():
            return
        has_key = all_present(OBSERVATION_KEY)
        StoredTable(self.spark, f"{self.root}/rejected_records").replace(
            records.where(~has_key)
        )
        deduplicated = get_top_k_per_group(
            records.where(has_key), OBSERVATION_KEY, [isnull("value"), "row_id"], 1
        )
        provenance = {
            "previous_value": lit(None).cast("double"),
            "released_on": lit(None).cast("date"),
            "revision_id": lit(None).cast("bigint"),
            "status": lit(KEPT),
        }
        self.figures.replace(
            deduplicated.select(*OBSERVATION_KEY, *OBSERVATION_COLUMNS).withColumns(
                provenance
            )
        )

    def apply(self, revisions: DataFrame) -> None:
        """Upsert a batch of revisions; releases may be replayed or arrive out of order."""
        set_aside_keyless(revisions, OBSERVATION_KEY, self.rejects)
        updates = revisions.select(
            *OBSERVATION_KEY, *OBSERVATION_COLUMNS, *REVISION_PRECEDENCE
        )
        upsert_newest(
            self.figures,
            updates,
            REVISION_PRECEDENCE,
            remember={"previous_value": "value"},
        )
