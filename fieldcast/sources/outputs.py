"""Atomic, versioned outputs on plain Parquet.

Every write goes to a new `version=N` directory and becomes visible when its commit marker appears in
`_commits`. A job that fails midway therefore leaves the previous state intact, and a rerun writes
the next version. Nothing is overwritten or deleted. Each location supports only one writer at a time.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64

from fieldcast.sources import storage

log = logging.getLogger(__name__)

WHOLE, CHANGES = "whole", "changes"
COMPACTION_INTERVAL = 8

TABLE_PARTS_SETTING = "spark.fieldcast.tableParts"
DEFAULT_TABLE_PARTS = 8
# Keys are hashed to slots, and slots map to partitions. This bounds the number of slots collected for a batch.
_HASH_SLOTS = 1 << 16


class Version(NamedTuple):
    """A committed write, either a full snapshot or a delta. `label` identifies the source batch."""

    number: int
    kind: str
    label: str


@dataclass(frozen=True)
class VersionedFolder:
    """A directory that stores a sequence of committed versions."""

    spark: SparkSession
    root: str

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        markers = (
            name.split("_", 2)
            for name in storage.list_folder(self.spark, f"{self.root}/_commits")
        )
        return [Version(int(number), kind, label) for number, kind, label in markers]

    def live_versions(self) -> list[Version]:
        """Return the latest full snapshot and all subsequent deltas."""
        versions = self.versions()
        if not versions:
            raise storage.MissingInputError(f"no finished output found at {self.root}")
        snapshot_index = max(
            (i for i, version in enumerate(versions) if version.kind == WHOLE),
            default=0,
        )
        return versions[snapshot_index:]

    def folder(self, version_number: int) -> str:
        """Return the data directory of a version."""
        return f"{self.root}/version={version_number}"

    @contextmanager
    def new_version(self, kind: str, label: str = "") -> Iterator[str]:
        """Yield an unused version directory, and commit it if the block exits without an error."""
        version_number = (
            max((version.number for version in self.versions()), default=0) + 1
        )
        while storage.exists(self.spark, self.folder(version_number)):
            version_number += 1
        yield self.folder(version_number)
        storage.create_marker(
            self.spark, f"{self.root}/_commits/{version_number:010d}_{kind}_{label}"
        )


@dataclass(frozen=True)
class StoredTable(VersionedFolder):
    """A merge-on-read table whose write cost scales with batch size rather than table size.

    With `keys`, a batch is upserted, replacing all stored rows with a matching key, and each
    version is hash-partitioned on the first key. Without `keys`, a batch is appended.
    With `gathers_parts`, a batch is shuffled to reduce the file count; otherwise each task writes
    its own files to each partition.
    """

    keys: Sequence[str] = ()
    gathers_parts: bool = True

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def holds(self, label: str) -> bool:
        """Return whether the batch identified by `label` has been committed."""
        return any(version.label == label for version in self.versions())

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table contents by committing `df` as a full snapshot."""
        with self.new_version(WHOLE, label) as version_dir:
            self._write(df, version_dir)

    def add(self, df: DataFrame, label: str = "") -> None:
        """Upsert or append `df`. Labelled writes are idempotent: an already committed batch is skipped."""
        if label and self.holds(label):
            return
        with self.new_version(
            CHANGES if self.exists() else WHOLE, label
        ) as version_dir:
            self._write(df, version_dir)
        if self.keys and self._changes_outweigh_base():
            self.replace(self.read(), label)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If `near` is given, prune to the partitions that its first key column hashes to."""
        base, *deltas = self.live_versions()
        slots = (
            None
            if near is None
            else {slot for (slot,) in near.select(self._slot()).distinct().collect()}
        )
        if not (self.keys and deltas):
            return self._scan([base, *deltas], slots).drop("version")
        keys = list(self.keys)
        delta_df = self._scan(deltas, slots)
        base_df = self._scan([base], slots).drop("version")
        unchanged_df = base_df.join(delta_df.select(keys), keys, "left_anti")
        if len(deltas) > 1:
            latest_versions_df = delta_df.groupBy(keys).agg(
                F.max("version").alias("version")
            )
            delta_df = delta_df.join(
                latest_versions_df, [*keys, "version"], "left_semi"
            )
        return unchanged_df.unionByName(delta_df.drop("version")).select(
            base_df.columns
        )

    def read_batch(self, label: str) -> DataFrame:
        """Read the batch committed under `label`."""
        version = next(version for version in self.versions() if version.label == label)
        return self._scan([version]).drop("version")

    def changes_after(self, version_number: int) -> DataFrame | None:
        """Read all deltas committed after `version_number`, or return None if there are none."""
        deltas = [
            version
            for version in self.versions()
            if version.number > version_number and version.kind == CHANGES
        ]
        return self._scan(deltas).drop("version") if deltas else None

    def _slot(self) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(_HASH_SLOTS))

    def _parts(self, version_dir: str) -> list[str]:
        return [
            f"{version_dir}/{name}"
            for name in storage.list_folder(self.spark, version_dir)
            if name.startswith("part=")
        ]

    def _write(self, df: DataFrame, version_dir: str) -> None:
        """Write `df` to `version_dir`, hash-partitioned if the table has keys.

        Partition names include the partition count (e.g. `3of8`), so the count can change between versions.
        """
        if not self.keys:
            storage.write_parquet(df, version_dir)
            return
        num_partitions = int(
            self.spark.conf.get(TABLE_PARTS_SETTING, str(DEFAULT_TABLE_PARTS))
        )
        partitioned_df = df.withColumn(
            "part", concat_ws("of", self._slot() % num_partitions, lit(num_partitions))
        )
        storage.write_parquet(
            (
                partitioned_df.hint("rebalance", "part")
                if self.gathers_parts
                else partitioned_df
            ),
            version_dir,
            "part",
        )
        if not self._parts(version_dir):
            storage.write_parquet(df.limit(0), f"{version_dir}/part=0of1")

    def _scan(
        self, versions: Sequence[Version], slots: set[int] | None = None
    ) -> DataFrame:
        def contains_any_slot(partition_path: str) -> bool:
            partition_id, num_partitions = map(
                int, partition_path.rpartition("=")[2].split("of")
            )
            return not slots.isdisjoint(
                range(partition_id, _HASH_SLOTS, num_partitions)
            )

        paths = [self.folder(version.number) for version in versions]
        if self.keys:
            paths = [
                partition_path
                for version_dir in paths
                for partition_path in self._parts(version_dir)
            ]
        selected_paths = (
            paths if slots is None else list(filter(contains_any_slot, paths))
        )
        df = self.spark.read.option("basePath", self.root).parquet(
            *selected_paths or paths[:1]
        )
        df = df.drop("part") if self.keys else df
        return df if selected_paths else df.limit(0)

    def _changes_outweigh_base(self) -> bool:
        """Return whether the table is due for compaction.

        Compacting only once the deltas are as large as the base keeps the amortized cost per added row constant.
        """
        base, *deltas = self.live_versions()
        if not deltas or len(deltas) % COMPACTION_INTERVAL:
            return False
        sizes = [
            storage.get_size_in_bytes(self.spark, self.folder(version.number))
            for version in (base, *deltas)
        ]
        return sum(sizes[1:]) >= sizes[0]


@dataclass(frozen=True)
class JobRun:
    """The output directory for the tables, reports and models of a single job run."""

    folder: str

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as a Parquet table and read it back."""
        return storage.write_and_read(df, f"{self.folder}/tables/{name}")

    def report(
        self, name: str, summary_df: DataFrame, order: Sequence[str] = ()
    ) -> None:
        """Write a small summary as a single CSV file with a header."""
        single_partition_df = summary_df.repartition(1).sortWithinPartitions(
            *(order or summary_df.columns[:1])
        )
        single_partition_df.write.csv(
            f"{self.folder}/reports/{name}",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def model_path(self, name: str) -> str:
        """Return the save path for the named model."""
        return f"{self.folder}/models/{name}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, or a scratch directory for callers that only need the returned DataFrame."""
    return (
        str(output_dir) if output_dir else storage.create_scratch_dir(spark, "output")
    )


@contextmanager
def new_run(spark: SparkSession, output_dir: str | None) -> Iterator[JobRun]:
    """Start a job run whose outputs atomically replace the previous run's when the block succeeds."""
    with VersionedFolder(spark, resolve_output_dir(spark, output_dir)).new_version(
        WHOLE
    ) as run_dir:
        yield JobRun(run_dir)
    log.info("outputs are in %s", run_dir)


def get_latest_run(spark: SparkSession, output_dir: str) -> JobRun:
    """Return the latest committed run under `output_dir`."""
    versioned_folder = VersionedFolder(spark, str(output_dir))
    return JobRun(versioned_folder.folder(versioned_folder.live_versions()[0].number))
