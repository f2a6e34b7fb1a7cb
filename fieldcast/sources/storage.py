"""Utilities for Hadoop-compatible file systems and scratch storage in the shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_DOUBLE_COLUMN_THRESHOLD = 16

_staging_cleanup: ContextVar[ExitStack | None] = ContextVar(
    "staging_cleanup", default=None
)


class MissingInputError(FileNotFoundError):
    """Raised when a required table, directory or saved model does not exist."""


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return `path` if it exists; otherwise raise `MissingInputError`, using `what` to describe the input."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} not found at {path}")
    return path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory. The path must exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under `path`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which also receives `checkpoint()` data.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fieldcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique directory under the checkpoint directory; it is deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/fieldcast-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete any tables staged within the block or decorated function when it exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_staging_cleanup.reset, _staging_cleanup.set(cleanup))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write `rows` as a new Parquet table.

    Feature tables are many times wider than their source readings. Dictionary encoding with Zstandard compression
    stores them in just over half the space of plain-encoded doubles with Snappy.
    """
    writer = rows.write
    if sum(dtype == "double" for _, dtype in rows.dtypes) > _DOUBLE_COLUMN_THRESHOLD:
        writer = writer.option("compression", "zstd")
    writer.parquet(path, partitionBy=partition_by)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a staging table for reuse by multiple downstream steps.

    Unlike a cache, the table survives executor loss, lets each reader prune columns, and gives
    the optimizer accurate size statistics for choosing broadcast joins.
    """
    staging_dir = create_scratch_dir(rows.sparkSession, "stage")
    if (cleanup := _staging_cleanup.get()) is not None:
        file_system, hadoop_path = _get_fs_and_path(rows.sparkSession, staging_dir)
        cleanup.callback(file_system.cancelDeleteOnExit, hadoop_path)
        cleanup.callback(file_system.delete, hadoop_path, True)
    return write_and_read(rows, f"{staging_dir}/rows")
