"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, sha2, substring, unhex, xxhash64

from fieldcast.operators.lookup import broadcast_bytes
from fieldcast.sources import storage

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Memory cost per key in a broadcast hash table.
_BYTES_PER_HASH = 48


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read the table `data_dir/name.parquet` with all its columns."""
    return spark.read.parquet(
        storage.require_path(spark, f"{data_dir}/{name}.parquet", f"input table {name}")
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns, evaluating the struct only once."""
    temp_col = unused_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def digest(data: Column) -> Column:
    """Return the SHA-256 hash of `data`, truncated to 16 bytes, for use as a join or grouping key."""
    return unhex(substring(sha2(data, 256), 1, 32))


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared staging directory and delete its shuffle files, which are no longer needed."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return storage.stage(df)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize an operator's result. Unlike with `materialize`, the data outlives the operator's staging scope."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return storage.write_and_read(
            df, f"{storage.create_scratch_dir(df.sparkSession, 'result')}/rows"
        )


def fits_broadcast(df: DataFrame, row_bytes: int) -> bool:
    """Return whether a materialized DataFrame with fixed-width rows fits the session's broadcast threshold."""
    return df.count() * row_bytes <= broadcast_bytes(df.sparkSession)


def fetch_texts(texts: DataFrame, lookup_keys: DataFrame, join_key: str) -> DataFrame:
    """Join each row of the materialized DataFrame `lookup_keys` to one matching row of `texts`.

    `texts` is deduplicated on `join_key` before the shuffle. If the lookup key hashes are small enough to
    broadcast, a semi join first filters out unmatched texts; the result is the same either way.
    """
    if fits_broadcast(lookup_keys, _BYTES_PER_HASH):
        key_hashes = broadcast(
            lookup_keys.select(xxhash64(join_key).alias("wanted_hash"))
        )
        texts = texts.join(
            key_hashes, xxhash64(join_key) == col("wanted_hash"), "left_semi"
        )
    return texts.dropDuplicates([join_key]).join(lookup_keys, join_key)
