"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from fieldcast.llm.frames import unused_column_name

MAX_SHARDS = 1 << 20

# Multiplier of the algorithm's 64-bit linear congruential generator. Spark raises on overflow, so the arithmetic
# uses 32-bit halves. Treating the low half as negative keeps every partial product within a signed long.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = (1 << 32) - 1
_LOW_FACTOR = (_MULTIPLIER & _LOW_32_MASK) - (1 << 32)
_HIGH_FACTOR = (_MULTIPLIER >> 32) + 1
_JUMPS_PER_LEVEL = 8
_BUCKETS_PER_SHARD = 1 << 16


def _jump_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
    halves = high.bitwiseAND(_LOW_32_MASK).alias("high"), low.bitwiseAND(
        _LOW_32_MASK
    ).alias("low")
    return struct(
        *halves, shard.cast("long").alias("shard"), target.cast("long").alias("target")
    )


def _jump(state: Column) -> Column:
    """Jump to the target shard and advance the generator to compute the next target."""
    low = state["low"] * _LOW_FACTOR + 1
    cross_terms = (state["high"] * _LOW_FACTOR).bitwiseAND(_LOW_32_MASK) + (
        state["low"] * _HIGH_FACTOR
    ).bitwiseAND(_LOW_32_MASK)
    high = (shiftright(low, 32) + cross_terms).bitwiseAND(_LOW_32_MASK)
    return _jump_state(
        high,
        low,
        state["target"],
        (state["target"] + 1) * (float(1 << 31) / (shiftright(high, 1) + 1)),
    )


def _jump_while_in_range(state: Column, num_shards: int, max_jumps: int) -> Column:
    """Apply up to `max_jumps` jumps. The loops are nested so a finished key skips the rest in logarithmic time."""
    if max_jumps == 1:
        return _jump(state)

    def advance(acc: Column, _: Column) -> Column:
        next_state = _jump_while_in_range(
            acc, num_shards, -(-max_jumps // _JUMPS_PER_LEVEL)
        )
        return when(acc["target"] < num_shards, next_state).otherwise(acc)

    return aggregate(
        array_repeat(lit(0), min(max_jumps, _JUMPS_PER_LEVEL)), state, advance
    )


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the shard (0 to `num_shards - 1`) for a 64-bit `key`, matching the published algorithm."""
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    initial_state = _jump_state(shiftrightunsigned(key, 32), key, lit(0), lit(0))
    return _jump_while_in_range(initial_state, num_shards, num_shards)["shard"].cast(
        "int"
    )


def shard_for_key(key_col: str, num_shards: int) -> Column:
    """Return the shard for `key_col`. Keys are hashed as strings regardless of type, and null is a valid key.

    When the shard count increases, a key either keeps its shard or moves to one of the new shards.
    """
    return jump_hash(xxhash64(col(key_col).cast("string")), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key_col: str = "doc_id", ties: tuple[str, ...] = ()
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous 0-based index within the shard, in deterministic pseudo-random order.

    To avoid processing a whole shard in one task, each shard is split into buckets that are numbered in parallel
    and offset by the preceding buckets' row counts. There are at most `MAX_SHARDS` buckets, regardless of the data.

    Rows with the same key share a shard and get different slots. The tie-breaker columns in `ties` order these
    rows and spread them across buckets; set them if keys may be skewed. `df` is scanned twice.
    """
    bucket_col = unused_column_name(df, "lane")
    offset_col = unused_column_name(df, "first_slot")
    shard = shard_for_key(key_col, num_shards)
    bucketed = df.withColumns(
        {
            "shard": shard,
            bucket_col: pmod(
                F.hash(key_col, *ties), lit(max(_BUCKETS_PER_SHARD // num_shards, 1))
            ),
        }
    )
    offset_window = Window.partitionBy("shard").orderBy(bucket_col)
    bucket_sizes = bucketed.groupBy("shard", bucket_col).count()
    offsets = bucket_sizes.select(
        "shard",
        bucket_col,
        (F.sum("count").over(offset_window) - col("count")).alias(offset_col),
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(
            xxhash64(key_col), key_col, *ties
        )
    )
    numbered = bucketed.join(
        broadcast(offsets), ["shard", bucket_col], "left"
    ).withColumn("slot", col(offset_col) + row_number - 1)
    return numbered.drop(bucket_col, offset_col)


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count increases, with their old `shard` and new `grown_shard`."""
    with_shards = df.withColumns(
        {
            "shard": shard_for_key(key_col, num_shards),
            "grown_shard": shard_for_key(key_col, new_num_shards),
        }
    )
    return with_shards.where(col("shard") != col("grown_shard"))


def write_shards(
    df: DataFrame, path: str, num_shards: int, key_col: str = "doc_id"
) -> None:
    """Write `df` as a new Parquet table with one `shard=N` partition per non-empty shard.

    Spark splits large shards into files based on the session's advisory partition size.
    """
    df.withColumn("shard", shard_for_key(key_col, num_shards)).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)
