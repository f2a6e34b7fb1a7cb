"""Lookup table joins that handle skewed join keys."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from fieldcast.functions.numeric import total
from fieldcast.sources.storage import stage

BROADCAST_BYTES_SETTING = "spark.fieldcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
SALTS = 32


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per join key, whose size has been checked against the broadcast threshold."""

    table: DataFrame
    key: str
    fits_broadcast: bool

    @classmethod
    def of(cls, table: DataFrame, key: str) -> Self:
        """Stage the lookup table and estimate its uncompressed size from its JSON representation."""
        staged_df = stage(table)
        size_bytes = staged_df.agg(total(octet_length(to_json(struct("*"))))).first()[0]
        return cls(staged_df, key, size_bytes <= broadcast_bytes(table.sparkSession))

    def attach(self, df: DataFrame, spread_by: str, how: str = "left") -> DataFrame:
        """Join the lookup table's columns to `df`.

        A lookup too large to broadcast uses a salted join: it is replicated `SALTS` times, and `df` is
        salted by a hash of its `spread_by` column. Stateful streams need this because adaptive query
        execution does not split their skewed joins.
        """
        if self.fits_broadcast:
            return df.join(broadcast(self.table), self.key, how)
        salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), lit(SALTS)))
        replicated_df = self.table.withColumn(
            "_salt", explode(sequence(lit(0), lit(SALTS - 1)))
        )
        return salted_df.join(replicated_df, [self.key, "_salt"], how).drop("_salt")
