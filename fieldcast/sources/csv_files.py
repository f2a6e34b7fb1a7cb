"""CSV ingestion: stream files from a directory, parse records into typed columns and flag invalid ones.

Both parsers return the typed columns, `file_name`, the `raw` text of rejected records and an `outcome`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    from_csv,
    lit,
    regexp_replace,
    replace,
    struct,
    to_csv,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from fieldcast.functions.parsing import any_unparsed, parse
from fieldcast.sources import storage
from fieldcast.sources.tables import (
    CROP_FIELDS,
    MEASURES,
    READING_FIELDS,
    create_file_stream_reader,
)

LOADED, SKIPPED = "loaded", "skipped"
FIELD_COUNT = "field_count"
BAD_TIME = "bad_time"
BAD_NUMBER = "bad_number"

STATION_HEADER = ",".join(("time", "location", "station_id", *MEASURES))
BYTE_ORDER_MARK = "\ufeff"

# All fields are read as strings, so Spark only marks a record as corrupt when its field count is wrong.
_CORRUPT_RECORD_COLUMN = "_miscounted"
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def _build_string_schema(schema_ddl: str) -> StructType:
    return StructType(
        [
            StructField(name, StringType())
            for name in (*StructType.fromDDL(schema_ddl).names, _CORRUPT_RECORD_COLUMN)
        ]
    )


def _parse_columns(raw_fields: Column, schema_ddl: str) -> dict[str, Column]:
    return {
        field.name: parse(raw_fields[field.name], field.dataType.simpleString())
        for field in StructType.fromDDL(schema_ddl)
    }


def _create_recursive_reader(spark: SparkSession, input_dir: str) -> DataStreamReader:
    storage.require_path(spark, input_dir, "folder of CSV files")
    return create_file_stream_reader(spark).options(recursiveFileLookup=True)


def _file_name() -> Column:
    """Return the decoded file name. Spark reports it URI-encoded, so a plus sign must not be decoded as a space."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def _is_first_line() -> Column:
    """Flag the first line of each file.

    Spark's text source has no line numbers, so this relies on a task reading each file block's lines in order.
    """

    @arrow_udf("boolean")
    def is_first_in_block(block_id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prev_block_id = None
        for batch in block_id_batches:
            block_ids = batch.to_numpy()
            yield pa.array(
                np.append(
                    block_ids[0] != prev_block_id, block_ids[1:] != block_ids[:-1]
                )
            )
            prev_block_id = block_ids[-1]

    block_start = col("_metadata.file_block_start")
    return is_first_in_block.asNondeterministic()(
        xxhash64("_metadata.file_path", block_start)
    ) & (block_start == 0)


def stream_station_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from the station files under `input_dir`, flagging each file's first line as its header.

    Large files are split across tasks.
    """
    lines_df = _create_recursive_reader(spark, input_dir).text(input_dir)
    return lines_df.select(
        _file_name(), col("value").alias("line"), _is_first_line().alias("is_header")
    )


def parse_station_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `line` into a reading, or record its first rejection reason. Headers and empty lines are skipped."""
    raw_fields, line = col("_text"), col("line")
    outcome = (
        when(col("is_header") | (line == ""), SKIPPED)
        .when(
            raw_fields.isNull() | raw_fields[_CORRUPT_RECORD_COLUMN].isNotNull(),
            FIELD_COUNT,
        )
        .when(any_unparsed(raw_fields, ["obs_time"]), BAD_TIME)
        .when(any_unparsed(raw_fields, MEASURES), BAD_NUMBER)
        .otherwise(LOADED)
    )
    parsed_cols = _parse_columns(raw_fields, READING_FIELDS)
    return (
        lines_df.withColumn(
            "_text",
            from_csv(line, _build_string_schema(READING_FIELDS).toDDL(), _CSV_OPTIONS),
        )
        .withColumns(parsed_cols)
        .withColumn("outcome", outcome)
        .select(
            "file_name",
            *parsed_cols,
            when(col("outcome") != LOADED, line).alias("raw"),
            "outcome"
        )
    )


def stream_crop_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream records from the crop files under `input_dir`, with all fields as strings.

    Fields may span lines, so each file is read by a single task. LF is the only record separator:
    auto-detecting it would rewrite line breaks inside quoted fields and misread files that mix LF and CRLF.
    """
    reader = _create_recursive_reader(spark, input_dir).schema(
        _build_string_schema(CROP_FIELDS)
    )
    records_df = reader.options(
        **_CSV_OPTIONS, header=True, multiLine=True, lineSep="\n"
    ).csv(input_dir)
    return records_df.select(_file_name(), struct(*records_df.columns).alias("record"))


def parse_crop_records(records_df: DataFrame) -> DataFrame:
    """Parse each `record` from `stream_crop_files` into typed columns, or record its first rejection reason."""
    record = col("record")
    raw_fields = col("_text")
    outcome = (
        when(raw_fields[_CORRUPT_RECORD_COLUMN].rlike(r"\A[\r\n]*\z"), SKIPPED)
        .when(raw_fields[_CORRUPT_RECORD_COLUMN].isNotNull(), FIELD_COUNT)
        .when(
            any_unparsed(raw_fields, ["area_code", "year_code", "year", "value"]),
            BAD_NUMBER,
        )
        .otherwise(LOADED)
    )
    raw_text = coalesce(
        raw_fields[_CORRUPT_RECORD_COLUMN],
        to_csv(raw_fields.dropFields(_CORRUPT_RECORD_COLUMN), {"escape": '"'}),
    )
    parsed_cols = _parse_columns(raw_fields, CROP_FIELDS)
    return (
        records_df.withColumn(
            "_text",
            record.withField("note", regexp_replace(record["note"], r"\r\z", "")),
        )
        .withColumns(parsed_cols)
        .withColumn("outcome", outcome)
        .select(
            "file_name",
            *parsed_cols,
            when(col("outcome") != LOADED, raw_text).alias("raw"),
            "outcome"
        )
    )
