"""Test that packing sends document text to Python in Arrow batches of at most a few megabytes."""

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from fieldcast.llm import queries


def test_long_texts_are_not_sent_in_one_batch(spark, tmp_path, monkeypatch):
    def get_batch_size_mb(texts: pa.Array) -> pa.Array:
        return pa.array([1 + (texts.nbytes >> 20)] * len(texts), pa.int64())

    batch_size_udf = arrow_udf(get_batch_size_mb, "bigint")
    monkeypatch.setattr(
        queries,
        "count_tokens",
        lambda df: df.withColumn("n_tokens", batch_size_udf("text")),
    )
    docs_df = spark.range(0, 48, 1, 1).selectExpr(
        "id AS doc_id", "'web' AS source", "rpad(id, 250000, 'x') AS text"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    captured_rows = []
    original_pack = queries.pack_sequences
    monkeypatch.setattr(
        queries,
        "pack_sequences",
        lambda df: captured_rows.extend(df.collect()) or original_pack(df),
    )
    assert queries.packing_plan(spark, str(tmp_path)).count() == 48
    assert max(row.n_tokens for row in captured_rows) <= 4
