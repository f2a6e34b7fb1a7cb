import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from fieldcast.llm.queries import shard_manifest
from fieldcast.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from fieldcast.operators.small import create_local_df
from tests.llm import corpora


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def slots_are_contiguous(rows):
    sizes = Counter(row.shard for row in rows)
    return {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(4)
    shard_counts = [1, 2, 9, 40, 65, 100_000]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(2000)),
    ]
    df = create_local_df(spark, zip(keys), "key bigint")
    for key, *shards in df.select(
        "key", *(jump_hash(df.key, n_shards) for n_shards in shard_counts)
    ).collect():
        assert shards == [
            reference_jump_hash(key % 2**64, n_shards) for n_shards in shard_counts
        ]


def test_adding_shards_moves_minimal_fraction_of_rows_to_new_shards_only(spark):
    moved = find_rows_to_move(spark.range(40_000).toDF("doc_id"), 40, 44).collect()
    assert {row.grown_shard for row in moved} == {40, 41, 42, 43}
    assert len(moved) == pytest.approx(40_000 * 4 / 44, rel=0.05)


@pytest.mark.parametrize("ties", [(), ("text",)])
def test_slots_are_contiguous_with_null_and_hot_keys(spark, ties):
    ids = [*range(300), *[7] * 200, None, None]
    docs = corpora.documents(
        spark, [*map(str, range(len(ids) - 2)), None, None], ids
    ).withColumn("shard", lit("old"))
    rows = assign_shards(corpora.with_conflicting_columns(docs), 5, ties=ties).collect()
    assert (
        len(rows) == len(ids)
        and slots_are_contiguous(rows)
        and corpora.conflicting_columns_preserved(rows)
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(set(ids))


def test_writes_every_row_to_its_assigned_shard(spark, tmp_path):
    docs = corpora.documents(spark, corpora.EDGE_CASE_TEXTS * 5)
    write_shards(docs, f"{tmp_path}/shards", 3)
    expected = assign_shards(docs.repartition(5), 3).select("doc_id", "text", "shard")
    assert corpora.collect_sorted_by_id(
        spark.read.parquet(f"{tmp_path}/shards")
    ) == corpora.collect_sorted_by_id(expected)
    assert assign_shards(docs.limit(0), 3).collect() == []


def test_manifest_covers_all_documents_without_python_udfs(spark, sample_dir):
    manifest = shard_manifest(spark, sample_dir)
    rows = corpora.collect_sorted_by_id(manifest)
    expected_sizes = corpora.run_reference_sql(
        "SELECT doc_id, strlen(coalesce(text, '')) + 16 FROM documents", sample_dir
    )
    assert [row[:2] for row in rows] == expected_sizes and slots_are_contiguous(rows)
    assert all(row.grown_shard in (row.shard, 40) for row in rows)
    assert "Python" not in manifest._jdf.queryExecution().executedPlan().toString()
