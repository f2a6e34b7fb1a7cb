import random
from collections import Counter, defaultdict

import pytest

from fieldcast.llm.packing import summarize_bins, conflict_free_best_fit, pack_sequences
from fieldcast.operators.small import create_local_df
from tests.llm import corpora

ITEM_FIELDS = "doc_id bigint, n_tokens bigint, source string, cluster bigint"


def brute_force_packing(chunks, capacity, max_per_source):
    bins, placements = [], []
    for chunk in chunks:
        size, source, cluster = chunk
        candidates = [
            (-used, bin_id)
            for bin_id, bin_chunks in enumerate(bins)
            if (used := sum(other[0] for other in bin_chunks)) + size <= capacity
            and (
                source is None
                or sum(other[1] == source for other in bin_chunks) < max_per_source
            )
            and (cluster is None or all(other[2] != cluster for other in bin_chunks))
        ]
        if not candidates:
            bins.append([])
        negated_offset, bin_id = min(candidates, default=(0, len(bins) - 1))
        bins[bin_id].append(chunk)
        placements.append((bin_id, -negated_offset))
    return placements


@pytest.mark.parametrize("per_source", [1, 3])
def test_conflict_free_best_fit_matches_brute_force(per_source):
    rng = random.Random(7)
    for _ in range(30):
        chunks = [
            (
                rng.randrange(21),
                rng.choice([None, 0, 0, 1, 2, 70]),
                rng.choice([None, *range(15)]),
            )
            for _ in range(80)
        ]
        assert conflict_free_best_fit(chunks, 20, per_source) == brute_force_packing(
            chunks, 20, per_source
        )


def test_packs_each_token_once_without_conflicts_regardless_of_partitioning(spark):
    rng = random.Random(8)
    items = [
        (n, rng.randrange(90), rng.choice(["hot"] * 5 + list("abcdefghij")), n // 2)
        for n in range(900)
    ]
    items += [
        (900, 150_050, "a", None),
        (901, None, None, None),
        (902, -3, "b", 1),
        (None, 100, None, 2),
    ]
    items += [(903, 5, None, -1)] * 300
    items_df = corpora.with_conflicting_columns(
        create_local_df(spark, items, ITEM_FIELDS)
    )
    packed_df = pack_sequences(items_df, 100, pool_pieces=700)
    rows = packed_df.collect()
    assert Counter(rows) == Counter(
        pack_sequences(items_df.repartition(5), 100, pool_pieces=700).collect()
    )
    expected = Counter(
        (doc_id, start, min(max(length or 0, 0) - start, 100))
        for doc_id, length, *_ in items
        for start in range(0, max(length or 0, 1), 100)
    )
    assert (
        Counter((row.doc_id, row.first_token, row.n_tokens) for row in rows) == expected
    )
    bins = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.bin_offset, row.n_tokens)):
        assert (
            row.bin_offset
            == sum(other.n_tokens for other in bins[row.bin_id])
            <= 100 - row.n_tokens
        )
        for field in ("source", "cluster"):
            assert row[field] is None or row[field] not in [
                other[field] for other in bins[row.bin_id]
            ]
        bins[row.bin_id].append(row)
    padding = [row.padding for row in summarize_bins(packed_df, 100).collect()]
    assert len(padding) == len(bins) and sum(padding) < 0.05 * sum(
        item[1] for item in items[:900]
    )


def test_merges_underfilled_bins_across_pools(spark):
    items_df = create_local_df(
        spark, [(n, 10, None, None) for n in range(4000)], ITEM_FIELDS
    )
    bins = summarize_bins(pack_sequences(items_df, 100, pool_pieces=200), 100).collect()
    assert sorted(doc_id for row in bins for doc_id in row.doc_ids) == list(range(4000))
    assert [row.padding for row in bins] == [0] * 400


def test_empty_table_has_no_bins(spark):
    assert pack_sequences(create_local_df(spark, [], ITEM_FIELDS)).collect() == []
