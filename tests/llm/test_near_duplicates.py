import random
import re
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest

from fieldcast.llm import linking, minhash
from fieldcast.llm.components import connected_components
from fieldcast.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_join,
)
from fieldcast.llm.minhash import fingerprint, estimate_jaccard, near_duplicates
from fieldcast.llm.queries import similarity_components
from fieldcast.llm.query_sql import SIMILARITY_COMPONENTS
from fieldcast.llm.shingles import Shingles, SimilarityConfig
from fieldcast.llm.text import SLICE_BYTES
from fieldcast.operators.lookup import BROADCAST_BYTES_SETTING
from fieldcast.operators.small import create_local_df
from tests.llm import corpora


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", corpora.ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(neighbours):
    component_ids = {}
    for root in range(len(neighbours)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def brute_force_near_duplicates(texts, similarity=SimilarityConfig()):
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    neighbours = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= similarity.percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = find_connected_components(neighbours)
    return [
        (i, len(shingle_sets[i]), component_ids[i], len(neighbours[i]))
        for i in range(len(texts))
    ]


@pytest.fixture(scope="module")
def texts():
    """Return duplicates, a similarity chain, a large near-threshold cluster, nested short texts and a shared prefix."""
    rng = random.Random(10)
    chain, base, prefix, long_doc = (
        corpora.words(rng, count) for count in (200, 90, 60, 8_000)
    )
    corpus = [chain[start : start + 60] for start in range(0, 140, 5)]
    for _ in range(120):
        edit_positions = rng.sample(range(90), rng.randrange(1, 4))
        corpus.append(
            [
                corpora.generate_text(rng, 1, 3) if i in edit_positions else word
                for i, word in enumerate(base)
            ]
        )
    corpus += [prefix + corpora.words(rng, rng.randrange(30)) for _ in range(30)]
    corpus += [chain[-length:] for length in range(1, 20)] + [
        corpora.words(rng, 14, 2) for _ in range(60)
    ]
    corpus += [base] * 40 + [long_doc, long_doc[:7_000], long_doc[:4_000] + chain]
    corpus = [" ".join(words) for words in corpus] + [
        "\n".join(base).upper(),
        *corpora.EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "options",
    [
        {"boundary": 70, "tile_shingles": 1500},
        {"boundary": 100, "subset_size": 3},
        {"similarity": SimilarityConfig(words=2, percent=50)},
    ],
    ids=["both routes and small tiles", "triples", "boundary by cost"],
)
def test_jaccard_join_matches_brute_force(spark, texts, options):
    rows = corpora.collect_sorted_by_id(
        jaccard_join(corpora.documents(spark, texts), **options)
    )
    assert [row[:4] for row in rows] == brute_force_near_duplicates(
        texts, options.get("similarity", SimilarityConfig())
    )
    assert all(row.is_leader == (row.doc_id == row.component_id) for row in rows)


def test_components_unchanged_when_skipping_connected_pairs_and_broadcasts(
    spark, texts
):
    spark.conf.set(BROADCAST_BYTES_SETTING, "0")
    try:
        rows = corpora.collect_sorted_by_id(
            jaccard_join(
                corpora.documents(spark, texts), with_links=False, tile_shingles=400
            )
        )
    finally:
        spark.conf.unset(BROADCAST_BYTES_SETTING)
    assert [row[:3] for row in rows] == [
        row[:3] for row in brute_force_near_duplicates(texts)
    ]


def test_minhash_lsh_components_match_brute_force(spark, texts):
    rows = corpora.collect_sorted_by_id(
        near_duplicates(
            corpora.with_conflicting_columns(corpora.documents(spark, texts))
        )
    )
    assert [row[:3] for row in rows] == [
        row[:3] for row in brute_force_near_duplicates(texts)
    ]


def test_large_near_duplicate_cluster_is_tiled_and_connected_with_few_probes(spark):
    rows = [(node, 100, 1, [*range(95), 1000 + node // 2]) for node in range(3000)]
    sets_df = create_local_df(
        spark, rows, "node bigint, size bigint, copies bigint, shingles array<bigint>"
    )
    tiles = linking._Tiles.of(
        sets_df, sets_df.selectExpr("node", "0L as signature"), 80, 5000
    )
    assert max(size for _, size in tiles.homes.groupBy("tile").count().collect()) < 300
    probes_df = tiles.scouting_visits()
    assert probes_df.count() < 60
    assert tiles.remaining_visits(connected_components(tiles.link(probes_df))).isEmpty()


def test_size_boundary_increases_when_single_shingles_are_not_selective(spark):
    rng = random.Random(11)

    def compute_boundary(vocab_size):
        rows = [
            (node, 6, 1, sorted(rng.sample(range(vocab_size), 6)))
            for node in range(20_000)
        ]
        sets_df = create_local_df(
            spark, rows, "node bigint, size bigint, slack int, shingles array<bigint>"
        )
        return choose_size_boundary(sets_df, SimilarityConfig())

    assert compute_boundary(100_000) <= 6 < compute_boundary(50)


def test_deduplication_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (5, "A B"),
        (5, "A B"),
        (7, "a  b"),
        (5, "other"),
        (None, "alone"),
        (8, None),
        (9, None),
    ]
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        )
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and corpora.conflicting_columns_preserved(deduped_df.collect())
    )
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [rows[1], *rows[4:]]
    )


@pytest.mark.parametrize("operator", [jaccard_join, near_duplicates])
def test_empty_table_has_no_components(spark, operator):
    assert operator(corpora.documents(spark, [])).collect() == []


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    rng = random.Random(12)
    nodes = rng.sample(range(900), 900)
    edges = [
        *zip(nodes[:150], nodes[1:150]),
        *((nodes[150], node) for node in nodes[151:400]),
    ]
    edges += [rng.sample(nodes[400:], 2) for _ in range(260)] + [
        (node, node + 1) for node in range(900, 999)
    ]
    neighbours = [
        [a + b - node for a, b in edges if node in (a, b)] for node in range(1000)
    ]
    result_df = connected_components(
        create_local_df(spark, edges, "node bigint, root bigint")
    ).select("node", "root")
    assert dict(result_df.collect()) == {
        node: root
        for node, root in find_connected_components(neighbours).items()
        if node != root
    }


def test_fingerprints_estimate_jaccard_similarity(spark):
    words = corpora.words(random.Random(13), 600)
    pairs = [
        (" ".join(words[:300]), " ".join(words[shift : shift + 300]))
        for shift in range(0, 301, 30)
    ]
    pairs_df = create_local_df(
        spark, [*pairs, (None, " "), (None, "a")], "one string, other string"
    )
    fingerprints_df = pairs_df.withColumns(
        {"left": fingerprint("one"), "right": fingerprint("other")}
    )
    for text_a, text_b, estimate in fingerprints_df.select(
        "one", "other", estimate_jaccard("left", "right")
    ).collect():
        a, b = shingles(text_a), shingles(text_b)
        exact = len(a & b) / len(a | b) if a | b else 1
        assert estimate == pytest.approx(
            exact, abs=4 * (exact * (1 - exact) / 130) ** 0.5
        )


def test_long_texts_shared_across_columns_are_hashed_once_in_separate_batches():
    def compute_fingerprints(texts, *other_columns):
        return minhash._fingerprints(
            texts,
            *map(pa.array, other_columns),
            names=["one", "other"],
            hasher=minhash.MinHasher(),
        )

    texts = [b"a " * SLICE_BYTES, b"", b"b c " * SLICE_BYTES, b"short"]
    expected = [compute_fingerprints([text])["one"][0] for text in texts]
    with patch.object(Shingles, "of", wraps=Shingles.of) as shingles_spy:
        assert compute_fingerprints(texts, texts[::-1]) == {
            "one": expected,
            "other": expected[::-1],
        }
    assert [call.args[0] for call in shingles_spy.call_args_list] == [
        texts[:2],
        texts[2:],
    ]


def test_report_matches_reference_sql(spark, sample_dir):
    expected = corpora.run_reference_sql(SIMILARITY_COMPONENTS, sample_dir)
    assert (
        corpora.collect_sorted_by_id(similarity_components(spark, sample_dir))
        == expected
    )
