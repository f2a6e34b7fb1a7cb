"""All credentials in these tests are fake or randomly generated."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fieldcast.llm import randomness
from fieldcast.llm.queries import secret_report
from fieldcast.llm.secret_scan import find_secrets, redact_secrets
from tests.llm import corpora

FAKE_HEX_SECRET = "3f9a07c41be85d62a0f3c7194be6d258"
FAKE_AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


def collect_detected_secrets(spark, texts):
    rows = corpora.collect_sorted_by_id(find_secrets(corpora.documents(spark, texts)))
    return [
        [(secret.kind, row.text[secret.start : secret.end]) for secret in row.secrets]
        for row in rows
    ]


def test_detects_known_secret_patterns(spark):
    cases = {
        f'😀é Token" = "{FAKE_HEX_SECRET}"': [
            ("assign", FAKE_HEX_SECRET),
            ("hex", FAKE_HEX_SECRET),
        ],
        "API_KEY:abc.def apikey=short PassWd  =  'hunter22'": [
            ("assign", "abc.def"),
            ("assign", "hunter22"),
        ],
        "secret=token = abcdefgh": [],
        "ſecret=abcdefgh to\N{KELVIN SIGN}en=abcdefgh password\t=abcdefgh": [],
        f"x{FAKE_AWS_ACCESS_KEY}, {FAKE_AWS_ACCESS_KEY[:-1]}": [
            ("access", FAKE_AWS_ACCESS_KEY)
        ],
        f"{'0' * 24} {'0' * 23}": [("hex", "0" * 24)],
        "word " * 300_000 + FAKE_AWS_ACCESS_KEY: [("access", FAKE_AWS_ACCESS_KEY)],
    } | dict.fromkeys(corpora.EDGE_CASE_TEXTS, [])
    assert collect_detected_secrets(spark, list(cases)) == list(cases.values())


def test_detects_random_tokens_in_every_encoding_and_ignores_identifiers(spark):
    rng = random.Random(2)
    alphabets = [
        "".join(char_classes) for char_classes in randomness.ENCODINGS.values()
    ]
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(40)
    ]
    non_secrets = [
        "".join(map(str.title, corpora.words(rng, 4))) for _ in range(300)
    ] + [
        "AbstractSingletonProxyFactoryBean",
        "Donaudampfschifffahrtsgesellschaft",
        "test_read_table_with_2_columns_v3",
        "/usr/local/lib/python3/site-packages",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "X1X1X1X1X1X1X1X1X1X1X1X1X1X1",
        "31415926535897932384626",
    ]
    detected = collect_detected_secrets(
        spark, [f"use live_key_{key} here" for key in keys] + non_secrets
    )
    assert (
        np.mean(
            [
                any(key in span for _, span in matches)
                for key, matches in zip(keys, detected)
            ]
        )
        > 0.9
    )
    assert np.mean([bool(matches) for matches in detected[len(keys) :]]) < 0.01
    assert not any(detected[-7:])


@pytest.mark.parametrize("encoding", ["base32", "base62", "base64"])
def test_detects_and_redacts_single_key_among_thousands_of_identifiers(spark, encoding):
    # The key and identifiers are synthetic test data.
    key = "".join(
        random.Random(4).choices("".join(randomness.ENCODINGS[encoding]), k=40)
    )
    words = "Abstract Singleton Proxy Factory Bean Get User By Id".split()
    identifiers = ["".join(parts) for parts in itertools.permutations(words, 5)][::2]
    texts = [
        " ".join([*context, key, *context])
        for context in (identifiers, identifiers[:1] * 3000)
    ]
    assert collect_detected_secrets(spark, texts) == [[("random", key)]] * 2
    redacted = corpora.collect_sorted_by_id(
        redact_secrets(corpora.documents(spark, texts))
    )
    assert [row.text for row in redacted] == [
        text.replace(key, "[SECRET]") for text in texts
    ]


def test_duplicate_tokens_do_not_affect_q_values_and_are_all_reported(spark):
    key, identifier = (
        "q7Zk2XfB9wLr4TnV0cYh",
        "AbstractSingletonProxyFactoryBean ",
    )  # Synthetic test data.
    docs = corpora.documents(
        spark, [f"{identifier}{key}", f"{key} {identifier * 500}{key}"]
    )
    single_q_values, repeated_q_values = (
        [secret.q_value for secret in row.secrets]
        for row in corpora.collect_sorted_by_id(find_secrets(docs))
    )
    assert len(single_q_values) == 1 and repeated_q_values == single_q_values * 2


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_p_value_decreases_with_token_length(encoding):
    key = "".join(
        random.Random(5).choices("".join(randomness.ENCODINGS[encoding]), k=512)
    )
    p_values = [
        randomness.RandomnessTester().p_ordinary(key[:length], encoding)
        for length in (64, 128, 256, 512)
    ]
    assert all(
        p_longer < p_shorter / 100
        for p_shorter, p_longer in itertools.pairwise(p_values)
    )


@pytest.mark.parametrize("encoding", ["hex", "base32", "base64"])
def test_likelihood_bound_holds_for_decoys(encoding):
    bounds = np.array(
        [
            randomness.likelihood_bound(decoy, encoding)
            for decoy in randomness._simulate_decoys(encoding, 32)
        ]
    )
    assert all(np.mean(bounds <= alpha) <= alpha for alpha in (0.1, 0.01, 0.001))


@pytest.mark.parametrize("encoding", ["hex", "base32", "base64"])
@pytest.mark.parametrize("length", [20, 200])
def test_combined_test_rejects_random_strings_near_significance_level(encoding, length):
    symbols = np.random.default_rng(3).integers(
        len("".join(randomness.ENCODINGS[encoding])), size=(5000, length)
    )
    assert (
        0.025
        < np.mean(randomness.combined_randomness_test(symbols, encoding) < 0.05)
        < 0.09
    )


def test_each_randomness_test_detects_its_target_pattern():
    assert randomness.uniformity_test(np.array([[0, 1, 2] * 12]), 16) < 1e-6
    assert (
        randomness.runs_test(np.array([[0] * 20 + [1] * 20]), np.array([0.5, 0.5]))
        < 1e-6
    )
    assert randomness.serial_correlation_test(np.arange(40)[None, :]) < 1e-6


def test_q_values_correct_for_multiple_testing():
    assert randomness.q_values([0.04, 0.01, 0.9, 0.03]) == pytest.approx(
        [0.16 / 3, 0.04, 0.9, 0.16 / 3]
    )


def test_false_discovery_rate_is_split_across_encodings_and_p_values_of_one_are_unchanged():
    q_values = randomness.q_values_by_encoding(
        [0.01, 1.0] + [1.0] * 998, ["base32", "hex"] + ["base62"] * 998
    )
    assert q_values == pytest.approx([0.03] + [1] * 999)


def test_redaction_changes_only_secrets_and_n_chars(spark):
    docs = corpora.documents(
        spark,
        [f"é token={FAKE_HEX_SECRET} end", "plain", "plain", None],
        ids=[1, 2, 2, None],
    )
    docs = corpora.with_conflicting_columns(docs).withColumn("n_chars", lit(-1))
    rows = corpora.collect_sorted_by_id(redact_secrets(docs))
    assert (rows[0].text, rows[0].n_chars) == ("é token=[SECRET] end", 20)
    assert rows[1:] == corpora.collect_sorted_by_id(docs)[1:]
    assert collect_detected_secrets(spark, [rows[0].text]) == [[]]
    assert (
        redact_secrets(docs.limit(0)).collect()
        == find_secrets(docs.limit(0)).collect()
        == []
    )


def test_report_hashes_known_pattern_matches_and_lists_all_findings(spark, tmp_path):
    key = "".join(
        random.Random(3).choices("".join(randomness.ENCODINGS["base62"]), k=32)
    )
    texts = [f"secret={FAKE_HEX_SECRET} {key}", None]
    corpora.documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    pattern_spans = "assign:0:39,hex:7:39"
    assert corpora.collect_sorted_by_id(secret_report(spark, str(tmp_path))) == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},random:40:72",
        ),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_report_spans_cover_whole_assignments_with_code_point_offsets(spark, tmp_path):
    text = f"😀 {'0' * 24} API_KEY' = 'abc.def' token=short"  # Synthetic test data.
    corpora.documents(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    pattern_spans = "hex:2:26,assign:27:46"
    assert secret_report(spark, str(tmp_path)).collect() == [
        (0, 1, 0, 1, hashlib.sha256(pattern_spans.encode()).hexdigest(), pattern_spans)
    ]
