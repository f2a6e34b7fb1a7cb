"""Statistical tests that distinguish random strings from identifiers and words.

A token is tested against the smallest common encoding whose alphabet covers it. Passing the tests is weak evidence
for a short token, so the result is calibrated against decoys: simulated non-secret tokens of the same length
and encoding. The fraction of decoys that look at least as random is the p-value for the null hypothesis "not a secret".
P-values below the simulation's resolution come from a likelihood ratio, which keeps decreasing with token length.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence

import numpy as np

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# Alphabets of common encodings, smallest first, each split into character classes.
ENCODINGS = {
    "hex": (_DIGITS, "abcdef"),
    "upper_hex": (_DIGITS, "ABCDEF"),
    "base32": ("234567", _UPPER),
    "base36": (_DIGITS, _LOWER),
    "upper_base36": (_DIGITS, _UPPER),
    "base62": (_DIGITS, _UPPER, _LOWER),
    "base64": (_DIGITS, _UPPER, _LOWER, "+/"),
    "base64url": (_DIGITS, _UPPER, _LOWER, "-_"),
}
REJECTION_LEVEL = 0.001

_DECOYS = 4000
# Statistical power only increases with length, so it is safe to rank longer tokens against decoys of this length.
_MAX_DECOY_LENGTH = 64
# Non-secret tokens rarely switch character class, and their character frequencies are skewed like natural language.
_DECOY_CLASS_DRAWS = 0.25
_DECOY_ZIPF_EXPONENT = 0.7
# Frequencies of a-z per 1,000 letters of English text.
_LETTER_FREQUENCIES = (
    82,
    15,
    28,
    43,
    127,
    22,
    20,
    61,
    70,
    1.5,
    8,
    40,
    24,
    67,
    75,
    19,
    1,
    60,
    63,
    91,
    28,
    10,
    24,
    1.5,
    20,
    1,
)
# Character class transition weights in identifiers, from row to column. Order: digit, uppercase, lowercase, punctuation.
_NAME_TRANSITION_WEIGHTS = (
    (40, 30, 15, 15),
    (2, 18, 75, 5),
    (2, 20, 73, 5),
    (5, 40, 50, 5),
)


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding whose alphabet covers `token`, if any; None for plain words and numbers."""
    characters = set(token)
    if (
        sum(
            not characters.isdisjoint(char_class)
            for char_class in (_DIGITS, _UPPER, _LOWER)
        )
        < 2
    ):
        return None
    return next(
        (
            name
            for name, classes in ENCODINGS.items()
            if characters <= set("".join(classes))
        ),
        None,
    )


def _upper_tail(z: np.ndarray) -> np.ndarray:
    return np.array([math.erfc(value / math.sqrt(2)) / 2 for value in z.tolist()])


def uniformity_test(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return the chi-squared uniformity p-value for each row of symbol indices in [0, `alphabet_size`).

    Expected counts are small, so this uses the statistic's exact mean and variance with the
    Wilson-Hilferty cube-root approximation.
    """
    n_rows, length = symbols.shape
    counts = np.bincount(
        (symbols + alphabet_size * np.arange(n_rows)[:, None]).ravel(),
        minlength=n_rows * alphabet_size,
    )
    statistic = (counts.reshape(n_rows, alphabet_size) ** 2).sum(
        axis=1
    ) * alphabet_size / length - length
    variance = 2 * (1 - 1 / length) / (9 * (alphabet_size - 1))
    return _upper_tail(
        (np.cbrt(statistic / (alphabet_size - 1)) - 1 + variance) / math.sqrt(variance)
    )


def runs_test(classes: np.ndarray, class_probs: np.ndarray) -> np.ndarray:
    """Return the two-sided p-value of each row's run count, assuming classes are sampled from `class_probs`."""
    n_pairs = classes.shape[1] - 1
    p_same_pair = (class_probs**2).sum()
    p_same_triple = (class_probs**3).sum()
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    n_changes = (classes[:, 1:] != classes[:, :-1]).sum(axis=1)
    return 2 * _upper_tail(
        np.abs(n_changes - n_pairs * (1 - p_same_pair)) / math.sqrt(variance)
    )


def serial_correlation_test(symbols: np.ndarray) -> np.ndarray:
    """Return the two-sided p-value of each row's lag-1 autocorrelation."""
    length = symbols.shape[1]
    centred = symbols - symbols.mean(axis=1, keepdims=True)
    correlation = (centred[:, 1:] * centred[:, :-1]).sum(axis=1) / np.maximum(
        (centred**2).sum(axis=1), 1e-9
    )
    std_error = (length - 2) / (length * math.sqrt(length - 1))
    return 2 * _upper_tail(np.abs(correlation + 1 / length) / std_error)


def combined_randomness_test(symbols: np.ndarray, encoding: str) -> np.ndarray:
    """Return each row's p-value under uniform randomness in `encoding`, combining the three tests by Fisher's method."""
    class_sizes = np.array([len(char_class) for char_class in ENCODINGS[encoding]])
    classes = np.repeat(np.arange(len(class_sizes)), class_sizes)[symbols]
    product = uniformity_test(symbols, class_sizes.sum()) * runs_test(
        classes, class_sizes / class_sizes.sum()
    )
    neg_log_p = -np.log(np.maximum(product * serial_correlation_test(symbols), 1e-300))
    return np.exp(-neg_log_p) * (1 + neg_log_p + neg_log_p**2 / 2)


def q_values(p_values: Sequence[float]) -> np.ndarray:
    """Return Benjamini-Hochberg q-values: the lowest false discovery rate at which each p-value is significant."""
    order = np.argsort(p_values)
    scaled = np.asarray(p_values)[order] * len(order) / np.arange(1, len(order) + 1)
    return np.minimum.accumulate(scaled[::-1])[::-1][np.argsort(order)]


def q_values_by_encoding(
    p_values: Sequence[float], encodings: Sequence[str]
) -> np.ndarray:
    """Return `q_values` weighted to split the false discovery rate equally across encodings, regardless of token count."""
    counts = Counter(encodings)
    weights = np.array(
        [len(encodings) / (len(counts) * counts[encoding]) for encoding in encodings]
    )
    return np.minimum(
        q_values(np.where(np.less(p_values, 1), p_values / weights, 1)), 1
    )


def _simulate_decoys(encoding: str, length: int) -> np.ndarray:
    class_sizes = np.array([len(char_class) for char_class in ENCODINGS[encoding]])
    rng = np.random.default_rng([length, *class_sizes])
    shape = (_DECOYS, length)
    last_draw_index = np.maximum.accumulate(
        (rng.random(shape) < _DECOY_CLASS_DRAWS) * np.arange(length), axis=1
    )
    classes = np.take_along_axis(
        rng.choice(len(class_sizes), shape, p=class_sizes / class_sizes.sum()),
        last_draw_index,
        axis=1,
    )
    choices = []
    for size, end in zip(class_sizes, np.cumsum(class_sizes)):
        zipf_weights = np.arange(1, size + 1) ** -_DECOY_ZIPF_EXPONENT
        ranked_symbols = rng.permuted(
            np.tile(np.arange(end - size, end), (_DECOYS, 1)), axis=1
        )
        choices.append(
            np.take_along_axis(
                ranked_symbols,
                rng.choice(size, shape, p=zipf_weights / zipf_weights.sum()),
                axis=1,
            )
        )
    return np.choose(classes, choices)


def _log_odds_of_decoy(symbols: np.ndarray, encoding: str) -> float:
    """Return the log-likelihood ratio of decoy vs. random. A Polya urn with the same repeat rate approximates the Zipf model."""
    class_sizes = np.array([len(char_class) for char_class in ENCODINGS[encoding]])
    classes = np.repeat(np.arange(len(class_sizes)), class_sizes)[symbols]
    same_class_ratios = (
        (classes[1:] == classes[:-1]) * class_sizes.sum() / class_sizes[classes[1:]]
    )
    log_odds = np.log(
        _DECOY_CLASS_DRAWS + (1 - _DECOY_CLASS_DRAWS) * same_class_ratios
    ).sum()
    for counts in np.split(
        np.bincount(symbols, minlength=class_sizes.sum()), np.cumsum(class_sizes)[:-1]
    ):
        size, n_draws = len(counts), counts.sum()
        zipf_weights = np.arange(1, size + 1) ** -_DECOY_ZIPF_EXPONENT
        p_repeat = (zipf_weights**2).sum() / zipf_weights.sum() ** 2
        prior = (1 - p_repeat) / (size * p_repeat - 1)
        log_odds += (
            n_draws * math.log(size)
            + math.lgamma(size * prior)
            - math.lgamma(size * prior + n_draws)
        )
        log_odds += sum(
            math.lgamma(prior + count) for count in counts.tolist()
        ) - size * math.lgamma(prior)
    return log_odds


def _log_odds_of_name(symbols: np.ndarray, encoding: str) -> float:
    """Return the log-likelihood ratio of identifier vs. random. Short-word identifiers switch class more often than decoys."""
    symbol_classes, symbol_probs = [], []
    for characters in ENCODINGS[encoding]:
        frequencies = (
            np.array(_LETTER_FREQUENCIES[: len(characters)])
            if characters.isalpha()
            else np.ones(len(characters))
        )
        symbol_classes += [
            [
                characters.isdigit(),
                characters.isupper(),
                characters.islower(),
                True,
            ].index(True)
        ] * len(frequencies)
        symbol_probs.append(frequencies / frequencies.sum())
    transitions = np.array(_NAME_TRANSITION_WEIGHTS)[
        :, symbol_classes
    ] * np.concatenate(symbol_probs)
    transitions /= transitions.mean(axis=1, keepdims=True)
    return np.log(
        transitions[np.array(symbol_classes)[symbols[:-1]], symbols[1:]]
    ).sum()


def likelihood_bound(symbols: np.ndarray, encoding: str) -> float:
    """Return a likelihood-ratio bound on the p-value that is not limited by the number of decoys.

    By Markov's inequality, at most 1 in x decoys or identifiers is x times more likely under the random model.
    The decoy bound is tightened by the peak density of the log-likelihood ratio (Bahadur-Rao),
    approximated as normal with the variance from class transitions alone.
    """
    class_sizes = np.array([len(char_class) for char_class in ENCODINGS[encoding]])
    class_probs = class_sizes / class_sizes.sum()
    log_ratios = np.log1p((1 / _DECOY_CLASS_DRAWS - 1) / class_probs)
    variance = (len(symbols) - 1) * (
        class_probs**2 @ log_ratios**2 - (class_probs**2 @ log_ratios) ** 2
    )
    log_decoy_tail = (
        _log_odds_of_decoy(symbols, encoding) - math.log(2 * math.pi * variance) / 2
    )
    return math.exp(min(max(log_decoy_tail, _log_odds_of_name(symbols, encoding)), 0))


class RandomnessTester:
    """Tests tokens for randomness, lazily simulating and caching decoy results per encoding and length."""

    def __init__(self) -> None:
        self._decoy_results: dict[tuple[str, int], np.ndarray] = {}

    def p_ordinary(self, token: str, encoding: str) -> float:
        """Return the probability that a non-secret token looks at least as random as `token`.

        Returns 1 if the combined test or the identifier likelihood ratio rejects randomness at `REJECTION_LEVEL`.
        """
        alphabet = "".join(ENCODINGS[encoding]).encode()
        symbol_bytes = token.encode().translate(
            bytes.maketrans(alphabet, bytes(range(len(alphabet))))
        )
        symbols = np.frombuffer(symbol_bytes, np.uint8)
        p_value = combined_randomness_test(symbols[None, :], encoding)[0]
        if p_value < REJECTION_LEVEL or _log_odds_of_name(
            symbols, encoding
        ) > -math.log(REJECTION_LEVEL):
            return 1.0
        if (bound := likelihood_bound(symbols, encoding)) < 1 / (1 + _DECOYS):
            return bound
        cache_key = encoding, min(len(token), _MAX_DECOY_LENGTH)
        if cache_key not in self._decoy_results:
            self._decoy_results[cache_key] = np.sort(
                combined_randomness_test(_simulate_decoys(*cache_key), encoding)
            )
        return (
            1 + _DECOYS - np.searchsorted(self._decoy_results[cache_key], p_value)
        ) / (1 + _DECOYS)
