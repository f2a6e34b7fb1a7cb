"""Secret detection and redaction, using regexes for known formats and randomness tests for the rest."""

import re
from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from fieldcast.llm.frames import unused_column_name, with_struct_fields
from fieldcast.llm.randomness import (
    RandomnessTester,
    infer_encoding,
    q_values_by_encoding,
)
from fieldcast.llm.text import split_around_spans, merge_spans, apply_text_udf, utf8

FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[SECRET]"
RANDOM_KIND = "random"

_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Known secret formats: a regex whose only group captures the secret, and the minimum secret length.
PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.ASCII), 6),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_TOKEN_PART_PATTERN = re.compile(r"[A-Za-z0-9]{20,}")


def _match_known_secrets(text: str, matched_patterns: set[re.Pattern]) -> list[tuple]:
    return [
        (kind, *match.span(1), None, None, match.start())
        for kind, (pattern, min_length) in PATTERNS.items()
        if pattern in matched_patterns
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]


def _find_candidate_tokens(text: str) -> list[tuple[int, int, str]]:
    """Find long tokens in a known encoding, each followed by its long alphanumeric parts, such as `KEY` in `prefix_KEY`."""
    spans = (
        span
        for token in _TOKEN_PATTERN.finditer(text)
        for span in dict.fromkeys(
            [
                token.span(),
                *(
                    part.span()
                    for part in _TOKEN_PART_PATTERN.finditer(text, *token.span())
                ),
            ]
        )
    )
    return [
        (start, end, encoding)
        for start, end in spans
        if (encoding := infer_encoding(text[start:end]))
    ]


def _detect_secrets(
    text: str, matched_patterns: set[re.Pattern], judge: RandomnessTester, rate: float
) -> list[tuple]:
    secrets = _match_known_secrets(text, matched_patterns)
    if _TOKEN_PATTERN in matched_patterns and (
        candidates := _find_candidate_tokens(text)
    ):
        covered = bytearray(len(text))
        for _, start, end, *_ in secrets:
            covered[start:end] = b"\1" * (end - start)
        encodings = {text[start:end]: encoding for start, end, encoding in candidates}
        p_values = [
            judge.p_ordinary(token, encoding) for token, encoding in encodings.items()
        ]
        q_values = dict(
            zip(encodings, q_values_by_encoding(p_values, list(encodings.values())))
        )
        for start, end, encoding in candidates:
            q_value = q_values[text[start:end]]
            if q_value <= rate and covered.find(0, start, end) >= 0:
                covered[start:end] = b"\1" * (end - start)
                secrets.append((RANDOM_KIND, start, end, encoding, q_value, start))
    return sorted(secrets, key=lambda secret: secret[1])


def _scan(
    texts: list[bytes], judge: RandomnessTester, rate: float
) -> Iterator[tuple[str, list[tuple]]]:
    """Yield each decoded text with its secrets, prefiltering patterns with Arrow's much faster regex matcher."""
    patterns = [_TOKEN_PATTERN, *(pattern for pattern, _ in PATTERNS.values())]
    data = pa.array(texts, pa.large_binary())
    match_masks = [
        pc.match_substring_regex(data, pattern.pattern).to_pylist()
        for pattern in patterns
    ]
    for raw, *flags in zip(texts, *match_masks):
        text = raw.decode(errors="replace")
        yield text, _detect_secrets(text, set(compress(patterns, flags)), judge, rate)


def _list_secrets(texts: list[bytes], judge: RandomnessTester, rate: float) -> dict:
    return {"secrets": [secrets for _, secrets in _scan(texts, judge, rate)]}


def _blank_secrets(
    texts: list[bytes], judge: RandomnessTester, rate: float, placeholder: str
) -> dict:
    def redact(text: str, secrets: list[tuple]) -> str | None:
        spans = merge_spans([secret[1:3] for secret in secrets])
        return placeholder.join(split_around_spans(text, spans)) if spans else None

    return {"redacted": [redact(*scanned) for scanned in _scan(texts, judge, rate)]}


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add a `secrets` column of detected spans, as code point offsets sorted by start and then by kind.

    Matches of `PATTERNS` are always reported. For an assignment, the span covers the value and `match_start`
    is the offset of the key name; for all other kinds, `match_start` equals `start`. Tokens of 20 or more
    characters also go through the chi-squared, runs and serial correlation tests for their encoding.
    Those significant at `false_discovery_rate` among the document's distinct tokens, given their lengths, and
    not already covered by other spans, are reported as kind `random` with their `encoding` and `q_value`.

    Documents are scanned independently, so no shuffle is needed. Null and empty texts have no secrets.
    """
    secret_schema = "kind: string, start: bigint, end: bigint, encoding: string, q_value: double, match_start: bigint"
    options = {"judge": RandomnessTester(), "rate": false_discovery_rate}
    return with_struct_fields(
        docs,
        apply_text_udf(
            _list_secrets, f"secrets array<struct<{secret_schema}>>", utf8(), **options
        ),
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each merged span detected by `find_secrets` with `placeholder`, and update `n_chars` if present.

    All rows and columns are preserved. Rows without secrets, including null and empty texts, are unchanged.
    """
    redacted_col = unused_column_name(docs, "redacted")
    options = {
        "judge": RandomnessTester(),
        "rate": false_discovery_rate,
        "placeholder": placeholder,
    }
    scanned = docs.withColumn(
        redacted_col,
        apply_text_udf(_blank_secrets, "redacted string", utf8(), **options)[
            "redacted"
        ],
    )
    updates = {"text": coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(redacted_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return scanned.withColumns(updates).drop(redacted_col)
