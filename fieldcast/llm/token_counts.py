"""Token counting with a tokenizer file compiled to finite-state transducers, without materializing tokens."""

import json
import os
import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from fieldcast.llm import transducers
from fieldcast.llm.text import apply_text_udf
from fieldcast.llm.transducers import END_MARK, SPECIAL_MARK, MergeTransducer, Splitter

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Unicode has no letters, digits or whitespace at or above this code point.
_CLASSED_CODE_POINTS = 0x40000
_PROBE_BATCH_SIZE = 0x800


def _build_symbol_table() -> np.ndarray:
    """Map each code point to a splitter symbol, probing the tokenizers library to match its Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {
        transducers.LETTER: "a",
        transducers.DIGIT: "1",
        transducers.OTHER: "!",
        transducers.BLANK: "\t",
    }
    table = np.full(_CLASSED_CODE_POINTS + 1, transducers.OTHER, np.uint8)
    runs = [(code, code + 1) for code in range(128)]
    for block in range(0, _CLASSED_CODE_POINTS, _PROBE_BATCH_SIZE):
        if block != 0xD800:
            codes = range(max(block, 128), block + _PROBE_BATCH_SIZE)
            runs += [
                (codes.start + start, codes.start + end)
                for _, (start, end) in pre_tokenize("".join(map(chr, codes)))
            ]
    for start, end in runs:
        table[start:end] = next(
            symbol
            for symbol, probe in probes.items()
            if len(pre_tokenize(probe + chr(start))) == 1
        )
    return table


def _read_merges(model: dict) -> list[tuple[bytes, bytes]]:
    """Decode the model's BPE merges into pairs of byte strings.

    Tokenizer files store printable bytes as themselves and all others as code points starting at 256.
    """
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    code_to_byte = dict(enumerate(remapped_bytes, 256))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return [
        tuple(part.translate(code_to_byte).encode("latin-1") for part in pair)
        for pair in pairs
    ]


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (model.get("type"), pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(unsupported_options)


@dataclass(frozen=True)
class CompiledTokenizer:
    """A tokenizer's transducers and the regex that matches its special tokens."""

    splitter: Splitter
    merger: MergeTransducer
    special: re.Pattern

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the token count of each text. Texts must be valid UTF-8.

        The merge transducer resets at each word, so a word's state map reduces to its token count. Each distinct
        word is processed once, and composing the maps is a prefix sum.
        """
        joined = self.special.sub(SPECIAL_MARK, END_MARK.join([*texts, b""]))
        data = np.frombuffer(joined, np.uint8)
        starts = self.splitter.word_starts(data)
        buffers = [
            None,
            pa.py_buffer(np.append(starts, len(data))),
            pa.py_buffer(joined),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        counts = self.merger.count_each(words.dictionary.to_numpy(False))
        cumulative_counts = np.cumsum(counts[words.indices.to_numpy()])[
            data[starts] == END_MARK[0]
        ]
        return np.diff(cumulative_counts, prepend=0) - 1


@cache
def compile_tokenizer(path: str | None = None) -> CompiledTokenizer:
    """Compile a byte-level BPE file from the tokenizers library, by default `DEFAULT_TOKENIZER` in TOKENIZER_DIR.

    The file is read only on the driver. Raises `ValueError` for other tokenizer types.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        config = json.load(file)
    if not _is_plain_byte_bpe(config):
        raise ValueError(
            f"{file.name} is not a byte-level BPE tokenizer without normalisation"
        )
    special_tokens = sorted(
        (token["content"].encode() for token in config["added_tokens"]),
        key=len,
        reverse=True,
    )
    special_pattern = re.compile(
        b"|".join(map(re.escape, special_tokens or [SPECIAL_MARK]))
    )
    return CompiledTokenizer(
        Splitter.of(_build_symbol_table()),
        MergeTransducer(_read_merges(config["model"])),
        special_pattern,
    )


@dataclass(frozen=True)
class _PickleByValue:
    """Wrapper that serializes `value` with cloudpickle, including its classes, and unpickles as `value`.

    Broadcasts use standard pickle, which would require executors to import those classes.
    """

    value: object

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def _count_tokens(texts: list[bytes], tokenizer: Broadcast) -> dict:
    return {"n_tokens": tokenizer.value.count(texts)}


def token_count(text_col: str = "text", tokenizer_path: str | None = None) -> Column:
    """Count the tokens in a text column without adding BOS or EOS tokens. Each special token counts as one."""
    data = coalesce(make_valid_utf8(text_col), lit("")).cast("binary")
    # Workers cache broadcasts across tasks, so transitions that are already compiled get reused.
    tokenizer = SparkSession.active().sparkContext.broadcast(
        _PickleByValue(compile_tokenizer(tokenizer_path))
    )
    return apply_text_udf(_count_tokens, "n_tokens bigint", data, tokenizer=tokenizer)[
        "n_tokens"
    ]


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `n_tokens`, matching the tokenizers library's count for the full text. Null and empty texts get 0."""
    return docs.withColumn("n_tokens", token_count("text", tokenizer_path))
