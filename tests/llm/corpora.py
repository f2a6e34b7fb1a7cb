"""Small test corpora. All texts are synthetic."""

import random
import string

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fieldcast.operators.small import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\0",
    "İstanbul STRASSE ß ǅ",
    "😀 🙂 日本語",
    "a\r\nb\vc\fd",
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_INTERNAL_COLUMN_NAMES = (
    "record findings redacted toxicity lane first_slot row_key text_key found key data node size count col pos "
    "length copies draw pool start end"
).split()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words(rng: random.Random, num_words: int, vocab_size: int = 100_000) -> list[str]:
    """Sample pronounceable words uniformly from a vocabulary of the given size."""

    def id_to_word(word_id: int) -> str:
        return "".join(
            "bdfgkmnprv"[int(digit)] + "aeou"[i % 4]
            for i, digit in enumerate(str(word_id))
        )

    return [id_to_word(rng.randrange(vocab_size)) for _ in range(num_words)]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 100_000) -> str:
    return " ".join(words(rng, num_words, vocab_size))


def documents(spark, texts, ids=None) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential IDs from 0 unless `ids` is given."""
    return create_local_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id bigint, text string"
    ).coalesce(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return docs_df.withColumns({name: lit("mine") for name in _INTERNAL_COLUMN_NAMES})


def conflicting_columns_preserved(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in _INTERNAL_COLUMN_NAMES)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def run_reference_sql(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return sorted(connection.execute(query).fetchall())
